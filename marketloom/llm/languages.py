"""Language of texts by fusing several kinds of evidence with Bayes' rule.

The text gives a likelihood for each language from the frequencies of its
three-byte sequences. The language that the markup declares and the last label
of the host's name each give another, from how often they go with texts of that
language. The host gives the prior: its own shares of languages, smoothed with
those of its domain, and these with those of all records.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketloom.llm.text_arrays import bound_batches, column_bytes, lower_ascii, steps
from marketloom.session import work_path

SEQUENCES = 1 << 16
# Labelled texts per language that the model is fitted on. Up to 1,000, Spark cuts the ranking of keys before
# its shuffle, so no task gets all keys of a language.
SAMPLE_TEXTS = 1_000
# Sequences of one text are not independent; all of them together count as this many.
TEXT_WEIGHT = 60.0
# Records that a domain's or the whole table's shares stand for beside a host's own.
SMOOTHING = 20.0
LEAST_POSTERIOR = 0.6


def _sequences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the three-byte sequences and of their texts; none holds a digit or crosses texts."""
    if len(data) < 3:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    letters = np.where(((data >= 65) & (data <= 90)) | ((data >= 97) & (data <= 122)) | (data >= 128), data, 32)
    letters = lower_ascii(letters).astype(np.uint32)
    number = ((letters[:-2] * 961 + letters[1:-1]) * 961 + letters[2:]) % (SEQUENCES - 1)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    real = (owner[:-2] == owner[2:]) & ((letters[:-2] != 32) | (letters[1:-1] != 32))
    return number[real].astype(np.int64), owner[:-2][real]


def fit(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> tuple[list[str], np.ndarray]:
    """Languages, and the log frequency of every sequence in each, from rows of ``key``, ``text`` and ``language``.

    At most ``sample_texts`` whole texts of each language are read, chosen by a
    hash of ``key``. The languages are a closed list of labels, so the model has
    a fixed size.
    """
    rank = F.row_number().over(Window.partitionBy("language").orderBy(F.xxhash64("key"), "key"))
    chosen = labelled.select("key", "language").where("language is not null").withColumn("rank", rank)
    chosen = chosen.where(F.col("rank") <= sample_texts).select("key", "language")
    # The sample's keys are bounded, so the texts needn't be shuffled to find it.
    sample = labelled.select("key", "text").where("text is not null").join(F.broadcast(chosen), "key")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for step in steps(batch, "text"):
                number, owner = _sequences(*column_bytes(step.column("text")))
                labels, code = np.unique(np.array(step.column("language").to_pylist(), dtype=str), return_inverse=True)
                found = np.bincount(code[owner] * SEQUENCES + number, minlength=len(labels) * SEQUENCES)
                for label, row in zip(labels, found.reshape(-1, SEQUENCES), strict=True):
                    totals[str(label)] = totals.get(str(label), 0) + row
        for label, row in totals.items():
            seen = np.flatnonzero(row)
            columns = [pa.array([label] * len(seen)), pa.array(seen), pa.array(row[seen])]
            yield pa.RecordBatch.from_arrays(columns, ["language", "number", "n"])

    counted = sample.select("text", "language").mapInArrow(count, "language string, number long, n long")
    counts = counted.groupBy("language", "number").agg(F.sum("n").alias("n")).toArrow().to_pydict()
    languages = sorted(set(counts["language"]))
    table = np.full((len(languages), SEQUENCES), 0.5)
    place = {language: i for i, language in enumerate(languages)}
    table[[place[x] for x in counts["language"]], counts["number"]] += counts["n"]
    return languages, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def text_evidence(records: DataFrame, languages: list[str], model: np.ndarray) -> DataFrame:
    """``records`` with ``evidence``, the text's log likelihood in each language, and without ``text``.

    A text without letters has no evidence for any language: all are 0.
    """
    others = [c for c in records.columns if c != "text"]
    schema = records.select(*others).schema.add("evidence", T.ArrayType(T.DoubleType()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for step in steps(batch, "text"):
                number, owner = _sequences(*column_bytes(step.column("text")))
                n = np.bincount(owner, minlength=step.num_rows)
                sums = [np.bincount(owner, weights=row[number], minlength=step.num_rows) for row in model]
                share = np.minimum(n, TEXT_WEIGHT) / np.maximum(n, 1)
                flat = pa.array((np.array(sums).reshape(len(model), -1) * share).T.ravel())
                lists = pa.ListArray.from_arrays(np.arange(step.num_rows + 1, dtype=np.int32) * len(model), flat)
                yield pa.RecordBatch.from_arrays([*map(step.column, others), lists], [*others, "evidence"])

    return records.select(*others, "text").mapInArrow(score, schema)


def host_of(url: Column) -> Column:
    """The host name of an address in lower case, null if it has none."""
    return F.lower(F.nullif(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/:?#]+)", 1), F.lit("")))


def identify(records: DataFrame, labelled: DataFrame, least_posterior: float = LEAST_POSTERIOR) -> DataFrame:
    """The language of each record, with its posterior probability and whether the record is accepted.

    ``records`` has ``key``, ``text``, ``declared`` (the markup's language) and
    ``host``; ``labelled`` is what ``fit`` takes. Returns key, language,
    text_language, posterior and accepted, one row for each record. Any column
    may be null: missing evidence changes nothing. A record whose text has no
    letters, or only one or two, gets no language and is rejected; so are those whose best language
    has a posterior under ``least_posterior``. Equal languages are settled by
    their names' order.
    """
    spark = records.sparkSession
    bound_batches(spark)
    languages, model = fit(labelled)
    if not languages:
        nothing = F.lit(None).cast("string")
        return records.select("key", nothing.alias("language"), nothing.alias("text_language"),
                              F.lit(0.0).alias("posterior"), F.lit(False).alias("accepted"))
    named = records.select(
        "key",
        "text",
        F.lower(F.regexp_extract("declared", r"^\s*([A-Za-z]{2,3})\b", 1)).alias("declared"),
        F.coalesce("host", F.lit("")).alias("host"),
    )
    path = work_path(spark, "language-evidence")
    text_evidence(named, languages, model).write.parquet(path)
    kinds = F.array(*map(F.lit, languages))
    scored = spark.read.parquet(path).select(
        "*",
        F.coalesce("declared", F.lit("")).alias("tag"),
        F.regexp_extract("host", r"\.([^.]+)$", 1).alias("suffix"),
        F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1).alias("domain"),
        (F.array_min("evidence") < 0).alias("has_text"),
        _best("evidence", kinds).alias("text_language"),
    )
    known = scored.where("has_text")
    overall = _shares(known, [], languages, None)
    domains = _shares(known, ["domain"], languages, overall)
    hosts = _shares(known, ["domain", "host"], languages, domains)
    fused = scored.join(hosts.withColumnRenamed("share", "prior"), ["domain", "host"], "left")
    fused = fused.crossJoin(F.broadcast(overall.withColumnRenamed("share", "overall")))
    for name in ("tag", "suffix"):
        # P(value | language) is proportional to P(language | value) / P(language).
        own = _shares(known, [name], languages, overall).withColumnRenamed("share", f"{name}_share")
        fused = fused.join(own, name, "left")

    def total(i: Column) -> Column:
        base = F.get("overall", i)
        parts = F.get("evidence", i) + F.log(F.coalesce(F.get("prior", i), base))
        for name in ("tag", "suffix"):
            ratio = F.coalesce(F.get(f"{name}_share", i), base) / base
            parts += F.when(F.col(name) == "", 0.0).otherwise(F.log(ratio))
        return parts

    places = F.sequence(F.lit(0), F.lit(len(languages) - 1))
    fused = fused.withColumn("total", F.transform(places, total)).withColumn("top", F.array_max("total"))
    weight = F.aggregate("total", F.lit(0.0), lambda s, x: s + F.exp(x - F.col("top")))
    posterior = F.when(F.col("has_text"), 1 / weight).otherwise(0.0)
    return fused.select(
        "key",
        F.when(F.col("has_text"), _best("total", kinds)).alias("language"),
        F.when(F.col("has_text"), F.col("text_language")).alias("text_language"),
        posterior.alias("posterior"),
        (posterior >= least_posterior).alias("accepted"),
    )


def _best(values: str, kinds: Column) -> Column:
    return F.get(kinds, (F.array_position(values, F.array_max(values)) - 1).cast("int"))


def _shares(known: DataFrame, keys: list[str], languages: list[str], wider: DataFrame | None) -> DataFrame:
    """The share of each language by text in the groups of ``keys``, smoothed with the wider group's shares."""
    counts = [F.sum((F.col("text_language") == x).cast("double")) for x in languages]
    grouped = known.groupBy(*keys).agg(F.array(*counts).alias("counts"), F.count("*").alias("n"))
    if wider is None:
        even = 1.0 / len(languages)
        share = F.transform(F.coalesce("counts", F.array(*[F.lit(0.0)] * len(languages))),
                            lambda c: (F.coalesce(c, F.lit(0.0)) + even) / (F.col("n") + 1.0))
        return grouped.select(share.alias("share"))
    wider = wider.withColumnRenamed("share", "wider")
    shared = [k for k in keys if k in wider.columns]
    grouped = grouped.join(wider, shared) if shared else grouped.crossJoin(F.broadcast(wider))
    mixed = F.zip_with("counts", "wider", lambda c, w: (c + SMOOTHING * w) / (F.col("n") + SMOOTHING))
    return grouped.select(*keys, mixed.alias("share"))
