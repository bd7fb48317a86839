"""Removal of long passages that occur again anywhere in a corpus.

A byte goes if a string of a given length that covers it, 400 bytes by default, also starts at
another place, in the same text or another one. The places are found in three steps:

1. Each window of that length has an anchor, the least hash of the short strings at its
   beginning. Equal windows have equal anchors at the same distance, with equal
   text around: the core that all windows of an anchor share. A core that occurs
   once rules its windows out. Windows whose anchors have the same whole
   surroundings, their context, are repeated throughout.
2. Where a core occurs in different contexts, one copy of each context goes to a
   task with the others of its core. The tasks build transforms of shards of
   them and merge these; the common prefixes tell which windows are repeated.
3. The repeated windows of each text are united and cut out.

Where passages are wanted by their number of words, the windows are as short as such
a passage can be, and shorter passages stay.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.llm.suffix_merge import DEPTH, repeated_suffixes, transform
from marketloom.llm.text_arrays import bound_batches, column_bytes, mix, prefix_hash, span_hash, steps
from marketloom.session import work_path

LENGTH = 400
# An anchor is among the first so many places of a window.
REACH = 60
ANCHOR_BYTES = 16
# Passages of fewer words can be too short for an anchor with text around it.
LEAST_WORDS = 50
# Bytes of contexts that one merge takes, and of each of its shards.
MERGE_BYTES = 1 << 20
SHARD_BYTES = 1 << 18
# A core in more contexts than one task should hold is settled by counting its windows.
CROWDED = 5_000


def anchors(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Core, context, first and last window, and place of each anchor, and its text's number."""
    none = np.zeros(0, dtype=np.int64)
    if len(data) < length:
        return none.view(np.uint64), none.view(np.uint64), none, none, none, none
    prefix = prefix_hash(data)
    n = len(data) - ANCHOR_BYTES + 1
    least = span_hash(prefix, slice(0, n), slice(ANCHOR_BYTES, ANCHOR_BYTES + n))
    # The place in the low bits settles ties for the first one.
    least = (least & ~np.uint64((1 << 28) - 1)) | np.arange(n, dtype=np.uint64)
    width = 1
    while width < REACH:
        more = min(width, REACH - width)
        least = np.minimum(least[:-more], least[more:])
        width += more
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    window = np.flatnonzero(text[: len(data) - length + 1] == text[length - 1 :])
    if not len(window):
        return none.view(np.uint64), none.view(np.uint64), none, none, none, none
    at, text = (least[window] & np.uint64((1 << 28) - 1)).astype(np.int64), text[window]
    new = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (text[1:] != text[:-1])))
    first, last, at = window[new], window[np.append(new[1:], len(window)) - 1], at[new]
    core = span_hash(prefix, at, at + length - REACH + 1)
    context = mix(span_hash(prefix, first, last + length) + (at - first).astype(np.uint64))
    return core, context, first, last, at, text[new]


def _find_anchors(texts: DataFrame, length: int) -> DataFrame:
    """The anchors of every text: key, core, context, first (the first window's place) and windows (how many)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for step in steps(batch, "text"):
                data, offsets = column_bytes(step.column("text"))
                core, context, first, last, _at, text = anchors(data, offsets, length)
                yield pa.RecordBatch.from_arrays(
                    [
                        step.column("key").take(pa.array(text)),
                        pa.array(core.view(np.int64)),
                        pa.array(context.view(np.int64)),
                        pa.array((first - offsets[text]).astype(np.int32)),
                        pa.array((last - first + 1).astype(np.int32)),
                    ],
                    ["key", "core", "context", "first", "windows"],
                )

    return texts.mapInArrow(run, "key long, core long, context long, first int, windows int")


def _slices(wanted: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """The bytes of each wanted context (core, context, windows), taken from one text that has it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, places in zip(batch.column("text").cast(pa.binary()), batch.column("places"), strict=True):
                whole, rows = text.as_py(), places.as_py()
                for row in rows:
                    begin = row.pop("first")
                    row["body"] = whole[begin : begin + row["windows"] + length - 1]
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    kinds = {"core": pa.int64(), "context": pa.int64(), "windows": pa.int32(), "body": pa.binary()}
    schema = pa.schema(list(kinds.items()))
    places = wanted.groupBy("key").agg(F.collect_list(F.struct("core", "context", "windows", "first")).alias("places"))
    return texts.join(places, "key").select("text", "places").mapInArrow(
        run, "core long, context long, windows int, body binary"
    )


def _merge_contexts(slices: DataFrame, length: int) -> DataFrame:
    """context, begin and end (exclusive) of the runs of windows that other contexts of its core hold too."""
    block = length // DEPTH

    def runs(contexts: list[int], windows: list[int], bodies: list[bytes]) -> pa.RecordBatch:
        size = np.array([len(b) for b in bodies])
        shard = (np.cumsum(size) - 1) // SHARD_BYTES
        cuts = np.flatnonzero(np.diff(shard, prepend=-1, append=shard[-1] + 1))
        shards, begins = [], []
        for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
            offsets = np.concatenate([[0], np.cumsum(size[a:b])])
            shards.append(transform(np.frombuffer(b"".join(bodies[a:b]), np.uint8), offsets, i, block))
            begins.append(offsets[:-1] + np.arange(b - a) * block)
        own, places = [], []
        for a, begin, found in zip(cuts, begins, repeated_suffixes(shards), strict=False):
            string = np.searchsorted(begin, found, side="right") - 1
            own.append(string + a)
            places.append(found - begin[string])
        own, places = np.concatenate(own), np.concatenate(places)
        order = np.lexsort((places, own))
        own, places = own[order], places[order]
        inside = places < np.array(windows)[own]
        own, places = own[inside], places[inside]
        new = np.append(True, (own[1:] != own[:-1]) | (places[1:] != places[:-1] + 1))[: len(own)]
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(own))[: len(first)] - 1
        columns = [np.array(contexts, dtype=np.int64)[own[first]], places[first], places[last] + 1]
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["context", "begin", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        core, held, rest = None, 0, ([], [], [])
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("core", "context", "windows", "body")]
            for own, *row in zip(*columns, strict=True):
                if own != core and held > MERGE_BYTES:
                    yield runs(*rest)
                    held, rest = 0, ([], [], [])
                core = own
                held += len(row[2])
                for values, value in zip(rest, row, strict=True):
                    values.append(value)
        if held:
            yield runs(*rest)

    ordered = slices.repartition("core").sortWithinPartitions("core", "context")
    return ordered.mapInArrow(run, "context long, begin long, end long")


def _count_windows(slices: DataFrame, length: int) -> DataFrame:
    """What ``_merge_contexts`` returns, by counting equal windows: for cores with very many contexts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for context, windows, body in zip(*map(batch.column, ("context", "windows", "body")), strict=True):
                prefix = prefix_hash(np.frombuffer(body.as_py(), np.uint8))
                place = np.arange(windows.as_py())
                hashes = span_hash(prefix, place, place + length).view(np.int64)
                columns = [pa.array([context.as_py()] * len(place)), pa.array(place), pa.array(hashes)]
                yield pa.RecordBatch.from_arrays(columns, ["context", "begin", "window"])

    found = slices.mapInArrow(run, "context long, begin long, window long")
    twice = found.groupBy("window").count().where("count > 1").select("window")
    return found.join(twice, "window").select("context", "begin", (F.col("begin") + 1).alias("end"))


def repeated_runs(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """For each ``key`` of ``texts`` with repeated windows: ``runs``, the byte spans that they cover."""
    spark = texts.sparkSession
    same_core, same_context = Window.partitionBy("core"), Window.partitionBy("core", "context")
    found = _find_anchors(texts, length).repartition("core")
    found = found.select("*", F.count("*").over(same_core).alias("n")).where("n > 1")
    found = found.select("*", F.count("*").over(same_context).alias("copies"))
    path = work_path(spark, "shared-anchors")
    found.write.parquet(path)
    shared = spark.read.parquet(path)

    contexts = shared.groupBy("core", "context", "windows").agg(F.min(F.struct("key", "first")).alias("at"))
    crowd = contexts.groupBy("core").agg(F.count("*").alias("contexts")).where("contexts > 1")
    wanted = contexts.join(crowd, "core").select("core", "context", "windows", "contexts", "at.key", "at.first")
    ordinary = _merge_contexts(_slices(wanted.where(F.col("contexts") <= CROWDED), texts, length), length)
    path = work_path(spark, "repeated-windows")
    ordinary.write.parquet(path)
    partial = spark.read.parquet(path)
    crowded = wanted.where(F.col("contexts") > CROWDED)
    if not crowded.isEmpty():
        partial = partial.unionByName(_count_windows(_slices(crowded, texts, length), length))

    whole = shared.where("copies > 1").select("key", F.col("first").cast("long").alias("begin"), "windows")
    whole = whole.select("key", "begin", (F.col("begin") + F.col("windows") + length - 1).alias("end"))
    parts = shared.where("copies = 1").select("key", "context", "first").join(partial, "context")
    parts = parts.select("key", (F.col("first") + F.col("begin")).alias("begin"), (F.col("first") + F.col("end") + length - 1).alias("end"))
    return whole.unionByName(parts).groupBy("key").agg(F.collect_list(F.struct("begin", "end")).alias("runs"))


def _whole_words(text: bytes, begin: int, end: int) -> int:
    """How many words lie wholly between two places."""
    divided = sum(0 < at < len(text) and len(text[at - 1 : at + 1].strip()) == 2 for at in (begin, end))
    return len(text[begin:end].split()) - divided


def _long_passages(text: bytes, runs: list[dict], length: int, words: int) -> list[dict]:
    """The runs whose windows follow each other, joined, if they have ``LENGTH`` bytes or over ``words`` whole words."""
    passages: list[dict] = []
    for run in sorted(runs, key=lambda r: r["begin"]):
        if passages and run["begin"] + length <= passages[-1]["end"] + 1:
            passages[-1]["end"] = max(passages[-1]["end"], run["end"])
        else:
            passages.append(dict(run))
    return [p for p in passages if p["end"] - p["begin"] >= LENGTH or _whole_words(text, p["begin"], p["end"]) > words]


def _kept(text: bytes, runs: list[dict] | None) -> tuple[bytes, list[tuple[int, int]]]:
    """The text without the united runs, and these."""
    spans: list[tuple[int, int]] = []
    for run in sorted(runs or [], key=lambda r: r["begin"]):
        if spans and run["begin"] <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], run["end"]))
        else:
            spans.append((run["begin"], run["end"]))
    edges = [0, *(x for span in spans for x in span), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)), spans


def remove_repeats(docs: DataFrame, words: int | None = None) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and what was cut.

    A passage counts from 400 bytes on, and with ``words`` also if it has more words than that.

    Adds n_bytes (of the text before), n_removed, n_spans (maximal removed runs)
    and kept_sha256 (of the remaining bytes); columns of these names are
    replaced. Where a cut divides a character, ``text`` goes without it. A null
    text stays null and counts as empty. Each of two equal rows repeats the
    other.
    """
    if words is not None and words < LEAST_WORDS:
        raise ValueError(f"words must be {LEAST_WORDS} or more")
    bound_batches(docs.sparkSession)
    # The shortest passage of more words has letters and spaces in turn.
    length = LENGTH if words is None else min(LENGTH, (2 * words + 1) // DEPTH * DEPTH)
    docs = docs.drop("n_bytes", "n_removed", "n_spans", "kept_sha256", "_key", "_runs")
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    texts = keyed.where(F.octet_length("text") >= length).select(F.col("_key").alias("key"), "text")
    runs = repeated_runs(texts, length).select(F.col("key").alias("_key"), F.col("runs").alias("_runs"))
    names = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for step in steps(batch, "text", 1 << 20):
                texts, counts = [], ([], [], [], [])
                for text, own in zip(step.column("text").cast(pa.binary()), step.column("_runs"), strict=True):
                    given, own = text.as_py(), own.as_py()
                    if own and words is not None:
                        own = _long_passages(given, own, length, words)
                    kept, spans = _kept(given or b"", own)
                    texts.append(None if given is None else kept.decode("utf-8", "ignore"))
                    row = (len(given or b""), sum(b - a for a, b in spans), len(spans), hashlib.sha256(kept).hexdigest())
                    for values, value in zip(counts, row, strict=True):
                        values.append(value)
                columns = [pa.array(texts, pa.string()) if c == "text" else step.column(c) for c in names]
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
                columns += [pa.array(values, kind) for values, kind in zip(counts, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, [*names, "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    schema = docs.schema.add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept_sha256", "string")
    return keyed.join(runs, "_key", "left").drop("_key").mapInArrow(cut, schema)
