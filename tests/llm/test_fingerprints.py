"""Fingerprints against the generalised Jaccard similarity of the whole texts."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketloom.llm.fingerprints import SAMPLES, TERM_WORDS, likeness, with_fingerprints
from tests.llm.rows import ODD, documents, prose


def terms(text: str | None) -> Counter:
    words = (text or "").encode().lower().split()
    return Counter(tuple(words[max(0, i + 1 - TERM_WORDS) : i + 1]) for i in range(len(words)))


def similarity(one: str | None, other: str | None) -> float:
    a, b = terms(one), terms(other)
    return sum((a & b).values()) / sum((a | b).values()) if a or b else 1.0


def test_likeness_estimates_generalised_jaccard(spark):
    repeated = "one line that comes again and again\n"
    pairs = [(prose(i), prose(i, 60 + i) + prose(i + 900, 60)) for i in range(150)]
    pairs += [(repeated * i, repeated * (i + 30) + prose(i, 20)) for i in range(1, 60)]
    rows = spark.createDataFrame([(i, *pair) for i, pair in enumerate(pairs)], "id long, one string, other string")
    found = with_fingerprints(with_fingerprints(rows, "one", "a"), "other", "b").select("id", likeness("a", "b").alias("like")).collect()
    errors = [row.like - similarity(*pairs[row.id]) for row in found]
    assert len(errors) == len(pairs)
    assert abs(sum(errors) / len(errors)) < 0.02
    assert max(map(abs, errors)) < 5 * 0.5 / SAMPLES**0.5


def test_odd_texts_have_defined_fingerprints(spark):
    texts = [*ODD, *ODD, "Two  WORDS\n"]
    rows = with_fingerprints(documents(spark, texts)).orderBy("doc_id").collect()
    found = [row.fingerprint for row in rows]
    assert found[: len(ODD)] == found[len(ODD) : 2 * len(ODD)]
    assert found[0] == found[1] == found[2] == "0" * 4 * SAMPLES
    assert found[texts.index("two words")] == found[-1]
    assert len(set(found)) == len(ODD) - 2
    assert [row.key for row in rows] == ["x"] * len(texts)


@pytest.mark.parametrize("column", ["text", "key"])
def test_empty_table(spark, column):
    rows = with_fingerprints(documents(spark, ["x"]).limit(0), column, "n")
    assert rows.where(F.col("n").isNotNull()).count() == 0
    assert rows.schema["n"].dataType.simpleString() == "string"
