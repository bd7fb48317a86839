"""Ranked search and hard negatives against plain loops over all pairs."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketloom.llm.hard_negatives import mine_hard_negatives
from marketloom.llm.ranked_search import search, write_index
from tests.llm.rows import ODD, documents, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def ranked(docs: list[str | None], queries: list[str | None], places: int) -> list[tuple[int, int, int, int]]:
    counts = {i: Counter(terms(text)) for i, text in enumerate(docs) if terms(text)}
    n, total = len(counts), sum(c.total() for c in counts.values())
    holders = Counter(term for c in counts.values() for term in c)
    rows = []
    for item, query in enumerate(queries):
        weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) for t in terms(query)}
        scores = []
        for doc, found in counts.items():
            m = 10 + 90 * found.total() * n // total
            score = sum(w * (10**9 * found[t] // (1000 * found[t] + 8 * m)) for t, w in weights.items() if found[t])
            scores.append((-score, doc))
        rows += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:places], 1) if s < 0]
    return rows


def test_search_ranks_like_a_full_scan(spark, tmp_path):
    texts = [*ODD, *(prose(i, 5 + i * 3) for i in range(120)), prose(7, 3000), *[prose(5, 40)] * 60, "Ünï-cödé ünï 123"]
    queries = [prose(3, 12), prose(5, 40), "paper", "PAPER river, river", "ünï cödé", "nothing-like-it", "", None, prose(7, 900)]
    docs = documents(spark, texts).repartition(3)
    index = write_index(docs, str(tmp_path / "index"))
    items = spark.createDataFrame(list(enumerate(queries)), "item_id int, text string").withColumn("query", F.lit("x"))
    found = search(docs, items, index, 7).select("item_id", "rank", "doc_id", "score").collect()
    assert sorted(map(tuple, found)) == ranked(texts, queries, 7)


@pytest.mark.parametrize("empty", ["docs", "queries"])
def test_search_in_nothing(spark, tmp_path, empty):
    docs = documents(spark, ["a b", None]).limit(0 if empty == "docs" else 2)
    items = spark.createDataFrame([(1, "a")], "item_id int, text string").limit(0 if empty == "queries" else 1)
    assert search(docs, items, write_index(docs, str(tmp_path / "index"))).count() == 0


def mined(rows: list[tuple], positives: int, negatives: int) -> list[tuple]:
    good = sorted({i: (i, label, v) for i, label, v in rows if label is not None and v and all(x is not None and math.isfinite(x) for x in v)}.values())
    good = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in good]
    out = []
    for anchor, label, vector in good:
        if anchor % 5:
            continue
        scored = sorted((-sum(map(int.__mul__, vector, v)), i, own) for i, own, v in good if i != anchor)
        for score, positive, _own in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score]
            out += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _own) in enumerate(fits[:negatives], 1)]
    return sorted(out)


def test_hard_negatives_equal_all_pairs(spark):
    rng = random.Random(4)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = [(i, rng.randrange(3), [c + rng.gauss(0, 0.5) for c in rng.choice(centres)]) for i in range(300)]
    rows += [(300 + i, i % 3, rows[0][2]) for i in range(40)]  # many equal scores
    rows += [(400, None, rows[1][2]), (405, 1, None), (410, 1, [1.0, None]), (415, 0, [math.nan] * 6), (420, 2, [math.inf] * 6)]
    rows += [(425, 1, [0.0] * 6), (430, 1, [3e5, -2e5, 1e5, 0.0, 1.0, 2.0]), rows[5], rows[5]]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").withColumn("anchor", F.lit("x"))
    for parts in (1, 4):
        found = mine_hard_negatives(table.repartition(parts), F.col("vec_id") % 5 == 0, 4, 3).collect()
        assert sorted(map(tuple, found)) == mined(rows, 4, 3)


def test_no_vectors(spark):
    table = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert mine_hard_negatives(table, F.col("vec_id") % 5 == 0).count() == 0
