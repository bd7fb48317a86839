"""Near duplicates, repeated passages and repetition rules against brute force over small corpora."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from marketloom.llm import near_duplicates, repeats, repetition
from marketloom.llm.components import components
from tests.llm.rows import ODD, documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def edited(seed: int, changes: int) -> str:
    words = prose(seed, 200).split()
    for i in range(changes):
        words[(i * 37 + changes) % len(words)] = f"new{i}"
    return " ".join(words)


NEAR = [*ODD, *(edited(1, k) for k in (0, 1, 2, 3, 4, 5, 6, 9)), edited(2, 0), edited(2, 0), prose(5).upper(), prose(5), "One", "x y", "X Y"]


def shingles(text: str | None) -> set:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("paired,part", [(32, 2000), (1, 3)], ids=["usual", "split"])
def test_components_equal_all_pairs(spark, monkeypatch, paired, part):
    monkeypatch.setattr(near_duplicates, "PAIRED_LIST", paired)
    monkeypatch.setattr(near_duplicates, "GROUP_PART", part)
    sets, root = [shingles(t) for t in NEAR], list(range(len(NEAR)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    got = near_duplicates.near_duplicates(documents(spark, NEAR)).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in got] == [(len(s), r) for s, r in zip(sets, root, strict=True)]


def test_t_occurrences_equal_a_count():
    rng = np.random.default_rng(1)
    lists = [np.unique(rng.integers(0, 60, n)) for n in rng.integers(1, 90, 80)]
    counts = np.bincount(np.concatenate(lists), minlength=60)
    for required in (1, 20, 45, 60):
        found, count = near_duplicates.t_occurrences(lists, required, 60)
        assert found.tolist() == np.flatnonzero(counts >= required).tolist() and count.tolist() == counts[found].tolist()


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 300).selectExpr("id as a", "id - 1 as b").union(spark.createDataFrame([(900, 901), (5, 5)]))
    labels = {r.node: r.component for r in components(links).collect()}
    assert labels == {i: 0 for i in range(300)} | {900: 900, 901: 900}


LONG = [*ODD, prose(1, 300), "start " + prose(1, 300) + " end", prose(1, 300)[100:499], prose(1, 300)[100:500], prose(2, 90), prose(7, 400) * 2]


@pytest.mark.parametrize("crowded", [5000, 1])
def test_removed_bytes_equal_a_count_of_windows(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    texts = [(t or "").encode() for t in LONG]
    counts = Counter(t[i : i + 400] for t in texts for i in range(len(t) - 399))
    got = repeats.remove_repeats(documents(spark, LONG)).orderBy("doc_id").collect()
    for row, text in zip(got, texts, strict=True):
        gone = np.zeros(len(text) + 2, dtype=int)
        for i in range(len(text) - 399):
            if counts[text[i : i + 400]] > 1:
                gone[i + 1 : i + 401] = 1
        kept = bytes(b for b, g in zip(text, gone[1:], strict=False) if not g)
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(text), gone.sum(), (np.diff(gone) == 1).sum())
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest() and row.key == "x"
        assert row.text == (None if LONG[row.doc_id] is None else kept.decode("utf-8", "ignore"))


def test_corpus_loses_repeats_of_over_fifty_words(spark):
    words = [prose(seed, 51).split() for seed in (21, 22)]
    passages = [" ".join(words[0]), " ".join("abcdefghij"[int(d)] for d in str(7**60)[:51]), " ".join(words[1][:45])]
    assert max(map(len, passages)) < 400
    texts = [f"{prose(30 + i)} {passage} {prose(40 + i)}" for i, passage in enumerate(passages * 2)]
    rows = corpus_pipeline.without_repeats(spark, documents(spark, texts), "").orderBy("doc_id").collect()
    assert [passages[i % 3] in row.text for i, row in enumerate(rows)] == [False, False, True] * 2
    assert all(row.text.startswith(prose(30 + i)[:-5]) and row.text.endswith(prose(40 + i)[5:]) for i, row in enumerate(rows))


def test_repetition_lengths_equal_all_pairs():
    words = np.array([1, 2, 3, 1, 2, 3, 1, 2, 9, 9, 9, 4, 1, 2, 3], dtype=np.uint64)
    owner = np.array([0] * 12 + [1] * 3)
    want = [0] * len(words)
    for i in range(12):
        for j in range(12):
            k = 0
            while i != j and max(i, j) + k < 12 and words[i + k] == words[j + k]:
                k += 1
            want[i] = max(want[i], k)
    assert repetition.repeat_lengths(words, owner).tolist() == want


def test_repeat_at_the_very_end():
    ones = np.ones(3, dtype=np.uint64)
    assert repetition.repeat_lengths(ones, np.zeros(3, dtype=np.int64)).tolist() == [2, 2, 1]


def test_repetition_verdicts(spark):
    passage = prose(4, 40)
    texts = [*ODD, prose(1), f"{passage}\n{prose(8)}\n{passage}\n{passage}", "# a $ <b>\n" * 2]
    rows = repetition.repetition_rules(documents(spark, texts)).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        words = WORD.findall(text or "")
        threes = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        held = {i + k for i in range(len(words) - 2) if threes[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(held))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == counts
        assert row.base_failed == (len(words) < 50 or 100 * len(held) > 50 * len(words))
    assert [rows[len(ODD)].kept, rows[len(ODD) + 1].kept] == [True, False]


@pytest.mark.parametrize("operator", [near_duplicates.near_duplicates, repeats.remove_repeats, repetition.repetition_rules])
def test_empty_table(spark, operator):
    assert operator(documents(spark, ["x"]).limit(0)).count() == 0
