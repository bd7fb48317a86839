"""Repetition inside documents, found with suffix arrays over words.

All suffixes of a document's words are sorted by prefix doubling. The longest
common prefix of neighbours in that order gives each word the longest passage
that starts there and occurs again in the document. The maximal repeated
passages' spans are united; a document fails when they cover too large a share
of its words or when one passage is too long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.llm.text_arrays import SPACE, column_bytes, per_text, prefix_hash, span_hash, spans, steps, window_hash

SYMBOLS = b"#*$%&|<>"
# Shorter repeats are everyday phrases.
LEAST_WORDS = 8
MOST_COVERED = 0.3
LONGEST_REPEAT = 100

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RESULT = "doc_id long, " + ", ".join(f"{name} long" for name in COUNTS) + (
    ", base_failed boolean, covered_words long, longest_repeat long, kept boolean"
)


def repeat_lengths(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest passage from there that its text holds twice.

    ``words`` are any numbers that are equal for equal words, ``owner`` the
    ascending text numbers. The two occurrences may overlap.
    """
    n = len(words)
    longest = np.zeros(n, dtype=np.int64)
    if not n:
        return longest
    # A level holds each suffix's rank by its first 2**level words; ranks of different texts differ.
    levels = [_ranks(owner, np.unique(words, return_inverse=True)[1])]
    text_end = np.searchsorted(owner, owner, side="right")
    tied = _tied(levels[0])
    width = 1
    while len(tied):
        rank = levels[-1].copy()
        after = np.full(len(tied), -1, dtype=np.int64)
        inside = tied + width < text_end[tied]
        after[inside] = levels[-1][tied[inside] + width]
        order = np.lexsort((after, rank[tied]))
        ahead, own, nxt = tied[order], rank[tied][order], after[order]
        new_group = np.append(True, own[1:] != own[:-1])
        new_rank = new_group | np.append(True, nxt[1:] != nxt[:-1])
        place = np.arange(len(order))
        # A rank counts the suffixes before its own, so splitting a group leaves other groups' ranks as they are.
        group_at = np.maximum.accumulate(np.where(new_group, place, 0))
        rank[ahead] = own + np.maximum.accumulate(np.where(new_rank, place, 0)) - group_at
        levels.append(rank)
        still = np.append(new_rank[1:], True) & new_rank
        tied = np.sort(ahead[~still])
        width *= 2
    order = np.argsort(levels[-1], kind="stable")
    left, right = order[:-1], order[1:]
    near = np.flatnonzero(levels[0][left] == levels[0][right])
    left, right = left[near], right[near]
    a, b, common = left.copy(), right.copy(), np.zeros(len(near), dtype=np.int64)
    for level in range(len(levels) - 1, -1, -1):
        rank = levels[level]
        fits = np.maximum(a, b) + (1 << level) <= text_end[left]
        same = np.flatnonzero(fits)[rank[a[fits]] == rank[b[fits]]]
        common[same] += 1 << level
        a[same] += 1 << level
        b[same] += 1 << level
    longest[left] = common
    longest[right] = np.maximum(longest[right], common)
    return longest


def _ranks(owner: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Ranks by text and first word: how many suffixes sort before."""
    key = owner * (int(word.max()) + 1) + word
    _values, inverse, counts = np.unique(key, return_inverse=True, return_counts=True)
    return (np.cumsum(counts) - counts)[inverse]


def _tied(rank: np.ndarray) -> np.ndarray:
    """Places of the suffixes that share their rank."""
    return np.flatnonzero(np.bincount(rank, minlength=len(rank))[rank] > 1)


def covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places the given spans cover."""
    edges = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    return np.cumsum(edges)[:n] > 0


def _repeated(owner: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values their text holds twice or more, and which of them come after an equal one."""
    order = np.lexsort((values, owner))
    same = (owner[order][1:] == owner[order][:-1]) & (values[order][1:] == values[order][:-1])
    twice, later = np.zeros(len(values), dtype=bool), np.zeros(len(values), dtype=bool)
    twice[order] = np.append(same, False) | np.append(False, same)
    later[order] = np.append(False, same)
    return twice, later


def measure(column: pa.Array, least_words: int) -> dict[str, np.ndarray]:
    """The counts, covered words and longest repeat of each text."""
    data, offsets = column_bytes(column)
    texts = len(column)
    hashes = prefix_hash(data)
    first, last, owner = spans(~SPACE[data], offsets)
    out = {"n_words": np.bincount(owner, minlength=texts)}
    byte_owner = np.repeat(np.arange(texts), np.diff(offsets))
    out["word_chars"] = per_text(~SPACE[data] & ((data & 0xC0) != 0x80), byte_owner, texts)
    out["n_symbols"] = per_text(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)), byte_owner, texts)

    begin, end, line_owner = spans(data != 10, offsets)
    filled = np.searchsorted(first, begin) < np.searchsorted(first, end)
    begin, end, line_owner = begin[filled], end[filled], line_owner[filled]
    out["n_dup_lines"] = per_text(_repeated(line_owner, span_hash(hashes, begin, end))[1], line_owner, texts)

    words = span_hash(hashes, first, last)
    threes = window_hash(words, 3)
    whole = np.flatnonzero(owner[: len(threes)] == owner[2:]) if len(threes) else np.zeros(0, dtype=np.int64)
    starts = whole[_repeated(owner[whole], threes[whole])[0]]
    out["n_repeat_words"] = per_text(covered(starts, np.full(len(starts), 3), len(words)), owner, texts)

    longest = repeat_lengths(words, owner)
    starts = np.flatnonzero(longest >= least_words)
    out["covered_words"] = per_text(covered(starts, longest[starts], len(words)), owner, texts)
    out["longest_repeat"] = np.zeros(texts, dtype=np.int64)
    np.maximum.at(out["longest_repeat"], owner, longest)
    return out


def repetition_rules(
    docs: DataFrame,
    least_words: int = LEAST_WORDS,
    most_covered: float = MOST_COVERED,
    longest_repeat: int = LONGEST_REPEAT,
) -> DataFrame:
    """Counts and a verdict for every whole text.

    A text fails the base rules with under 50 words, or when over half of its
    words stand in three-word windows that it holds twice. It is kept if it
    passes them, repeats of ``least_words`` or more cover at most the share
    ``most_covered`` of its words, and none is longer than ``longest_repeat``
    words. A null text has no words. Repeated rows stay, other columns are
    ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for step in steps(batch, "text", 2 << 20):
                found = measure(step.column("text"), least_words)
                n = found["n_words"]
                failed = (n < 50) | (100 * found["n_repeat_words"] > 50 * n)
                kept = ~failed & (found["covered_words"] <= most_covered * n)
                kept &= found["longest_repeat"] <= longest_repeat
                columns = [found[c] for c in COUNTS] + [failed, found["covered_words"], found["longest_repeat"], kept]
                names = [*COUNTS, "base_failed", "covered_words", "longest_repeat", "kept"]
                yield pa.RecordBatch.from_arrays([step.column("doc_id"), *map(pa.array, columns)], ["doc_id", *names])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, RESULT)
