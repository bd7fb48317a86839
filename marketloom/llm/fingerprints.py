"""Fingerprints of documents by consistent weighted sampling.

A text's terms are its words, each together with up to four words before it, and
a term weighs as much as it occurs. For every sample, each term draws two gamma
variates and a shift from its own hash, which give it a value that falls with its
weight; the term with the least value, and the step of its weight, are the sample. Two texts
have the same sample with a probability that equals their generalised Jaccard
similarity: the sum of the smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketloom.llm.text_arrays import SPACE, column_bytes, count_equal, lower_ascii, mix, powers, prefix_hash, span_hash, spans, steps

TERM_WORDS = 5
SAMPLES = 64
# Each sample is kept as so many bits, so unlike texts agree in one of 65,536 samples by chance.
SAMPLE_BITS = 16
# Terms that one vectorised step handles, few enough for a processor's cache.
STEP_TERMS = 1 << 14

# A term's hash picks its gamma variate (r) and shift (beta) of a sample from these pairs.
_PAIR_BITS = 14
_random = np.random.Generator(np.random.PCG64(20250117))
_R = _random.gamma(2.0, 1.0, 1 << _PAIR_BITS).astype(np.float32)
_BETA = _random.random(1 << _PAIR_BITS, dtype=np.float32)
_ONCE = np.exp(-_R * (1 - _BETA))  # what a weight of 1 makes of them
_SEEDS = _random.integers(1, 2**32, (SAMPLES, 2), dtype=np.uint32)


def weighted_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and number of occurrences of every text's distinct terms, ordered by text."""
    first, last, owner = spans(~SPACE[data], offsets)
    words = span_hash(prefix_hash(lower_ascii(data)), first, last)
    terms = words.copy()
    for k, factor in enumerate(powers(TERM_WORDS)[1:], 1):
        same = owner[k:] == owner[:-k]
        terms[k:][same] += words[:-k][same] * factor
    return count_equal(mix(terms), owner)


def _uniform(x: np.ndarray) -> np.ndarray:
    """Numbers above 0 up to 1 from the highest 23 bits."""
    bits = x >> np.uint32(9)
    bits |= np.uint32(0x3F800000)
    number = bits.view(np.float32)
    return np.subtract(np.float32(2), number, out=number)


def samples(owner: np.ndarray, terms: np.ndarray, weights: np.ndarray, texts: int) -> np.ndarray:
    """The samples of each text, one row for each; a text without terms has zeros."""
    least = np.full((SAMPLES, texts), ~np.uint64(0))
    for begin in range(0, len(terms), STEP_TERMS):
        part = slice(begin, begin + STEP_TERMS)
        starts = np.flatnonzero(np.diff(owner[part], prepend=-1))
        texts_here = owner[part][starts]
        for i, drawn in enumerate(_draws(terms[part], weights[part])):
            # The terms of a long text may lie in several steps.
            least[i, texts_here] = np.minimum(least[i, texts_here], np.minimum.reduceat(drawn, starts))
    found = mix(least & np.uint64(0xFFFFFFFF)) >> np.uint64(64 - SAMPLE_BITS)
    return np.where(least == ~np.uint64(0), 0, found).astype(np.uint16).T


def _draws(terms: np.ndarray, weights: np.ndarray) -> Iterator[np.ndarray]:
    """For each sample, every term's value in the upper 32 bits and what identifies the term and its step in the lower."""
    low, high = terms.astype(np.uint32), (terms >> np.uint64(32)).astype(np.uint32)
    heavy = np.flatnonzero(weights > 1)
    logs = np.log(weights[heavy]).astype(np.float32)
    drawn = np.empty(len(terms), dtype=np.uint64)
    identity, value = drawn.view(np.uint32).reshape(-1, 2).T
    for seed, other in _SEEDS:
        x = low ^ seed
        x *= np.uint32(0x7FEB352D)
        x ^= x >> np.uint32(15)
        x *= np.uint32(0x846CA68B)
        x ^= x >> np.uint32(16)
        y = high ^ other
        y += x
        y *= np.uint32(0x9E3779B1)
        y ^= y >> np.uint32(15)
        y *= np.uint32(0x85EBCA6B)
        y ^= y >> np.uint32(16)
        gamma = _uniform(x)
        gamma *= _uniform(y)
        np.log(gamma, out=gamma)  # of two uniform numbers' product: a gamma variate, but for the sign
        pair = (y & np.uint32((1 << _PAIR_BITS) - 1)).astype(np.int64)
        least = _ONCE.take(pair, mode="clip")
        least *= gamma
        if len(heavy):
            r, beta = _R[pair[heavy]], _BETA[pair[heavy]]
            step = np.floor(logs / r + beta)
            least[heavy] = gamma[heavy] * np.exp(-r * (step + 1 - beta))
            y[heavy] += step.astype(np.int64).astype(np.uint32) * np.uint32(0x9E3779B1)
        identity[:] = y
        # Without their sign, the bits of floats are in the order of the numbers.
        value[:] = least.view(np.uint32) & np.uint32(0x7FFFFFFF)
        yield drawn


def with_fingerprints(rows: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``rows`` with the fingerprint of the column ``text`` in the new column ``name``.

    A fingerprint is a string of hexadecimal digits, four for each sample. Equal
    texts have equal ones. White space and the case of A-Z don't matter. A null
    text counts as empty, and a text without words has only zeros. Repeated rows
    stay; a column called ``name`` is replaced.
    """
    rows = rows.drop(name)
    names = rows.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for part in steps(batch, text):
                own = samples(*weighted_terms(*column_bytes(part.column(text))), part.num_rows)
                found += [row.tobytes().hex() for row in own.astype(">u2")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())], [*names, name])

    return rows.mapInArrow(run, T.StructType([*rows.schema, T.StructField(name, T.StringType())]))


def likeness(one: str | Column, other: str | Column) -> Column:
    """The share of equal samples in two fingerprints, an estimate of the texts' generalised Jaccard similarity."""
    one, other = (F.col(c) if isinstance(c, str) else c for c in (one, other))
    digits = SAMPLE_BITS // 4
    place = F.sequence(F.lit(1), F.lit(SAMPLES * digits), F.lit(digits))
    return F.size(F.filter(place, lambda i: F.substring(one, i, digits) == F.substring(other, i, digits))) / F.lit(float(SAMPLES))
