"""Whole columns of text as byte arrays: words, spans and hashes without a Python loop per word.

Every function takes the UTF-8 bytes of many texts laid end to end and the
texts' offsets into them. A null text is an empty one. Words and spans never
cross texts.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

# Bytes of text that one vectorised step handles; a longer text makes a step of its own.
STEP_BYTES = 1 << 18
# Rows that reach Python at once. Each batch is held on both sides, so rows of text need smaller ones than numbers.
BATCH_ROWS = 2_000

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_tables: dict[int, np.ndarray] = {}


def bound_batches(spark: SparkSession) -> None:
    """Let this session pass at most ``BATCH_ROWS`` rows to Python at once; a lower setting stays."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= BATCH_ROWS:
        spark.conf.set(name, BATCH_ROWS)


def give_back() -> None:
    """Return freed memory to the system. Workers outlive their tasks and would keep it from those that run beside them."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def powers(n: int, base: np.uint64 = _BASE) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64; a worker remembers them up to the size of a step."""
    known = _tables.get(int(base))
    if known is None or len(known) < n:
        factors = np.full(max(n, STEP_BYTES + 1), base, dtype=np.uint64)
        factors[0] = 1
        known = np.cumprod(factors)
        _tables[int(base)] = known[: STEP_BYTES + 1].copy()
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def steps(batch: pa.RecordBatch, column: str, size: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose texts hold about ``size`` bytes each; what they took is given back after the last one."""
    if not batch.num_rows:
        return
    _data, offsets = column_bytes(batch.column(column))
    marks = (offsets[1:] - 1 - offsets[0]).clip(0) // size
    cuts = [0, *(np.flatnonzero(np.diff(marks)) + 1).tolist(), batch.num_rows]
    for begin, end in zip(cuts, cuts[1:], strict=False):
        if end > begin:
            yield batch.slice(begin, end - begin)
    give_back()


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its texts, nulls being empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    if not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _valid, starts, body = column.buffers()
    offsets = np.frombuffer(starts, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if body is None or offsets[0] == offsets[-1]:
        return np.zeros(0, dtype=np.uint8), offsets - offsets[0]
    return np.frombuffer(body, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and text numbers of the maximal runs of ``inside`` bytes within each text."""
    if not len(inside):
        none = np.zeros(0, dtype=np.int64)
        return none, none, none
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(inside))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return first, last, np.searchsorted(offsets, first, side="right") - 1


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash of the bytes, from which ``span_hash`` takes any span's hash."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers(len(data)), out=out[1:])
    return out


def span_hash(prefix: np.ndarray, first: np.ndarray | slice, last: np.ndarray | slice) -> np.ndarray:
    """A 64-bit hash of each span, equal for equal bytes of one length wherever they stand.

    ``first`` and ``last`` are places, or slices for spans of one length at consecutive places.
    """
    # Dividing by the power at its start makes the hash independent of the span's place.
    raw = (prefix[last] - prefix[first]) * powers(len(prefix), _INVERSE)[first]
    return mix(raw if isinstance(first, slice) else raw + (last - first).astype(np.uint64))


def window_hash(values: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive values; empty if there are fewer."""
    n = len(values) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for k, weight in enumerate(powers(size + 1)[1:]):
        total += values[k : k + n] * weight
    return mix(total)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def per_text(values: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """Sum of ``values`` for each text number."""
    return np.bincount(owner, weights=values, minlength=texts).astype(np.int64)


def count_equal(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, value and number of occurrences of each text's distinct values, in this order."""
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.flatnonzero(np.append(True, (values[1:] != values[:-1]) | (owner[1:] != owner[:-1]))[: len(values)])
    return owner[new], values[new], np.diff(new, append=len(values))
