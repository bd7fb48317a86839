"""Burrows-Wheeler transforms of text shards, merged without sorting the suffixes again.

A symbol here is a block of bytes, so ``DEPTH`` symbols are the
length of a repeat that counts, and a merge is done after as many rounds. Each
byte still begins a suffix of its own: its symbols are the blocks from there
on. A string's end is followed by end marks that are like no other symbol.

The merge keeps only the interleaving: which shard each suffix of the common
order comes from. A round passes through it and puts each suffix's predecessor
behind those with the same preceding symbol. After round k the suffixes are in
the order of their first k symbols, and a boundary that appears in round k
tells that its neighbours have k - 1 symbols in common.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from marketloom.llm.text_arrays import prefix_hash, span_hash

DEPTH = 4


@dataclass
class Transform:
    """A shard's suffixes in order (places in its strings laid end to end) and the symbols before them."""

    order: np.ndarray
    before: np.ndarray


def transform(data: np.ndarray, offsets: np.ndarray, number: int, block: int) -> Transform:
    """The transform of the strings in ``data``; ``number`` is the shard's own, below 2**20.

    A symbol has ``block`` bytes. Places from the end of a string count up to its ``block`` end marks, so
    string ``i`` begins at ``offsets[i] + i * block``.
    """
    size = np.diff(offsets)
    begin = offsets[:-1] + np.arange(len(size)) * block
    total = int(offsets[-1]) + len(size) * block
    owner = np.repeat(np.arange(len(size)), size + block)
    within = np.arange(total) - begin[owner]
    whole = within + block <= size[owner]
    first = (np.arange(total) - owner * block)[whole]
    symbol = np.zeros(total, dtype=np.uint64)
    symbol[whole] = span_hash(prefix_hash(data), first, first + block) | np.uint64(1 << 63)
    marks = np.flatnonzero(~whole)
    symbol[marks] = np.arange(len(marks), dtype=np.uint64) + np.uint64(number << 40)
    # Ranks by 1, 2, 4, ... symbols, until no two suffixes are alike.
    rank = np.unique(symbol, return_inverse=True)[1]
    step = block
    while True:
        ahead = np.zeros(total, dtype=np.int64)
        ahead[:-step] = rank[step:] + 1 if step < total else 0
        ahead[marks] = 0  # an end mark decides by itself
        values, rank = np.unique(rank * (total + 1) + ahead, return_inverse=True)
        if len(values) == total:
            break
        step *= 2
    order = np.empty(total, dtype=np.int64)
    order[rank] = np.arange(total)
    # Before a string's first block stands the end mark of the same chain of blocks.
    chain_end = begin[owner] + size[owner] + (within - size[owner]) % block
    before = np.where(within >= block, np.arange(total) - block, chain_end)
    return Transform(order, symbol[before[order]])


def merge(shards: list[Transform], depth: int = DEPTH) -> tuple[np.ndarray, np.ndarray]:
    """The interleaving of the shards' suffixes by their first ``depth`` symbols, and the common prefixes.

    The second array has, for each suffix, how many symbols it shares with the
    one before it in the common order, counted up to ``depth``.
    """
    sizes = [len(s.order) for s in shards]
    source = np.repeat(np.arange(len(shards), dtype=np.int32), sizes)
    numbered = np.unique(np.concatenate([s.before for s in shards]), return_inverse=True)[1].astype(np.uint32)
    own = np.split(numbered, np.cumsum(sizes)[:-1])
    common = np.full(len(source), depth, dtype=np.int32)
    block = np.zeros(len(source), dtype=np.int32)
    before = np.empty(len(source), dtype=np.uint32)
    for done in range(depth):
        for i, symbols in enumerate(own):
            before[source == i] = symbols
        placed = _stable_order(before)
        source = source[placed]
        symbol, came = before[placed], block[placed]
        split = np.append(True, (symbol[1:] != symbol[:-1]) | (came[1:] != came[:-1]))
        common[split & (common == depth)] = done
        block = np.cumsum(split, dtype=np.int32)
    return source, common


def _stable_order(values: np.ndarray) -> np.ndarray:
    """Places of 32-bit numbers in ascending order, dealt out by their low and then their high half."""
    low = np.argsort(values.astype(np.uint16), kind="stable")
    return low[np.argsort((values >> 16).astype(np.uint16)[low], kind="stable")]


def repeated_suffixes(shards: list[Transform], depth: int = DEPTH) -> list[np.ndarray]:
    """For each shard, the places whose first ``depth`` symbols some other suffix of any shard has too."""
    source, common = merge(shards, depth)
    alike = common >= depth
    alike[:-1] |= alike[1:]
    return [shard.order[alike[source == i]] for i, shard in enumerate(shards)]
