"""Token ids as patched frame-of-reference blocks.

A block holds ``BLOCK`` ids. Its smallest id is subtracted, and the rest is
packed at the width that ``PERCENTILE`` per cent of the ids need. Ids too large
for that width are outliers: their places and full values stand in exception
lists. The byte start of every block is indexed, so a reader can unpack a range
of ids without the blocks before it.

A token table is a folder of Parquet files whose rows are segments: some
documents in order, their ids as blocks, and the index.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.llm.text_arrays import steps
from marketloom.llm.tokenizing import word_tokenizer

BLOCK = 4096
PERCENTILE = 90
# Text bytes in a segment; a longer document has a segment of its own.
SEGMENT_BYTES = 1 << 20

SEGMENT = (
    "part int, segment int, doc_ids array<bigint>, sizes array<bigint>, low binary, width binary, "
    "block_start binary, packed binary, outlier_at binary, outlier_id binary"
)


def pack(ids: np.ndarray) -> dict[str, bytes]:
    """The columns ``low`` to ``outlier_id`` of a segment that holds ``ids``."""
    blocks = -(-len(ids) // BLOCK)
    grid = np.full(blocks * BLOCK, ids[-1] if len(ids) else 0, dtype=np.int64)
    grid[: len(ids)] = ids
    grid = grid.reshape(blocks, BLOCK)
    low = grid.min(axis=1) if blocks else np.zeros(0, dtype=np.int64)
    grid = grid - low[:, None]
    rank = -(-BLOCK * PERCENTILE // 100) - 1
    usual = np.partition(grid, rank, axis=1)[:, rank] if blocks else low
    width = np.ceil(np.log2(usual + 1)).astype(np.uint8)
    outlier = np.flatnonzero(grid.ravel() >> np.repeat(width, BLOCK).astype(np.int64))
    size = width.astype(np.int64) * (BLOCK // 8)
    start = np.cumsum(size) - size
    packed = np.zeros(int(size.sum()), dtype=np.uint8)
    for w in np.unique(width[width > 0]):
        rows = np.flatnonzero(width == w)
        bits = np.unpackbits(grid[rows].astype(">u4").view(np.uint8), axis=1).reshape(-1, 32)[:, 32 - w :]
        packed[(start[rows][:, None] + np.arange(size[rows[0]])).ravel()] = np.packbits(bits)
    columns = {
        "low": low.astype("<u4"),
        "width": width,
        "block_start": start.astype("<u8"),
        "packed": packed,
        "outlier_at": outlier.astype("<u4"),
        "outlier_id": (grid.ravel()[outlier] + np.repeat(low, BLOCK)[outlier]).astype("<u4"),
    }
    return {name: values.tobytes() for name, values in columns.items()}


def unpack(segment: dict, first: int, last: int) -> np.ndarray:
    """Ids ``first`` to ``last`` (exclusive) of a segment, from their own blocks alone."""
    if last <= first:
        return np.zeros(0, dtype="<u4")
    low, width = np.frombuffer(segment["low"], "<u4"), np.frombuffer(segment["width"], np.uint8)
    start, packed = np.frombuffer(segment["block_start"], "<u8"), np.frombuffer(segment["packed"], np.uint8)
    begin, end = first // BLOCK, -(-last // BLOCK)
    out = np.repeat(low[begin:end], BLOCK).reshape(-1, BLOCK)
    for w in np.unique(width[begin:end]):
        if w:
            rows = np.flatnonzero(width[begin:end] == w)
            own = packed[start[begin + rows].astype(np.int64)[:, None] + np.arange(int(w) * (BLOCK // 8))]
            bits = np.zeros((len(rows) * BLOCK, 32), dtype=np.uint8)
            bits[:, 32 - w :] = np.unpackbits(own).reshape(-1, w)
            out[rows] += np.packbits(bits).view(">u4").astype("<u4").reshape(-1, BLOCK)
    out = out.ravel()
    at = np.frombuffer(segment["outlier_at"], "<u4").astype(np.int64) - begin * BLOCK
    inside = (at >= 0) & (at < len(out))
    out[at[inside]] = np.frombuffer(segment["outlier_id"], "<u4")[inside]
    return out[first - begin * BLOCK : last - begin * BLOCK]


def write_token_table(docs: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Encode every whole text and write the ids in ascending doc_id order.

    Each document ends with ``end_id``; a null or empty text has only that. Rows
    that share a doc_id all stay, ordered by text. Other columns are ignored.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, number = word_tokenizer(vocabulary), TaskContext.get().partitionId(), 0
        for batch in batches:
            for step in steps(batch, "text", SEGMENT_BYTES):
                ids, sizes = tokenizer.encode(step.column("text"), end_id)
                row = {"part": part, "segment": number, "doc_ids": step.column("doc_id").to_pylist(), "sizes": sizes}
                yield pa.RecordBatch.from_pylist([row | pack(ids)], schema=_arrow_segment())
                number += 1

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id", "text").mapInArrow(segments, SEGMENT).write.parquet(path)


def _arrow_segment() -> pa.Schema:
    numbers = pa.list_(pa.int64())
    kinds = {"part": pa.int32(), "segment": pa.int32(), "doc_ids": numbers, "sizes": numbers}
    names = ("low", "width", "block_start", "packed", "outlier_at", "outlier_id")
    return pa.schema(list((kinds | dict.fromkeys(names, pa.binary())).items()))


def segment_starts(stored: DataFrame) -> DataFrame:
    """For each segment (part, segment) of a token table, how many ids stand before it in the whole table."""
    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, n: total + n)
    sizes = stored.select("part", "segment", size.alias("n"))
    # The parts are as many as the writing tasks, so their running total is a small window.
    parts = sizes.groupBy("part").agg(F.sum("n").alias("part_n"))
    before_part = F.sum("part_n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(before_part, F.lit(0)).alias("part_start"))
    within = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("before", F.coalesce(F.sum("n").over(within), F.lit(0))).join(parts, "part")
    return starts.select("part", "segment", (F.col("part_start") + F.col("before")).alias("segment_start"))


def document_checksums(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: its first id's place in the table, its number of ids and their CRC-32.

    The checksum is taken over the ids as little-endian unsigned 32-bit integers.
    """
    stored = spark.read.parquet(path)
    names = ["doc_id", "start", "n_tokens", "ids_crc32"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                segment = batch.slice(row, 1).to_pylist()[0]
                ends = np.cumsum(np.array(segment["sizes"], dtype=np.int64))
                ids, begins = unpack(segment, 0, int(ends[-1])), ends - segment["sizes"]
                crcs = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(begins, ends, strict=True)]
                place = [np.full(len(crcs), segment[c]) for c in ("part", "segment")]
                columns = [*place, segment["doc_ids"], begins, segment["sizes"], crcs]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["part", "segment", *names])

    # The starts join the documents' short rows, so the ids themselves aren't shuffled.
    read_back = stored.mapInArrow(read, ", ".join(f"{c} long" for c in ("part", "segment", *names)))
    placed = read_back.join(segment_starts(stored), ["part", "segment"])
    return placed.withColumn("start", F.col("start") + F.col("segment_start")).select(*names)
