"""Documents in flat token files that have no index, found by their end identifiers.

Files are read in blocks, each by whichever task gets it. A vectorised search
finds the end identifiers in a block; a prefix scan over the blocks' summaries
then tells each block where its first document began and how many came before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.session import work_path

# Identifiers in a block.
BLOCK_IDS = 1 << 20


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of an address and the path in it, for tasks that read or write plain files."""
    return fs.FileSystem.from_uri(path if ":" in path.split("/")[0] else f"file://{path}")


def scan_documents(
    spark: SparkSession, folder: str, end_id: int, block_ids: int = BLOCK_IDS, id_bytes: int = 4
) -> DataFrame:
    """Every document in the token files of ``folder``: little-endian unsigned identifiers of ``id_bytes`` bytes each.

    Two bytes are enough for a vocabulary of up to 65,536 identifiers. Returns
    file (its name), document (its number in the file), start, n_tokens (with
    the end identifier) and closed. Identifiers after a file's last end
    identifier form a document that isn't closed. Empty files have no document;
    a file that doesn't hold whole identifiers is an error.
    """
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path", "length")
    blocks = F.expr(f"sequence(0L, (length - 1) div {id_bytes * block_ids}L)")
    placed = listed.where("length > 0").select("path", "length", F.explode(blocks).alias("block"))
    placed = placed.repartition("path", "block")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                if row["length"] % id_bytes:
                    raise ValueError(f"{row['path']} doesn't hold whole identifiers of {id_bytes} bytes")
                store, path = open_store(row["path"])
                with store.open_input_file(path) as file:
                    data = file.read_at(id_bytes * block_ids, row["block"] * id_bytes * block_ids)
                ends = np.flatnonzero(np.frombuffer(data, f"<u{id_bytes}") == end_id) + row["block"] * block_ids + 1
                yield pa.RecordBatch.from_pylist(
                    [{"path": row["path"], "size": row["length"] // id_bytes, "block": row["block"], "ends": ends}],
                    schema=pa.schema(
                        {"path": pa.string(), "size": pa.int64(), "block": pa.int64(), "ends": pa.list_(pa.int64())}
                    ),
                )

    path = work_path(spark, "separators")
    placed.mapInArrow(search, "path string, size long, block long, ends array<bigint>").write.parquet(path)
    found = spark.read.parquet(path)
    # The scan sees two numbers per block, not the places found in it.
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    summary = found.select("path", "block", F.size("ends").alias("n"), F.element_at(F.expr("nullif(ends, array())"), -1).alias("last"))
    carried = summary.select(
        "path",
        "block",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.coalesce(F.max("last").over(earlier), F.lit(0)).alias("open_at"),
    )
    joined = found.join(carried, ["path", "block"])
    last_block = F.col("block") == F.floor((F.col("size") - 1) / block_ids)
    final = F.coalesce(F.element_at(F.expr("nullif(ends, array())"), -1), "open_at")
    # What follows the last end identifier of a file is a document without one.
    rest = F.when(last_block & (final < F.col("size")), F.array("size")).otherwise(F.array().cast("array<bigint>"))
    starts = F.concat(F.array("open_at"), "ends")
    cut = joined.select("path", "before", F.size("ends").alias("n"), starts.alias("starts"), F.posexplode(F.concat("ends", rest)).alias("i", "end"))
    start = F.get("starts", "i")
    return cut.select(
        F.element_at(F.split("path", "/"), -1).alias("file"),
        (F.col("before") + F.col("i")).alias("document"),
        start.alias("start"),
        (F.col("end") - start).alias("n_tokens"),
        (F.col("i") < F.col("n")).alias("closed"),
    )
