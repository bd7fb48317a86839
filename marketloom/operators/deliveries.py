"""Tables that grow by appending: loads and streams add rows, and readers take one row for each key.

Stored files are never rewritten, so Spark's own writers and streaming sinks are
all that is needed: a writer that dies leaves the earlier rows as they were, and rows that
are delivered again are equal to those stored and count once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# When a row was stored, in microseconds since 1970: the load's start, or the time of the stream's batch.
STORED = "stored_us"
# What Spark reports for a folder that is absent or has no data files.
NO_DATA = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing is stored there; an unreadable table raises."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in NO_DATA:
            raise
        return None


@dataclass(frozen=True)
class DeliveryTable:
    """Deliveries of rows at ``path``. For each key, the latest one in ``order`` counts, or the first with ``first_wins``.

    Of rows that are equal in ``order``, the one stored last counts, so a payload can be loaded
    again after a parser was corrected.
    """

    path: str
    keys: Sequence[str]
    order: Sequence[str]
    cols: Sequence[str]
    first_wins: bool = False

    @property
    def columns(self) -> list[str]:
        return list(dict.fromkeys([*self.keys, *self.cols, *self.order]))

    def pick(self, rows: DataFrame) -> DataFrame:
        """The row of each key that counts."""
        way = F.asc_nulls_first if self.first_wins else F.desc_nulls_last
        stored = [F.desc(STORED)] if STORED in rows.columns else []
        ranked = Window.partitionBy(*self.keys).orderBy(*map(way, self.order), *stored)
        return rows.withColumn("_rank", F.row_number().over(ranked)).where(F.col("_rank") == 1).drop("_rank")

    def append(self, rows: DataFrame, stored_us: int) -> None:
        """Add a delivery, one row for each of its keys."""
        rows = self.pick(rows.select(*self.columns)).withColumn(STORED, F.lit(stored_us).cast("long"))
        rows.write.mode("append").parquet(self.path)

    def deliveries(self, spark: SparkSession) -> DataFrame | None:
        """All stored rows, or None before the first delivery."""
        return read_if_stored(spark, self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """The current row of each key."""
        return self.pick(spark.read.parquet(self.path)).select(*self.columns)
