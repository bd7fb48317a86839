"""Loading what has landed since the last load.

A load's checkpoint is the newest fetch time it has seen. The next one reads
payloads from there on, and from a day before it, since a payload may land late; of
those, the ones already loaded are left out by their ids. So an archive that hasn't changed is not
parsed again, however long it is.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.operators.deliveries import STORED, DeliveryTable, read_if_stored
from marketloom.sources.landed import ORDER_COLS, ok_payloads

# Payloads may land this much later than others that were fetched after them.
LATENESS = dt.timedelta(days=1)

LOG = (
    "source string, status string, records_inserted long, records_skipped long, error_msg string, "
    "started_at timestamp, ended_at timestamp, duration_ms long, payloads long, cursor_value timestamp"
)


@dataclass(frozen=True)
class Feed:
    """What a load reads and stores: the payloads of some entities, parsed by ``rows``, with one row per key."""

    source: str
    entities: Sequence[str]
    rows: Callable[[DataFrame], DataFrame]
    keys: Sequence[str]
    cols: Sequence[str]
    first_wins: bool = False

    def table(self, path: str) -> DeliveryTable:
        return DeliveryTable(path, self.keys, ORDER_COLS, self.cols, self.first_wins)


def load_log(spark: SparkSession, path: str) -> DataFrame | None:
    """One row for each load into the table at ``path``, with the checkpoint it left."""
    return read_if_stored(spark, f"{path}_loads")


def new_payloads(spark: SparkSession, landed: DataFrame, feed: Feed, path: str, until: dt.datetime | None = None) -> DataFrame:
    """The feed's successful payloads that the table at ``path`` lacks, of those fetched before ``until``."""
    payloads = ok_payloads(landed, *feed.entities)
    if until is not None:
        payloads = payloads.where(F.col("fetched_at") < F.lit(until))
    log = load_log(spark, path)
    cursor = log.agg(F.max("cursor_value")).first()[0] if log is not None else None
    if cursor is None:
        return payloads
    since = F.col("fetched_at") >= F.lit(cursor - LATENESS)
    loaded = spark.read.parquet(f"{path}_payloads").where(since).select("payload_id")
    return payloads.where(since).join(loaded, "payload_id", "left_anti")


def load_new(spark: SparkSession, landed: DataFrame, feed: Feed, path: str, until: dt.datetime | None = None) -> int:
    """Append the rows of all new payloads to the table at ``path``; returns the load's time of storing.

    The payloads' ids and the log row with the checkpoint are written last. If the
    load dies before, the next one loads the same payloads again.
    """
    started, table = time.time_ns() // 1000, feed.table(path)
    payloads = new_payloads(spark, landed, feed, path, until)
    number, cursor = payloads.agg(F.count("*"), F.max("fetched_at")).first()
    n = 0
    if number or table.deliveries(spark) is None:
        table.append(feed.rows(payloads), started)
        n = spark.read.parquet(path).where(F.col(STORED) == started).count()
        payloads.select("payload_id", "fetched_at").write.mode("append").parquet(f"{path}_payloads")
    ended = time.time_ns() // 1000
    at = [dt.datetime.fromtimestamp(us / 1_000_000, dt.timezone.utc) for us in (started, ended)]
    row = (feed.source, "success" if n else "skipped", n, 0, None, *at, (ended - started) // 1000, number, cursor)
    spark.createDataFrame([row], LOG).coalesce(1).write.mode("append").parquet(f"{path}_loads")
    return started


def load_effects(spark: SparkSession, table: DeliveryTable, stored_us: int) -> tuple[int, int, int, int]:
    """What a load did to the current rows: rows it delivered, keys it inserted, rows it changed, and rows after it."""
    rows = spark.read.parquet(table.path).where(F.col(STORED) <= stored_us)
    new, old = rows.where(F.col(STORED) == stored_us), table.pick(rows.where(F.col(STORED) < stored_us))
    total = old.select(F.lit(1).alias("old"), F.lit(0).alias("new"), F.lit(0).alias("changed"))
    values = [c for c in table.cols if c not in table.keys]
    old = old.select(*[F.col(c).alias(f"_{c}") for c in table.columns], F.lit(True).alias("_known"))
    same_key = F.lit(True)
    for key in table.keys:
        same_key = same_key & F.col(key).eqNullSafe(F.col(f"_{key}"))
    ranks = [F.struct(*[F.col(p + c) for c in table.order]) for p in ("", "_")]
    wins = ranks[0] < ranks[1] if table.first_wins else ranks[0] >= ranks[1]
    differs = ~F.struct(*values).eqNullSafe(F.struct(*[F.col(f"_{c}").alias(c) for c in values]))
    met = new.join(old, same_key, "left").select(
        F.lit(0).alias("old"),
        F.col("_known").isNull().cast("int").alias("new"),
        F.coalesce((F.col("_known") & wins & differs).cast("int"), F.lit(0)).alias("changed"),
    )
    known, inserted, changed, n = total.unionByName(met).agg(F.sum("old"), F.sum("new"), F.sum("changed"), F.count("*")).first()
    known, inserted = known or 0, inserted or 0
    return n - known, inserted, changed or 0, known + inserted
