"""Structured Streaming jobs over landing folders.

Every stream reads Parquet files as they land, keeps its progress in a
checkpoint folder, and appends its rows with Spark's own file sink, which writes each
batch once whatever happens. Readers take one row per key (``DeliveryTable``), so no
row is dropped for lateness: a payload that lands late but is earlier in input
order can't replace a later one, and the table equals a batch load of everything landed.
"""

from __future__ import annotations

import time
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marketloom.operators.deliveries import STORED, DeliveryTable
from marketloom.operators.loading import Feed
from marketloom.plans import common, ingest
from marketloom.session import ship_by_value


def _stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _run(writer, checkpoint: str) -> None:
    """Take up everything landed since the checkpoint."""
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def _append(rows: DataFrame, table: DeliveryTable, checkpoint: str) -> DeliveryTable:
    stored = rows.select(*table.columns, F.unix_micros(F.current_timestamp()).alias(STORED))
    _run(stored.writeStream.format("parquet").option("path", table.path), checkpoint)
    return table


def _stream_feed(feed: Feed, spark, landing, table_path, checkpoint, schema, max_files) -> DeliveryTable:
    return _append(feed.rows(_stream(spark, landing, schema, max_files)), feed.table(table_path), checkpoint)


def stream_market_snapshots(spark: SparkSession, landing: str, table_path: str, checkpoint: str, schema, max_files: int | None = None):
    """Stream landed quote payloads into the price snapshot table keyed by (symbol, ts)."""
    return _stream_feed(ingest.QUOTE_FEED, spark, landing, table_path, checkpoint, schema, max_files)


def stream_filings(spark: SparkSession, landing: str, table_path: str, checkpoint: str, schema, max_files: int | None = None):
    """Stream landed announcement payloads into the filings table keyed by (symbol, title, filing_date), latest winning."""
    return _stream_feed(ingest.FILING_FEED, spark, landing, table_path, checkpoint, schema, max_files)


def stream_movers(spark: SparkSession, landing: str, table_path: str, checkpoint: str, schema, max_files: int | None = None):
    """Stream landed gainer and loser payloads into the movers table keyed by (symbol, type, ts), latest winning."""
    return _stream_feed(ingest.MOVER_FEED, spark, landing, table_path, checkpoint, schema, max_files)


SIGHTING = "fetched_us long, payload_id string, pos int"


def first_sightings(_key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The earliest item of a link, if it is earlier than the one known from former batches, which it then replaces."""
    known = state.getOption
    best, row = known, None
    for frame in frames:
        places = zip(frame["fetched_us"].tolist(), frame["payload_id"].tolist(), frame["pos"].tolist(), strict=True)
        place, at = min((place, i) for i, place in enumerate(places))
        if best is None or place < tuple(best):
            best, row = place, frame.iloc[[at]]
    if row is not None:
        state.update(best)
        yield row.drop(columns="fetched_us")


def stream_news_dedup(spark: SparkSession, landing: str, table_path: str, checkpoint: str, schema, max_files: int | None = None):
    """Stream news listing pages; each link is stored once, the earliest sighting in input order winning.

    The stream's state remembers every link's earliest sighting for ever. A link is stored again only
    when an earlier sighting lands late, and the stored one is then passed over.
    """
    table = ingest.NEWS_FEED.table(table_path)
    items = ingest.news_rows(_stream(spark, landing, schema, max_files)).select(*table.columns)
    located = items.withColumn("fetched_us", F.unix_micros("fetched_at"))
    first = located.groupBy("url_hash").applyInPandasWithState(
        first_sightings, items.schema, SIGHTING, "append", GroupStateTimeout.NoTimeout
    )
    return _append(first, table, checkpoint)


NAV_STREAM_COLUMNS = ["nav", "scheme_name", "amc_name", "category", "loaded_at", "nav_id"]


def stream_nav_revisions(spark: SparkSession, landing: str, table_path: str, checkpoint: str, schema, max_files: int | None = None):
    """Fold overlapping NAV deliveries into one row per (scheme, date): greatest loaded_at, then nav_id."""
    table = DeliveryTable(table_path, ["scheme_code", "nav_date"], ["loaded_at", "nav_id"], NAV_STREAM_COLUMNS)
    return _append(_stream(spark, landing, schema, max_files), table, checkpoint)


LATENESS_MINUTES = 10
# Arrival-time bucket of the two-level running maximum.
ARRIVAL_BUCKET_MICROS = 1_000_000
BAR_COLUMNS = ["symbol", "minute", "open", "high", "low", "close", "volume", "trades"]


def _on_time(batch: DataFrame, prior_max) -> DataFrame:
    """Ticks not later than the allowed lateness behind the newest trade received before them.

    The running maximum over arrival order is computed in two levels: per
    arrival second, then within the second, so no single task sees the batch
    and the largest window partition is one second of arrivals.
    """
    b = batch.withColumn("_rx", F.unix_micros("received_at")).withColumn("_tx", F.unix_micros("trade_ts"))
    b = b.withColumn("_bucket", F.col("_rx") - F.pmod("_rx", F.lit(ARRIVAL_BUCKET_MICROS)))
    per_bucket = b.groupBy("_bucket").agg(F.max("_tx").alias("_bmax"))
    # Maximum over all earlier arrival seconds: one row per second of the batch,
    # ordered in a single window because it is sized by time, not by trades.
    earlier = Window.partitionBy(F.lit(1)).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_before", F.max("_bmax").over(earlier))
    within = Window.partitionBy("_bucket").orderBy("_rx").rangeBetween(Window.unboundedPreceding, -1)
    b = b.join(per_bucket.select("_bucket", "_before"), "_bucket").withColumn("_inmax", F.max("_tx").over(within))
    seen = F.greatest(F.col("_before"), F.col("_inmax"), F.lit(prior_max) if prior_max is not None else F.lit(None).cast("long"))
    late = F.col("_tx") < seen - LATENESS_MINUTES * 60_000_000
    return b.where(~F.coalesce(late, F.lit(False))).drop("_rx", "_bucket", "_before", "_inmax")


def _partial_bars(ticks: DataFrame) -> DataFrame:
    key = common.trade_order()
    return ticks.groupBy("symbol", F.date_trunc("minute", "trade_ts").alias("minute")).agg(
        F.min_by(F.struct(key.alias("k"), F.col("price").alias("p")), key).alias("o"),
        F.max_by(F.struct(key.alias("k"), F.col("price").alias("p")), key).alias("c"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.sum("quantity").cast("long").alias("volume"),
        F.count("*").alias("trades"),
    )


def _combine_bars(parts: DataFrame, minutes: int = 1) -> DataFrame:
    """Bars of ``minutes`` from the parts or bars of shorter windows that lie in them."""
    start = F.window("minute", f"{minutes} minutes")["start"]
    return parts.groupBy("symbol", start.alias("minute")).agg(
        F.min_by("o", F.col("o.k")).alias("o"),
        F.max_by("c", F.col("c.k")).alias("c"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum("volume").cast("long").alias("volume"),
        F.sum("trades").cast("long").alias("trades"),
    )


def bar_parts(table_path: str) -> DeliveryTable:
    """What each batch of the trade stream adds to the one-minute bars; a repeated batch replaces its own parts."""
    return DeliveryTable(table_path, ["symbol", "minute", "epoch"], ["epoch"], ["o", "c", "high", "low", "volume", "trades"])


def stream_intraday_bars(spark: SparkSession, landing: str, table_path: str, checkpoint: str, schema, max_files: int | None = None):
    """Stream ticks (landing in arrival order) into one-minute bars, accepting ticks up to ten minutes late.

    A watermark on trade time bounds the deduplication state; it trails the
    exact lateness rule, so it drops only ticks the rule would drop too, and
    the rule itself runs per micro-batch against the newest trade time seen. ``bars_view`` makes
    bars of any length from the stored parts.
    """
    parts = bar_parts(table_path)
    newest = DeliveryTable(f"{table_path}_newest", ["epoch"], ["epoch"], ["trade_us"])
    src = _stream(spark, landing, schema, max_files).withWatermark("trade_ts", f"{LATENESS_MINUTES} minutes")
    src = src.dropDuplicatesWithinWatermark(["tick_id"])

    def apply(batch: DataFrame, epoch: int) -> None:
        own, stored = batch.sparkSession, time.time_ns() // 1000
        seen = newest.deliveries(own)
        before = None if seen is None else seen.where(F.col("epoch") < epoch).agg(F.max("trade_us")).first()[0]
        batch = batch.persist()
        try:
            kept = _on_time(batch, before).where(F.col("price").isNotNull())
            parts.append(_partial_bars(kept).withColumn("epoch", F.lit(epoch).cast("long")), stored)
            top = batch.agg(F.max(F.unix_micros("trade_ts")).alias("trade_us"), F.lit(epoch).cast("long").alias("epoch"))
            newest.append(top, stored)
        finally:
            batch.unpersist()

    _run(src.writeStream.foreachBatch(apply), checkpoint)
    return parts


def bars_view(parts: DataFrame, minutes: int = 1) -> DataFrame:
    """Bars of ``minutes`` from the stored parts, the longer ones built from one-minute bars."""
    bars = _combine_bars(parts)
    bars = bars if minutes == 1 else _combine_bars(bars, minutes)
    return bars.select("symbol", "minute", F.col("o.p").alias("open"), "high", "low", F.col("c.p").alias("close"), "volume", "trades")


ship_by_value(__import__(__name__, fromlist=["_"]))
