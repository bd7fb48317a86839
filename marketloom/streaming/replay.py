"""Fill a stream's table from history: stored rows are landed in parts, and the stream takes up each part.

The stream stops after every part and goes on from its checkpoint, as it does
after a failure, so a long history can be replayed in as many runs as needed.
All files are written by Spark, so the folders may be on any shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.plans import ingest
from marketloom.session import work_path
from marketloom.streaming import jobs
from marketloom.tables import read

PARTS = 4


def replay(spark: SparkSession, rows: DataFrame, order: F.Column, job, name: str, parts: int = PARTS) -> DataFrame:
    """Run ``job`` over ``rows`` landed in ``parts`` ranges of the number ``order``; the table it leaves.

    The ranges are about equally large. Rows without an order number come first.
    """
    base = work_path(spark, "streams", name)
    place = F.coalesce(order.cast("long"), F.lit(-(2**63)))
    shares = [i / parts for i in range(1, parts)]
    edges = rows.agg(F.percentile_approx(place, shares)).first()[0] or []
    bounds = [None, *sorted(set(edges)), None]
    for low, high in zip(bounds, bounds[1:], strict=False):
        part = rows if low is None else rows.where(place > low)
        part = part if high is None else part.where(place <= high)
        part.write.mode("append").parquet(f"{base}/landing")
        table = job(spark, f"{base}/landing", f"{base}/table", f"{base}/checkpoint", rows.schema)
    return table.read(spark)


def _mixed(key: str) -> F.Column:
    """An order unrelated to time, as deliveries overlap and arrive late."""
    return F.xxhash64(key)


def market_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The price snapshot table, filled by its stream from all landed payloads."""
    out = replay(spark, read(spark, root, "landed_payloads"), _mixed("payload_id"), jobs.stream_market_snapshots, "market_snapshots")
    return out.select(*ingest.QUOTE_COLUMNS)


def news(spark: SparkSession, root: str) -> DataFrame:
    """The news table with each link's first sighting, filled by its stream from all landed payloads."""
    out = replay(spark, read(spark, root, "landed_payloads"), _mixed("payload_id"), jobs.stream_news_dedup, "news")
    return out.select(*ingest.NEWS_COLUMNS)


def filings(spark: SparkSession, root: str) -> DataFrame:
    """The filings table, filled by its stream from all landed payloads."""
    out = replay(spark, read(spark, root, "landed_payloads"), _mixed("payload_id"), jobs.stream_filings, "filings")
    return out.select(*ingest.FILING_COLUMNS)


def movers(spark: SparkSession, root: str) -> DataFrame:
    """The movers table, filled by its stream from all landed payloads."""
    out = replay(spark, read(spark, root, "landed_payloads"), _mixed("payload_id"), jobs.stream_movers, "movers")
    return out.select(*ingest.MOVER_COLUMNS)


def nav_revisions(spark: SparkSession, root: str) -> DataFrame:
    """The newest revision of every NAV, filled by its stream from all deliveries."""
    out = replay(spark, read(spark, root, "nav_history"), _mixed("nav_id"), jobs.stream_nav_revisions, "nav_revisions")
    return out.select("scheme_code", "nav_date", *jobs.NAV_STREAM_COLUMNS)


def intraday_bars(spark: SparkSession, root: str) -> DataFrame:
    """One-minute bars, filled by their stream from all trades in the order of their arrival."""
    trades = read(spark, root, "ticks")
    return jobs.bars_view(replay(spark, trades, F.unix_micros("received_at"), jobs.stream_intraday_bars, "intraday_bars"))


def longer_bars(spark: SparkSession, root: str) -> DataFrame:
    """Bars of five and fifteen minutes, built from the one-minute bars of the trade stream."""
    parts = replay(spark, read(spark, root, "ticks"), F.unix_micros("received_at"), jobs.stream_intraday_bars, "intraday_bars")
    five, fifteen = (jobs.bars_view(parts, n).withColumn("minutes", F.lit(n)) for n in (5, 15))
    return five.unionByName(fifteen).select("minutes", F.col("minute").alias("window_start"), "symbol", "open", "high", "low", "close", "volume", "trades")
