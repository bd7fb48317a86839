"""Segment, pledge and insider jobs over the disclosure tables, and price series continued across renames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.operators.aliases import stitch_symbol_history as stitch
from marketloom.operators.merge import latest_by
from marketloom.plans import common, ownership
from marketloom.tables import catalog


def segment_mix(spark: SparkSession, root: str) -> DataFrame:
    """Each segment's share of its company's revenue and its EBIT margin, restatements replacing first figures."""
    key = ["symbol", "period_end_date", "segment_type", "segment_name"]
    newest = latest_by(catalog(spark, root).segment_results, key, ["result_date", "segment_id"], ["revenue_cr", "ebit_cr"])
    return ownership.segment_mix(newest)


def pledge_status(spark: SparkSession, root: str) -> DataFrame:
    """The promoters' pledged share after every quarter and pledge event; corrections replace what they correct."""
    feeds = catalog(spark, root).ownership_disclosures.withColumn("promoter_name", F.lit("Promoters"))
    newest = latest_by(
        feeds.where(F.col("feed").isin("PATTERN", "PLEDGE")),
        ["feed", "symbol", "promoter_name", "event_date"],
        ["disclosed_on", "disclosure_id"],
        ["total_shares", "promoter_shares", "pledged_shares"],
    ).withColumnRenamed("event_date", "as_of")
    quarterly = newest.where("feed = 'PATTERN'").withColumnsRenamed(
        {"promoter_shares": "total_shares_held", "total_shares": "total_equity_shares"}
    )
    return ownership.pledge_status(quarterly, newest.where("feed = 'PLEDGE'"))


def insider_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """One row per insider trade that either feed discloses, with unclear acquirers classified."""
    feeds = catalog(spark, root).ownership_disclosures
    trades = feeds.withColumnsRenamed(
        {"person_name": "acquirer_name", "event_date": "transaction_date", "disclosed_on": "disclosed_at"}
    )
    directors = feeds.where("feed = 'BOARD'").select("symbol", F.col("person_name").alias("director_name"))
    return ownership.insider_reconcile(trades.where("feed = 'PIT'"), trades.where("feed = 'SAST'"), directors)


def stitch_symbol_history(spark: SparkSession, root: str) -> DataFrame:
    """Daily NSE bars since the archive begins, under the symbols in use today."""
    cat = catalog(spark, root)
    cols = ["symbol", "trade_date", "open", "high", "low", "close", "volume"]
    current = common.merged_bars(cat).where("exchange = 'NSE' and series = 'EQ'").select(*cols)
    archived = latest_by(cat.archived_bars.where("exchange = 'NSE'"), cols[:2], ["loaded_at"], cols[2:]).select(*cols)
    return stitch(current.unionByName(archived), cat.symbol_aliases.withColumnRenamed("exchange_ratio", "ratio"))
