"""Writing one batch to two stores, and tables to snapshots that can be restored."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.plans import common, ingest
from marketloom.session import work_path
from marketloom.sources.snapshots import read_csv_snapshot, write_csv_snapshot
from marketloom.tables import catalog

log = logging.getLogger(__name__)


def dual_write(batch: DataFrame, primary: str, secondary: str, fmt_secondary: str = "parquet") -> list[tuple]:
    """Write ``batch`` to a primary and a secondary store.

    A primary failure raises and nothing is written to the secondary; a
    secondary failure is logged and reported. Reads go to the primary. The
    batch is persisted so both writes read one computation.
    """
    batch = batch.persist()
    try:
        batch.write.mode("overwrite").parquet(primary)
        status = [("primary", primary, "ok", None)]
        try:
            batch.write.mode("overwrite").format(fmt_secondary).save(secondary)
            status.append(("secondary", secondary, "ok", None))
        except Exception as exc:
            log.warning("secondary write failed: %s", exc)
            status.append(("secondary", secondary, "failed", f"{type(exc).__name__}: {str(exc)[:200]}"))
        return status
    finally:
        batch.unpersist()


def dual_write_bars(spark: SparkSession, root: str) -> DataFrame:
    """Write the merged daily bars to two stores and report rows and drift per store."""
    bars = common.merged_bars(catalog(spark, root))
    base = work_path(spark, "dual_write")
    status = dual_write(bars, f"{base}/primary", f"{base}/secondary")
    primary = spark.read.parquet(f"{base}/primary")
    rows = []
    for target, path, state, error in status:
        if state == "ok":
            stored = spark.read.parquet(path)
            n = stored.count()
            same = target == "primary"
            drift = 0 if same else primary.exceptAll(stored).count() + stored.exceptAll(primary).count()
        else:
            n, drift = None, None
        rows.append((target, path, state, error, n, drift))
    return spark.createDataFrame(rows, "target string, path string, status string, error string, rows long, drift_rows long").withColumn(
        "checked_at", F.current_timestamp()
    )


def snapshot_changes(table: DataFrame, restored: DataFrame, keys: list[str]) -> DataFrame:
    """One row: the rows of a table, the rows restored from its snapshot, and the keys whose rows differ.

    A null and an empty text count as equal, for a CSV file has one form for both.
    """
    texts = [name for name, kind in table.dtypes if kind == "string"]

    def side(df: DataFrame, exported: int) -> DataFrame:
        plain = df.withColumns({name: F.coalesce(name, F.lit("")) for name in texts})
        return plain.select(F.struct(*table.columns).alias("row"), F.lit(exported).alias("e"), F.lit(1 - exported).alias("r"))

    rows = side(table, 1).unionByName(side(restored, 0)).groupBy("row").agg(F.sum("e").alias("e"), F.sum("r").alias("r"))
    key = F.struct(*[F.col("row")[name].alias(name) for name in keys])
    return rows.select(key.alias("key"), "e", "r").agg(
        F.coalesce(F.sum("e"), F.lit(0)).alias("exported"),
        F.coalesce(F.sum("r"), F.lit(0)).alias("restored"),
        F.count_distinct(F.when(F.col("e") != F.col("r"), F.col("key"))).alias("changed"),
    )


def snapshot_restore(spark: SparkSession, root: str) -> DataFrame:
    """Export the loaded tables as CSV snapshots, restore them from the files alone and report what changed."""
    tables = {
        "nav": (ingest.nav_file_load, ingest.NAV_FEED),
        "quotes": (ingest.quote_snapshot_load, ingest.QUOTE_FEED),
        "movers": (ingest.movers_load, ingest.MOVER_FEED),
        "indices": (ingest.index_snapshot_load, ingest.INDEX_FEED),
        "filings": (ingest.filings_load, ingest.FILING_FEED),
        "news": (ingest.news_listing_load, ingest.NEWS_FEED),
    }
    folder = work_path(spark, "snapshots")
    report = None
    for name, (load, feed) in tables.items():
        table = load(spark, root)
        write_csv_snapshot(table, f"{folder}/{name}")
        restored = read_csv_snapshot(spark, f"{folder}/{name}", table.schema)
        row = snapshot_changes(table, restored, feed.keys).select(F.lit(name).alias("table_name"), "*")
        report = row if report is None else report.unionByName(row)
    return report
