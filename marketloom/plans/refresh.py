"""Loading in runs: what each run changed, and which records were refused."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.operators.loading import load_effects, load_new
from marketloom.operators.merge import write_table
from marketloom.plans import ingest
from marketloom.session import work_path
from marketloom.sources import landed
from marketloom.sources.nav_file import nav_records
from marketloom.tables import read

FEEDS = {
    "nav": ingest.NAV_FEED,
    "quotes": ingest.QUOTE_FEED,
    "movers": ingest.MOVER_FEED,
    "indices": ingest.INDEX_FEED,
    "filings": ingest.FILING_FEED,
    "news": ingest.NEWS_FEED,
}
FIRST_RUN_UNTIL = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)
EFFECTS = "table_name string, run int, rows_in long, inserted long, updated long, total long"


def incremental_refresh(spark: SparkSession, root: str, until: dt.datetime = FIRST_RUN_UNTIL) -> DataFrame:
    """Load all feeds in two runs, the first up to the fetch time ``until``, and report what each run did.

    The tables are new ones. The second run starts from the first one's checkpoints, so it reads and
    parses only the payloads that are left. Returns the rows each run delivered, the keys it
    inserted, the stored rows it changed, and the rows stored after it. An item of news that is seen again changes
    nothing.
    """
    payloads, found = read(spark, root, "landed_payloads"), []
    for name, feed in FEEDS.items():
        path = work_path(spark, "refresh", name)
        for run, end in enumerate([until, None], 1):
            stored = load_new(spark, payloads, feed, path, end)
            found.append((name, run, *load_effects(spark, feed.table(path), stored)))
    return spark.createDataFrame(found, EFFECTS)


def refused_records(payloads: DataFrame) -> DataFrame:
    """Every landed record that breaks a rule of its feed: where it stands, the first rule it breaks, and its content.

    ``position`` counts from 1, in a NAV file all its lines, else the records of the payload. Repeated payloads count
    each time.
    """
    scans = [nav_records, landed.quote_records, landed.mover_records, landed.index_records, landed.master_records]
    refused = None
    for scan in scans:
        own = scan(payloads).where(F.col("reason").isNotNull())
        own = own.select("payload_id", (F.col("pos") + 1).cast("int").alias("position"), "entity", "reason", "raw", "fetched_at")
        refused = own if refused is None else refused.unionByName(own)
    return refused


def load_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Write all refused records to a quarantine table, with their content, and list them."""
    quarantine = write_table(refused_records(read(spark, root, "landed_payloads")), work_path(spark, "quarantine", "records"))
    return quarantine.select("payload_id", "position", "entity", "reason")
