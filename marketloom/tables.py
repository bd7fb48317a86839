"""Reading the landed and reference tables from a folder of Parquet files.

Each table is one Parquet dataset ``<root>/<name>.parquet``. Reads are lazy, so
column pruning and filter pushdown reach the scan from whatever the job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "landed_payloads",
    "scraper_runs",
    "securities",
    "eod_bars",
    "ticks",
    "corp_actions",
    "index_members",
    "nav_history",
    "fund_holdings",
    "option_quotes",
    "quarterly_results",
    "broker_calls",
    "segment_results",
    "ownership_disclosures",
    "archived_bars",
    "symbol_aliases",
)


def path_of(root: str, name: str) -> str:
    """The Parquet path of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table as a DataFrame."""
    return spark.read.parquet(path_of(root, name))


class Catalog:
    """Named access to the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read(self.spark, self.root, name)


def catalog(spark: SparkSession, root: str) -> Catalog:
    """Named, lazily read access to the tables under ``root``."""
    return Catalog(spark, root)
