"""Disclosure jobs over the small tables: properties that must hold whatever the figures are."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marketloom.operators.aliases import resolve_aliases
from marketloom.plans import disclosures
from marketloom.tables import read


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_segment_shares_add_up(spark, root):
    rows = disclosures.segment_mix(spark, root)
    totals = rows.groupBy("symbol", "period_end_date", "segment_type").agg(F.sum("revenue_pct").alias("total"))
    assert rows.count() and not totals.where("abs(total - 100) > 1e-6").count()


def test_pledges_have_one_row_per_date(spark, root):
    rows = disclosures.pledge_status(spark, root)
    feeds = read(spark, root, "ownership_disclosures").where("feed in ('PATTERN', 'PLEDGE')")
    assert rows.count() == feeds.select("symbol", "event_date").distinct().count() > 0


def test_insider_trades_count_once(spark, root):
    rows = disclosures.insider_reconcile(spark, root)
    feeds = read(spark, root, "ownership_disclosures").where("feed in ('PIT', 'SAST')")
    trades = feeds.select("symbol", F.upper(F.trim("person_name")), "event_date", "quantity").distinct()
    assert rows.count() == trades.count() and not rows.where("category is null or category = '-'").count()


def test_series_go_on_under_the_last_name(spark, root):
    rows = disclosures.stitch_symbol_history(spark, root)
    assert rows.count() == rows.select("symbol", "trade_date").distinct().count()
    old = resolve_aliases(read(spark, root, "symbol_aliases").withColumn("ratio", F.lit(1.0)))
    left = rows.join(old, "symbol").where(F.col("trade_date") < F.col("until"))
    assert not left.count() and rows.where("source_symbol != symbol").count()


def test_a_chain_of_renames_has_no_longest_length(spark):
    links = [(f"S{i}", f"S{i + 1}", f"20{i + 10}-01-01", None) for i in range(20)]
    aliases = spark.createDataFrame(links, "old_symbol string, new_symbol string, effective_date string, ratio double")
    assert {r.final_symbol for r in resolve_aliases(aliases).collect()} == {"S20"}
