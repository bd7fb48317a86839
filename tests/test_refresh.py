"""Loading in runs, refused records, and fund comparisons, on rows that are made up here and on the given tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketloom.operators.loading import load_effects, load_log, load_new
from marketloom.plans import funds, ingest, refresh
from marketloom.tables import read
from tests.test_made_up_feeds import LANDED, land


def quotes(*pairs) -> str:
    return json.dumps({"timestamp": "01-Jan-2025 15:30:00", "data": [{"symbol": s, "lastPrice": p} for s, p in pairs]})


def test_a_load_reads_only_what_is_new(spark, tmp_path):
    root, path, feed = str(tmp_path), str(tmp_path / "table"), ingest.QUOTE_FEED

    def load(until=None):
        stored = load_new(spark, read(spark, root, "landed_payloads"), feed, path, until)
        newest = load_log(spark, path).orderBy(F.desc("started_at")).first()
        return newest.payloads, newest.status, load_effects(spark, feed.table(path), stored)

    land(spark, root, "quotes", [quotes(("AAA", 1), ("BBB", 2), ("CCC", 3))])
    land(spark, root, "quotes", [quotes(("AAA", 1), ("BBB", 5), ("DDD", None))], first=5)
    assert load(dt.datetime(2025, 1, 1, 10, 3)) == (1, "success", (3, 3, 0, 3))
    assert load() == (1, "success", (3, 1, 1, 4))
    assert load() == (0, "skipped", (0, 0, 0, 4))
    # A payload that lands late is loaded too, but can't replace a later one.
    land(spark, root, "quotes", [quotes(("BBB", 9), ("EEE", 9))], first=2)
    assert load() == (1, "success", (2, 1, 0, 5))
    assert {r.symbol: r.ltp for r in feed.table(path).read(spark).collect()} == {"AAA": 1, "BBB": 5, "CCC": 3, "DDD": None, "EEE": 9}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_two_runs_store_what_one_load_does(spark, data_dir, dataset):
    root = os.path.join(data_dir, dataset)
    if not os.path.isdir(root):
        pytest.skip(f"no {dataset} tables")
    found = {(r.table_name, r.run): r for r in refresh.incremental_refresh(spark, root).collect()}
    payloads = read(spark, root, "landed_payloads")
    early = payloads.where(F.col("fetched_at") < F.lit(refresh.FIRST_RUN_UNTIL))
    for name, feed in refresh.FEEDS.items():
        keys = lambda rows: rows.select(*feed.keys).distinct().count()
        first, second = found[name, 1], found[name, 2]
        assert first.total == first.inserted == first.rows_in == keys(feed.rows(early))
        assert second.total == first.total + second.inserted == keys(feed.rows(payloads))
        assert second.rows_in == keys(feed.rows(payloads.exceptAll(early)))
        assert second.updated <= second.rows_in - second.inserted and first.updated == 0


def test_refused_records_have_their_place_and_first_reason(spark, tmp_path):
    root = str(tmp_path)
    nav = "Scheme Code;a;b;c;d;e\r\n\r\nOpen Ended Schemes\n1;;;Fund;10.5;01-Jan-2025\n2;x;y\n;;;Fund;1;01-Jan-2025\n3;;;Fund;N.A.;bad\n4;;;Fund;1;bad"
    bodies = {
        "nav_file": nav,
        "quotes": quotes(("NIFTY 50", 1), (None, 2), ("OK", None), ("not ok!", 3)),
        "gainers": json.dumps({"NIFTY": {"data": [{"symbol": "A", "ltp": "1,000", "perChange": 1}, {"symbol": None, "ltp": "x"}, {"symbol": "B", "ltp": 1}]}}),
        "indices": json.dumps({"data": [{"index": " "}, {"indexSymbol": "NIFTY 50"}]}),
        "master": json.dumps([{"scrip_id": "A", "ISIN": "INE1"}, {"scrip_id": "B", "ISIN": " "}, {"ISIN": "INE1"}]),
    }
    for i, (entity, body) in enumerate(bodies.items()):
        land(spark, root, entity, [body], first=i)
    want = {
        ("nav_file", 5, "fields"), ("nav_file", 6, "scheme_code"), ("nav_file", 7, "nav"), ("nav_file", 8, "nav_date"),
        ("quotes", 2, "symbol"), ("quotes", 4, "symbol"), ("gainers", 1, "number"), ("gainers", 2, "symbol"),
        ("indices", 1, "index_name"), ("master", 1, "isin"), ("master", 3, "symbol"),
    }
    assert {(r.entity, r.position, r.reason) for r in refresh.load_rejects(spark, root).collect()} == want
    refused = refresh.refused_records(read(spark, root, "landed_payloads"))
    assert refused.where("position = 5").first().raw == "2;x;y"
    assert refresh.refused_records(spark.createDataFrame([], LANDED)).count() == 0


def test_alpha_test_equals_a_least_squares_fit(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    pairs = funds._return_pairs(spark, root, funds.ALPHA_PAIRS).toPandas()
    found = {r.scheme_code: r for r in funds.fund_alpha_test(spark, root).collect()}
    assert found.keys() == {r.scheme_code for r in funds.fund_regression(spark, root).collect()}
    for scheme, own in pairs.groupby("scheme_code"):
        if scheme not in found:
            continue
        x, y, row = own["rb"].to_numpy(), own["r"].to_numpy(), found[scheme]
        design = np.column_stack([np.ones(len(x)), x])
        fit = np.linalg.lstsq(design, y, rcond=None)[0]
        variance = ((y - design @ fit) ** 2).sum() / (len(x) - 2) * np.linalg.inv(design.T @ design)[0, 0]
        t = fit[0] / math.sqrt(variance)
        want = [t, math.erfc(abs(t) / math.sqrt(2)), np.polyfit(x[x > 0], y[x > 0], 1)[0], np.polyfit(x[x < 0], y[x < 0], 1)[0]]
        assert np.allclose([row.alpha_t_stat, row.alpha_p_value, row.upside_beta, row.downside_beta], want, rtol=1e-6)


def test_active_share_counts_stocks_of_one_side(spark, tmp_path):
    month = dt.date(2025, 10, 31)
    tables = {
        "fund_holdings": ("scheme_code string, as_of_month date, instrument_type string, symbol string, weight_pct double", [
            ("F", month, "Equity", "A", 30.0), ("F", month, "Equity", "A", 10.0), ("F", month, "Equity", "X", 40.0),
            ("F", month, "Debt", None, 20.0), ("G", dt.date(2019, 1, 31), "Equity", "A", 1.0)]),
        "index_members": ("member_id long, index_name string, symbol string, weight_pct double, effective_from date, effective_to date", [
            (i, "NIFTY 50", s, None, dt.date(2025, 1, 1), None) for i, s in enumerate("ABC")]),
        "securities": ("security_id long, symbol string, exchange string, sector string, market_cap_cr double, free_float_pct double", [
            (1, "A", "NSE", "BANKS", 50.0, 100.0), (2, "B", "NSE", "IT", 30.0, 100.0), (3, "C", "NSE", "BANKS", 20.0, 100.0)]),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    found = {r.sector: tuple(round(x, 9) for x in r[3:]) for r in funds.fund_active_share(spark, str(tmp_path)).collect()}
    # The fund holds A and X, half each; the index has 50 of A, 30 of B and 20 of C.
    assert found == {"Banking": (50, 70, -20, 50), "Information Technology": (0, 30, -30, 50), None: (50, 0, 50, 50)}
