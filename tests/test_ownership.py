"""Segment, pledge and insider analytics on small built feeds (all names and figures are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from marketloom.plans.ownership import insider_reconcile, pledge_status, segment_mix

d = dt.date


def test_segment_mix_shares_and_margins(spark):
    rows = [
        ("ABC", d(2025, 3, 31), "business", "Chemicals", 60.0, 6.0),
        ("ABC", d(2025, 3, 31), "business", "Textiles", 40.0, -2.0),
        ("ABC", d(2025, 3, 31), "geographic", "India", 75.0, None),
        ("ABC", d(2025, 3, 31), "geographic", "Exports", 25.0, None),
        ("XYZ", d(2025, 3, 31), "business", "Only", 0.0, 1.0),
    ]
    seg = spark.createDataFrame(rows, "symbol string, period_end_date date, segment_type string, segment_name string, revenue_cr double, ebit_cr double")
    got = {(r.symbol, r.segment_name): (r.revenue_pct, r.ebit_margin_pct) for r in segment_mix(seg).collect()}
    assert got[("ABC", "Chemicals")] == (60.0, 10.0)
    assert got[("ABC", "Textiles")] == (40.0, -5.0)
    assert got[("ABC", "Exports")] == (25.0, None)
    assert got[("XYZ", "Only")] == (None, None)


def test_pledge_events_override_quarterly_snapshot(spark):
    quarterly = spark.createDataFrame(
        [("ABC", "Promoter One", d(2025, 3, 31), 1000, 300, 4000), ("ABC", "Promoter One", d(2025, 6, 30), 1000, 400, 4000)],
        "symbol string, promoter_name string, as_of date, total_shares_held long, pledged_shares long, total_equity_shares long",
    )
    events = spark.createDataFrame(
        [("ABC", "Promoter One", d(2025, 5, 2), 600), ("ABC", "Promoter One", d(2025, 6, 30), 450)],
        "symbol string, promoter_name string, as_of date, pledged_shares long",
    )
    got = [(r.as_of, r.source, r.pledged_shares, r.pledged_pct_of_holding, r.pledged_pct_of_equity, r.change_shares, r.material)
           for r in pledge_status(quarterly, events).orderBy("as_of").collect()]
    assert got == [
        (d(2025, 3, 31), "quarterly", 300, 30.0, 7.5, None, False),
        (d(2025, 5, 2), "event", 600, 60.0, 15.0, 300, True),
        (d(2025, 6, 30), "event", 450, 45.0, 11.25, -150, False),
    ]


def test_insider_feeds_merge_and_classify(spark):
    cols = "symbol string, acquirer_name string, transaction_date date, quantity long, category string, disclosed_at timestamp"
    a = spark.createDataFrame(
        [("ABC", "Asha Rao", d(2025, 4, 1), 100, "promoter", dt.datetime(2025, 4, 2)),
         ("ABC", "Vik Mehta", d(2025, 4, 3), 50, "Promoter Spouse", dt.datetime(2025, 4, 4))],
        cols,
    )
    b = spark.createDataFrame(
        [("ABC", " asha rao ", d(2025, 4, 1), 100, "Promoter", dt.datetime(2025, 4, 3)),
         ("ABC", "Lee Tan", d(2025, 4, 5), 10, None, dt.datetime(2025, 4, 6))],
        cols,
    )
    board = spark.createDataFrame([("ABC", "VIK MEHTA")], "symbol string, director_name string")
    got = sorted((r.acquirer_name, r.feed, r.category) for r in insider_reconcile(a, b, board).collect())
    assert got == [("Asha Rao", "a", "Promoter"), ("Lee Tan", "b", "Connected"), ("Vik Mehta", "a", "Director")]


def test_news_worklist_oldest_first_with_page_address(spark):
    from marketloom.plans.ownership import news_worklist

    slugs = spark.createDataFrame(
        [("AAA", "aaa-ltd", "500001", dt.datetime(2025, 1, 2)), ("BBB", "bbb-ltd", None, None),
         ("CCC", None, "500003", None), ("DDD", "ddd-ltd", None, dt.datetime(2025, 1, 1))],
        "symbol string, news_slug string, bse_code string, updated_at timestamp",
    )
    got = [(r.symbol, r.page_url) for r in news_worklist(slugs, limit=2).collect()]
    assert got == [
        ("BBB", "https://www.moneycontrol.com/company-article/bbb-ltd/news/bbb-ltd"),
        ("DDD", "https://www.moneycontrol.com/company-article/ddd-ltd/news/ddd-ltd"),
    ]


def test_report_lookup_filters_ranges_and_pages(spark):
    from marketloom.plans.ownership import report_lookup

    rows = [(i, "ABC" if i % 2 else "XYZ", d(2025, 1, 1) + dt.timedelta(days=i)) for i in range(10)]
    t = spark.createDataFrame(rows, "id long, symbol string, day date")
    page2 = report_lookup(t, {"symbol": "ABC"}, "day", "2025-01-02", "2025-01-09", ["day", "id"], page=2, limit=2).collect()
    assert [r.id for r in page2] == [5, 7]
