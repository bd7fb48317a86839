"""Sector jobs against plain pandas loops over the adjusted prices, and rules and page statements over small rows."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

from marketloom.operators.contracts import check_rules
from marketloom.plans import common, fundamentals, ingest, quality, reference, sectors
from marketloom.sources import html_pages
from marketloom.tables import catalog
from tests.test_indicators import compare

DATASETS = ["sf0.01", "odd"]


@pytest.fixture(params=DATASETS)
def root(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def listings(spark, root) -> pd.DataFrame:
    """One NSE row per symbol with its clean sector."""
    rows = catalog(spark, root).securities.where("exchange = 'NSE'").toPandas()
    clean = reference.clean_securities(spark, root).toPandas().drop_duplicates("security_id")
    rows = rows.sort_values("security_id").drop_duplicates("symbol").merge(clean, on="security_id")
    return rows.set_index("symbol")


def test_sector_returns(spark, root):
    known = listings(spark, root)
    moves: dict = {}
    for symbol, bars in fundamentals.adjusted_prices(spark, root).toPandas().groupby("symbol"):
        if symbol not in known.index:
            continue
        row = known.loc[symbol]
        weight = row.market_cap_cr * row.free_float_pct
        if pd.isna(row.clean_sector) or not weight > 0:
            continue
        bars = bars.sort_values("trade_date")
        for day, now, before in zip(bars.trade_date[1:], bars.adj_close[1:], bars.adj_close[:-1]):
            if before and not np.isnan(now / before):
                moves.setdefault((row.clean_sector, day), []).append((now / before - 1, weight))
    want, history = [], {}
    for (sector, day), found in sorted(moves.items()):
        past = history.setdefault(sector, [])
        past.append(sum(r * w for r, w in found) / sum(w for _r, w in found))
        spans = [(np.prod([1 + r for r in past[-n:]]) - 1) * 100 if len(past) >= n else None for n in (1, 5, 22, 66, 252)]
        want.append((sector, day, len(found), *spans))
    columns = ["sector", "trade_date", "stocks", "ret_1d", "ret_5", "ret_22", "ret_66", "ret_252"]
    got = sectors.sector_performance(spark, root).toPandas()
    compare(got, pd.DataFrame(want, columns=columns), columns[2:], keys=("sector", "trade_date"))


def test_delivery_against_the_sector(spark, root):
    known = listings(spark, root)
    bars = common.nse_bars(catalog(spark, root), "EQ").select("symbol", "trade_date", "volume", "delivery_qty").toPandas()
    rows, pools = [], {}
    for symbol, own in bars.groupby("symbol"):
        own = own.sort_values("trade_date").reset_index(drop=True)
        sector = known.clean_sector.get(symbol)
        for i, day in enumerate(own.trade_date):
            last = own.iloc[max(0, i - 19) : i + 1].dropna(subset=["volume", "delivery_qty"])
            delivered, traded = last.delivery_qty.sum(), last.volume.sum()
            pct = delivered / traded * 100 if i >= 19 and traded else None
            rows.append([symbol, day, None if pd.isna(sector) else sector, pct])
            if pct is not None and not pd.isna(sector):
                pool = pools.setdefault((sector, day), [0, 0])
                pool[0] += delivered
                pool[1] += traded
    above: dict = {}
    for row in rows:
        pool = pools.get((row[2], row[1]))
        mean = pool[0] / pool[1] * 100 if pool else None
        gap = row[3] - mean if pool and row[3] is not None else None
        past = above.setdefault(row[0], [])
        past.append(gap is not None and gap > 1e-9)
        row += [mean, gap, len(past) >= 20 and all(past[-20:])]
    columns = ["symbol", "trade_date", "sector", "delivery_pct_20", "sector_pct_20", "gap_pct", "accumulation"]
    got = sectors.delivery_trend(spark, root).toPandas()
    got.loc[got.gap_pct.abs() < 1e-9, "gap_pct"] = 0.0
    want = pd.DataFrame(rows, columns=columns)
    compare(got, want, ["delivery_pct_20", "sector_pct_20", "gap_pct"])
    assert len(got) == len(want)


def test_factor_scores(spark, root):
    known = listings(spark, root)
    trailing = fundamentals.published_trailing(catalog(spark, root)).toPandas()
    rows = []
    for symbol, bars in fundamentals.adjusted_prices(spark, root).toPandas().groupby("symbol"):
        bars = bars.sort_values("trade_date")
        adjusted, last = bars.adj_close.to_numpy(), bars.iloc[-1]
        results = trailing[(trailing.symbol == symbol) & (trailing.result_date <= last.trade_date)].sort_values("result_date")
        value = quality_ = momentum = low_vol = np.nan
        if len(results):
            newest = results.iloc[-1]
            value, quality_ = newest.ttm_eps / last.close, newest.ttm_pat_cr / newest.ttm_revenue_cr
        if len(adjusted) > 252:
            momentum = adjusted[-1] / adjusted[-253] - 1
            low_vol = -np.std(adjusted[-252:] / adjusted[-253:-1] - 1, ddof=1)
        sector = known.clean_sector.get(symbol)
        rows.append((symbol, last.trade_date, None if pd.isna(sector) else sector, value, momentum, quality_, low_vol))
    want = pd.DataFrame(rows, columns=["symbol", "trade_date", "sector", *sectors.FACTORS])
    names = [f"{f}_z" for f in sectors.FACTORS]
    for factor, name in zip(sectors.FACTORS, names):
        peers = want.groupby("sector")[factor]
        enough = peers.transform("count") > 1
        want[name] = ((want[factor] - peers.transform("mean")) / peers.transform(lambda x: x.std(ddof=0))).where(enough)
    want["score"] = want[names].mean(axis=1)
    compare(sectors.factor_scores(spark, root).toPandas(), want[["symbol", "trade_date", *names, "score"]], [*names, "score"])


def test_record_rules(spark):
    day = dt.date
    rows = [
        (1, "GOOD", "INE000000001", 10.0, 5.0, day(2001, 1, 1)),
        (2, "bad one", "INE1", 0.5, -1.0, day(1990, 1, 1)),
        (3, None, None, None, None, None),
        (4, "LATE\n", "INE000000001", 1000.0, 0.0, day(2026, 1, 1)),
    ]
    listed = spark.createDataFrame(
        rows, "security_id long, symbol string, isin string, face_value double, market_cap_cr double, listing_date date"
    )
    rules = quality.record_rule_checks("2025-12-31")
    failed = {r.security_id: r.failed for r in check_rules(listed, rules["securities"]).collect()}
    everything = ["symbol", "isin", "face_value", "market_cap_cr", "listing_date"]
    assert failed == {1: [], 2: everything, 3: [], 4: ["symbol", "listing_date"]}

    results = spark.createDataFrame(
        [(1, 5.0, 9.0, 8.0, 7.0, 1.0, day(2025, 6, 30)), (2, -1.0, 1.0, 2.0, 3.0, 1e5, day(2025, 6, 29)), (3, 0.0, 1.0, None, 3.0, None, day(2025, 5, 31))],
        "result_id long, revenue_cr double, total_income_cr double, ebitda_cr double, pat_cr double, eps_basic double, period_end_date date",
    )
    failed = {r.result_id: r.failed for r in check_rules(results, rules["quarterly_results"]).collect()}
    assert failed == {1: [], 2: ["revenue_cr", "ebitda_cr", "pat_cr", "eps_basic", "period_end_date"], 3: ["period_end_date"]}


def page(balance: str, cash: str, panel: str = "") -> str:
    """A made-up company page with the given table rows."""
    table = "<section id='{}'><table><thead><tr><th></th><th>Mar 2024</th><th>Mar 2025</th></tr></thead><tbody>{}</tbody></table></section>"
    return f"<ul id='top-ratios'>{panel}</ul>" + table.format("balance-sheet", balance) + table.format("cash-flow", cash)


def test_annual_statements_take_the_latest_page_whole(spark):
    ratio = "<li><span class='name'>ROE</span><span class='value'>{} %</span></li>"
    row = "<tr><td>{}</td><td>{}</td><td>{}</td></tr>"
    old = page(row.format("Reserves +", "1,000", "7"), row.format("Cash from Operating Activity", "-5", "6"), ratio.format(9))
    new = page(
        row.format("Reserves", "1", "1") + row.format("Reserves", "0", "-2,500") + "<tr><td>Borrowings</td><td>3</td></tr>",
        row.format("Cash from Operating Activity", "", "12"),
        ratio.format(1) + ratio.format(14),
    )
    at = dt.datetime(2025, 1, 1)
    pages = [(str(i), "company_page", "https://example.org/company/ABC/", at + dt.timedelta(i), 200, body) for i, body in enumerate([old, new])]
    landed = spark.createDataFrame(pages, "payload_id string, entity string, url string, fetched_at timestamp, http_status int, body string")
    rows = ingest.annual_statement_rows(html_pages.company_page_cells(landed)).collect()
    got = {(r.payload_id, r.period_end_date.year): (r.reserves, r.borrowings, r.operating_cf, r.roe_pct, r.eps) for r in rows}
    assert got == {
        ("0", 2024): (1000.0, None, -5.0, 9.0, None),
        ("0", 2025): (7.0, None, 6.0, 9.0, None),
        ("1", 2024): (0.0, 3.0, None, 14.0, None),
        ("1", 2025): (-2500.0, None, 12.0, 14.0, None),
    }
