"""Identities that open-ended jobs must satisfy, checked row by row on the small and dirty tables."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from marketloom.plans import bars, funds, quality, research
from marketloom.tables import read

DATASETS = ["sf0.01", "odd"]


def root_of(data_dir, dataset):
    root = os.path.join(data_dir, dataset)
    if not os.path.isdir(root):
        pytest.skip(f"no {dataset} tables")
    return root


def close(a, b, rel=1e-9):
    a, b = pd.Series(a, dtype=float), pd.Series(b, dtype=float)
    both = a.notna() & b.notna()
    return bool(np.allclose(a[both], b[both], rtol=rel, atol=1e-9))


@pytest.mark.parametrize("dataset", DATASETS)
def test_fund_flows_split_asset_growth(spark, data_dir, dataset):
    f = funds.fund_flows(spark, root_of(data_dir, dataset)).toPandas()
    assert len(f) > 0
    assert close(f.aum_cr - f.prev_aum_cr, f.market_effect_cr + f.net_flow_cr)
    assert close(f.market_effect_cr, f.prev_aum_cr * f.nav_return_pct / 100)
    assert close(f.growth_pct, (f.aum_cr / f.prev_aum_cr - 1) * 100)


@pytest.mark.parametrize("dataset", DATASETS)
def test_holder_changes_are_differences(spark, data_dir, dataset):
    h = research.holder_changes(spark, root_of(data_dir, dataset)).toPandas()
    assert close(h.change, h.pct - h.prev_pct)
    assert (h.new_entry == (h.prev_pct.isna() & h.pct.notna())).all()
    assert (h.exited == (h.pct.isna() & h.prev_pct.notna())).all()


@pytest.mark.parametrize("dataset", DATASETS)
def test_quote_board_changes_and_circuits(spark, data_dir, dataset):
    q = bars.quote_board(spark, root_of(data_dir, dataset)).toPandas()
    assert close(q.change, q.last_price - q.prev_close)
    assert close(q.change_pct, q.change / q.prev_close * 100)
    traded = q[q.trade_ts.notna()]
    assert close(traded.upper_circuit, traded.prev_close * 1.2) and close(traded.lower_circuit, traded.prev_close * 0.8)
    latest = read(spark, root_of(data_dir, dataset), "ticks").where("price IS NOT NULL").groupBy("symbol").count().toPandas()
    assert set(traded.symbol) == set(latest.symbol)
    levels = read(spark, root_of(data_dir, dataset), "eod_bars").where("series = 'INDEX'").select("symbol").distinct().toPandas()
    assert set(q[q.trade_ts.isna()].symbol) == set(levels.symbol)


@pytest.mark.parametrize("dataset", DATASETS)
def test_dq_summary_counts_match_row_checks(spark, data_dir, dataset):
    root = root_of(data_dir, dataset)
    summary = quality.dq_summary(spark, root).toPandas()
    rules = quality.dq_bar_rules(spark, root).toPandas()
    per_rule = rules.groupby("rule").size()
    for r in summary[summary.table_name == "eod_bars"].itertuples():
        assert per_rule.get(r.check, 0) == r.failed, r.check
        assert len(r.sample_keys) <= r.failed


@pytest.mark.parametrize("dataset", DATASETS)
def test_distinct_trades_estimate_is_close(spark, data_dir, dataset):
    root = root_of(data_dir, dataset)
    got = bars.distinct_traders_daily(spark, root).toPandas()
    t = read(spark, root, "ticks").select("symbol", "trade_ts", "tick_id").toPandas()
    t["trade_date"] = pd.to_datetime(t.trade_ts, utc=True).dt.tz_convert("Asia/Kolkata").dt.date
    exact = t.groupby(["symbol", "trade_date"]).tick_id.nunique().rename("exact").reset_index()
    m = got.merge(exact, on=["symbol", "trade_date"])
    assert len(m) == len(exact) == len(got)
    # The sketch is asked for a 1% relative standard deviation; allow five of them.
    assert ((m.approx_distinct_trades - m.exact).abs() <= 0.05 * m.exact + 1).all()


@pytest.mark.parametrize("dataset", DATASETS)
def test_fund_performance_excess_is_difference(spark, data_dir, dataset):
    p = funds.fund_performance(spark, root_of(data_dir, dataset)).toPandas()
    assert close(p.excess_return, p.fund_return - p.benchmark_return)
