"""Each stream, landed in parts and restarted from its checkpoint, ends equal to a batch computation."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from marketloom.operators.merge import earliest_by, latest_by
from marketloom.plans import ingest
from marketloom.streaming import replay
from marketloom.tables import read

DATASETS = ["sf0.01", "odd"]


def root_of(data_dir, dataset):
    root = os.path.join(data_dir, dataset)
    if not os.path.isdir(root):
        pytest.skip(f"no {dataset} tables")
    return root


def same_rows(got: pd.DataFrame, want: pd.DataFrame):
    cols = list(want.columns)
    g = got[cols].astype(str).sort_values(cols).reset_index(drop=True)
    w = want[cols].astype(str).sort_values(cols).reset_index(drop=True)
    assert len(g) == len(w), f"row counts differ: {len(g)} vs {len(w)}"
    pd.testing.assert_frame_equal(g, w)


@pytest.mark.parametrize("dataset", DATASETS)
def test_market_snapshots_stream_equals_batch(spark, data_dir, dataset):
    root = root_of(data_dir, dataset)
    got = replay.market_snapshots(spark, root).toPandas()
    want = ingest.quote_snapshot_table(read(spark, root, "landed_payloads")).select(*ingest.QUOTE_COLUMNS).toPandas()
    same_rows(got, want)


@pytest.mark.parametrize("dataset", DATASETS)
def test_news_stream_keeps_first_sighting(spark, data_dir, dataset):
    root = root_of(data_dir, dataset)
    got = replay.news(spark, root).toPandas()
    rows = ingest.news_rows(read(spark, root, "landed_payloads"))
    want = earliest_by(rows, ["url_hash"], ingest.ORDER).select(*ingest.NEWS_COLUMNS).toPandas()
    same_rows(got, want)


@pytest.mark.parametrize("dataset", DATASETS)
def test_nav_revisions_stream_equals_latest_rows(spark, data_dir, dataset):
    root = root_of(data_dir, dataset)
    got = replay.nav_revisions(spark, root).toPandas()
    nav = read(spark, root, "nav_history")
    cols = ["scheme_code", "nav_date", "nav", "scheme_name", "amc_name", "category", "loaded_at", "nav_id"]
    want = latest_by(nav.select(*cols), ["scheme_code", "nav_date"], ["loaded_at", "nav_id"]).select(*cols).toPandas()
    same_rows(got, want)


def intraday_bars_sequential(ticks: pd.DataFrame) -> pd.DataFrame:
    """One-minute bars by replaying ticks one at a time in arrival order."""
    t = ticks.sort_values(["received_at", "tick_id"], kind="mergesort")
    seen_ids, counted = set(), []
    newest = None
    arrivals = t.groupby("received_at", sort=True)
    for _, group in arrivals:
        # Ticks received at the same instant are judged against ticks received strictly before.
        for row in group.itertuples(index=False):
            if row.tick_id in seen_ids:
                continue
            seen_ids.add(row.tick_id)
            late = newest is not None and row.trade_ts < newest - pd.Timedelta(minutes=10)
            if not late and not pd.isna(row.price):
                counted.append(row)
        top = group.trade_ts.max()
        newest = top if newest is None else max(newest, top)
    c = pd.DataFrame(counted, columns=t.columns)
    c["minute"] = c.trade_ts.dt.floor("min")
    c = c.sort_values(["symbol", "minute", "trade_ts", "tick_id"])
    g = c.groupby(["symbol", "minute"])
    return pd.DataFrame({
        "open": g.price.first(), "high": g.price.max(), "low": g.price.min(), "close": g.price.last(),
        "volume": g.quantity.sum(), "trades": g.price.size(),
    }).reset_index()


@pytest.mark.parametrize("dataset", DATASETS)
def test_intraday_bars_stream_matches_sequential_replay(spark, data_dir, dataset):
    root = root_of(data_dir, dataset)
    got = replay.intraday_bars(spark, root).toPandas()
    ticks = read(spark, root, "ticks").select("tick_id", "symbol", "trade_ts", "price", "quantity", "received_at").toPandas()
    want = intraday_bars_sequential(ticks)
    m = got.merge(want, on=["symbol", "minute"], how="outer", suffixes=("_g", "_w"), indicator=True)
    assert (m["_merge"] == "both").all(), f"bars differ in keys: {m[m['_merge'] != 'both'].head(3)}"
    for col in ["open", "high", "low", "close", "volume", "trades"]:
        assert (m[f"{col}_g"].astype(float) == m[f"{col}_w"].astype(float)).all(), col


@pytest.mark.parametrize("dataset", DATASETS)
def test_filings_stream_equals_batch(spark, data_dir, dataset):
    root = root_of(data_dir, dataset)
    got = replay.filings(spark, root).toPandas()
    want = ingest.filings_load(spark, root).toPandas()
    same_rows(got, want)


@pytest.mark.parametrize("dataset", DATASETS)
def test_movers_stream_equals_batch(spark, data_dir, dataset):
    root = root_of(data_dir, dataset)
    got = replay.movers(spark, root).toPandas()
    want = ingest.movers_load(spark, root).toPandas()
    same_rows(got, want)


def test_longer_bars_are_built_from_the_minutes(spark, data_dir):
    root = root_of(data_dir, "sf0.01")
    got = replay.longer_bars(spark, root).toPandas()
    ticks = read(spark, root, "ticks").select("tick_id", "symbol", "trade_ts", "price", "quantity", "received_at").toPandas()
    minutes = intraday_bars_sequential(ticks).sort_values(["symbol", "minute"])
    for n in (5, 15):
        bars = minutes.assign(window_start=minutes.minute.dt.floor(f"{n}min")).groupby(["symbol", "window_start"]).agg(
            open=("open", "first"), high=("high", "max"), low=("low", "min"), close=("close", "last"), volume=("volume", "sum"), trades=("trades", "sum")
        ).reset_index()
        m = got[got.minutes == n].merge(bars, on=["symbol", "window_start"], how="outer", suffixes=("_g", "_w"), indicator=True)
        assert len(m) and (m["_merge"] == "both").all()
        for col in ["open", "high", "low", "close", "volume", "trades"]:
            assert (m[f"{col}_g"].astype(float) == m[f"{col}_w"].astype(float)).all(), col
