"""Indicators checked against a direct pandas computation over the same merged bars.

The recurrences and rolling statistics are recomputed row by row in plain
Python and numpy, with no shared code, on the small tables and on the table
copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from marketloom.plans import common, indicators
from marketloom.tables import catalog

DATASETS = ["sf0.01", "odd"]


def bars_pdf(spark, root):
    b = common.nse_bars(catalog(spark, root)).select("symbol", "series", "trade_date", "open", "high", "low", "close")
    return b.toPandas().sort_values(["symbol", "trade_date"]).reset_index(drop=True)


def compare(got: pd.DataFrame, want: pd.DataFrame, cols, keys=("symbol", "trade_date"), rel=1e-6):
    keys = list(keys)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    m = got.merge(want, on=keys, suffixes=("_g", "_w"))
    assert len(m) == len(want), "keys differ"
    for c in cols:
        a, w = m[f"{c}_g"], m[f"{c}_w"]
        if a.dtype == object or w.dtype == object:
            bad = m[(a.fillna("~") != w.fillna("~"))]
            assert bad.empty, f"{c} differs at {bad[keys].head(3).values.tolist()}"
            continue
        a, w = a.astype(float), w.astype(float)
        assert (a.isna() == w.isna()).all(), f"{c}: null positions differ"
        ok = np.isclose(a[w.notna()], w[w.notna()], rtol=rel, atol=1e-9)
        assert ok.all(), f"{c}: {int((~ok).sum())} values differ"


def root_of(data_dir, dataset):
    root = os.path.join(data_dir, dataset)
    if not os.path.isdir(root):
        pytest.skip(f"no {dataset} tables")
    return root


@pytest.mark.parametrize("dataset", DATASETS)
def test_rolling_beta_matches_direct_computation(spark, data_dir, dataset):
    root = root_of(data_dir, dataset)
    n = 252
    b = bars_pdf(spark, root)
    b["r"] = b.groupby("symbol")["close"].transform(lambda c: c / c.shift(1) - 1)
    bench = b[b.symbol == "NIFTY 50"][["trade_date", "r"]].rename(columns={"r": "rb"}).dropna()
    pairs = b[b.series == "EQ"][["symbol", "trade_date", "r"]].dropna().merge(bench, on="trade_date")
    rows = []
    for sym, g in pairs.sort_values(["symbol", "trade_date"]).groupby("symbol"):
        x, y = g.r.to_numpy(), g.rb.to_numpy()
        for i, d in enumerate(g.trade_date):
            out = (None, None, None, None)
            if i + 1 >= n:
                xs, ys = x[i - n + 1 : i + 1], y[i - n + 1 : i + 1]
                vb, vs = np.var(ys, ddof=1), np.var(xs, ddof=1)
                if vb > 0:
                    cov = np.cov(xs, ys, ddof=1)[0, 1]
                    beta = cov / vb
                    corr = cov / np.sqrt(vb * vs) if vs > 0 else None
                    out = (beta, corr, None if corr is None else corr * corr, (xs.mean() - beta * ys.mean()) * 252)
            rows.append((sym, d, *out))
    want = pd.DataFrame(rows, columns=["symbol", "trade_date", "beta", "corr", "r2", "alpha_ann"])
    got = indicators.rolling_beta(spark, root).toPandas()
    compare(got, want, ["beta", "corr", "r2", "alpha_ann"])


def ema(values, n):
    a = 2.0 / (n + 1)
    out, prev = [], None
    for v in values:
        prev = v if prev is None else a * v + (1 - a) * prev
        out.append(prev)
    return np.array(out)


@pytest.mark.parametrize("dataset", DATASETS)
def test_ema_macd_matches_recursion(spark, data_dir, dataset):
    root = root_of(data_dir, dataset)
    rows = []
    for sym, g in bars_pdf(spark, root).groupby("symbol"):
        e12, e26 = ema(g.close, 12), ema(g.close, 26)
        macd = e12 - e26
        signal = ema(macd, 9)
        hist = macd - signal
        for i, d in enumerate(g.trade_date):
            cross = None
            if i > 0 and hist[i - 1] <= 0 < hist[i]:
                cross = "up"
            elif i > 0 and hist[i - 1] >= 0 > hist[i]:
                cross = "down"
            rows.append((sym, d, e12[i], e26[i], macd[i], signal[i], hist[i], cross))
    want = pd.DataFrame(rows, columns=["symbol", "trade_date", "ema_12", "ema_26", "macd", "signal", "hist", "cross"])
    got = indicators.ema_macd(spark, root).toPandas()
    compare(got, want, ["ema_12", "ema_26", "macd", "signal", "hist", "cross"])


@pytest.mark.parametrize("dataset", DATASETS)
def test_wilder_indicators_match_recursion(spark, data_dir, dataset):
    root = root_of(data_dir, dataset)
    n = 14
    rows = []
    for sym, g in bars_pdf(spark, root).groupby("symbol"):
        c, h, lo = g.close.to_numpy(), g.high.to_numpy(), g.low.to_numpy()
        ag = al = at = None
        for i, d in enumerate(g.trade_date):
            rsi = atr = None
            if i >= n:
                if i == n:
                    ch = [c[k] - c[k - 1] for k in range(1, n + 1)]
                    ag = sum(x for x in ch if x > 0) / n
                    al = sum(-x for x in ch if x < 0) / n
                    at = sum(max(h[k] - lo[k], abs(h[k] - c[k - 1]), abs(lo[k] - c[k - 1])) for k in range(1, n + 1)) / n
                else:
                    x = c[i] - c[i - 1]
                    ag = (ag * (n - 1) + max(x, 0)) / n
                    al = (al * (n - 1) + max(-x, 0)) / n
                    at = (at * (n - 1) + max(h[i] - lo[i], abs(h[i] - c[i - 1]), abs(lo[i] - c[i - 1]))) / n
                rsi = 100.0 if al == 0 else 100 - 100 / (1 + ag / al)
                atr = at
            rows.append((sym, d, rsi, atr))
    want = pd.DataFrame(rows, columns=["symbol", "trade_date", "rsi_14", "atr_14"])
    got = indicators.wilder_indicators(spark, root).toPandas()
    compare(got, want, ["rsi_14", "atr_14"])


@pytest.mark.parametrize("dataset", DATASETS)
def test_directional_movement_matches_recursion(spark, data_dir, dataset):
    root = root_of(data_dir, dataset)

    def smooth(values):
        out = []
        for i, x in enumerate(values):
            out.append(None if i < 13 else sum(values[:14]) / 14 if i == 13 else (out[-1] * 13 + x) / 14)
        return out

    rows = []
    for sym, g in bars_pdf(spark, root).groupby("symbol"):
        c, h, lo = g.close.tolist(), g.high.tolist(), g.low.tolist()
        moves = [(h[i] - h[i - 1], lo[i - 1] - lo[i]) for i in range(1, len(c))]
        span = smooth([max(h[i] - lo[i], abs(h[i] - c[i - 1]), abs(lo[i] - c[i - 1])) for i in range(1, len(c))])
        plus = smooth([up if up > down and up > 0 else 0.0 for up, down in moves])
        minus = smooth([down if down > up and down > 0 else 0.0 for up, down in moves])
        known = [(p / s * 100 if s else 0.0, m / s * 100 if s else 0.0) for p, m, s in zip(plus, minus, span) if s is not None]
        adx = smooth([abs(p - m) / (p + m) * 100 if p + m else 0.0 for p, m in known])
        values = [(None, None, None)] * min(14, len(c)) + [(p, m, a) for (p, m), a in zip(known, adx)]
        rows += [(sym, d, *v) for d, v in zip(g.trade_date, values, strict=True)]
    names = ["plus_di", "minus_di", "adx_14"]
    got = indicators.directional_movement(spark, root).toPandas()
    compare(got, pd.DataFrame(rows, columns=["symbol", "trade_date", *names]), names)


@pytest.mark.parametrize("dataset", DATASETS)
def test_volatility_history_matches_direct_computation(spark, data_dir, dataset):
    root = root_of(data_dir, dataset)
    rows = []
    for sym, g in bars_pdf(spark, root).groupby("symbol"):
        c = g.close.to_numpy()
        r = np.concatenate([[np.nan], c[1:] / c[:-1] - 1])
        for i, d in enumerate(g.trade_date):
            vals = [r[i]]
            for n in (30, 90, 252):
                win = r[max(0, i - n + 1) : i + 1]
                full = i + 1 >= n and not np.isnan(win).any()
                vals.append(np.std(win, ddof=1) * np.sqrt(252) if full else None)
            win = r[max(0, i - 251) : i + 1]
            full = i + 1 >= 252 and not np.isnan(win).any()
            vals.append(np.sqrt(np.mean(np.minimum(win, 0) ** 2)) * np.sqrt(252) if full else None)
            mdd = None
            if i + 1 >= 252:
                w = c[i - 251 : i + 1]
                mdd = float(np.min(w / np.maximum.accumulate(w) - 1))
            vals.append(mdd)
            rows.append((sym, d, *[None if v is not None and np.isnan(v) else v for v in vals]))
    want = pd.DataFrame(rows, columns=["symbol", "trade_date", "ret", "vol_30", "vol_90", "vol_252", "downside_252", "mdd_252"])
    got = indicators.volatility_history(spark, root).toPandas()
    compare(got, want, ["ret", "vol_30", "vol_90", "vol_252", "downside_252", "mdd_252"])
