"""Root-finding jobs checked by plain-Python recomputation: SIP value and XIRR, implied volatility."""

from __future__ import annotations

import datetime as dt
import math
import os
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketloom.plans import derivatives, funds
from marketloom.tables import read

DATASETS = ["sf0.01", "odd"]


def root_of(data_dir, dataset):
    root = os.path.join(data_dir, dataset)
    if not os.path.isdir(root):
        pytest.skip(f"no {dataset} tables")
    return root


def xirr(flows):
    """Annual rate r with sum(cf * (1 + r) ** (-days / 365)) = 0, by bisection on a wide bracket."""

    def npv(r):
        return sum(cf * (1 + r) ** (-d / 365.0) for d, cf in flows)

    lo, hi = -0.9999, 100.0
    if not (npv(lo) > 0 > npv(hi)):
        return None
    for _ in range(200):
        mid = (lo + hi) / 2
        if npv(mid) > 0:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


@pytest.mark.parametrize("dataset", DATASETS)
def test_sip_returns_match_direct_computation(spark, data_dir, dataset):
    root = root_of(data_dir, dataset)
    nav = read(spark, root, "nav_history").select("scheme_code", "nav_date", "nav", "loaded_at", "nav_id").toPandas()
    nav = nav.sort_values(["loaded_at", "nav_id"]).groupby(["scheme_code", "nav_date"]).tail(1).sort_values("nav_date")
    months = [dt.date(y, m, 1) for y in (2023, 2024, 2025) for m in range(1, 13)]
    rows = []
    for code, g in nav.groupby("scheme_code"):
        dates, navs = list(g.nav_date), list(g.nav)
        buys = []
        for m in months:
            i = next((k for k, d in enumerate(dates) if d >= m), None)
            if i is not None and navs[i] != 0:
                buys.append((dates[i], 5000.0 / navs[i]))
        if not buys:
            continue
        units = sum(u for _, u in buys)
        value = units * navs[-1]
        invested = 5000.0 * len(buys)
        first = buys[0][0]
        flows = [((d - first).days, -5000.0) for d, _ in buys] + [((dates[-1] - first).days, value)]
        rows.append((code, len(buys), invested, units, value, (value / invested - 1) * 100, xirr(flows)))
    want = pd.DataFrame(rows, columns=["scheme_code", "instalments", "invested", "units", "value", "gain_pct", "xirr"])
    got = funds.sip_returns(spark, root).toPandas()
    m = got.merge(want, on="scheme_code", how="outer", suffixes=("_g", "_w"), indicator=True)
    assert (m["_merge"] == "both").all() and len(got) == len(want)
    assert (m.instalments_g == m.instalments_w).all()
    for c in ["invested", "units", "value", "gain_pct"]:
        assert np.allclose(m[f"{c}_g"], m[f"{c}_w"], rtol=1e-9), c
    both = m.xirr_g.notna() & m.xirr_w.notna()
    assert (m.xirr_g.isna() == m.xirr_w.isna()).all()
    assert np.allclose(m.xirr_g[both], m.xirr_w[both], rtol=1e-6, atol=1e-9)


def norm_cdf(x):
    return 0.5 * (1 + math.erf(x / math.sqrt(2)))


def black_scholes(s, k, t, r, v, call):
    d1 = (math.log(s / k) + (r + v * v / 2) * t) / (v * math.sqrt(t))
    d2 = d1 - v * math.sqrt(t)
    if call:
        return s * norm_cdf(d1) - k * math.exp(-r * t) * norm_cdf(d2)
    return k * math.exp(-r * t) * norm_cdf(-d2) - s * norm_cdf(-d1)


@pytest.mark.parametrize("dataset", DATASETS)
def test_implied_volatility_reprices_each_option(spark, data_dir, dataset):
    root = root_of(data_dir, dataset)
    got = derivatives.option_risk_table(spark, root).toPandas()
    q = read(spark, root, "option_quotes").select(
        "instrument_id", "quote_ts", "strike_price", "option_type", "expiry_date", "ltp"
    ).toPandas().drop_duplicates()
    q = q[q.strike_price.notna()]
    ist = pd.to_datetime(q.quote_ts, utc=True).dt.tz_convert("Asia/Kolkata")
    q = q.assign(quote_date=ist.dt.date).sort_values("quote_ts").groupby(["instrument_id", "quote_date"]).tail(1)
    m = got.merge(q, on=["instrument_id", "quote_date"])
    assert len(m) == len(got)
    checked = 0
    for r in m.itertuples():
        t = (r.expiry_date - r.quote_date).days / 365.0
        call = r.option_type == "CE"
        usable = r.ltp is not None and not pd.isna(r.ltp) and t > 0 and not pd.isna(r.spot) and r.spot > 0 and r.strike_price > 0
        if pd.isna(r.iv):
            if usable:
                lo = black_scholes(r.spot, r.strike_price, t, 0.07, 0.001, call)
                hi = black_scholes(r.spot, r.strike_price, t, 0.07, 5.0, call)
                # Black-Scholes prices rise with volatility, so no root means the price lies outside the range.
                assert r.ltp < lo - 1e-4 or r.ltp > hi + 1e-4, (r.instrument_id, r.quote_date, r.ltp, lo, hi)
            continue
        assert usable
        assert 0.001 <= r.iv <= 5
        assert abs(black_scholes(r.spot, r.strike_price, t, 0.07, r.iv, call) - r.ltp) <= 1e-4
        d1 = (math.log(r.spot / r.strike_price) + (0.07 + r.iv**2 / 2) * t) / (r.iv * math.sqrt(t))
        assert math.isclose(r.delta, norm_cdf(d1) - (0 if call else 1), rel_tol=1e-6, abs_tol=1e-9)
        checked += 1
    assert checked > 0


def test_rates_of_many_plans_are_found_within_a_minute(spark):
    """Plans made up to grow at a known rate, all in one partition, as a shuffle of small rows leaves them."""
    day = F.transform(F.sequence(F.lit(0), F.lit(35)), lambda month: (month * 30).cast("double"))
    plans = spark.range(0, 10_000, 1, 1).withColumn("rate", F.col("id") / 10_000 - 0.5)
    value = F.aggregate(day, F.lit(0.0), lambda total, d: total + 5000 * F.pow(1 + F.col("rate"), (1080 - d) / 365))
    buys = F.transform(day, lambda d: F.struct(d.alias("days"), F.lit(-5000.0).alias("cf")))
    plans = plans.withColumn("flows", F.concat(buys, F.array(F.struct(F.lit(1080.0).alias("days"), value.alias("cf")))))
    began = time.monotonic()
    got = plans.select("rate", funds._xirr(F.col("flows")).alias("xirr")).toPandas()
    assert time.monotonic() - began < 60
    assert np.allclose(got.xirr, got.rate, rtol=1e-9, atol=1e-12)


def test_plans_without_a_rate_have_none(spark):
    rows = [(1, [(0.0, -100.0), (365.0, 0.0)]), (2, []), (3, None), (4, [(0.0, -100.0), (365.0, 121.0)])]
    plans = spark.createDataFrame(rows, "id int, flows array<struct<days: double, cf: double>>")
    got = {r.id: r.xirr for r in plans.select("id", funds._xirr(F.col("flows")).alias("xirr")).collect()}
    assert (got[1], got[2], got[3]) == (None, None, None) and math.isclose(got[4], 0.21, rel_tol=1e-9)
