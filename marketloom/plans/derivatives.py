"""Futures and options analytics over end-of-day contract snapshots."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.operators.asof import asof_backward
from marketloom.plans import common
from marketloom.session import ship_by_value
from marketloom.tables import catalog

RATE = 0.07


def _with_spot(cat, snaps: DataFrame) -> DataFrame:
    """The underlying's close on the latest merged NSE bar on or before the quote date.

    A few underlyings hold most quotes, so the as-of join runs over their
    distinct quote dates only; the quotes then join by date.
    """
    closes = common.nse_bars(cat).select(F.col("symbol").alias("underlying"), "trade_date", F.col("close").alias("spot"))
    days = cat.option_quotes.select("underlying", common.ist_date("quote_ts").alias("quote_date")).distinct()
    spots = asof_backward(days, closes, ["underlying"], "quote_date", "trade_date", ["spot"], inclusive=True)
    return snaps.join(spots, ["underlying", "quote_date"], "left")


def futures_basis(spark: SparkSession, root: str) -> DataFrame:
    """Futures price against spot: basis and annualised cost of carry."""
    cat = catalog(spark, root)
    fut = common.option_snapshots(cat).where(F.col("strike_price").isNull())
    j = _with_spot(cat, fut.select("instrument_id", "quote_date", "underlying", "expiry_date", "ltp"))
    days = F.datediff("expiry_date", "quote_date")
    basis = F.col("ltp") - F.col("spot")
    carry = F.when(days > 0, F.try_divide(basis, F.col("spot")) * 365 / days * 100)
    return j.select("instrument_id", "quote_date", "underlying", "expiry_date", "ltp", "spot", basis.alias("basis"), carry.alias("carry_pct"))


def _options(cat) -> DataFrame:
    return common.option_snapshots(cat).where(F.col("strike_price").isNotNull())


CHAIN = ["underlying", "expiry_date", "quote_date"]


def option_chain(spark: SparkSession, root: str) -> DataFrame:
    """Calls and puts side by side per strike, with chain-level put-call ratios by OI and volume."""
    o = _options(catalog(spark, root))
    ce = F.col("option_type") == "CE"
    pe = F.col("option_type") == "PE"
    g = o.groupBy(*CHAIN, "strike_price").agg(
        F.max(F.when(ce, F.col("ltp"))).alias("ce_ltp"),
        F.max(F.when(ce, F.col("open_interest"))).alias("ce_oi"),
        F.max(F.when(pe, F.col("ltp"))).alias("pe_ltp"),
        F.max(F.when(pe, F.col("open_interest"))).alias("pe_oi"),
        F.sum(F.when(ce, F.col("volume"))).alias("_ce_vol"),
        F.sum(F.when(pe, F.col("volume"))).alias("_pe_vol"),
    )
    w = Window.partitionBy(*CHAIN)

    def ratio(num, den):
        d = F.sum(den).over(w)
        return F.try_divide(F.sum(num).over(w).cast("double"), F.when(d != 0, d))

    return g.select(
        *CHAIN, "strike_price", "ce_ltp", "ce_oi", "pe_ltp", "pe_oi",
        ratio("pe_oi", "ce_oi").alias("pcr_oi"), ratio("_pe_vol", "_ce_vol").alias("pcr_vol"),
    )


def max_pain(spark: SparkSession, root: str) -> DataFrame:
    """Per chain, the listed strike that minimises the open-interest-weighted payout to option holders.

    Payout at strike K is K * (call OI below K) - (call OI x strike below K)
    plus (put OI x strike above K) - K * (put OI above K); running sums over
    the strikes in order give it for every K without pairing strikes.
    """
    o = _options(catalog(spark, root))
    per_strike = o.groupBy(*CHAIN, "strike_price").agg(
        F.sum(F.when(F.col("option_type") == "CE", F.col("open_interest")).otherwise(0)).cast("double").alias("c"),
        F.sum(F.when(F.col("option_type") == "PE", F.col("open_interest")).otherwise(0)).cast("double").alias("p"),
    )
    up = Window.partitionBy(*CHAIN).orderBy("strike_price").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*CHAIN)
    k = F.col("strike_price")

    def from_here(x):
        # Sum over this strike and every higher one, from running and whole-chain sums.
        return F.sum(x).over(whole) - F.sum(x).over(up) + x

    payout = (
        k * F.sum("c").over(up) - F.sum(F.col("c") * k).over(up)
        + from_here(F.col("p") * k) - k * from_here(F.col("p"))
    )
    s = per_strike.withColumn("payout", payout)
    best = s.groupBy(*CHAIN).agg(F.min_by(F.struct("strike_price", "payout"), F.struct("payout", "strike_price")).alias("b"))
    return best.select(*CHAIN, F.col("b.strike_price").alias("max_pain"), F.col("b.payout").alias("payout"))


def oi_buildup(spark: SparkSession, root: str) -> DataFrame:
    """Open-interest and price change between daily snapshots, classed by their signs."""
    s = common.option_snapshots(catalog(spark, root)).select("instrument_id", "quote_date", "open_interest", "ltp")
    w = Window.partitionBy("instrument_id").orderBy("quote_date")
    oi = F.col("open_interest") - F.lag("open_interest").over(w)
    px = F.col("ltp") - F.lag("ltp").over(w)
    s = s.select("instrument_id", "quote_date", oi.alias("oi_change"), px.alias("price_change"))
    cls = (
        F.when((F.col("price_change") > 0) & (F.col("oi_change") > 0), "long_buildup")
        .when((F.col("price_change") < 0) & (F.col("oi_change") > 0), "short_buildup")
        .when((F.col("price_change") < 0) & (F.col("oi_change") < 0), "long_unwinding")
        .when((F.col("price_change") > 0) & (F.col("oi_change") < 0), "short_covering")
    )
    return s.withColumn("class", cls)


# --- Black-Scholes -----------------------------------------------------------

IV_LOW, IV_HIGH, IV_TOL, IV_STEPS = 0.001, 5.0, 1e-4, 100


# The normal distribution at steps of 1/512 up to nine deviations; between them a cubic is exact to 1e-13.
_STEP = 1 / 512
_GRID = np.arange(-9, 9 + _STEP, _STEP)
_CDF = np.array([0.5 * math.erfc(-x / math.sqrt(2)) for x in _GRID])


def _norm_cdf(x: np.ndarray) -> np.ndarray:
    x = np.clip(x, -9, 9 - _STEP)
    i = ((x + 9) / _STEP).astype(int)
    u = (x - _GRID[i]) / _STEP
    slope, next_slope = _STEP * _norm_pdf(_GRID[i]), _STEP * _norm_pdf(_GRID[i + 1])
    rise = _CDF[i + 1] - _CDF[i]
    return _CDF[i] + u * (slope + u * (3 * rise - 2 * slope - next_slope + u * (slope + next_slope - 2 * rise)))


def _norm_pdf(x: np.ndarray) -> np.ndarray:
    return np.exp(-0.5 * x * x) / math.sqrt(2 * math.pi)


def bs_price(s, k, t, r, vol, call):
    """Black-Scholes price of calls (``call`` true) and puts, vectorised over numpy arrays."""
    sq = vol * np.sqrt(t)
    d1 = (np.log(s / k) + (r + 0.5 * vol * vol) * t) / sq
    d2 = d1 - sq
    disc = k * np.exp(-r * t)
    c = s * _norm_cdf(d1) - disc * _norm_cdf(d2)
    p = disc * _norm_cdf(-d2) - s * _norm_cdf(-d1)
    return np.where(call, c, p)


def option_greeks(pdf: pd.DataFrame, rate: float = RATE) -> pd.DataFrame:
    """Implied volatility by bisection on (0.001, 5) and the Greeks at it, vectorised over a batch."""
    s = pdf["spot"].to_numpy(float)
    k = pdf["strike_price"].to_numpy(float)
    t = pdf["t"].to_numpy(float)
    px = pdf["ltp"].to_numpy(float)
    call = (pdf["option_type"] == "CE").to_numpy()
    ok = np.isfinite(s) & np.isfinite(k) & np.isfinite(px) & (t > 0) & (s > 0) & (k > 0)
    s_, k_, t_ = np.where(ok, s, 1.0), np.where(ok, k, 1.0), np.where(ok, t, 1.0)
    lo = np.full(len(pdf), IV_LOW)
    hi = np.full(len(pdf), IV_HIGH)
    p_lo = bs_price(s_, k_, t_, rate, lo, call)
    p_hi = bs_price(s_, k_, t_, rate, hi, call)
    bracket = ok & (px >= p_lo - IV_TOL) & (px <= p_hi + IV_TOL)
    for _ in range(IV_STEPS):
        mid = (lo + hi) / 2
        above = bs_price(s_, k_, t_, rate, mid, call) > px
        hi = np.where(above, mid, hi)
        lo = np.where(above, lo, mid)
    iv = (lo + hi) / 2
    found = bracket & (np.abs(bs_price(s_, k_, t_, rate, iv, call) - px) <= IV_TOL)
    sq = iv * np.sqrt(t_)
    d1 = (np.log(s_ / k_) + (rate + 0.5 * iv * iv) * t_) / sq
    d2 = d1 - sq
    disc = np.exp(-rate * t_)
    pdf1 = _norm_pdf(d1)
    delta = np.where(call, _norm_cdf(d1), _norm_cdf(d1) - 1)
    gamma = pdf1 / (s_ * sq)
    vega = s_ * pdf1 * np.sqrt(t_)
    decay = -s_ * pdf1 * iv / (2 * np.sqrt(t_))
    theta = np.where(call, decay - rate * k_ * disc * _norm_cdf(d2), decay + rate * k_ * disc * _norm_cdf(-d2))
    rho = np.where(call, k_ * t_ * disc * _norm_cdf(d2), -k_ * t_ * disc * _norm_cdf(-d2))

    def keep(a):
        return np.where(found, a, np.nan)

    return pd.DataFrame({
        "instrument_id": pdf["instrument_id"], "quote_date": pdf["quote_date"], "spot": pdf["spot"],
        "iv": keep(iv), "delta": keep(delta), "gamma": keep(gamma), "vega": keep(vega), "theta": keep(theta), "rho": keep(rho),
    })


RISK_SCHEMA = "instrument_id long, quote_date date, spot double, iv double, delta double, gamma double, vega double, theta double, rho double"


def option_risk_table(spark: SparkSession, root: str, rate: float = RATE) -> DataFrame:
    """Implied volatility and Black-Scholes Greeks for every daily option snapshot.

    The solver runs in Arrow batches through ``mapInPandas`` with a fixed
    number of bisection steps; it needs no grouping, so it adds no shuffle.
    """
    cat = catalog(spark, root)
    o = _options(cat).select("instrument_id", "quote_date", "underlying", "expiry_date", "strike_price", "option_type", "ltp")
    j = _with_spot(cat, o).withColumn("t", F.datediff("expiry_date", "quote_date") / 365.0)
    cols = j.select("instrument_id", "quote_date", "spot", "strike_price", "option_type", "ltp", "t")

    def run(batches):
        for pdf in batches:
            out = option_greeks(pdf, rate)
            yield out.replace({np.nan: None})

    res = cols.mapInPandas(run, RISK_SCHEMA)
    return res.select(*[F.when(~F.isnan(c), F.col(c)).alias(c) if c in ("iv", "delta", "gamma", "vega", "theta", "rho") else F.col(c) for c in res.columns])


ship_by_value(__import__(__name__, fromlist=["_"]))
