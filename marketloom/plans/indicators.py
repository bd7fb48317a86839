"""Technical indicators over merged NSE daily bars.

Framed indicators (moving averages, bands, rolling statistics) are native
window aggregates over ``rowsBetween`` frames. Recurrences (exponential and
Wilder smoothing) are not window aggregates, so they run per symbol through
``applyInPandas``; a group is one symbol's daily bars, bounded by the number
of trading days, never a share of the trade table.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.operators.sliding import sliding_drawdown
from marketloom.plans import common
from marketloom.session import ship_by_value
from marketloom.tables import catalog

BENCHMARK = "NIFTY 50"
YEAR_ROWS = 252


def _bars(spark, root, series: str | None = None) -> DataFrame:
    return common.nse_bars(catalog(spark, root), series)


def _w() -> Window:
    return Window.partitionBy("symbol").orderBy("trade_date")


def _framed(col, agg, n: int, full_col=None):
    """``agg`` over the bar and the previous ``n - 1``; null until ``n`` bars exist."""
    frame = _w().rowsBetween(-(n - 1), 0)
    count = F.count(full_col if full_col is not None else F.lit(1)).over(frame)
    return F.when(count == n, agg(col).over(frame))


SMA_LENGTHS = (5, 20, 50, 200)


def _rolling_means(df: DataFrame, specs: dict) -> DataFrame:
    """Add ``name = mean of expr over the row and the previous n - 1`` for each ``name: (expr, n)``.

    The mean skips nulls and is null until ``n`` rows exist. Each mean comes
    from running sums and non-null counts differenced ``n`` rows back, so the
    cost per symbol is linear whatever ``n`` is; a sliding frame would
    re-aggregate all ``n`` rows for every bar.
    """
    w = _w()
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn("_i", F.row_number().over(w))
    exprs = {}
    for name, (expr, _n) in specs.items():
        exprs[f"_s_{name}"] = F.sum(F.coalesce(expr, F.lit(0.0))).over(running)
        exprs[f"_c_{name}"] = F.count(expr).over(running)
    df = df.withColumns(exprs)
    out = {}
    for name, (_expr, n) in specs.items():
        total = F.col(f"_s_{name}") - F.coalesce(F.lag(f"_s_{name}", n).over(w), F.lit(0.0))
        count = F.col(f"_c_{name}") - F.coalesce(F.lag(f"_c_{name}", n).over(w), F.lit(0))
        out[name] = F.when((F.col("_i") >= n) & (count > 0), total / count)
    return df.withColumns(out).drop("_i", *exprs.keys())


def moving_averages(spark: SparkSession, root: str) -> DataFrame:
    """Simple moving averages of close with price-above-200 and golden-cross flags."""
    b = _bars(spark, root).select("symbol", "trade_date", "close")
    b = _rolling_means(b, {f"sma_{n}": (F.col("close"), n) for n in SMA_LENGTHS})
    return b.select(
        "symbol", "trade_date", *[f"sma_{n}" for n in SMA_LENGTHS],
        (F.col("close") > F.col("sma_200")).alias("above_200"), (F.col("sma_50") > F.col("sma_200")).alias("golden"),
    )


def _ema(x: np.ndarray, n: int) -> np.ndarray:
    """EMA with alpha 2/(n+1), seeded with the first value."""
    return pd.Series(x).ewm(span=n, adjust=False).mean().to_numpy()


def ema_frame(pdf: pd.DataFrame) -> pd.DataFrame:
    """EMA 12/26, MACD, signal, histogram and crossovers for one symbol's bars (one pandas group)."""
    pdf = pdf.sort_values("trade_date")
    close = pdf["close"].to_numpy(float)
    e12, e26 = _ema(close, 12), _ema(close, 26)
    macd = e12 - e26
    signal = _ema(macd, 9)
    hist = macd - signal
    prev = np.concatenate([[np.nan], hist[:-1]])
    cross = np.where((prev <= 0) & (hist > 0), "up", np.where((prev >= 0) & (hist < 0), "down", None))
    return pd.DataFrame({
        "symbol": pdf["symbol"].to_numpy(), "trade_date": pdf["trade_date"].to_numpy(),
        "ema_12": e12, "ema_26": e26, "macd": macd, "signal": signal, "hist": hist, "cross": cross,
    })


EMA_SCHEMA = "symbol string, trade_date date, ema_12 double, ema_26 double, macd double, signal double, hist double, cross string"


def ema_macd(spark: SparkSession, root: str) -> DataFrame:
    """EMA 12 and 26, MACD, its 9-bar signal, histogram and crossovers, per symbol."""
    b = _bars(spark, root).select("symbol", "trade_date", "close")
    return b.groupBy("symbol").applyInPandas(ema_frame, EMA_SCHEMA)


WILDER_N = 14


def _wilder(x: np.ndarray, n: int = WILDER_N) -> np.ndarray:
    """Wilder smoothing: the mean of the first ``n`` values, then (previous * (n - 1) + value) / n; NaN before that."""
    out = np.full(len(x), np.nan)
    if len(x) >= n:
        seeded = np.concatenate([[x[:n].mean()], x[n:]])
        smooth = pd.Series(seeded).ewm(alpha=1 / n, adjust=False).mean().to_numpy()
        # A missing value leaves no later one known.
        out[n - 1 :] = np.where(np.logical_or.accumulate(np.isnan(seeded)), np.nan, smooth)
    return out


def _true_range(high: np.ndarray, low: np.ndarray, close: np.ndarray) -> np.ndarray:
    """True range from the second bar on."""
    return np.maximum.reduce([high[1:] - low[1:], np.abs(high[1:] - close[:-1]), np.abs(low[1:] - close[:-1])])


def _share(part: np.ndarray, whole: np.ndarray, at_zero: float) -> np.ndarray:
    """``part`` in percent of ``whole``, ``at_zero`` where that is 0."""
    return np.where(whole == 0, at_zero, 100.0 * part / np.where(whole == 0, 1.0, whole))


def wilder_frame(pdf: pd.DataFrame) -> pd.DataFrame:
    """RSI and ATR with Wilder smoothing over ``WILDER_N`` bars; both start at bar n + 1."""
    pdf = pdf.sort_values("trade_date")
    high, low, close = (pdf[c].to_numpy(float) for c in ("high", "low", "close"))
    change = np.diff(close)
    gain, loss = _wilder(np.where(change > 0, change, 0.0)), _wilder(np.where(change < 0, -change, 0.0))
    rsi = np.where(loss == 0, 100.0, _share(gain, gain + loss, 100.0))
    return pd.DataFrame({
        "symbol": pdf["symbol"].to_numpy(), "trade_date": pdf["trade_date"].to_numpy(),
        "rsi_14": np.append(np.nan, rsi), "atr_14": np.append(np.nan, _wilder(_true_range(high, low, close))),
    })


def directional_frame(pdf: pd.DataFrame) -> pd.DataFrame:
    """Directional indicators and ADX of one symbol's bars, smoothed like the true range."""
    pdf = pdf.sort_values("trade_date")
    high, low, close = (pdf[c].to_numpy(float) for c in ("high", "low", "close"))
    up, down = np.diff(high), -np.diff(low)
    span = _wilder(_true_range(high, low, close))
    plus = _share(_wilder(np.where((up > down) & (up > 0), up, 0.0)), span, 0.0)
    minus = _share(_wilder(np.where((down > up) & (down > 0), down, 0.0)), span, 0.0)
    dx = _share(np.abs(plus - minus), plus + minus, 0.0)
    first = min(WILDER_N - 1, len(dx))
    adx = np.concatenate([np.full(first, np.nan), _wilder(dx[first:])])
    return pd.DataFrame({
        "symbol": pdf["symbol"].to_numpy(), "trade_date": pdf["trade_date"].to_numpy(),
        "plus_di": np.append(np.nan, plus), "minus_di": np.append(np.nan, minus), "adx_14": np.append(np.nan, adx),
    })


def wilder_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Fourteen-bar RSI and ATR with Wilder smoothing, per symbol."""
    b = _bars(spark, root).select("symbol", "trade_date", "close", "high", "low")
    out = b.groupBy("symbol").applyInPandas(wilder_frame, "symbol string, trade_date date, rsi_14 double, atr_14 double")
    return out.select("symbol", "trade_date", *[F.when(~F.isnan(c), F.col(c)).alias(c) for c in ("rsi_14", "atr_14")])


def directional_movement(spark: SparkSession, root: str) -> DataFrame:
    """Trend strength: fourteen-bar ADX and its two directional indicators, per symbol."""
    b = _bars(spark, root).select("symbol", "trade_date", "close", "high", "low")
    names = ("plus_di", "minus_di", "adx_14")
    out = b.groupBy("symbol").applyInPandas(directional_frame, "symbol string, trade_date date, plus_di double, minus_di double, adx_14 double")
    return out.select("symbol", "trade_date", *[F.when(~F.isnan(c), F.col(c)).alias(c) for c in names])


def bands_stochastic(spark: SparkSession, root: str) -> DataFrame:
    """Bollinger bands (20, 2 population deviations) with %B and width; stochastic %K (14) and %D (3)."""
    b = _bars(spark, root).select("symbol", "trade_date", "close", "high", "low")
    b = b.withColumn("mid", _framed("close", F.avg, 20)).withColumn("_sd", _framed("close", F.stddev_pop, 20))
    b = b.withColumn("upper", F.col("mid") + 2 * F.col("_sd")).withColumn("lower", F.col("mid") - 2 * F.col("_sd"))
    span = F.col("upper") - F.col("lower")
    b = b.withColumn("pct_b", F.try_divide(F.col("close") - F.col("lower"), F.when(span != 0, span)))
    b = b.withColumn("width", F.try_divide(span, F.when(F.col("mid") != 0, F.col("mid"))))
    lo14, hi14 = _framed("low", F.min, 14), _framed("high", F.max, 14)
    rng = hi14 - lo14
    b = b.withColumn("k", F.try_divide(F.col("close") - lo14, F.when(rng != 0, rng)) * 100)
    b = b.withColumn("d", _framed("k", F.avg, 3, full_col="k"))
    return b.select("symbol", "trade_date", "mid", "upper", "lower", "pct_b", "width", "k", "d")


def volume_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Rolling mean volumes, spikes above twice the 30-bar mean, and delivery percentage."""
    b = _bars(spark, root, "EQ").select("symbol", "trade_date", "volume", "delivery_qty")
    b = b.withColumn("delivery_pct", F.try_divide(F.col("delivery_qty").cast("double"), F.when(F.col("volume") != 0, F.col("volume"))) * 100)
    specs = {f"avg_vol_{n}": (F.col("volume").cast("double"), n) for n in (5, 30, 90)}
    specs["avg_delivery_pct_30"] = (F.col("delivery_pct"), 30)
    b = _rolling_means(b, specs)
    return b.select(
        "symbol", "trade_date", "avg_vol_5", "avg_vol_30", "avg_vol_90",
        (F.col("volume") > 2 * F.col("avg_vol_30")).alias("spike"), "delivery_pct", "avg_delivery_pct_30",
    )


def _returns(bars: DataFrame) -> DataFrame:
    return bars.withColumn("r", F.try_divide("close", F.lag("close").over(_w())) - 1)


def _window_sums(df: DataFrame, cols: dict, n: int) -> DataFrame:
    """Sums of each expression over the row and the previous ``n - 1``, with the row index.

    Running sums over an unbounded-preceding frame cost one pass per symbol;
    the sum over the last ``n`` rows is the running sum minus its value
    ``n`` rows earlier. A sliding frame would re-aggregate all ``n`` rows for
    every bar instead.
    """
    w = _w()
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn("_i", F.row_number().over(w))
    for name, expr in cols.items():
        df = df.withColumn(f"_c_{name}", F.sum(expr).over(running))
    for name in cols:
        df = df.withColumn(name, F.col(f"_c_{name}") - F.coalesce(F.lag(f"_c_{name}", n).over(w), F.lit(0.0)))
    return df.drop(*[f"_c_{name}" for name in cols])


def rolling_beta(spark: SparkSession, root: str, n: int = YEAR_ROWS) -> DataFrame:
    """Rolling beta, correlation, R² and annualised alpha of each stock against the benchmark index.

    Returns are paired on dates both series trade. The benchmark is one index
    series, a row per trading day, so the pairing join is sized by the
    calendar, not by the stock table. Windowed moments come from differenced
    running sums, linear in the bars per symbol.
    """
    b = _bars(spark, root).select("symbol", "series", "trade_date", "close")
    r = _returns(b)
    stocks = r.where(F.col("series") == "EQ").select("symbol", "trade_date", "r")
    bench = r.where(F.col("symbol") == BENCHMARK).select("trade_date", F.col("r").alias("rb"))
    pairs = stocks.join(bench.where(F.col("rb").isNotNull()), "trade_date").where(F.col("r").isNotNull())
    m = _window_sums(pairs, {"sx": F.col("r"), "sy": F.col("rb"), "sxx": F.col("r") * F.col("r"),
                             "syy": F.col("rb") * F.col("rb"), "sxy": F.col("r") * F.col("rb")}, n)
    full = F.col("_i") >= n
    cov = (F.col("sxy") - F.col("sx") * F.col("sy") / n) / (n - 1)
    var_b = (F.col("syy") - F.col("sy") * F.col("sy") / n) / (n - 1)
    var_s = (F.col("sxx") - F.col("sx") * F.col("sx") / n) / (n - 1)
    m = m.select("symbol", "trade_date", cov.alias("_cov"), var_b.alias("_vb"), var_s.alias("_vs"), full.alias("_full"),
                 (F.col("sx") / n).alias("_mx"), (F.col("sy") / n).alias("_my"), (F.col("syy") / n).alias("_myy"))
    # A constant index leaves only rounding noise in the differenced sums.
    ok = F.col("_full") & (F.col("_vb") > 1e-12 * F.col("_myy"))
    beta = F.when(ok, F.col("_cov") / F.col("_vb"))
    corr = F.when(ok & (F.col("_vs") > 0), F.col("_cov") / F.sqrt(F.col("_vb") * F.col("_vs")))
    alpha = F.when(ok, (F.col("_mx") - beta * F.col("_my")) * YEAR_ROWS)
    return m.select("symbol", "trade_date", beta.alias("beta"), corr.alias("corr"), (corr * corr).alias("r2"), alpha.alias("alpha_ann"))


def volatility_history(spark: SparkSession, root: str) -> DataFrame:
    """Annualised rolling volatility (30, 90, 252 returns), downside deviation and one-year maximum drawdown."""
    b = _bars(spark, root).select("symbol", "trade_date", "close")
    b = _returns(b)
    ann = math.sqrt(YEAR_ROWS)
    for n in (30, 90, 252):
        b = b.withColumn(f"vol_{n}", _framed("r", F.stddev_samp, n, full_col="r") * ann)
    down = F.pow(F.least(F.col("r"), F.lit(0.0)), 2)
    b = b.withColumn("downside_252", F.sqrt(_framed(down, F.avg, 252, full_col="r")) * ann)
    b = sliding_drawdown(b, "symbol", "trade_date", YEAR_ROWS, "close")
    return b.select("symbol", "trade_date", F.col("r").alias("ret"), "vol_30", "vol_90", "vol_252", "downside_252", F.col("drawdown").alias("mdd_252"))


def support_resistance(spark: SparkSession, root: str, swing: int = 20) -> DataFrame:
    """Floor pivots from the previous bar, swing extremes of the previous 20 bars and Fibonacci levels."""
    b = _bars(spark, root).select("symbol", "trade_date", "high", "low", "close")
    w = _w()
    h, l, c = F.lag("high").over(w), F.lag("low").over(w), F.lag("close").over(w)
    b = b.withColumn("_h", h).withColumn("_l", l).withColumn("_c", c)
    p = (F.col("_h") + F.col("_l") + F.col("_c")) / 3
    b = b.withColumn("pivot", p)
    prev = w.rowsBetween(-swing, -1)
    full = F.count(F.lit(1)).over(prev) == swing
    b = b.withColumn("swing_high", F.when(full, F.max("high").over(prev))).withColumn("swing_low", F.when(full, F.min("low").over(prev)))
    rng = F.col("swing_high") - F.col("swing_low")
    H, L = F.col("_h"), F.col("_l")
    pv = F.col("pivot")
    return b.select(
        "symbol", "trade_date", "pivot",
        (2 * pv - L).alias("r1"), (2 * pv - H).alias("s1"), (pv + (H - L)).alias("r2"), (pv - (H - L)).alias("s2"),
        (H + 2 * (pv - L)).alias("r3"), (L - 2 * (H - pv)).alias("s3"),
        "swing_high", "swing_low", (F.col("swing_high") - 0.382 * rng).alias("fib_382"), (F.col("swing_high") - 0.618 * rng).alias("fib_618"),
    )


ship_by_value(__import__(__name__, fromlist=["_"]))
