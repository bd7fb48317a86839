"""Mutual-fund analytics over the NAV history and month-end portfolios.

Every per-scheme window is bounded by the scheme's own trading history (one
row per NAV date), so partitioning by scheme never concentrates more than one
fund's series in a task, however many funds there are.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.functions import cleaning as C
from marketloom.operators.asof import asof_backward
from marketloom.plans import common
from marketloom.plans.reference import index_weights, nse_master
from marketloom.session import ship_by_value
from marketloom.tables import catalog

BENCHMARK = "NIFTY 50"
RISK_FREE = 0.07
YEAR_ROWS = 252


def _navs(spark, root, cols=None) -> DataFrame:
    return common.latest_navs(catalog(spark, root), cols)


def _by_scheme() -> Window:
    return Window.partitionBy("scheme_code").orderBy("nav_date")


def nav_daily_series(spark: SparkSession, root: str) -> DataFrame:
    """Every calendar day of each scheme's history; gaps carry the last NAV forward.

    A carried day repeats the previous NAV, so its change is zero; a day with a
    published NAV changes against the previous published NAV.
    """
    nav = _navs(spark, root, ["nav", "nav_id", "loaded_at"]).select("scheme_code", "nav_date", "nav")
    w = _by_scheme()
    nav = nav.withColumn("_next", F.lead("nav_date").over(w)).withColumn("_prev", F.lag("nav").over(w))
    days = F.sequence(F.col("nav_date"), F.coalesce(F.date_sub("_next", 1), F.col("nav_date")))
    ex = nav.select("scheme_code", "nav", "nav_date", "_prev", F.explode(days).alias("date"))
    carried = F.col("date") > F.col("nav_date")
    change = F.when(carried, F.lit(0.0)).otherwise(F.col("nav") - F.col("_prev"))
    pct = F.when(carried, F.lit(0.0)).otherwise(F.try_divide(F.col("nav") - F.col("_prev"), F.when(F.col("_prev") != 0, F.col("_prev"))) * 100)
    return ex.select("scheme_code", "date", "nav", carried.alias("is_carried_forward"), change.alias("change"), pct.alias("change_pct"))


RETURN_LAGS = (5, 22, 66, 132, 252)
CAGR_LAGS = {"cagr_3y": 756, "cagr_5y": 1260}


def _with_returns(nav: DataFrame) -> DataFrame:
    w = _by_scheme()
    out = nav
    for n in RETURN_LAGS:
        out = out.withColumn(f"ret_{n}", (F.try_divide(F.col("nav"), F.lag("nav", n).over(w)) - 1) * 100)
    for name, n in CAGR_LAGS.items():
        ratio = F.try_divide(F.col("nav"), F.lag("nav", n).over(w))
        out = out.withColumn(name, (F.pow(ratio, YEAR_ROWS / n) - 1) * 100)
    return out


def scheme_returns(spark: SparkSession, root: str) -> DataFrame:
    """Every scheme's point-to-point returns and CAGRs on the newest NAV date of the table."""
    nav = _navs(spark, root, ["nav", "nav_id", "loaded_at", "category"])
    rets = _with_returns(nav)
    # Merging deliveries keeps every (scheme, date), so the newest date is read
    # from the raw table: one pruned column and a map-side max, not a second merge.
    latest = catalog(spark, root).nav_history.agg(F.max("nav_date").alias("_d"))
    # A global aggregate is exactly one row.
    return rets.join(F.broadcast(latest), rets.nav_date == latest._d).drop("_d")


def fund_returns(spark: SparkSession, root: str) -> DataFrame:
    """Point-to-point returns over row lags and CAGR over 756 and 1260 rows, on the table's newest date."""
    r = scheme_returns(spark, root)
    return r.select("scheme_code", "nav_date", *[f"ret_{n}" for n in RETURN_LAGS], *CAGR_LAGS)


def rolling_returns(spark: SparkSession, root: str, rows: int = YEAR_ROWS) -> DataFrame:
    """Distribution of every rolling ``rows``-row return per scheme."""
    nav = _navs(spark, root, ["nav", "nav_id", "loaded_at"])
    r = nav.withColumn("r", (F.try_divide(F.col("nav"), F.lag("nav", rows).over(_by_scheme())) - 1) * 100).where(F.col("r").isNotNull())
    return r.groupBy("scheme_code").agg(
        F.count("*").alias("n"),
        F.avg("r").alias("mean"),
        F.percentile("r", 0.5).alias("median"),
        F.min("r").alias("min"),
        F.max("r").alias("max"),
        (F.avg(F.when(F.col("r") > 0, 1.0).otherwise(0.0)) * 100).alias("pct_positive"),
    )


def _yearly_rates(days: pd.Series, amounts: pd.Series) -> pd.Series:
    """The rate of each plan; all plans of a batch halve their brackets together."""
    rates = np.full(len(days), np.nan)
    size = np.array([0 if d is None else len(d) for d in days], dtype=np.int64)
    some = np.flatnonzero(size)
    if not len(some):
        return pd.Series(rates)
    size = size[some]
    first = np.cumsum(size) - size
    day, amount = np.concatenate(days.iloc[some].to_list()), np.concatenate(amounts.iloc[some].to_list())
    years = (np.repeat(day[first + size - 1], size) - day) / 365.0

    def npv(log_rate):
        return np.add.reduceat(amount * np.exp(np.repeat(log_rate, size) * years), first)

    lo, hi = np.full(len(some), -700.0), np.full(len(some), 700.0)
    with np.errstate(over="ignore", invalid="ignore"):
        solvable = (npv(lo) > 0) & (npv(hi) < 0)
        for _ in range(200):
            mid = (lo + hi) / 2
            above = npv(mid) > 0
            lo, hi = np.where(above, mid, lo), np.where(above, hi, mid)
    rates[some] = np.where(solvable, np.expm1((lo + hi) / 2), np.nan)
    return pd.Series(rates)


def _xirr(flows: F.Column) -> F.Column:
    """Annual rate r with sum(cf * (1 + r) ** (-days / 365)) = 0, by bisection on log(1 + r).

    ``flows`` is an array of (days, cf) from the first flow, the last one at
    its end. The bracket spans every rate that a double can hold. Flows are
    compounded to the last day, which has the same root and can't overflow at
    low rates. Null when no rate solves it, for instance if all is lost.
    """
    return F.pandas_udf(_yearly_rates, "double")(flows["days"], flows["cf"])


def sip_returns(
    spark: SparkSession, root: str, amount: float = 5000.0, start: str = "2023-01-01", end: str = "2025-12-01"
) -> DataFrame:
    """Monthly instalment plan in every scheme: units, value, gain and XIRR.

    Each instalment buys at the first NAV on or after its date; the plan is
    valued at the scheme's latest NAV.
    """
    from marketloom.operators.asof import asof_forward

    nav = _navs(spark, root, ["nav", "nav_id", "loaded_at"]).select("scheme_code", "nav_date", "nav")
    schemes = nav.select("scheme_code").distinct()
    dates = F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"), F.expr("INTERVAL 1 MONTH"))
    inst = schemes.select("scheme_code", F.explode(dates).alias("inst_date"))
    bought = asof_forward(inst, nav, ["scheme_code"], "inst_date", "nav_date", ["nav_date", "nav"], inclusive=True, prefix="buy_")
    bought = bought.where(F.col("buy_nav").isNotNull() & (F.col("buy_nav") != 0)).withColumn("units", amount / F.col("buy_nav"))
    last = nav.groupBy("scheme_code").agg(F.max_by("nav", "nav_date").alias("last_nav"), F.max("nav_date").alias("last_date"))
    g = bought.groupBy("scheme_code").agg(
        F.count("*").alias("instalments"),
        F.sum("units").alias("units"),
        F.collect_list(F.struct("buy_nav_date", F.lit(-amount).alias("cf"))).alias("_buys"),
        F.min("buy_nav_date").alias("_first"),
    ).join(last, "scheme_code")
    value = F.col("units") * F.col("last_nav")
    invested = F.col("instalments") * amount
    flows = F.concat(
        F.transform("_buys", lambda b: F.struct(F.datediff(b["buy_nav_date"], F.col("_first")).cast("double").alias("days"), b["cf"].alias("cf"))),
        F.array(F.struct(F.datediff("last_date", "_first").cast("double").alias("days"), value.alias("cf"))),
    )
    return g.select(
        "scheme_code", "instalments", invested.cast("double").alias("invested"), "units", value.alias("value"),
        ((value / invested - 1) * 100).alias("gain_pct"), _xirr(flows).alias("xirr"),
    )


def fund_risk(spark: SparkSession, root: str, rows: int = 757, rf: float = RISK_FREE) -> DataFrame:
    """Volatility, Sharpe, Sortino, downside deviation, maximum drawdown and historical VaR over the last ``rows`` NAVs."""
    nav = _navs(spark, root, ["nav", "nav_id", "loaded_at"]).select("scheme_code", "nav_date", "nav")
    recent = nav.withColumn("_rn", F.row_number().over(Window.partitionBy("scheme_code").orderBy(F.desc("nav_date"))))
    recent = recent.where(F.col("_rn") <= rows)
    w = _by_scheme()
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    r = recent.withColumn("r", F.try_divide("nav", F.lag("nav").over(w)) - 1).withColumn("dd", F.try_divide("nav", F.max("nav").over(run)) - 1)
    g = r.groupBy("scheme_code").agg(
        F.count("*").alias("_n"),
        F.avg("r").alias("_mean"),
        F.stddev_samp("r").alias("_sd"),
        F.avg(F.when(F.col("r").isNotNull(), F.pow(F.least(F.col("r"), F.lit(0.0)), 2))).alias("_dsq"),
        F.min("dd").alias("mdd"),
        F.min_by("nav_date", F.struct("dd", "nav_date")).alias("mdd_date"),
        F.percentile("r", 0.05).alias("_p5"),
    ).where(F.col("_n") >= rows)
    ann = math.sqrt(YEAR_ROWS)
    vol = F.col("_sd") * ann
    downside = F.sqrt("_dsq") * ann
    excess = F.col("_mean") * YEAR_ROWS - rf
    return g.select(
        "scheme_code", vol.alias("vol"), F.try_divide(excess, F.when(vol != 0, vol)).alias("sharpe"), downside.alias("downside"),
        F.try_divide(excess, F.when(downside != 0, downside)).alias("sortino"), "mdd", "mdd_date", (-F.col("_p5")).alias("var_95"),
    )


def _benchmark_bars(cat, symbol: str = BENCHMARK) -> DataFrame:
    return common.merged_bars(cat).where((F.col("symbol") == symbol) & (F.col("exchange") == "NSE")).select("symbol", "trade_date", "close")


def benchmark_returns(cat, symbol: str = BENCHMARK) -> DataFrame:
    """Daily simple returns of one index, each against its own previous bar."""
    w = Window.partitionBy("symbol").orderBy("trade_date")
    b = _benchmark_bars(cat, symbol)
    return b.select(F.col("trade_date").alias("nav_date"), (F.try_divide("close", F.lag("close").over(w)) - 1).alias("rb"))


def benchmark_close_by_day(cat, symbol: str = BENCHMARK) -> DataFrame:
    """The index close in force on every NAV date: the last bar on or before it.

    One row per date, so the table is bounded by the calendar, not by the data
    volume, and joins by date equality.
    """
    days = cat.nav_history.select(F.lit(symbol).alias("symbol"), F.col("nav_date").alias("date")).distinct()
    return asof_backward(days, _benchmark_bars(cat, symbol), ["symbol"], "date", "trade_date", ["close"]).select("date", "close")


def _return_pairs(spark: SparkSession, root: str, pairs: int) -> DataFrame:
    """Each scheme's last ``pairs`` daily returns (r) with the index's returns (rb) of the same days."""
    cat = catalog(spark, root)
    nav = common.latest_navs(cat, ["nav", "nav_id", "loaded_at"]).select("scheme_code", "nav_date", "nav")
    r = nav.withColumn("r", F.try_divide("nav", F.lag("nav").over(_by_scheme())) - 1).where(F.col("r").isNotNull())
    j = r.join(benchmark_returns(cat).where(F.col("rb").isNotNull()), "nav_date")
    j = j.withColumn("_rn", F.row_number().over(Window.partitionBy("scheme_code").orderBy(F.desc("nav_date")))).where(F.col("_rn") <= pairs)
    return j.select("scheme_code", "r", "rb")


ALPHA_PAIRS = 756


def fund_alpha_test(spark: SparkSession, root: str, pairs: int = ALPHA_PAIRS) -> DataFrame:
    """Whether each scheme's alpha differs from chance, and its beta on days when the index rises or falls.

    Alpha is the intercept of a least-squares line through the daily return pairs.
    Its t statistic is divided by the standard error; the p value is two-sided, from the normal
    distribution. Schemes with fewer pairs are left out.
    """
    own = Window.partitionBy("scheme_code")
    fitted = _return_pairs(spark, root, pairs).select(
        "*",
        F.count("*").over(own).alias("n"),
        F.regr_slope("r", "rb").over(own).alias("slope"),
        F.avg("r").over(own).alias("mean_r"),
        F.avg("rb").over(own).alias("mean_rb"),
    )
    # From deviations, not from sums of squares, whose difference would lose the digits of a close fit.
    residual = (F.col("r") - F.col("mean_r")) - F.col("slope") * (F.col("rb") - F.col("mean_rb"))
    rises, falls = F.col("rb") > 0, F.col("rb") < 0
    g = fitted.where(F.col("n") >= pairs).groupBy("scheme_code", "n", "slope", "mean_r", "mean_rb").agg(
        F.sum(residual * residual).alias("sse"),
        F.sum(F.pow(F.col("rb") - F.col("mean_rb"), 2)).alias("sxx"),
        F.regr_slope(F.when(rises, F.col("r")), F.when(rises, F.col("rb"))).alias("upside_beta"),
        F.regr_slope(F.when(falls, F.col("r")), F.when(falls, F.col("rb"))).alias("downside_beta"),
    )
    alpha = F.col("mean_r") - F.col("slope") * F.col("mean_rb")
    error = F.sqrt(F.col("sse") / (F.col("n") - 2) * (1 / F.col("n") + F.try_divide(F.pow("mean_rb", F.lit(2)), F.col("sxx"))))
    t = F.try_divide(alpha, F.when(error != 0, error))

    def two_sided(values: pd.Series) -> pd.Series:
        return values.map(lambda x: math.erfc(abs(x) / math.sqrt(2)), na_action="ignore")

    p = F.pandas_udf(two_sided, "double")  # for one number of each scheme
    g = g.select("scheme_code", t.alias("alpha_t_stat"), "upside_beta", "downside_beta")
    return g.select("scheme_code", "alpha_t_stat", p("alpha_t_stat").alias("alpha_p_value"), "upside_beta", "downside_beta")


def fund_regression(spark: SparkSession, root: str, pairs: int = ALPHA_PAIRS) -> DataFrame:
    """Beta, alpha, R², tracking error and information ratio of each scheme against the benchmark index.

    The benchmark is one index series, bounded by the number of trading days,
    so it is broadcast to the schemes.
    """
    g = _return_pairs(spark, root, pairs).groupBy("scheme_code").agg(
        F.count("*").alias("_n"),
        F.covar_samp("r", "rb").alias("_cov"),
        F.var_samp("rb").alias("_var"),
        F.avg("r").alias("_mr"),
        F.avg("rb").alias("_mb"),
        F.corr("r", "rb").alias("_corr"),
        F.stddev_samp(F.col("r") - F.col("rb")).alias("_te"),
        F.avg(F.col("r") - F.col("rb")).alias("_ma"),
    ).where(F.col("_n") >= pairs)
    beta = F.try_divide(F.col("_cov"), F.when(F.col("_var") != 0, F.col("_var")))
    te = F.col("_te") * math.sqrt(YEAR_ROWS)
    return g.select(
        "scheme_code", beta.alias("beta"), ((F.col("_mr") - beta * F.col("_mb")) * YEAR_ROWS).alias("alpha_ann"),
        (F.col("_corr") * F.col("_corr")).alias("r2"), te.alias("tracking_error"),
        F.try_divide(F.col("_ma") * YEAR_ROWS, F.when(te != 0, te)).alias("info_ratio"),
    )


def fund_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Portfolio weights per scheme and month by instrument type and by equity sector."""
    h = catalog(spark, root).fund_holdings.select("scheme_code", "as_of_month", "instrument_type", "sector", "weight_pct")
    by_type = h.select("scheme_code", "as_of_month", F.lit("type").alias("dimension"), F.col("instrument_type").alias("bucket"), "weight_pct")
    by_sector = h.where(F.col("instrument_type") == "Equity").select(
        "scheme_code", "as_of_month", F.lit("sector").alias("dimension"), F.col("sector").alias("bucket"), "weight_pct"
    )
    return by_type.unionByName(by_sector).groupBy("scheme_code", "as_of_month", "dimension", "bucket").agg(F.sum("weight_pct").alias("weight"))


def fund_active_share(spark: SparkSession, root: str, index: str = BENCHMARK) -> DataFrame:
    """How far each scheme's stocks differ from the index every month: active share, and overweight by sector.

    Weights are shares of the scheme's stocks. A stock that one side lacks weighs 0 there. Only held stocks meet
    the index's members one by one; the members that a scheme lacks count through the index's sector sums.
    """
    cat, month = catalog(spark, root), ["scheme_code", "as_of_month"]
    held = cat.fund_holdings.where((F.col("instrument_type") == "Equity") & F.col("symbol").isNotNull())
    held = held.groupBy(*month, "symbol").agg(F.sum("weight_pct").alias("w"))
    held = held.withColumn("total", F.sum("w").over(Window.partitionBy(*month))).where("total > 0")
    members = index_weights(spark, root).where(F.col("index_name") == index)
    members = members.select(F.col("as_of").alias("as_of_month"), "symbol", F.col("share_pct").alias("b"))
    sectors = nse_master(cat).select("symbol", C.sector(F.col("sector")).alias("sector"))
    by_sector = members.join(sectors, "symbol", "left").groupBy("as_of_month", "sector").agg(F.sum("b").alias("b"))

    fund = held.select(*month, "symbol", (F.col("w") / F.col("total") * 100).alias("f")).join(members, ["as_of_month", "symbol"], "left")
    both = F.coalesce("b", F.lit(0.0))
    # What a held stock adds to the difference beyond the whole weight of the index, which comes from the sector sums.
    fund = fund.join(sectors, "symbol", "left").select(*month, "sector", "f", F.lit(0.0).alias("b"), (F.abs(F.col("f") - both) - both).alias("gap"))
    months = held.select(*month).distinct()
    whole = months.join(by_sector, "as_of_month").select(*month, "sector", F.lit(0.0).alias("f"), "b", F.col("b").alias("gap"))
    sums = fund.join(by_sector.select("as_of_month").distinct(), "as_of_month", "left_semi").unionByName(whole)
    sums = sums.groupBy(*month, "sector").agg(F.sum("f").alias("weight_pct"), F.sum("b").alias("benchmark_sector_weight_pct"), F.sum("gap").alias("gap"))
    return sums.select(
        *month,
        "sector",
        "weight_pct",
        "benchmark_sector_weight_pct",
        (F.col("weight_pct") - F.col("benchmark_sector_weight_pct")).alias("overweight_pct"),
        (F.sum("gap").over(Window.partitionBy(*month)) / 2).alias("active_share_pct"),
    )


def top_holdings(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` largest holdings by weight per scheme and month; ties to the lower holding id."""
    h = catalog(spark, root).fund_holdings.select("scheme_code", "as_of_month", "holding_id", "instrument_name", "weight_pct")
    w = Window.partitionBy("scheme_code", "as_of_month").orderBy(F.desc("weight_pct"), "holding_id")
    return h.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).select(
        "scheme_code", "as_of_month", "rank", "holding_id", "instrument_name", "weight_pct"
    )


HIGH_GRADE = ["SOV", "AAA", "A1+"]


def debt_profile(spark: SparkSession, root: str) -> DataFrame:
    """Weighted duration, yield, maturity and top-grade share of each scheme's debt book per month."""
    h = catalog(spark, root).fund_holdings.where(F.col("instrument_type").isin("Debt", "Money Market"))
    w = F.col("weight_pct")

    def wavg(x):
        return F.try_divide(F.sum(w * x), F.sum(F.when(x.isNotNull(), w)))

    years = F.datediff("maturity_date", "as_of_month") / 365.0
    g = h.groupBy("scheme_code", "as_of_month").agg(
        F.sum(w).alias("debt_weight"),
        wavg(F.col("mod_duration")).alias("w_duration"),
        wavg(F.col("ytm_pct")).alias("w_ytm"),
        wavg(years).alias("w_maturity_years"),
        F.sum(F.when(F.col("rating").isin(HIGH_GRADE), w).otherwise(0.0)).alias("_hg"),
    )
    return g.select(
        "scheme_code", "as_of_month", "debt_weight", "w_duration", "w_ytm", "w_maturity_years",
        (F.try_divide(F.col("_hg"), F.when(F.col("debt_weight") != 0, F.col("debt_weight"))) * 100).alias("sov_aaa_pct"),
    )


def category_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Rank of each scheme's one-year return within its category (1 = best), with percentile."""
    r = scheme_returns(spark, root).where(F.col("ret_252").isNotNull()).select("scheme_code", "category", "ret_252")
    w = Window.partitionBy("category")
    ranked = r.withColumn("rank", F.rank().over(w.orderBy(F.desc("ret_252")))).withColumn("size", F.count("*").over(w)).withColumn(
        "category_mean", F.avg("ret_252").over(w)
    )
    pct = F.when(F.col("size") == 1, F.lit(0.0)).otherwise((F.col("rank") - 1) / (F.col("size") - 1))
    return ranked.select("scheme_code", "category", "ret_252", F.col("rank").cast("int"), "size", "category_mean", pct.alias("percentile"))


def _latest_scheme_rows(spark, root) -> DataFrame:
    from marketloom.operators.merge import latest_by

    nav = _navs(spark, root, ["nav", "nav_id", "loaded_at", "amc_name", "category", "scheme_name"])
    return latest_by(nav, ["scheme_code"], ["nav_date"])


def fund_house_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Scheme counts by fund house and category, with per-house subtotals and a total."""
    s = _latest_scheme_rows(spark, root).select("scheme_code", F.upper(F.trim("amc_name")).alias("amc"), "category")
    return s.rollup("amc", "category").agg(F.count_distinct("scheme_code").alias("schemes"))


def nav_jump_flags(spark: SparkSession, root: str, threshold: float = 0.20) -> DataFrame:
    """Equity and hybrid schemes whose NAV moves more than ``threshold`` in one day."""
    nav = _navs(spark, root, ["nav", "nav_id", "loaded_at", "category"])
    r = nav.withColumn("prev_nav", F.lag("nav").over(_by_scheme()))
    r = r.where(F.col("category").contains("Equity") | F.col("category").contains("Hybrid"))
    ratio = F.try_divide(F.col("nav"), F.when(F.col("prev_nav") != 0, F.col("prev_nav")))
    return r.where(F.abs(ratio - 1) > threshold).select("scheme_code", "nav_date", "prev_nav", "nav", ((ratio - 1) * 100).alias("change_pct"))


def list_funds(spark: SparkSession, root: str, amc: str = "saraswati mutual fund", category: str | None = None, cursor: int = 0, limit: int = 100) -> DataFrame:
    """Latest NAV per scheme of one fund house (case-insensitive, no wildcards), paged by row id.

    The cursor applies before the latest-row choice, as the listing API does.
    """
    from marketloom.operators.merge import earliest_by

    limit = max(1, min(limit, 1000))
    n = catalog(spark, root).nav_history.where((F.col("nav_id") > cursor) & (F.lower("amc_name") == amc.lower()))
    if category is not None:
        n = n.where(F.col("category") == category)
    n = n.select("nav_id", "scheme_code", "scheme_name", "amc_name", "nav", "nav_date")
    best = earliest_by(n.withColumn("_neg", -F.datediff("nav_date", F.lit("1970-01-01"))), ["scheme_code"], ["_neg", "nav_id"])
    return best.orderBy("nav_id").limit(limit).select("nav_id", "scheme_code", "scheme_name", "amc_name", "nav", "nav_date")


def fund_counts(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The ``n`` fund houses with most NAV rows, and the table's total row count."""
    per_amc = catalog(spark, root).nav_history.groupBy("amc_name").agg(F.count("*").alias("rows"))
    # One row per fund house, so the total over them is a small window.
    per_amc = per_amc.withColumn("total_rows", F.sum("rows").over(Window.partitionBy(F.lit(1))))
    top = per_amc.where(F.col("amc_name").isNotNull()).orderBy(F.desc("rows"), "amc_name").limit(n)
    return top.select("amc_name", "rows", "total_rows")


def nav_series_page(spark: SparkSession, root: str, end: str = "2025-12-31", days: int = 365, limit: int = 365) -> DataFrame:
    """NAV history of every scheme over ``days`` days to ``end``, newest first, at most ``limit`` rows each."""
    limit = max(1, min(limit, 3650))
    end_d = F.lit(end).cast("date")
    nav = _navs(spark, root, ["nav", "nav_id", "loaded_at"]).where(F.col("nav_date").between(F.date_sub(end_d, days), end_d))
    w = Window.partitionBy("scheme_code").orderBy(F.desc("nav_date"))
    return nav.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= limit).select("scheme_code", "nav_date", "nav")


LOOKBACKS = {"1m": 22, "3m": 66, "6m": 132, "1y": 252, "3y": 756}


def fund_performance(spark: SparkSession, root: str) -> DataFrame:
    """Lookback returns of each scheme on its latest NAV date against the benchmark and the category mean.

    The benchmark return spans the same two dates, each taken at the last
    index close on or before it (a backward as-of join).
    """
    cat = catalog(spark, root)
    nav = common.latest_navs(cat, ["nav", "nav_id", "loaded_at", "category"])
    w = _by_scheme()
    for name, n in LOOKBACKS.items():
        nav = nav.withColumn(f"_d_{name}", F.lag("nav_date", n).over(w)).withColumn(f"_n_{name}", F.lag("nav", n).over(w))
    last = nav.withColumn("_rn", F.row_number().over(Window.partitionBy("scheme_code").orderBy(F.desc("nav_date")))).where("_rn = 1")
    long = last.select(
        "scheme_code", "category", F.col("nav_date").alias("end_date"), F.col("nav").alias("end_nav"),
        F.explode(F.array(*[F.struct(F.lit(k).alias("lookback"), F.col(f"_d_{k}").alias("start_date"), F.col(f"_n_{k}").alias("start_nav")) for k in LOOKBACKS])).alias("l"),
    ).select("*", "l.*").drop("l").where(F.col("start_date").isNotNull())
    bench = benchmark_close_by_day(cat)
    j = long.join(bench.select(F.col("date").alias("end_date"), F.col("close").alias("b_end_close")), "end_date", "left")
    j = j.join(bench.select(F.col("date").alias("start_date"), F.col("close").alias("b_start_close")), "start_date", "left")
    fund = (F.try_divide("end_nav", "start_nav") - 1) * 100
    bret = (F.try_divide("b_end_close", "b_start_close") - 1) * 100
    out = j.select("scheme_code", "category", "lookback", "start_date", "end_date", fund.alias("fund_return"), bret.alias("benchmark_return"))
    cw = Window.partitionBy("category", "lookback")
    return out.withColumn("excess_return", F.col("fund_return") - F.col("benchmark_return")).withColumn(
        "category_avg", F.avg("fund_return").over(cw)
    )


def fund_calendar_returns(spark: SparkSession, root: str) -> DataFrame:
    """Return of every scheme in each calendar month (grain M) and year (Y), beside the benchmark's over the same dates.

    A period starts from the scheme's last NAV before it; the first one has no
    return. Years are built from the months, so NAVs are grouped once.
    """
    cat = catalog(spark, root)
    nav = common.latest_navs(cat, ["nav", "nav_id", "loaded_at"])
    months = nav.groupBy("scheme_code", F.trunc("nav_date", "month").alias("month")).agg(
        F.max("nav_date").alias("nav_date"), F.max_by("nav", "nav_date").alias("nav"), F.min_by("nav", "nav_date").alias("first_nav")
    )
    grains = F.array(
        F.struct(F.lit("M").alias("grain"), F.col("month").alias("period_start")),
        F.struct(F.lit("Y").alias("grain"), F.trunc("month", "year").alias("period_start")),
    )
    long = months.select("scheme_code", "month", "nav_date", "nav", "first_nav", F.explode(grains).alias("g")).select("*", "g.*")
    ends = long.groupBy("scheme_code", "grain", "period_start").agg(
        F.max("nav_date").alias("nav_date"), F.max_by("nav", "nav_date").alias("nav"), F.min_by("first_nav", "month").alias("first_nav")
    )
    w = Window.partitionBy("scheme_code", "grain").orderBy("period_start")
    ends = ends.select(
        "*",
        F.lag("nav").over(w).alias("before_nav"),
        F.lag("nav_date").over(w).alias("before_date"),
        F.first("first_nav").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("start_nav"),
    )
    bench = benchmark_close_by_day(cat)
    ends = ends.join(bench.select(F.col("date").alias("nav_date"), F.col("close").alias("index_now")), "nav_date", "left")
    ends = ends.join(bench.select(F.col("date").alias("before_date"), F.col("close").alias("index_before")), "before_date", "left")

    def pct(now: str, before: str) -> F.Column:
        return (F.try_divide(now, before) - 1) * 100

    own, index = pct("nav", "before_nav"), pct("index_now", "index_before")
    return ends.select(
        "scheme_code", "grain", "period_start", "nav_date", "nav", own.alias("return_pct"), pct("nav", "start_nav").alias("cumulative_pct"),
        index.alias("benchmark_pct"), (own - index).alias("excess_pct"),
    )


def fund_flows(spark: SparkSession, root: str) -> DataFrame:
    """Monthly assets, growth, and the split of the change into net flows and market returns.

    Assets are the month-end portfolio's market value; the market effect is
    the previous assets grown by the month's NAV return, and the rest of the
    change is net flow.
    """
    cat = catalog(spark, root)
    aum = cat.fund_holdings.groupBy("scheme_code", "as_of_month").agg(F.sum("market_value_cr").alias("aum_cr"))
    nav = common.latest_navs(cat, ["nav", "nav_id", "loaded_at"])
    month_nav = nav.groupBy("scheme_code", F.last_day("nav_date").alias("as_of_month")).agg(F.max_by("nav", "nav_date").alias("month_nav"))
    j = aum.join(month_nav, ["scheme_code", "as_of_month"], "left")
    w = Window.partitionBy("scheme_code").orderBy("as_of_month")
    j = j.withColumn("prev_aum_cr", F.lag("aum_cr").over(w)).withColumn("_prev_nav", F.lag("month_nav").over(w))
    ret = F.try_divide("month_nav", "_prev_nav") - 1
    market = F.col("prev_aum_cr") * ret
    return j.select(
        "scheme_code", "as_of_month", "aum_cr", "prev_aum_cr",
        ((F.try_divide("aum_cr", "prev_aum_cr") - 1) * 100).alias("growth_pct"),
        (ret * 100).alias("nav_return_pct"),
        market.alias("market_effect_cr"),
        (F.col("aum_cr") - F.col("prev_aum_cr") - market).alias("net_flow_cr"),
    )


def fund_factsheet(spark: SparkSession, root: str) -> DataFrame:
    """One month-end row per scheme: NAV, assets, one-month and one-year return, volatility and asset mix."""
    cat = catalog(spark, root)
    nav = common.latest_navs(cat, ["nav", "nav_id", "loaded_at", "scheme_name", "amc_name", "category"])
    w = _by_scheme()
    nav = nav.withColumn("_r", F.try_divide("nav", F.lag("nav").over(w)) - 1).withColumn(
        "ret_1y", (F.try_divide("nav", F.lag("nav", YEAR_ROWS).over(w)) - 1) * 100
    ).withColumn("vol_1y", F.stddev_samp("_r").over(w.rowsBetween(-(YEAR_ROWS - 1), 0)) * math.sqrt(YEAR_ROWS))
    me = nav.groupBy("scheme_code", F.last_day("nav_date").alias("as_of_month")).agg(
        F.max_by(F.struct("nav_date", "nav", "scheme_name", "amc_name", "category", "ret_1y", "vol_1y"), "nav_date").alias("m")
    ).select("scheme_code", "as_of_month", "m.*")
    mw = Window.partitionBy("scheme_code").orderBy("as_of_month")
    me = me.withColumn("ret_1m", (F.try_divide("nav", F.lag("nav").over(mw)) - 1) * 100)
    h = cat.fund_holdings.groupBy("scheme_code", "as_of_month").agg(
        F.sum("market_value_cr").alias("aum_cr"),
        F.sum(F.when(F.col("instrument_type") == "Equity", F.col("weight_pct")).otherwise(0.0)).alias("equity_pct"),
        F.sum(F.when(F.col("instrument_type").isin("Debt", "Money Market"), F.col("weight_pct")).otherwise(0.0)).alias("debt_pct"),
        F.sum(F.when(F.col("instrument_type") == "Cash", F.col("weight_pct")).otherwise(0.0)).alias("cash_pct"),
    )
    return me.join(h, ["scheme_code", "as_of_month"], "left").select(
        "scheme_code", "as_of_month", "scheme_name", "amc_name", "category", "nav_date", "nav", "aum_cr",
        "ret_1m", "ret_1y", "vol_1y", "equity_pct", "debt_pct", "cash_pct",
    )


ship_by_value(__import__(__name__, fromlist=["_"]))
