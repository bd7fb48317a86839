"""Company results, corporate actions, broker research and valuation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.functions import classify
from marketloom.operators.asof import asof_backward, asof_forward
from marketloom.operators.contracts import check_rules
from marketloom.operators.merge import earliest_by, latest_by, stage_table
from marketloom.plans import common
from marketloom.tables import catalog

AS_OF = "2025-12-31"


def _pct_change(a, b) -> F.Column:
    return (F.try_divide(a, F.when(b != 0, b)) - 1) * 100


def _results(spark, root) -> DataFrame:
    return common.latest_results(catalog(spark, root))


def fiscal_label(d) -> F.Column:
    """'FY{year}-Q{n}' for fiscal years ending in March (Q1 is April to June)."""
    d = F.col(d) if isinstance(d, str) else d
    m = F.month(d)
    fy = F.when(m >= 4, F.year(d) + 1).otherwise(F.year(d))
    q = F.when(m >= 4, F.floor((m - 4) / 3) + 1).otherwise(4)
    return F.format_string("FY%d-Q%d", fy, q.cast("int"))


def quarterly_growth(spark: SparkSession, root: str) -> DataFrame:
    """Margins and quarter-on-quarter and year-on-year growth of each quarterly result.

    The comparison quarter is matched by its period end date (three or twelve
    months earlier), so a missing quarter gives null rather than a wrong lag.
    """
    r = _results(spark, root).select("symbol", "period_end_date", "consolidated", "revenue_cr", "ebitda_cr", "pat_cr")
    key = ["symbol", "consolidated"]

    def prior(months, suffix):
        return r.select(
            *key,
            F.last_day(F.add_months("period_end_date", months)).alias("period_end_date"),
            F.col("revenue_cr").alias(f"rev_{suffix}"),
            F.col("pat_cr").alias(f"pat_{suffix}"),
        )

    j = r.join(prior(3, "q"), key + ["period_end_date"], "left").join(prior(12, "y"), key + ["period_end_date"], "left")
    return j.select(
        "symbol", "period_end_date", "consolidated", fiscal_label("period_end_date").alias("label"),
        (F.try_divide(F.col("ebitda_cr"), F.when(F.col("revenue_cr") != 0, F.col("revenue_cr"))) * 100).alias("ebitda_margin"),
        (F.try_divide(F.col("pat_cr"), F.when(F.col("revenue_cr") != 0, F.col("revenue_cr"))) * 100).alias("pat_margin"),
        _pct_change(F.col("revenue_cr"), F.col("rev_q")).alias("rev_qoq"),
        _pct_change(F.col("revenue_cr"), F.col("rev_y")).alias("rev_yoy"),
        _pct_change(F.col("pat_cr"), F.col("pat_y")).alias("pat_yoy"),
    )


def trailing_twelve_months(results: DataFrame) -> DataFrame:
    """Sums over the four quarters ending at each result; null unless all four exist."""
    month = F.year("period_end_date") * 12 + F.month("period_end_date")
    r = results.withColumn("_m", month)
    w = Window.partitionBy("symbol", "consolidated").orderBy("_m").rangeBetween(-9, 0)
    n = F.count("*").over(w)
    return r.select(
        "*",
        F.when(n == 4, F.sum("revenue_cr").over(w)).alias("ttm_revenue_cr"),
        F.when(n == 4, F.sum("pat_cr").over(w)).alias("ttm_pat_cr"),
        F.when((n == 4) & (F.count("eps_basic").over(w) == 4), F.sum("eps_basic").over(w)).alias("ttm_eps"),
    )


def trailing_fundamentals(spark: SparkSession, root: str) -> DataFrame:
    """Trailing twelve-month revenue, profit and EPS for every result."""
    t = trailing_twelve_months(_results(spark, root))
    return t.select("symbol", "period_end_date", "consolidated", "ttm_revenue_cr", "ttm_pat_cr", "ttm_eps")


def published_trailing(cat) -> DataFrame:
    """Standalone trailing figures per symbol and publication date, the newest period winning."""
    ttm = trailing_twelve_months(common.latest_results(cat).where(~F.col("consolidated")))
    figures = ["ttm_revenue_cr", "ttm_pat_cr", "ttm_eps"]
    return latest_by(ttm.select("symbol", "result_date", "period_end_date", *figures), ["symbol", "result_date"], ["period_end_date"])


def consolidation_compare(spark: SparkSession, root: str) -> DataFrame:
    """Standalone and consolidated figures side by side and the subsidiaries' revenue share."""
    r = _results(spark, root)
    g = r.groupBy("symbol", "period_end_date").agg(
        F.max(F.when(~F.col("consolidated"), F.col("revenue_cr"))).alias("sa_revenue_cr"),
        F.max(F.when(F.col("consolidated"), F.col("revenue_cr"))).alias("cons_revenue_cr"),
        F.max(F.when(~F.col("consolidated"), F.col("pat_cr"))).alias("sa_pat_cr"),
        F.max(F.when(F.col("consolidated"), F.col("pat_cr"))).alias("cons_pat_cr"),
        F.count_if(~F.col("consolidated")).alias("_sa"),
        F.count_if(F.col("consolidated")).alias("_cons"),
    ).where((F.col("_sa") > 0) & (F.col("_cons") > 0))
    share = F.try_divide(F.col("cons_revenue_cr") - F.col("sa_revenue_cr"), F.when(F.col("cons_revenue_cr") != 0, F.col("cons_revenue_cr"))) * 100
    return g.select("symbol", "period_end_date", "sa_revenue_cr", "cons_revenue_cr", "sa_pat_cr", "cons_pat_cr", share.alias("subsidiary_share_pct"))


def valuation_history(spark: SparkSession, root: str) -> DataFrame:
    """Daily market capitalisation and trailing P/E from the standalone results published by each date."""
    cat = catalog(spark, root)
    bars = common.nse_bars(cat, "EQ").select("symbol", "trade_date", "close")
    shares = earliest_by(cat.securities.where(F.col("exchange") == "NSE"), ["symbol"], ["security_id"], ["shares_outstanding"])
    j = asof_backward(bars, published_trailing(cat), ["symbol"], "trade_date", "result_date", ["ttm_eps"], inclusive=True)
    j = j.join(shares, "symbol", "left")
    pe = F.when(F.col("ttm_eps") > 0, F.col("close") / F.col("ttm_eps"))
    return j.select("symbol", "trade_date", (F.col("close") * F.col("shares_outstanding") / 1e7).alias("mcap_cr"), "ttm_eps", pe.alias("pe"))


def financials_history(spark: SparkSession, root: str, limit: int = 20) -> DataFrame:
    """Up to ``limit`` newest results per symbol, consolidations and restatements included."""
    limit = max(1, min(limit, 200))
    r = catalog(spark, root).quarterly_results
    w = Window.partitionBy("symbol").orderBy(F.desc("period_end_date"), F.desc("result_date"), F.desc("result_id"))
    return r.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit).select(
        "result_id", "symbol", "period_end_date", "consolidated", "revenue_cr", "pat_cr", "rank"
    )


RESULT_KEY = ["symbol", "period_end_date", "consolidated"]
RESULT_VALUES = ["period", "revenue_cr", "pat_cr", "eps_basic", "result_date"]


def versioned_merge(target: DataFrame | None, batch: DataFrame, keys, order, values) -> tuple[DataFrame, DataFrame]:
    """Apply a batch as versioned updates; return (table, rejected rows).

    Rows apply in ``order``: the first row of a new key inserts version 1 and
    each later row replaces the values and adds one to ``data_version``. A row
    that carries a ``data_version`` lower than the stored one is stale and is
    rejected.
    """
    keys = list(keys)
    if target is not None and "data_version" in batch.columns:
        stored = target.select(*keys, F.col("data_version").alias("_stored_v"))
        b = batch.join(stored, keys, "left")
        stale = F.col("data_version").isNotNull() & F.col("_stored_v").isNotNull() & (F.col("data_version") < F.col("_stored_v"))
        rejected = b.where(stale).drop("_stored_v")
        batch = b.where(~stale | stale.isNull()).drop("_stored_v", "data_version")
    else:
        rejected = batch.limit(0)
    order_key = F.struct(*[F.col(c) for c in order])
    g = batch.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in values]), order_key).alias("_v"),
        F.count("*").alias("_n"),
        F.min("result_date").alias("_first"),
    )
    applied = g.select(*keys, *[F.col("_v")[c].alias(c) for c in values], "_first", "_n")
    if target is None:
        out = applied.select(*keys, *values, F.col("_first").alias("first_result_date"), F.col("_n").cast("int").alias("data_version"))
        return out, rejected
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in values], "first_result_date", F.col("data_version").alias("_tv"))
    # An update replaces all values, nulls included.
    j = t.join(applied, keys, "full_outer")
    cols = [F.when(F.col("_n").isNotNull(), F.col(c)).otherwise(F.col(f"_t_{c}")).alias(c) for c in values]
    out = j.select(
        *keys, *cols,
        F.coalesce("first_result_date", "_first").alias("first_result_date"),
        (F.coalesce("_tv", F.lit(0)) + F.coalesce("_n", F.lit(0))).cast("int").alias("data_version"),
    )
    return out, rejected


def versioned_upsert(spark: SparkSession, root: str) -> DataFrame:
    """All result deliveries applied as versioned updates in (result_date, result_id) order."""
    r = catalog(spark, root).quarterly_results
    table, rejected = versioned_merge(None, r, RESULT_KEY, ["result_date", "result_id"], RESULT_VALUES)
    return table.select(*RESULT_KEY, *RESULT_VALUES, "first_result_date", "data_version")


def event_calendar(spark: SparkSession, root: str) -> DataFrame:
    """One sorted calendar of ex-dates of corporate actions and result dates."""
    cat = catalog(spark, root)
    actions = cat.corp_actions.where(F.col("ex_date").isNotNull()).select(
        "symbol", F.col("ex_date").alias("event_date"), F.col("action_type").alias("event_type")
    )
    results = cat.quarterly_results.select("symbol", F.col("result_date").alias("event_date"), F.lit("RESULTS").alias("event_type"))
    return actions.unionByName(results).distinct().orderBy("symbol", "event_date", "event_type")


def _prior_close(cat, left: DataFrame, date_col: str) -> DataFrame:
    """The close of the symbol's last merged NSE bar strictly before ``date_col``."""
    closes = common.nse_bars(cat).select("symbol", "trade_date", "close")
    return asof_backward(left, closes, ["symbol"], date_col, "trade_date", ["close"], inclusive=False, prefix="prior_")


def _actions(cat) -> DataFrame:
    a = cat.corp_actions.where(F.col("ex_date").isNotNull())
    return a.select("symbol", "action_type", "ex_date", F.regexp_replace("ratio", r"\s", "").alias("ratio"), "dividend_per_share").distinct()


def adjustment_factor_table(cat) -> DataFrame:
    """Price factor of every distinct action and the running product back from the present.

    SPLIT a:b is b/a; BONUS a:b is b/(a+b); a dividend is 1 - dividend / prior
    close; rights and buybacks are 1.
    """
    a = _prior_close(cat, _actions(cat), "ex_date")
    parts = F.split("ratio", ":")
    ok = F.col("ratio").rlike(r"^[0-9]+(\.[0-9]+)?:[0-9]+(\.[0-9]+)?$")
    x = parts[0].try_cast("double")
    y = parts[1].try_cast("double")
    factor = (
        F.when(F.col("action_type") == "SPLIT", F.when(ok & (x != 0), y / x))
        .when(F.col("action_type") == "BONUS", F.when(ok & ((x + y) != 0), y / (x + y)))
        .when(F.col("action_type") == "DIVIDEND", 1 - F.try_divide(F.col("dividend_per_share"), F.when(F.col("prior_close") != 0, F.col("prior_close"))))
        .when(F.col("action_type").isin("RIGHTS", "BUYBACK"), F.lit(1.0))
    )
    volume_factor = F.when(F.col("action_type").isin("SPLIT", "BONUS"), factor)
    a = a.withColumn("factor", factor).withColumn("vfactor", volume_factor).withColumn("_d", F.unix_date("ex_date"))
    later = Window.partitionBy("symbol").orderBy("_d").rangeBetween(0, Window.unboundedFollowing)
    return a.withColumn("cum_factor", F.product("factor").over(later)).withColumn("cum_vfactor", F.product("vfactor").over(later))


def adjustment_factors(spark: SparkSession, root: str) -> DataFrame:
    """Adjustment factor per corporate action and the cumulative factor of it and all later actions."""
    t = adjustment_factor_table(catalog(spark, root))
    return t.select("symbol", "ex_date", "action_type", "factor", "cum_factor")


def adjusted_prices(spark: SparkSession, root: str) -> DataFrame:
    """Daily EQ bars scaled by the factors of every later ex-date; volume scaled inversely for splits and bonuses."""
    cat = catalog(spark, root)
    bars = common.nse_bars(cat, "EQ").select("symbol", "trade_date", "open", "high", "low", "close", "volume")
    f = adjustment_factor_table(cat)
    # For a bar, the factor is the running product from the first ex-date after it.
    first_after = earliest_by(f.select("symbol", "ex_date", "cum_factor", "cum_vfactor"), ["symbol", "ex_date"], ["ex_date"])
    j = asof_forward(bars, first_after, ["symbol"], "trade_date", "ex_date", ["cum_factor", "cum_vfactor"], inclusive=False)
    pf = F.coalesce("cum_factor", F.lit(1.0))
    vf = F.coalesce("cum_vfactor", F.lit(1.0))
    return j.select(
        "symbol", "trade_date", "close",
        (F.col("open") * pf).alias("adj_open"), (F.col("high") * pf).alias("adj_high"),
        (F.col("low") * pf).alias("adj_low"), (F.col("close") * pf).alias("adj_close"),
        F.round(F.col("volume") / vf).cast("long").alias("adj_volume"),
    )


def payout_history(spark: SparkSession, root: str) -> DataFrame:
    """Dividend yield at each ex-date against the prior close, and the calendar-year total per share."""
    cat = catalog(spark, root)
    d = cat.corp_actions.where((F.col("action_type") == "DIVIDEND") & F.col("ex_date").isNotNull() & F.col("dividend_per_share").isNotNull())
    d = d.select("symbol", "ex_date", "dividend_per_share").distinct()
    j = _prior_close(cat, d, "ex_date")
    w = Window.partitionBy("symbol", F.year("ex_date"))
    return j.select(
        "symbol", "ex_date", "dividend_per_share", F.col("prior_close"),
        (F.try_divide(F.col("dividend_per_share"), F.when(F.col("prior_close") != 0, F.col("prior_close"))) * 100).alias("yield_pct"),
        F.sum("dividend_per_share").over(w).alias("year_total"),
    )


def _calls(cat) -> DataFrame:
    c = cat.broker_calls.select(
        "call_id", "symbol", classify.broker_key("broker_name").alias("broker"), classify.rating_class("rating").alias("rating"),
        "target_price", "recommendation_date", "published_at",
    )
    return c


def recommendation_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated broker calls with the previous target, its change and the upside to the last close."""
    cat = catalog(spark, root)
    c = _calls(cat)
    key = ["symbol", "broker", "recommendation_date", "target_price"]
    d = latest_by(c, key, ["published_at", "call_id"], ["rating", "published_at", "call_id"])
    w = Window.partitionBy("symbol", "broker").orderBy("recommendation_date", "published_at", "call_id")
    d = d.withColumn("prev_target", F.lag("target_price").over(w))
    closes = common.nse_bars(cat).select("symbol", "trade_date", "close")
    j = asof_backward(d, closes, ["symbol"], "recommendation_date", "trade_date", ["close"], inclusive=True)
    return j.select(
        "symbol", "broker", "recommendation_date", "target_price", "rating", "prev_target",
        _pct_change(F.col("target_price"), F.col("prev_target")).alias("target_change_pct"),
        _pct_change(F.col("target_price"), F.col("close")).alias("upside_pct"),
    )


RATING_CLASSES = ["BUY", "ACCUMULATE", "HOLD", "REDUCE", "SELL"]


def analyst_consensus(spark: SparkSession, root: str, as_of: str = AS_OF, active_days: int = 90) -> DataFrame:
    """Consensus target and rating counts per symbol from each broker's latest call on or before ``as_of``."""
    c = _calls(catalog(spark, root)).where(F.col("recommendation_date") <= F.lit(as_of).cast("date"))
    last = latest_by(c, ["symbol", "broker"], ["recommendation_date", "published_at", "call_id"], ["rating", "target_price", "recommendation_date"])
    cutoff = F.date_sub(F.lit(as_of).cast("date"), active_days)
    return last.groupBy("symbol").agg(
        F.count("*").alias("brokers"),
        F.avg("target_price").alias("mean_target"),
        F.percentile("target_price", 0.5).alias("median_target"),
        F.max("target_price").alias("high_target"),
        F.min("target_price").alias("low_target"),
        *[F.count_if(F.col("rating") == r).alias(r.lower()) for r in RATING_CLASSES],
        F.count_if(F.col("recommendation_date") >= cutoff).alias("active_90d"),
    )


VALID_ACTION_TYPES = ["DIVIDEND", "SPLIT", "BONUS", "RIGHTS", "BUYBACK"]


def corp_action_failures(actions: DataFrame) -> DataFrame:
    """Each corporate action with the list of rules it breaks and a validity flag."""
    ratio = F.regexp_replace("ratio", r"\s", "")
    ratio_ok = ratio.rlike(r"^[0-9]+:[0-9]+$") & (F.split(ratio, ":")[0].try_cast("long") > 0) & (F.split(ratio, ":")[1].try_cast("long") > 0)
    rules = [
        ("action_type", ~F.coalesce(F.col("action_type").isin(VALID_ACTION_TYPES), F.lit(False))),
        ("ex_date_missing", F.col("ex_date").isNull()),
        ("ex_before_announcement", F.coalesce(F.col("ex_date") < F.col("announcement_date"), F.lit(False))),
        ("ratio", F.col("action_type").isin("SPLIT", "BONUS", "RIGHTS") & ~F.coalesce(ratio_ok, F.lit(False))),
        ("dividend", (F.col("action_type") == "DIVIDEND") & ~F.coalesce(F.col("dividend_per_share") > 0, F.lit(False))),
    ]
    return check_rules(actions, rules)


def validate_corp_actions(spark: SparkSession, root: str) -> DataFrame:
    """Check every corporate action against its contract; valid rows and rejects with reasons are written."""
    checked = corp_action_failures(catalog(spark, root).corp_actions)
    stored = stage_table(spark, checked, "tables/corp_actions_checked")
    stage_table(spark, stored.where("valid").drop("failed", "valid"), "tables/corp_actions")
    stage_table(spark, stored.where("NOT valid"), "quarantine/corp_actions")
    return stored.select("action_id", "valid", "failed")


REACTION_BARS = 5


def action_price_reaction(spark: SparkSession, root: str, bars_each_side: int = REACTION_BARS) -> DataFrame:
    """Price move around each corporate action, against NIFTY 50.

    The event bar is the symbol's first NSE EQ bar on or after the ex-date.
    The move runs from the adjusted close ``bars_each_side`` bars before it to
    the adjusted close as many bars after it, so splits and bonuses do not show
    as drops; the benchmark move uses the index closes on those two dates.
    """
    cat = catalog(spark, root)
    adj = adjusted_prices(spark, root).select("symbol", "trade_date", "adj_close")
    w = Window.partitionBy("symbol").orderBy("trade_date")
    n = bars_each_side
    around = adj.select(
        "symbol", "trade_date",
        F.lag("trade_date", n).over(w).alias("pre_date"), F.lag("adj_close", n).over(w).alias("pre_close"),
        F.lead("trade_date", n).over(w).alias("post_date"), F.lead("adj_close", n).over(w).alias("post_close"),
    )
    actions = cat.corp_actions.where(F.col("ex_date").isNotNull()).select("symbol", "action_type", "ex_date").distinct()
    j = asof_forward(actions, around, ["symbol"], "ex_date", "trade_date", ["trade_date", "pre_date", "pre_close", "post_date", "post_close"],
                     inclusive=True)
    index = common.nse_bars(cat, "INDEX").where(F.col("symbol") == "NIFTY 50").select("trade_date", "close")
    j = j.join(index.select(F.col("trade_date").alias("pre_date"), F.col("close").alias("pre_index")), "pre_date", "left")
    j = j.join(index.select(F.col("trade_date").alias("post_date"), F.col("close").alias("post_index")), "post_date", "left")

    def move(a, b):
        return (F.try_divide(F.col(b), F.when(F.col(a) != 0, F.col(a))) - 1) * 100

    return j.select(
        "symbol", "action_type", "ex_date", F.col("trade_date").alias("event_date"), "pre_date", "post_date",
        move("pre_close", "post_close").alias("reaction_pct"), move("pre_index", "post_index").alias("index_pct"),
        (move("pre_close", "post_close") - move("pre_index", "post_index")).alias("excess_pct"),
    )
