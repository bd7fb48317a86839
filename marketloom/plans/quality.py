"""Data-quality checks over bars, NAVs and the security master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.functions import cleaning as C
from marketloom.operators.contracts import check_rules
from marketloom.operators.merge import stage_table
from marketloom.plans import common
from marketloom.tables import catalog


def bar_rule_checks() -> list[tuple[str, F.Column]]:
    """Row-level rules for a daily bar, each a (name, broken) pair."""
    o, h, l, c = F.col("open"), F.col("high"), F.col("low"), F.col("close")
    return [
        ("high_below_low", h < l),
        ("close_outside_range", (c > h) | (c < l)),
        ("open_outside_range", o.isNotNull() & ((o < l) | (o > h))),
        ("non_positive_price", (o <= 0) | (h <= 0) | (l <= 0) | (c <= 0)),
        ("negative_volume", F.col("volume") < 0),
        ("delivery_above_volume", F.col("delivery_qty") > F.col("volume")),
    ]


def bar_violations(bars: DataFrame) -> DataFrame:
    """One row per delivered bar and rule it breaks."""
    checked = check_rules(bars, bar_rule_checks())
    return checked.select("symbol", "exchange", "trade_date", "loaded_at", F.explode("failed").alias("rule"))


def dq_bar_rules(spark: SparkSession, root: str) -> DataFrame:
    """One row per delivered bar and broken rule, written to the violations log."""
    v = bar_violations(catalog(spark, root).eod_bars)
    return stage_table(spark, v, "quality/bar_violations")


def _between(name: str, low, high) -> F.Column:
    return ~F.col(name).between(F.lit(low), F.lit(high))


def record_rule_checks(as_of: str) -> dict[str, list[tuple[str, F.Column]]]:
    """For each table, its rules as pairs of the checked column and the condition that breaks it. Nulls break none."""
    as_of_day = F.lit(as_of).cast("date")

    def misfit(name: str, pattern: str) -> tuple[str, F.Column]:
        return name, ~F.col(name).rlike(pattern)

    def misdated(name: str) -> tuple[str, F.Column]:
        return name, (F.col(name) <= F.lit("1990-01-01").cast("date")) | (F.col(name) > as_of_day)

    end = F.col("period_end_date")
    return {
        "securities": [
            misfit("symbol", r"^[A-Z][A-Z0-9&-]{0,19}\z"),
            misfit("isin", r"^[A-Za-z0-9]{12}\z"),
            ("face_value", _between("face_value", 1, 1000)),
            ("market_cap_cr", F.col("market_cap_cr") < 0),
            misdated("listing_date"),
        ],
        "quarterly_results": [
            ("revenue_cr", F.col("revenue_cr") < 0),
            ("ebitda_cr", F.col("ebitda_cr") > F.col("total_income_cr")),
            ("pat_cr", F.col("pat_cr") > F.col("ebitda_cr")),
            ("eps_basic", _between("eps_basic", -10_000, 10_000)),
            ("period_end_date", (F.last_day(end) != end) | (F.month(end) % 3 != 0)),
        ],
        "nav_history": [
            ("nav", (F.col("nav") <= 0) | (F.col("nav") >= 100_000)),
            misdated("nav_date"),
            misfit("scheme_code", r"^[0-9]{5,6}\z"),
        ],
        "ownership_disclosures": [
            ("pledged_shares", (F.col("pledged_shares") < 0) | (F.col("pledged_shares") > F.col("promoter_shares"))),
        ],
    }


RECORD_IDS = {
    "securities": "security_id", "quarterly_results": "result_id", "nav_history": "nav_id", "ownership_disclosures": "disclosure_id",
}


def dq_record_rules(spark: SparkSession, root: str, as_of: str = "2025-12-31") -> DataFrame:
    """One row per listing, result, NAV or promoter holding and rule it breaks, written to the violations log."""
    cat, found = catalog(spark, root), None
    for table, rules in record_rule_checks(as_of).items():
        rows = getattr(cat, table)
        if table == "ownership_disclosures":
            rows = rows.where(F.col("feed") == "PATTERN")
        broken = check_rules(rows, rules).select(
            F.lit(table).alias("table_name"), F.col(RECORD_IDS[table]).alias("row_id"), F.explode("failed").alias("rule")
        )
        found = broken if found is None else found.unionByName(broken)
    severity = F.when(F.col("rule") == "pat_cr", "warning").otherwise("error")
    return stage_table(spark, found.withColumn("severity", severity), "quality/record_violations")


def _calendar_index(eq: DataFrame) -> DataFrame:
    """Trading calendar of NSE EQ bars with a dense index; one row per trading day."""
    days = eq.select("trade_date").distinct()
    return days.withColumn("cal_idx", F.row_number().over(Window.partitionBy(F.lit(1)).orderBy("trade_date")))


def dq_continuity(spark: SparkSession, root: str, max_missing: int = 5) -> DataFrame:
    """Gaps of more than ``max_missing`` trading days between consecutive bars of each NSE EQ symbol.

    The calendar has one row per trading day, bounded by the calendar rather
    than the data volume, so it is broadcast.
    """
    eq = common.nse_bars(catalog(spark, root), "EQ").select("symbol", "trade_date")
    cal = _calendar_index(eq)
    j = eq.join(cal, "trade_date")
    w = Window.partitionBy("symbol").orderBy("trade_date")
    j = j.withColumn("_prev_date", F.lag("trade_date").over(w)).withColumn("_prev_idx", F.lag("cal_idx").over(w))
    gap = F.col("cal_idx") - F.col("_prev_idx")
    return j.where(gap > max_missing + 1).select(
        "symbol", F.col("_prev_date").alias("gap_start"), F.col("trade_date").alias("gap_end"), (gap - 1).cast("long").alias("missing_days")
    )


def dq_turnover(spark: SparkSession, root: str, days: int = 30, band: float = 0.5) -> DataFrame:
    """Trading days whose total NSE EQ turnover is outside (1 +/- band) times the mean of the previous ``days`` days."""
    eq = common.nse_bars(catalog(spark, root), "EQ")
    daily = eq.groupBy("trade_date").agg(F.sum("value_cr").alias("turnover_cr"))
    frame = Window.partitionBy(F.lit(1)).orderBy("trade_date").rowsBetween(-days, -1)
    daily = daily.withColumn("mean_30", F.when(F.count(F.lit(1)).over(frame) == days, F.avg("turnover_cr").over(frame)))
    out = (F.col("turnover_cr") < (1 - band) * F.col("mean_30")) | (F.col("turnover_cr") > (1 + band) * F.col("mean_30"))
    return daily.where(out).select("trade_date", "turnover_cr", "mean_30")


# Severity of each check in the summary log.
CHECK_SEVERITY = {
    "high_below_low": "error",
    "close_outside_range": "error",
    "open_outside_range": "warning",
    "non_positive_price": "error",
    "negative_volume": "error",
    "delivery_above_volume": "warning",
    "nav_jump_20pct": "warning",
    "non_positive_nav": "error",
    "repeated_delivery": "info",
    "invalid_symbol": "error",
    "isin_clash": "error",
    "missing_sector": "info",
}
SAMPLE_KEYS = 5


def _failures(spark: SparkSession, root: str) -> DataFrame:
    cat = catalog(spark, root)
    bars = bar_violations(cat.eod_bars).select(
        F.lit("eod_bars").alias("table_name"), F.col("rule").alias("check"),
        F.concat_ws("|", "symbol", "exchange", F.col("trade_date").cast("string"), F.col("loaded_at").cast("string")).alias("key"),
    )
    nav = common.latest_navs(cat, ["nav", "nav_id", "loaded_at"])
    prev = F.lag("nav").over(Window.partitionBy("scheme_code").orderBy("nav_date"))
    nav = nav.withColumn("_prev", prev)
    navk = F.concat_ws("|", "scheme_code", F.col("nav_date").cast("string"))
    jumps = nav.where(F.abs(F.try_divide(F.col("nav"), F.when(F.col("_prev") != 0, F.col("_prev"))) - 1) > 0.2).select(
        F.lit("nav_history").alias("table_name"), F.lit("nav_jump_20pct").alias("check"), navk.alias("key")
    )
    nonpos = nav.where(F.col("nav") <= 0).select(F.lit("nav_history").alias("table_name"), F.lit("non_positive_nav").alias("check"), navk.alias("key"))
    repeats = cat.nav_history.groupBy("scheme_code", "nav_date").count().where(F.col("count") > 1).select(
        F.lit("nav_history").alias("table_name"), F.lit("repeated_delivery").alias("check"),
        F.concat_ws("|", "scheme_code", F.col("nav_date").cast("string")).alias("key"),
    )
    s = cat.securities
    sk = F.col("security_id").cast("string")
    invalid = s.where(C.symbol("symbol").isNull()).select(F.lit("securities").alias("table_name"), F.lit("invalid_symbol").alias("check"), sk.alias("key"))
    clash_isins = s.where(F.col("isin").isNotNull()).groupBy("isin").agg(F.count_distinct(F.upper(C.strip("symbol"))).alias("n")).where("n > 1")
    clash = s.join(clash_isins.select("isin"), "isin", "left_semi").select(
        F.lit("securities").alias("table_name"), F.lit("isin_clash").alias("check"), sk.alias("key")
    )
    missing = s.where(C.sector("sector").isNull()).select(F.lit("securities").alias("table_name"), F.lit("missing_sector").alias("check"), sk.alias("key"))
    out = bars
    for df in (jumps, nonpos, repeats, invalid, clash, missing):
        out = out.unionByName(df)
    return out


def dq_summary(spark: SparkSession, root: str) -> DataFrame:
    """One log row per table and check: severity, failed count and the smallest sample keys.

    Counts are partial aggregates; the samples are the first keys per check by
    ``row_number() <= SAMPLE_KEYS``, which Spark limits per check before the
    shuffle, so no check's failures are collected into a single task.
    """
    fails = _failures(spark, root)
    counts = fails.groupBy("table_name", "check").agg(F.count("*").alias("failed"))
    first = Window.partitionBy("check").orderBy("key")
    top = fails.select("check", "key").withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") <= SAMPLE_KEYS)
    sample_lists = top.groupBy("check").agg(F.sort_array(F.collect_list("key")).alias("sample_keys"))
    sev = F.create_map(*[F.lit(x) for kv in CHECK_SEVERITY.items() for x in kv])
    return counts.join(sample_lists, "check", "left").select(
        "table_name", "check", F.element_at(sev, F.col("check")).alias("severity"), "failed", "sample_keys"
    )
