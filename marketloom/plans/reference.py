"""Security master, index membership and company lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.functions import cleaning as C
from marketloom.operators.merge import earliest_by, latest_by
from marketloom.plans import common
from marketloom.tables import catalog

AS_OF = "2025-12-31"


def clean_securities(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned ticker and canonical sector of every security master row."""
    s = catalog(spark, root).securities
    return s.select("security_id", C.symbol("symbol").alias("clean_symbol"), C.sector("sector").alias("clean_sector"))


def isin_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Master rows whose ISIN is also held by a different (trimmed, upper-cased) symbol."""
    s = catalog(spark, root).securities.where(F.col("isin").isNotNull())
    norm = F.upper(C.strip("symbol"))
    clashing = s.groupBy("isin").agg(F.count_distinct(norm).alias("_n")).where(F.col("_n") > 1)
    return s.join(clashing.select("isin"), "isin", "left_semi").select("security_id", "isin", "symbol", "exchange")


def list_stocks(
    spark: SparkSession, root: str, sector: str = "BANKS", exchange: str = "nse", cursor: int = 0, limit: int = 50
) -> DataFrame:
    """One page of active listings in a sector and exchange, ordered by id after ``cursor``."""
    limit = max(1, min(limit, 500))
    s = catalog(spark, root).securities
    s = s.where(F.col("is_active") & (F.col("security_id") > cursor) & (F.col("exchange") == exchange.upper()))
    if sector is not None:
        s = s.where(F.col("sector") == sector)
    return s.orderBy("security_id").limit(limit).select("security_id", "symbol", "company_name", "sector", "exchange")


def stock_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per listed symbol: master row with the lowest id, newest trade and newest quarterly result."""
    cat = catalog(spark, root)
    master = earliest_by(
        cat.securities.select("symbol", "security_id", "company_name", "exchange", "isin"), ["symbol"], ["security_id"]
    )
    last = latest_by(
        cat.ticks.where(F.col("price").isNotNull()).select("symbol", "trade_ts", "price", "tick_id"),
        ["symbol"],
        ["trade_ts", "tick_id"],
        ["trade_ts", "price"],
    )
    res = latest_by(
        cat.quarterly_results.select("symbol", "period_end_date", "result_date", "result_id", "revenue_cr", "pat_cr"),
        ["symbol"],
        ["period_end_date", "result_date", "result_id"],
        ["period_end_date", "revenue_cr", "pat_cr"],
    )
    j = master.join(last, "symbol", "left").join(res, "symbol", "left")
    return j.select(
        "symbol", "security_id", "company_name", "exchange", "isin",
        F.col("price").alias("last_price"), F.col("trade_ts").alias("last_trade_ts"),
        "period_end_date", "revenue_cr", "pat_cr",
    )


def stale_symbols(spark: SparkSession, root: str, as_of: str = AS_OF, max_age_days: int = 180, limit: int = 50) -> DataFrame:
    """Active listings whose newest result is missing or older than the cutoff, never-loaded first."""
    cat = catalog(spark, root)
    last = cat.quarterly_results.groupBy("symbol").agg(F.max("result_date").alias("last_result"))
    s = cat.securities.where("is_active").select("security_id", "symbol", "exchange").join(last, "symbol", "left")
    cutoff = F.date_sub(F.lit(as_of).cast("date"), max_age_days)
    s = s.where(F.col("last_result").isNull() | (F.col("last_result") < cutoff))
    return s.orderBy(F.asc_nulls_first("last_result"), "security_id").limit(limit).select(
        "security_id", "symbol", "exchange", "last_result"
    )


def audit_backfill(spark: SparkSession, root: str, as_of: str = "2025-12-31 00:00:00") -> DataFrame:
    """Master rows with audit columns: source 'legacy', refresh time from updated_at, version 1."""
    s = catalog(spark, root).securities
    return s.select(
        "security_id", "symbol", "exchange",
        F.lit("legacy").alias("source_name"),
        F.coalesce("updated_at", F.lit(as_of).cast("timestamp")).alias("last_refresh_time"),
        F.lit(1).alias("data_version"),
    )


def master_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """One record per ISIN from the NSE and BSE lists, BSE values first."""
    s = catalog(spark, root).securities.where(F.col("isin").isNotNull())
    cols = ["symbol", "bse_code", "company_name", "sector", "industry", "security_id"]
    first = earliest_by(s.select("exchange", "isin", *cols), ["exchange", "isin"], ["security_id"])
    n = first.where(F.col("exchange") == "NSE").select("isin", *[F.col(c).alias("n_" + c) for c in cols])
    b = first.where(F.col("exchange") == "BSE").select("isin", *[F.col(c).alias("b_" + c) for c in cols])
    j = n.join(b, "isin", "full_outer")
    return j.select(
        "isin",
        F.col("n_symbol").alias("nse_symbol"),
        F.col("b_symbol").alias("bse_symbol"),
        F.col("b_bse_code").alias("bse_code"),
        F.coalesce("b_company_name", "n_company_name").alias("company_name"),
        F.coalesce("b_sector", "n_sector").alias("sector"),
        F.coalesce("b_industry", "n_industry").alias("industry"),
    )


def industry_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Company counts and capitalisation by clean sector and industry, with subtotals and a total."""
    s = catalog(spark, root).securities.where(F.col("is_active") & (F.col("exchange") == "NSE"))
    s = s.select(C.sector("sector").alias("sector"), "industry", "symbol", "market_cap_cr")
    g = s.rollup("sector", "industry").agg(
        F.grouping_id().alias("_g"),
        F.count_distinct("symbol").alias("companies"),
        F.sum("market_cap_cr").alias("mcap_cr"),
    )
    level = F.when(F.col("_g") == 0, "industry").when(F.col("_g") == 1, "sector").otherwise("all")
    return g.select(level.alias("level"), "sector", "industry", "companies", "mcap_cr")


def nse_master(cat) -> DataFrame:
    """The NSE listing of each symbol; of repeated ones, the lowest security_id."""
    s = cat.securities.where(F.col("exchange") == "NSE")
    return earliest_by(s, ["symbol"], ["security_id"])


def peer_comparison(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The ``n`` companies of the same sector with the closest market capitalisation.

    Similarity is the smaller capitalisation over the larger, so the best peers
    are the nearest neighbours in capitalisation order. Companies are grouped
    into capitalisation levels (equal caps) holding at most ``n + 1`` symbols
    each, the lowest first; every peer in the answer lies in one of the ``n``
    nearest levels on either side, so the candidate set is exact and bounded
    without comparing all pairs in a sector.
    """
    cat = catalog(spark, root)
    s = cat.securities.where(F.col("is_active") & (F.col("exchange") == "NSE"))
    s = s.select("symbol", "security_id", "market_cap_cr", C.sector("sector").alias("sector"))
    s = s.where(F.col("market_cap_cr").isNotNull() & (F.col("market_cap_cr") > 0) & F.col("sector").isNotNull())
    comp = earliest_by(s, ["symbol"], ["security_id"]).select("sector", "symbol", F.col("market_cap_cr").alias("cap"))
    in_level = Window.partitionBy("sector", "cap").orderBy("symbol")
    levels = (
        comp.withColumn("_r", F.row_number().over(in_level))
        .where(F.col("_r") <= n + 1)
        .groupBy("sector", "cap")
        .agg(F.sort_array(F.collect_list("symbol")).alias("syms"))
    )
    order = Window.partitionBy("sector").orderBy("cap")
    lv = F.struct(F.col("cap"), F.col("syms"))
    near = levels.select(
        "sector", "cap",
        F.array(lv, *[F.lag(lv, k).over(order) for k in range(1, n + 1)], *[F.lead(lv, k).over(order) for k in range(1, n + 1)]).alias("near"),
    )
    cand = comp.join(near, ["sector", "cap"]).select(
        "symbol", "cap", F.explode(F.filter("near", lambda x: x.isNotNull())).alias("lv")
    ).select("symbol", "cap", F.col("lv.cap").alias("pcap"), F.explode("lv.syms").alias("peer")).where(F.col("peer") != F.col("symbol"))
    cand = cand.withColumn("similarity", F.least("cap", "pcap") / F.greatest("cap", "pcap"))
    w = Window.partitionBy("symbol").orderBy(F.desc("similarity"), "peer")
    return cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).select("symbol", "rank", "peer", "similarity")


def month_ends(start: str = "2020-01-31", end: str = "2025-12-31") -> F.Column:
    """An array column of every month end from ``start`` to ``end``."""
    return F.transform(
        F.sequence(F.trunc(F.lit(start).cast("date"), "month"), F.trunc(F.lit(end).cast("date"), "month"), F.expr("INTERVAL 1 MONTH")),
        lambda d: F.last_day(d),
    )


def members_on_month_ends(cat, start: str = "2020-01-31", end: str = AS_OF) -> DataFrame:
    """Constituents in force on each month end, one row per (as_of, index, symbol).

    Each membership row expands only to the month ends inside its own
    effective range, so this is an explode, not a range join against a date table.
    """
    m = cat.index_members
    lo = F.greatest(F.last_day("effective_from"), F.lit(start).cast("date"))
    hi = F.least(F.coalesce(F.date_sub("effective_to", 1), F.lit(end).cast("date")), F.lit(end).cast("date"))
    dates = F.when(
        lo <= hi,
        F.transform(F.sequence(F.trunc(lo, "month"), F.trunc(hi, "month"), F.expr("INTERVAL 1 MONTH")), lambda d: F.last_day(d)),
    ).otherwise(F.array().cast("array<date>"))
    ex = m.select("*", F.explode(dates).alias("as_of")).where(
        (F.col("as_of") >= F.col("effective_from"))
        & (F.col("effective_to").isNull() | (F.col("as_of") < F.col("effective_to")))
        & F.col("as_of").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    )
    return latest_by(ex.select("as_of", "index_name", "symbol", "weight_pct", "effective_from", "member_id"),
                     ["as_of", "index_name", "symbol"], ["effective_from", "member_id"], ["weight_pct"])


def index_members_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Index constituents in force on every month end from 2020 to 2025."""
    return members_on_month_ends(catalog(spark, root))


def index_weights(spark: SparkSession, root: str) -> DataFrame:
    """Each member's share of free-float capitalisation in its index on each month end."""
    cat = catalog(spark, root)
    members = members_on_month_ends(cat)
    caps = nse_master(cat).select("symbol", (F.col("market_cap_cr") * F.col("free_float_pct") / 100).alias("ff_cap_cr"))
    j = members.join(caps, "symbol").where(F.col("ff_cap_cr").isNotNull())
    w = Window.partitionBy("index_name", "as_of")
    return j.select("as_of", "index_name", "symbol", "ff_cap_cr", (F.col("ff_cap_cr") / F.sum("ff_cap_cr").over(w) * 100).alias("share_pct"))


def market_rankings(spark: SparkSession, root: str, as_of: str = AS_OF, n: int = 10) -> DataFrame:
    """Top ``n`` members of each index by gain, loss and volume on the last trading date."""
    cat = catalog(spark, root)
    bars = common.nse_bars(cat, "EQ").where(F.col("trade_date") <= F.lit(as_of).cast("date"))
    # A global aggregate is exactly one row, so broadcasting it is bounded.
    last_day = bars.agg(F.max("trade_date").alias("d"))
    day = bars.join(F.broadcast(last_day), bars.trade_date == last_day.d).select(
        "symbol", "trade_date", "volume", ((F.try_divide("close", F.col("prev_close")) - 1) * 100).alias("change_pct")
    )
    m = cat.index_members
    members = m.join(F.broadcast(last_day), (m.effective_from <= last_day.d) & (m.effective_to.isNull() | (last_day.d < m.effective_to)))
    members = members.select("index_name", "symbol").distinct()
    j = members.join(day, "symbol")
    metrics = j.select(
        "index_name", "symbol",
        F.explode(F.array(
            F.struct(F.lit("gain").alias("metric"), F.col("change_pct").alias("value"), (-F.col("change_pct")).alias("key")),
            F.struct(F.lit("loss").alias("metric"), F.col("change_pct").alias("value"), F.col("change_pct").alias("key")),
            F.struct(F.lit("volume").alias("metric"), F.col("volume").cast("double").alias("value"), (-F.col("volume").cast("double")).alias("key")),
        )).alias("m"),
    ).select("index_name", "symbol", "m.*").where(F.col("value").isNotNull())
    w = Window.partitionBy("index_name", "metric").orderBy("key", "symbol")
    return metrics.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).select("index_name", "metric", "rank", "symbol", "value")


def dq_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Active NSE listings with no NSE bar on the last trading day."""
    cat = catalog(spark, root)
    bars = common.nse_bars(cat)
    # A global aggregate is exactly one row, so broadcasting it is bounded.
    last_day = common.nse_bars(cat, "EQ").agg(F.max("trade_date").alias("d"))
    that_day = bars.join(F.broadcast(last_day), bars.trade_date == last_day.d).select("symbol")
    s = cat.securities.where(F.col("is_active") & (F.col("exchange") == "NSE")).select("security_id", "symbol")
    return s.join(that_day, "symbol", "left_anti").select("security_id", "symbol")


def dq_referential(spark: SparkSession, root: str) -> DataFrame:
    """Fund holdings whose symbol is unknown to the security master."""
    cat = catalog(spark, root)
    h = cat.fund_holdings.where(F.col("symbol").isNotNull()).select("holding_id", "scheme_code", "symbol")
    return h.join(cat.securities.select("symbol"), "symbol", "left_anti").select("holding_id", "scheme_code", "symbol")
