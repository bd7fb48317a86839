"""Stocks against their sectors: returns, delivery, factor scores, and the funds that hold each stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.functions import cleaning as C
from marketloom.operators.asof import asof_backward
from marketloom.operators.merge import earliest_by
from marketloom.plans import common
from marketloom.plans.fundamentals import adjusted_prices, published_trailing
from marketloom.tables import catalog

YEAR_ROWS = 252


def nse_listings(cat) -> DataFrame:
    """The NSE master row of each symbol, the lowest id winning, with the canonical sector."""
    columns = ["symbol", "security_id", "sector", "market_cap_cr", "free_float_pct", "shares_outstanding"]
    nse = cat.securities.where(F.col("exchange") == "NSE").select(*columns)
    return earliest_by(nse, ["symbol"], ["security_id"]).withColumn("sector", C.sector("sector"))


def daily_moves(spark: SparkSession, root: str) -> DataFrame:
    """Each NSE stock's return ``r`` against its bar before, from adjusted closes, so splits and bonuses are no losses."""
    w = Window.partitionBy("symbol").orderBy("trade_date")
    adjusted = adjusted_prices(spark, root).select("symbol", "trade_date", "adj_close")
    return adjusted.withColumn("r", F.try_divide("adj_close", F.lag("adj_close").over(w)) - 1).where("r is not null")


def sector_days(moves: DataFrame, cat) -> DataFrame:
    """Each sector's return on every trading day in percent, weighted by free-float capitalisation."""
    weight = F.col("market_cap_cr") * F.col("free_float_pct")
    weights = nse_listings(cat).select("symbol", "sector", weight.alias("weight"))
    joined = moves.join(weights.where("sector is not null and weight > 0"), "symbol")
    return joined.groupBy("sector", "trade_date").agg(
        F.count("*").alias("stocks"), (F.sum(F.col("r") * F.col("weight")) / F.sum("weight") * 100).alias("ret_1d")
    )


def sector_performance(spark: SparkSession, root: str) -> DataFrame:
    """Daily return of each sector, weighted by free-float capitalisation, and its compound over 5 to 252 rows."""
    daily = sector_days(daily_moves(spark, root), catalog(spark, root))
    # One row per sector and trading day is left here.
    days = Window.partitionBy("sector").orderBy("trade_date")

    def compound(n: int) -> F.Column:
        frame = days.rowsBetween(-(n - 1), 0)
        return F.when(F.count("*").over(frame) == n, (F.product(1 + F.col("ret_1d") / 100).over(frame) - 1) * 100)

    return daily.select("*", *[compound(n).alias(f"ret_{n}") for n in (5, 22, 66, YEAR_ROWS)])


def delivery_trend(spark: SparkSession, root: str, bars: int = 20) -> DataFrame:
    """Delivered share of each stock's volume over ``bars`` bars against its sector's.

    ``accumulation`` marks a stock that was above its sector on every one of
    its last ``bars`` bars.
    """
    cat = catalog(spark, root)
    frame = Window.partitionBy("symbol").orderBy("trade_date").rowsBetween(-(bars - 1), 0)
    both = F.col("delivery_qty").isNotNull() & F.col("volume").isNotNull()
    own = common.nse_bars(cat, "EQ").select(
        "symbol",
        "trade_date",
        F.sum(F.when(both, F.col("delivery_qty"))).over(frame).alias("delivered"),
        F.sum(F.when(both, F.col("volume"))).over(frame).alias("traded"),
        F.count("*").over(frame).alias("n"),
    )
    pct = F.when(F.col("n") == bars, F.try_divide("delivered", "traded") * 100)
    own = own.withColumn("delivery_pct_20", pct).join(nse_listings(cat).select("symbol", "sector"), "symbol", "left")
    pooled = own.where("delivery_pct_20 is not null and sector is not null").groupBy("sector", "trade_date").agg(
        (F.try_divide(F.sum("delivered"), F.sum("traded")) * 100).alias("sector_pct_20")
    )
    own = own.join(pooled, ["sector", "trade_date"], "left")
    own = own.withColumn("gap_pct", F.col("delivery_pct_20") - F.col("sector_pct_20"))
    above = F.count(F.when(F.col("gap_pct") > 0, 1)).over(frame) == bars
    return own.select(
        "symbol", "trade_date", "sector", "delivery_pct_20", "sector_pct_20", "gap_pct", above.alias("accumulation")
    )


FACTORS = ("value", "momentum", "quality", "low_vol")


def factor_scores(spark: SparkSession, root: str) -> DataFrame:
    """Value, momentum, quality and low volatility of every stock at its latest bar, as z-scores within its sector.

    A factor without enough history or with a missing input is null and doesn't
    enter ``score``, the mean of the others.
    """
    cat = catalog(spark, root)
    newest = Window.partitionBy("symbol").orderBy(F.desc("trade_date"))
    recent = adjusted_prices(spark, root).select("symbol", "trade_date", "close", "adj_close")
    recent = recent.withColumn("back", F.row_number().over(newest)).where(F.col("back") <= YEAR_ROWS + 1)
    recent = recent.withColumn("r", F.try_divide("adj_close", F.lead("adj_close").over(newest)) - 1)

    def at(column: str, back: int) -> F.Column:
        return F.max(F.when(F.col("back") == back, F.col(column)))

    last = recent.groupBy("symbol").agg(
        F.max("trade_date").alias("trade_date"),
        at("close", 1).alias("close"),
        (F.try_divide(at("adj_close", 1), at("adj_close", YEAR_ROWS + 1)) - 1).alias("momentum"),
        F.when(F.count("r") == YEAR_ROWS, -F.stddev_samp("r")).alias("low_vol"),
    )
    figures = ["ttm_eps", "ttm_pat_cr", "ttm_revenue_cr"]
    last = asof_backward(last, published_trailing(cat), ["symbol"], "trade_date", "result_date", figures, inclusive=True)
    last = last.join(nse_listings(cat).select("symbol", "sector"), "symbol", "left").select(
        "symbol",
        "trade_date",
        "sector",
        F.try_divide("ttm_eps", "close").alias("value"),
        "momentum",
        F.try_divide("ttm_pat_cr", "ttm_revenue_cr").alias("quality"),
        "low_vol",
    )
    # One row per stock is left here.
    peers = Window.partitionBy("sector")

    def z(name: str) -> F.Column:
        spread = F.stddev_pop(name).over(peers)
        usable = F.col("sector").isNotNull() & (F.count(name).over(peers) > 1)
        return F.when(usable, F.try_divide(F.col(name) - F.avg(name).over(peers), spread)).alias(f"{name}_z")

    scored = last.select("symbol", "trade_date", "sector", *map(z, FACTORS))
    known = F.filter(F.array(*[F.col(f"{name}_z") for name in FACTORS]), lambda x: x.isNotNull())
    total = F.aggregate(known, F.lit(0.0), lambda total, x: total + x)
    return scored.withColumn("score", F.try_divide(total, F.size(known)))


def stock_fund_holders(spark: SparkSession, root: str) -> DataFrame:
    """The schemes that hold each stock every month, with the change since their previous portfolio.

    A stock that left a portfolio has one more row, in the month when it is
    gone. A scheme's first portfolio has nothing to compare with.
    """
    cat = catalog(spark, root)
    scheme = Window.partitionBy("scheme_code").orderBy("as_of_month")
    months = cat.fund_holdings.select("scheme_code", "as_of_month").distinct()
    months = months.withColumn("before", F.lag("as_of_month").over(scheme)).withColumn("after", F.lead("as_of_month").over(scheme))
    equity = cat.fund_holdings.where((F.col("instrument_type") == "Equity") & F.col("symbol").isNotNull())
    sums = [F.sum(c).alias(c) for c in ("shares_held", "market_value_cr", "weight_pct")]
    held = equity.groupBy("scheme_code", "as_of_month", "symbol").agg(*sums).join(months, ["scheme_code", "as_of_month"])
    position = Window.partitionBy("scheme_code", "symbol").orderBy("as_of_month")
    stayed = F.coalesce(F.lag("as_of_month").over(position) == F.col("before"), F.lit(False))
    stays = F.coalesce(F.lead("as_of_month").over(position) == F.col("after"), F.lit(False))
    held = held.select(
        "*", stayed.alias("stayed"), stays.alias("stays"), F.lag("shares_held").over(position).alias("shares_before")
    )
    compared = F.col("before").isNotNull()
    earlier = F.when(F.col("stayed"), F.col("shares_before")).otherwise(0)
    present = F.struct(
        "as_of_month",
        "shares_held",
        "market_value_cr",
        "weight_pct",
        F.when(compared, F.col("shares_held") - earlier).alias("change_shares"),
        F.when(compared, ~F.col("stayed")).alias("is_new"),
        F.lit(False).alias("is_exit"),
    )
    gone = F.struct(
        F.col("after").alias("as_of_month"),
        F.lit(0).cast("long").alias("shares_held"),
        F.lit(0.0).alias("market_value_cr"),
        F.lit(0.0).alias("weight_pct"),
        (-F.col("shares_held")).alias("change_shares"),
        F.lit(False).alias("is_new"),
        F.lit(True).alias("is_exit"),
    )
    left = F.col("after").isNotNull() & ~F.col("stays")
    rows = held.select("symbol", "scheme_code", F.explode(F.when(left, F.array(present, gone)).otherwise(F.array(present))).alias("row"))
    rows = rows.select("symbol", "scheme_code", "row.*").join(nse_listings(cat).select("symbol", "shares_outstanding"), "symbol", "left")
    return rows.select(
        "symbol",
        "as_of_month",
        "scheme_code",
        "shares_held",
        "market_value_cr",
        "weight_pct",
        (F.try_divide("shares_held", "shares_outstanding") * 100).alias("pct_of_equity"),
        "change_shares",
        "is_new",
        "is_exit",
    )
