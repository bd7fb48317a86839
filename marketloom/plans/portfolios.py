"""What funds hold, what a bad day would cost them, and a momentum portfolio to compare them with."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.operators.asof import asof_backward
from marketloom.plans import common
from marketloom.plans.fundamentals import adjusted_prices
from marketloom.plans.reference import members_on_month_ends
from marketloom.plans.sectors import daily_moves, nse_listings, sector_days
from marketloom.session import ship_by_value
from marketloom.tables import catalog

BENCHMARK = "NIFTY 50"
YEAR_ROWS = 252
BLOCK_SCHEMES = 400
REPLAYED_SCHEMES = 50


def stock_weights(holdings: DataFrame) -> DataFrame:
    """Each stock's weight in every scheme and month, summed over its equity rows."""
    stocks = holdings.where((F.col("instrument_type") == "Equity") & F.col("symbol").isNotNull())
    return stocks.groupBy("as_of_month", "scheme_code", "symbol").agg(F.sum("weight_pct").alias("weight"))


OVERLAP = (
    "as_of_month date, scheme_a string, scheme_b string, common_stocks long, overlap_pct double, only_a long, only_b long"
)


def _overlaps_of_blocks(key: tuple, held: pd.DataFrame) -> pd.DataFrame:
    """The overlaps between the schemes of two blocks, or within one block, in one month."""
    month, low, high = key
    schemes, rows = np.unique(held.scheme_code.to_numpy(dtype=object), return_inverse=True)
    stocks, columns = np.unique(held.symbol.to_numpy(dtype=object), return_inverse=True)
    weight = np.zeros((len(schemes), len(stocks)))
    weight[rows, columns] = held.weight.fillna(0)
    holds = np.zeros(weight.shape, dtype=bool)
    holds[rows, columns] = True
    block = np.empty(len(schemes), dtype=np.int64)
    block[rows] = held.block
    size = holds.sum(axis=1)
    found = []
    for a in range(len(schemes) - 1):
        # The names are sorted, so a later scheme has the greater code.
        others = np.arange(a + 1, len(schemes))
        if low != high:
            others = others[block[others] != block[a]]
        own = np.flatnonzero(holds[a])
        both = holds[np.ix_(others, own)]
        common_stocks = both.sum(axis=1)
        shared = np.where(both, np.minimum(weight[np.ix_(others, own)], weight[a, own]), 0).sum(axis=1)
        some = common_stocks > 0
        b = others[some]
        found.append(
            pd.DataFrame(
                {
                    "as_of_month": month,
                    "scheme_a": schemes[a],
                    "scheme_b": schemes[b],
                    "common_stocks": common_stocks[some],
                    "overlap_pct": shared[some],
                    "only_a": size[a] - common_stocks[some],
                    "only_b": size[b] - common_stocks[some],
                }
            )
        )
    columns = [field.split()[0] for field in OVERLAP.split(", ")]
    return pd.concat(found) if found else pd.DataFrame(columns=columns)


def portfolio_overlaps(weights: DataFrame, block_schemes: int = BLOCK_SCHEMES) -> DataFrame:
    """The overlap of every two schemes that share a stock in a month.

    A join on the stock would send one row per pair and common stock through a
    shuffle, and a stock that every fund holds would land in one task. Instead,
    a month's schemes are dealt into blocks of about ``block_schemes``, and each
    pair of blocks is compared in one task, which returns finished rows only.
    """
    # One row per month, however many schemes there are.
    blocks = weights.groupBy("as_of_month").agg(
        F.ceil(F.approx_count_distinct("scheme_code") / block_schemes).cast("int").alias("blocks")
    )
    dealt = weights.join(F.broadcast(blocks), "as_of_month")
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("scheme_code"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    return dealt.groupBy("as_of_month", "low", "high").applyInPandas(_overlaps_of_blocks, OVERLAP)


def fund_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How far the stock portfolios of every two schemes overlap each month.

    Weights are shares of the whole scheme: two equal portfolios overlap by
    their equity share.
    """
    return portfolio_overlaps(stock_weights(catalog(spark, root).fund_holdings))


def return_series(returns: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` with its returns ``r`` and their dates, as two arrays in the same order."""
    known = returns.where("r is not null")
    return known.groupBy(key).agg(F.collect_list(F.unix_date("trade_date")).alias("days"), F.collect_list("r").alias("returns"))


def _days_of_block(held: pd.DataFrame, series: pd.DataFrame) -> pd.DataFrame:
    """The daily returns of a block's portfolios from the series of its stocks and sectors."""
    calendar = np.unique(np.concatenate([*series.days, np.empty(0, dtype=np.int32)]))
    places = [np.searchsorted(calendar, days) for days in series.days]
    stocks = {s: past for s, *past in zip(series.symbol, places, series.returns) if not pd.isna(s)}
    sectors = {s: past for s, *past in zip(series.sector, places, series.returns) if not pd.isna(s)}
    found = []
    for (scheme, month), portfolio in held.groupby(["scheme_code", "as_of_month"]):
        gain, total = np.zeros(len(calendar)), np.zeros(len(calendar))
        for symbol, sector, weight in zip(portfolio.symbol, portfolio.sector, portfolio.weight.fillna(0)):
            r, known = np.zeros(len(calendar)), np.zeros(len(calendar), dtype=bool)
            # The stock's own returns replace those of its sector.
            for at, returns in filter(None, (sectors.get(sector), stocks.get(symbol))):
                r[at], known[at] = returns, True
            gain += weight * r
            total += weight * known
        counts = total != 0
        found.append(
            pd.DataFrame({"scheme_code": scheme, "as_of_month": month, "day": calendar[counts], "r": gain[counts] / total[counts]})
        )
    return pd.concat(found) if found else pd.DataFrame(columns=["scheme_code", "as_of_month", "day", "r"])


def replayed_days(portfolios: DataFrame, own: DataFrame, by_sector: DataFrame, block_schemes: int = REPLAYED_SCHEMES) -> DataFrame:
    """Each portfolio's return on every past day: the mean return of its stocks by weight.

    ``portfolios`` has a scheme's stocks with their ``sector`` and ``weight``;
    ``own`` and ``by_sector`` have a return ``r`` per day of each stock and each
    sector. A stock without a return takes its sector's.

    A row for every stock, day and fund would be many times the input. Instead,
    schemes are dealt into blocks of about ``block_schemes``, and a block gets
    one row with the whole series of each stock and sector that it needs.
    """
    blocks = portfolios.agg(F.ceil(F.approx_count_distinct("scheme_code") / block_schemes).cast("int").alias("blocks"))
    # A global aggregate is exactly one row.
    dealt = portfolios.crossJoin(F.broadcast(blocks))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("scheme_code"), F.col("blocks")).cast("int")).drop("blocks")
    columns = ["block", "symbol", "sector", "days", "returns"]
    none = F.lit(None).cast("string")
    of_stocks = dealt.select("block", "symbol").distinct().join(return_series(own, "symbol"), "symbol").withColumn("sector", none)
    of_sectors = dealt.select("block", "sector").distinct().join(return_series(by_sector, "sector"), "sector").withColumn("symbol", none)
    # New names tell the columns apart from those of the portfolios.
    series = of_stocks.select(*columns).union(of_sectors.select(*columns)).toDF(*columns)
    days = dealt.groupBy("block").cogroup(series.groupBy("block")).applyInPandas(
        _days_of_block, "scheme_code string, as_of_month date, day int, r double"
    )
    return days.select("scheme_code", "as_of_month", F.date_from_unix_date("day").alias("trade_date"), "r")


def fund_stress_test(spark: SparkSession, root: str) -> DataFrame:
    """Value at risk, expected shortfall and worst day of each scheme's newest stock portfolio over all past days.

    A stock that didn't trade on a day, or wasn't listed yet, takes its
    sector's return; without one it is left out for the day.
    """
    cat = catalog(spark, root)
    weights = stock_weights(cat.fund_holdings)
    newest = weights.groupBy("scheme_code").agg(F.max("as_of_month").alias("as_of_month"))
    portfolios = weights.join(newest, ["scheme_code", "as_of_month"])

    moves = daily_moves(spark, root)
    own = moves.select("symbol", "trade_date", (F.col("r") * 100).alias("r"))
    by_sector = sector_days(moves, cat).select("sector", "trade_date", F.col("ret_1d").alias("r"))
    listed = portfolios.join(nse_listings(cat).select("symbol", "sector"), "symbol", "left")
    days = replayed_days(listed, own, by_sector)
    # A scheme has one row per trading day here.
    scheme = Window.partitionBy("scheme_code", "as_of_month")
    days = days.withColumn("tails", F.percentile("r", F.array(F.lit(0.01), F.lit(0.05))).over(scheme))
    p1, p5 = F.col("tails")[0], F.col("tails")[1]
    worst = F.min(F.struct("r", "trade_date"))
    return days.groupBy("scheme_code", "as_of_month").agg(
        F.count("*").alias("days"),
        (-F.max(p5)).alias("var_95_pct"),
        (-F.max(p1)).alias("var_99_pct"),
        (-F.avg(F.when(F.col("r") <= p5, F.col("r")))).alias("shortfall_95_pct"),
        worst["r"].alias("worst_pct"),
        worst["trade_date"].alias("worst_date"),
    )


def momentum_portfolios(prices: DataFrame, members: DataFrame, lookback: int = YEAR_ROWS) -> DataFrame:
    """The fifth of the index members with the highest momentum at every month's last trading date.

    One row per date and stock, with the stock's ``gain`` up to the next such
    date. Members are those of the month's end, so a stock that joined or left
    an index later makes no difference. The last date has no gain to show yet
    and is left out.
    """
    months = prices.groupBy(F.last_day("trade_date").alias("month")).agg(F.max("trade_date").alias("rebalance_date"))
    # One row per month is left.
    following = Window.orderBy("month")
    months = months.select(
        "month",
        "rebalance_date",
        F.lead("month").over(following).alias("next_month"),
        F.lead("rebalance_date").over(following).alias("next_date"),
    )
    bars = Window.partitionBy("symbol").orderBy("trade_date")
    closes = prices.select(
        "symbol",
        "trade_date",
        "adj_close",
        F.lag("adj_close", lookback).over(bars).alias("before"),
        F.last_day("trade_date").alias("month"),
        F.last_day(F.lead("trade_date").over(bars)).alias("later"),
    )
    # A stock's last bar of each month, with its last bar of the next month that it traded in.
    last = closes.where("later is null or later <> month")
    last = last.withColumn("later_close", F.lead("adj_close").over(bars))
    last = last.join(F.broadcast(months), "month").where("trade_date = rebalance_date and next_date is not null")
    then = F.when(F.col("later") == F.col("next_month"), F.col("later_close")).otherwise(F.col("adj_close"))
    listed = members.select(F.col("as_of").alias("month"), "symbol").distinct()
    candidates = last.where("adj_close > 0 and before > 0").join(listed, ["month", "symbol"], "left_semi").select(
        "rebalance_date",
        "next_date",
        "symbol",
        (F.col("adj_close") / F.col("before") - 1).alias("momentum"),
        (then / F.col("adj_close") - 1).alias("gain"),
    )
    date = Window.partitionBy("rebalance_date")
    ranked = candidates.withColumn("place", F.row_number().over(date.orderBy(F.desc("momentum"), "symbol")))
    return ranked.withColumn("n", F.count("*").over(date)).where("place <= ceil(n / 5)").drop("place", "n")


def backtest(prices: DataFrame, members: DataFrame, index: DataFrame, lookback: int = YEAR_ROWS) -> DataFrame:
    """Monthly return, turnover and value of an equally weighted momentum portfolio, and the return of an index.

    ``prices`` has adjusted closes per symbol, ``members`` the index members at
    each month's end, ``index`` the closes to compare with.
    """
    picks = momentum_portfolios(prices, members, lookback)

    # From here on there is one row per month, so windows over all of them stay small.
    dates = Window.orderBy("rebalance_date")
    rows = picks.groupBy("rebalance_date", "next_date").agg(F.count("*").alias("holdings"), (F.avg("gain") * 100).alias("return_pct"))
    rows = rows.withColumn("previous_date", F.lag("rebalance_date").over(dates))
    rows = rows.withColumn("previous_holdings", F.lag("holdings").over(dates))

    held_before = F.lag("rebalance_date").over(Window.partitionBy("symbol").orderBy("rebalance_date"))
    held = picks.select("symbol", "rebalance_date", held_before.alias("held_before"))
    kept = held.join(F.broadcast(rows.select("rebalance_date", "previous_date")), "rebalance_date")
    kept = kept.groupBy("rebalance_date").agg(F.count_if(F.col("held_before") == F.col("previous_date")).alias("kept"))
    weight = 1 / F.col("holdings")
    raised = F.greatest(weight - F.coalesce(1 / F.col("previous_holdings"), F.lit(0.0)), F.lit(0.0))
    bought = (F.col("holdings") - F.col("kept")) * weight + F.col("kept") * raised

    rows = rows.join(kept, "rebalance_date").withColumn("all", F.lit(1))
    levels = index.select("trade_date", "close", F.lit(1).alias("all"))
    rows = asof_backward(rows, levels, ["all"], "rebalance_date", "trade_date", ["close"], prefix="start_")
    rows = asof_backward(rows, levels, ["all"], "next_date", "trade_date", ["close"], prefix="end_")
    return rows.select(
        "rebalance_date",
        "holdings",
        "return_pct",
        ((F.try_divide("end_close", "start_close") - 1) * 100).alias("benchmark_pct"),
        (bought * 100).alias("turnover_pct"),
        (F.product(1 + F.col("return_pct") / 100).over(dates.rowsBetween(Window.unboundedPreceding, 0)) * 100).alias("value"),
    )


def momentum_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Backtest a monthly momentum portfolio of the index members of the time against NIFTY 50."""
    cat = catalog(spark, root)
    prices = adjusted_prices(spark, root).select("symbol", "trade_date", "adj_close")
    index = common.nse_bars(cat, "INDEX").where(F.col("symbol") == BENCHMARK)
    return backtest(prices, members_on_month_ends(cat), index)


ship_by_value(__import__(__name__, fromlist=["_"]))
