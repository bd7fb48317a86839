"""Price bars, snapshots and ranges from trades and daily bars.

Trade aggregations group by (symbol, bucket) with ``min_by``/``max_by`` for
open and close, which Spark combines map-side: a symbol holding a tenth of all
trades never sends its raw trades to one task. Windows run only over daily
bars, whose rows per symbol are bounded by the number of trading days.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.operators.deliveries import DeliveryTable
from marketloom.operators.merge import latest_by
from marketloom.operators.sliding import sliding_range
from marketloom.plans import common
from marketloom.session import stored_table_path
from marketloom.tables import catalog


YEAR_ROWS = 252
# The trade columns bar and value jobs read.
TRADE_COLUMNS = ["tick_id", "symbol", "trade_ts", "price", "quantity"]


def _bucket(ts: str, seconds: int) -> F.Column:
    micros = F.unix_micros(F.col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)))


def _ohlc(price: str = "price", qty: str = "quantity") -> list[F.Column]:
    order_open = common.trade_order()
    return [
        F.min_by(price, order_open).alias("open"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        F.max_by(price, order_open).alias("close"),
        F.sum(qty).cast("long").alias("volume"),
        F.sum(F.col(price) * F.col(qty)).alias("value"),
        F.count("*").alias("trades"),
    ]


def trade_bars(ticks: DataFrame, seconds: int) -> DataFrame:
    """OHLC bars of ``seconds`` length on UTC boundaries, labelled by their start."""
    bars = ticks.groupBy("symbol", _bucket("trade_ts", seconds).alias("bar_start")).agg(*_ohlc())
    return bars.withColumn("vwap", F.try_divide("value", "volume"))


def intraday_bars(spark: SparkSession, root: str, minutes: int = 5) -> DataFrame:
    """Five-minute OHLC bars with volume, VWAP and trade count from unique trades."""
    bars = trade_bars(common.unique_ticks(catalog(spark, root), cols=TRADE_COLUMNS), minutes * 60)
    return bars.select("symbol", "bar_start", "open", "high", "low", "close", "volume", "vwap", "trades")


def daily_trade_bars(ticks: DataFrame) -> DataFrame:
    """Daily OHLC bars by IST trading date from unique trades, with VWAP and the previous day's close."""
    daily = ticks.groupBy("symbol", common.ist_date("trade_ts").alias("trade_date")).agg(*_ohlc())
    w = Window.partitionBy("symbol").orderBy("trade_date")
    return daily.withColumn("vwap", F.try_divide("value", "volume")).withColumn("prev_close", F.lag("close").over(w))


def daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """Daily bars by IST trading date from unique trades, with the previous day's close."""
    d = daily_trade_bars(common.unique_ticks(catalog(spark, root), cols=TRADE_COLUMNS))
    return d.select("symbol", "trade_date", "open", "high", "low", "close", "volume", "value", "vwap", "trades", "prev_close")


def period_bars(spark: SparkSession, root: str) -> DataFrame:
    """Weekly (Monday-start) and monthly bars from merged NSE daily bars, stocks and indices."""
    bars = common.nse_bars(catalog(spark, root)).select("symbol", "trade_date", "open", "high", "low", "close", "volume")
    grains = bars.select(
        "*",
        F.explode(
            F.array(
                F.struct(F.lit("W").alias("grain"), F.date_trunc("week", "trade_date").cast("date").alias("period_start")),
                F.struct(F.lit("M").alias("grain"), F.trunc("trade_date", "month").alias("period_start")),
            )
        ).alias("g"),
    ).select("*", "g.grain", "g.period_start")
    return grains.groupBy("symbol", "grain", "period_start").agg(
        F.min_by("open", "trade_date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "trade_date").alias("close"),
        F.sum("volume").cast("long").alias("volume"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.count("*").alias("days"),
    )


def market_hours_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Every trade printed Monday to Friday between 09:15:00 and 15:30:00 IST, inclusive."""
    t = catalog(spark, root).ticks
    return t.where(common.in_market_hours("trade_ts")).select("tick_id", "symbol", "trade_ts", "price", "quantity")


def closing_price(spark: SparkSession, root: str) -> DataFrame:
    """Volume-weighted price of the last 30 minutes (15:00 to 15:30 IST), with day VWAP and value."""
    t = common.unique_ticks(catalog(spark, root), cols=TRADE_COLUMNS).where(common.in_market_hours("trade_ts"))
    local = F.from_utc_timestamp("trade_ts", common.IST)
    tod = F.unix_micros(local) - F.unix_micros(F.date_trunc("day", local))
    last30 = tod.between(15 * 3600 * 1_000_000, (15 * 3600 + 30 * 60) * 1_000_000)
    pq = F.col("price") * F.col("quantity")
    g = t.groupBy("symbol", common.ist_date("trade_ts").alias("trade_date")).agg(
        F.sum(F.when(last30, pq)).alias("_v30"),
        F.sum(F.when(last30, F.col("quantity"))).alias("_q30"),
        F.sum(pq).alias("traded_value"),
        F.sum("quantity").alias("_q"),
    )
    return g.select(
        "symbol",
        "trade_date",
        F.try_divide("_v30", F.when(F.col("_q30") != 0, F.col("_q30"))).alias("close_price"),
        F.try_divide("traded_value", F.when(F.col("_q") != 0, F.col("_q"))).alias("day_vwap"),
        "traded_value",
    )


def latest_prices(spark: SparkSession, root: str) -> DataFrame:
    """The newest priced trade per symbol; ties on time go to the highest trade number."""
    t = catalog(spark, root).ticks.where(F.col("price").isNotNull()).select("symbol", "trade_ts", "price", "tick_id")
    return latest_by(t, ["symbol"], ["trade_ts", "tick_id"])


def latest_indices(spark: SparkSession, root: str) -> DataFrame:
    """Latest close of each index: newest trade date, then newest delivery."""
    b = catalog(spark, root).eod_bars.where(F.col("series") == "INDEX").select("symbol", "trade_date", "loaded_at", "close", "prev_close")
    out = latest_by(b, ["symbol"], ["trade_date", "loaded_at"], ["trade_date", "close", "prev_close"])
    return out.select(F.col("symbol").alias("index_name"), "trade_date", "close", "prev_close")


def _extremes(bars: DataFrame) -> DataFrame:
    return bars.groupBy("symbol").agg(
        F.max("high").alias("hi"),
        F.min_by("trade_date", F.struct(-F.col("high"), F.col("trade_date"))).alias("hi_date"),
        F.min("low").alias("lo"),
        F.min_by("trade_date", F.struct(F.col("low"), F.col("trade_date"))).alias("lo_date"),
        F.max_by("close", "trade_date").alias("last_close"),
    )


def _pct(a, b) -> F.Column:
    return (F.try_divide(F.col(a), F.when(F.col(b) != 0, F.col(b))) - 1) * 100


def range_52w(spark: SparkSession, root: str, as_of: str = "2025-12-31") -> DataFrame:
    """52-week high and low with their dates and the last close's distance from each."""
    bars = common.nse_bars(catalog(spark, root)).select("symbol", "trade_date", "high", "low", "close")
    bars = bars.where(F.col("trade_date").between(F.date_sub(F.lit(as_of).cast("date"), 364), F.lit(as_of).cast("date")))
    e = _extremes(bars.where(F.col("high").isNotNull() | F.col("low").isNotNull() | F.col("close").isNotNull()))
    return e.select(
        "symbol",
        F.col("hi").alias("high_52w"),
        F.col("hi_date").alias("high_date"),
        F.col("lo").alias("low_52w"),
        F.col("lo_date").alias("low_date"),
        "last_close",
        _pct("last_close", "hi").alias("pct_from_high"),
        _pct("last_close", "lo").alias("pct_from_low"),
    )


def all_time_range(spark: SparkSession, root: str) -> DataFrame:
    """All-time high and low with dates, distances and trading days since the high."""
    bars = common.nse_bars(catalog(spark, root)).select("symbol", "trade_date", "high", "low", "close")
    w = Window.partitionBy("symbol")
    e = _extremes(bars)
    counted = bars.select("symbol", "trade_date").join(e.select("symbol", "hi_date"), "symbol").groupBy("symbol").agg(
        F.count_if(F.col("trade_date") > F.col("hi_date")).alias("days_since_ath")
    )
    del w
    return e.join(counted, "symbol").select(
        "symbol",
        F.col("hi").alias("ath"),
        F.col("hi_date").alias("ath_date"),
        F.col("lo").alias("atl"),
        F.col("lo_date").alias("atl_date"),
        "last_close",
        _pct("last_close", "hi").alias("pct_from_ath"),
        _pct("last_close", "lo").alias("pct_from_atl"),
        "days_since_ath",
    )


def eod_bars_upsert(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Merge the daily bar deliveries that are newer than the stored bars into these; a later load time wins.

    ``table_path`` names another table.
    """
    path = table_path or stored_table_path(spark, root, "eod_bars")
    bars = catalog(spark, root).eod_bars.select(*common.BAR_KEY, *common.BAR_VALUES)
    table = DeliveryTable(path, common.BAR_KEY, ["loaded_at"], common.BAR_VALUES)
    stored = table.deliveries(spark)
    newest = stored.agg(F.max("loaded_at")).first()[0] if stored is not None else None
    table.append(bars if newest is None else bars.where(F.col("loaded_at") > F.lit(newest)), time.time_ns() // 1000)
    return table.read(spark).select(*common.BAR_KEY, *common.BAR_VALUES)


def price_history(spark: SparkSession, root: str, end: str = "2025-12-31", days: int = 30, limit: int = 500) -> DataFrame:
    """Merged daily bars of every listing over ``days`` days up to ``end``, newest first, at most ``limit`` each."""
    limit = max(1, min(limit, 5000))
    end_d = F.lit(end).cast("date")
    bars = common.merged_bars(catalog(spark, root)).where(F.col("trade_date").between(F.date_sub(end_d, days), end_d))
    w = Window.partitionBy("symbol", "exchange", "series").orderBy(F.desc("trade_date"))
    ranked = bars.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= limit)
    return ranked.select("symbol", "exchange", "series", "trade_date", "open", "high", "low", "close", "volume")


def large_deals(spark: SparkSession, root: str, min_value_cr: float = 10.0) -> DataFrame:
    """Block deals: single trades worth more than ``min_value_cr`` crore rupees."""
    t = common.unique_ticks(catalog(spark, root), cols=TRADE_COLUMNS)
    t = t.withColumn("value_cr", F.col("price") * F.col("quantity") / 1e7)
    return t.where(F.col("value_cr") > min_value_cr)


def tick_volume_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 99th percentile of trade size per symbol (rank error about 1/accuracy)."""
    t = common.unique_ticks(catalog(spark, root), with_price=False, cols=["tick_id", "symbol", "quantity"])
    q = F.percentile_approx("quantity", [0.25, 0.5, 0.75, 0.99], accuracy)
    g = t.groupBy("symbol").agg(F.count("*").alias("trades"), q.alias("_q"))
    return g.select("symbol", "trades", *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(["q25", "q50", "q75", "q99"])])


def distinct_traders_daily(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct trades and trade sides per symbol and IST day.

    The trade table carries no counterparty identifier, so the HyperLogLog
    count is over trade numbers; the same sketch applies unchanged once a
    counterparty column is landed.
    """
    t = catalog(spark, root).ticks.select("symbol", "trade_ts", "tick_id", "side")
    return t.groupBy("symbol", common.ist_date("trade_ts").alias("trade_date")).agg(
        F.approx_count_distinct("tick_id", rsd).alias("approx_distinct_trades"),
        F.approx_count_distinct("side", rsd).alias("sides"),
    )


def retention_tiers(spark: SparkSession, root: str, as_of: str = "2025-12-31") -> DataFrame:
    """Tier each unique trade by age: hot (90 days), warm (2 years), cold; write each tier, cold as zstd."""
    from marketloom.session import work_path

    as_of_d = F.lit(as_of).cast("date")
    # Repeated trade numbers are exact copies, so a distinct keeps one of each on the hash-aggregate path.
    t = catalog(spark, root).ticks.distinct()
    t = t.withColumn("trade_date", F.to_date("trade_ts")).withColumn(
        "tier",
        F.when(F.col("trade_date") >= F.date_sub(as_of_d, 90), F.lit("hot"))
        .when(F.col("trade_date") >= F.add_months(as_of_d, -24), F.lit("warm"))
        .otherwise(F.lit("cold")),
    )
    base = work_path(spark, "tiers")
    # Each write filters its own tier's dates before trades are made unique.
    t.where(F.col("tier") != "cold").write.mode("overwrite").partitionBy("tier").parquet(f"{base}/recent")
    t.where(F.col("tier") == "cold").write.mode("overwrite").option("compression", "zstd").parquet(f"{base}/cold")
    recent = spark.read.parquet(f"{base}/recent").select("tick_id", "trade_date", "tier")
    cold = spark.read.parquet(f"{base}/cold").select("tick_id", "trade_date", "tier")
    return recent.unionByName(cold)


def combined_quote(spark: SparkSession, root: str) -> DataFrame:
    """NSE against BSE per symbol and day: spread in basis points, lead exchange, combined volume and VWAP."""
    bars = common.merged_bars(catalog(spark, root)).where(F.col("series") == "EQ")
    cols = ["symbol", "trade_date", "close", "volume", "vwap"]
    n = bars.where(F.col("exchange") == "NSE").select(*cols).toDF("symbol", "trade_date", "nc", "nv", "nw")
    b = bars.where(F.col("exchange") == "BSE").select(*cols).toDF("symbol", "trade_date", "bc", "bv", "bw")
    j = n.join(b, ["symbol", "trade_date"])
    vol = F.when(F.col("nv").isNull() & F.col("bv").isNull(), F.lit(None)).otherwise(
        F.coalesce("nv", F.lit(0)) + F.coalesce("bv", F.lit(0))
    )
    # Only the volume of bars that have a VWAP weighs in.
    wsum = F.coalesce(F.col("nw") * F.col("nv"), F.lit(0.0)) + F.coalesce(F.col("bw") * F.col("bv"), F.lit(0.0))
    weight = F.when(F.col("nw").isNotNull(), F.coalesce("nv", F.lit(0))).otherwise(0) + F.when(
        F.col("bw").isNotNull(), F.coalesce("bv", F.lit(0))
    ).otherwise(0)
    return j.select(
        "symbol",
        "trade_date",
        F.col("nc").alias("nse_close"),
        F.col("bc").alias("bse_close"),
        (F.try_divide(F.col("nc") - F.col("bc"), F.when(F.col("bc") != 0, F.col("bc"))) * 10000).alias("spread_bps"),
        F.when(F.col("bv") > F.col("nv"), F.lit("BSE")).otherwise(F.lit("NSE")).alias("lead_exchange"),
        vol.cast("long").alias("combined_volume"),
        F.try_divide(wsum, weight).alias("combined_vwap"),
    )


def reconcile_exchanges(spark: SparkSession, root: str, tolerance_pct: float = 0.5) -> DataFrame:
    """NSE (primary) and BSE closes per symbol and day; the primary wins unless missing or zero."""
    bars = common.merged_bars(catalog(spark, root)).where(F.col("series") == "EQ")
    n = bars.where(F.col("exchange") == "NSE").select("symbol", "trade_date", F.col("close").alias("nse_close"))
    b = bars.where(F.col("exchange") == "BSE").select("symbol", "trade_date", F.col("close").alias("bse_close"))
    j = n.join(b, ["symbol", "trade_date"], "full_outer")
    gap = F.abs(F.col("nse_close") - F.col("bse_close")) / F.when(F.col("bse_close") != 0, F.col("bse_close")) * 100
    return j.select(
        "symbol",
        "trade_date",
        "nse_close",
        "bse_close",
        F.when(F.col("nse_close").isNull() | (F.col("nse_close") == 0), F.col("bse_close")).otherwise(F.col("nse_close")).alias("close"),
        gap.alias("gap_pct"),
        F.coalesce(gap > tolerance_pct, F.lit(False)).alias("flagged"),
    )


def market_breadth(spark: SparkSession, root: str) -> DataFrame:
    """Daily advances, declines, unchanged, their ratio and new 52-week highs over NSE stocks."""
    bars = common.nse_bars(catalog(spark, root), "EQ").select("symbol", "trade_date", "close", "prev_close", "high")
    bars = sliding_range(bars, "symbol", "trade_date", YEAR_ROWS, "high", "high")
    g = bars.groupBy("trade_date").agg(
        F.count_if(F.col("close") > F.col("prev_close")).alias("advances"),
        F.count_if(F.col("close") < F.col("prev_close")).alias("declines"),
        F.count_if(F.col("close") == F.col("prev_close")).alias("unchanged"),
        F.count_if(F.col("high") >= F.col("top")).alias("at_52w_high"),
    )
    return g.select(
        "trade_date", "advances", "declines", "unchanged",
        F.try_divide(F.col("advances"), F.when(F.col("declines") != 0, F.col("declines"))).cast("double").alias("ad_ratio"),
        "at_52w_high",
    )


def market_extremes(spark: SparkSession, root: str, band_pct: float = 20.0, days: int = 10) -> DataFrame:
    """NSE stocks at their 52-week high or low and at their circuit limits, per day, with the high-low index.

    A stock counts once it has a whole year of bars. The limits lie
    ``band_pct`` above and below the previous close. The index is the mean
    share of highs among highs and lows over ``days`` days, in percent.
    """
    bars = common.nse_bars(catalog(spark, root), "EQ").select("symbol", "trade_date", "close", "prev_close", "high", "low")
    bars = sliding_range(bars, "symbol", "trade_date", YEAR_ROWS, "high", "low")
    nth = F.row_number().over(Window.partitionBy("symbol").orderBy("trade_date"))
    bars = bars.withColumn("known", nth >= YEAR_ROWS)
    move = F.when(F.col("prev_close") > 0, F.col("close") / F.col("prev_close") - 1) * 100
    daily = bars.groupBy("trade_date").agg(
        F.count_if(F.col("known") & (F.col("high") >= F.col("top"))).alias("highs"),
        F.count_if(F.col("known") & (F.col("low") <= F.col("bottom"))).alias("lows"),
        F.count_if(move >= band_pct).alias("upper_circuit"),
        F.count_if(move <= -band_pct).alias("lower_circuit"),
    )
    # One row per trading day is left here.
    recent = Window.orderBy("trade_date").rowsBetween(-(days - 1), 0)
    share = F.try_divide(F.col("highs") * 100, F.col("highs") + F.col("lows"))
    return daily.withColumn("high_low_index", F.avg(share).over(recent))


def quote_board(spark: SparkSession, root: str, as_of: str = "2025-12-31", band_pct: float = 20.0) -> DataFrame:
    """Latest quote per stock and index with change against the last daily close, circuit limits and 52-week range.

    The base close is the latest merged NSE bar strictly before the last
    trade's IST date; circuit limits are that close plus and minus ``band_pct``.
    Indices aren't traded: their quote is the latest daily level, without a
    trade time or circuit limits.
    """
    cat = catalog(spark, root)
    last = latest_prices(spark, root).withColumn("quote_date", common.ist_date("trade_ts"))
    closes = common.nse_bars(cat).select("symbol", "trade_date", "close")
    from marketloom.operators.asof import asof_backward

    j = asof_backward(last, closes, ["symbol"], "quote_date", "trade_date", ["close"], inclusive=False)
    levels = latest_indices(spark, root).select(
        F.col("index_name").alias("symbol"), F.lit(None).cast("timestamp").alias("trade_ts"), F.col("close").alias("price"),
        F.col("prev_close").alias("close"),
    )
    j = j.select("symbol", "trade_ts", "price", "close").unionByName(levels)
    traded = F.col("trade_ts").isNotNull()
    rng = range_52w(spark, root, as_of).select("symbol", "high_52w", "low_52w")
    j = j.join(rng, "symbol", "left")
    return j.select(
        "symbol",
        "trade_ts",
        F.col("price").alias("last_price"),
        F.col("close").alias("prev_close"),
        (F.col("price") - F.col("close")).alias("change"),
        _pct("price", "close").alias("change_pct"),
        F.when(traded, F.col("close") * (1 + band_pct / 100)).alias("upper_circuit"),
        F.when(traded, F.col("close") * (1 - band_pct / 100)).alias("lower_circuit"),
        "high_52w",
        "low_52w",
    )


def trade_spreads(spark: SparkSession, root: str) -> DataFrame:
    """The effective spread per stock and day, estimated from the bounce of successive trade prices.

    Buys and sells alternate between the two sides of the spread, so successive
    returns move against each other, by the more the wider the spread is.
    Trades are put in order within one minute each, so a busy stock's day isn't
    sorted in one task; a minute's first two trades get the prices before them
    from the minutes before.
    """
    ticks = catalog(spark, root).ticks.where((F.col("price") > 0) & common.in_market_hours("trade_ts"))
    trades = ticks.select("tick_id", "symbol", "exchange", "trade_ts", "price").distinct()
    day = ["symbol", "exchange", "trade_date"]
    trades = trades.withColumn("trade_date", common.ist_date("trade_ts")).withColumn("minute", F.date_trunc("minute", "trade_ts"))
    order = Window.partitionBy(*day, "minute").orderBy("trade_ts", "tick_id")
    trades = trades.select(
        *day,
        "minute",
        "price",
        F.lag("price").over(order).alias("p1"),
        F.lag("price", 2).over(order).alias("p2"),
        F.row_number().over(order).alias("place"),
        F.lead("price").over(order).isNull().alias("is_last"),
    )

    def pair(now: F.Column, before: F.Column, earlier: F.Column) -> F.Column:
        whole = earlier.isNotNull()
        return F.struct(F.when(whole, F.ln(now / before)).alias("r"), F.when(whole, F.ln(before / earlier)).alias("r_before"))

    inside = trades.select(*day, F.lit(1).alias("trades"), pair(F.col("price"), F.col("p1"), F.col("p2")).alias("pair"))

    def only(condition: F.Column, price: str) -> F.Column:
        return F.max(F.when(condition, F.col(price)))

    minutes = trades.groupBy(*day, "minute").agg(
        only(F.col("place") == 1, "price").alias("first"),
        only(F.col("place") == 2, "price").alias("second"),
        only(F.col("is_last"), "price").alias("last"),
        only(F.col("is_last"), "p1").alias("last_but_one"),
    )
    # A stock has at most 376 minutes a day.
    earlier = Window.partitionBy(*day).orderBy("minute")
    minutes = minutes.withColumn("p1", F.lag("last").over(earlier))
    minutes = minutes.withColumn("p2", F.coalesce(F.lag("last_but_one").over(earlier), F.lag("last", 2).over(earlier)))
    # Without a second trade, its returns are null and don't count.
    starts = F.array(pair(F.col("first"), F.col("p1"), F.col("p2")), pair(F.col("second"), F.col("first"), F.col("p1")))
    starts = minutes.select(*day, F.lit(0).alias("trades"), F.explode(starts).alias("pair"))
    pairs = inside.unionByName(starts).select(*day, "trades", "pair.*")
    days = pairs.groupBy(*day).agg(
        F.sum("trades").alias("trades"), F.count("r").alias("pairs"), F.covar_pop("r", "r_before").alias("covariance")
    )
    bounce = F.when(F.col("covariance") < 0, 2 * F.sqrt(-F.col("covariance")) * 10000)
    return days.select(*day, "trades", "pairs", bounce.alias("effective_bps"))
