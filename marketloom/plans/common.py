"""Conformed inputs shared by many jobs.

Each function here is lazy: it returns a DataFrame plan over the raw tables,
so a job that needs only two columns of merged bars still prunes the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.operators.merge import latest_by
from marketloom.tables import Catalog

IST = "Asia/Kolkata"
BAR_KEY = ["symbol", "exchange", "series", "trade_date"]
BAR_VALUES = [
    "open", "high", "low", "close", "prev_close", "vwap", "volume", "delivery_qty", "value_cr", "trade_count", "loaded_at",
]


def merged_bars(cat: Catalog) -> DataFrame:
    """One current bar per (symbol, exchange, series, trade_date): the latest delivery wins.

    Rows equal in (symbol, exchange, trade_date, loaded_at) are exact copies, so
    the greatest ``loaded_at`` identifies the winner without ambiguity.
    """
    bars = cat.eod_bars.select(*BAR_KEY, *BAR_VALUES)
    return latest_by(bars, BAR_KEY, ["loaded_at"])


def nse_bars(cat: Catalog, series: str | None = None) -> DataFrame:
    """Merged NSE bars, optionally of one series (EQ or INDEX)."""
    bars = merged_bars(cat).where(F.col("exchange") == "NSE")
    if series is not None:
        bars = bars.where(F.col("series") == series)
    return bars


def unique_ticks(cat: Catalog, with_price: bool = True, cols: list[str] | None = None) -> DataFrame:
    """Ticks with repeated trade numbers counted once, with the columns a job reads.

    Rows that share a trade number are exact copies, so a distinct over the
    selected columns (``tick_id`` always among them) keeps one row per trade.
    A plain distinct runs as a hash aggregate with a map-side pre-aggregation,
    and its shuffle key includes the trade number, so it stays uniform however
    skewed the symbols are.
    """
    cols = cols or ["tick_id", "symbol", "exchange", "trade_ts", "price", "quantity", "side", "received_at"]
    if "tick_id" not in cols:
        cols = ["tick_id", *cols]
    t = cat.ticks
    if with_price:
        t = t.where(F.col("price").isNotNull())
    return t.select(*cols).distinct()


def trade_order(ts: str = "trade_ts", tick: str = "tick_id") -> Column:
    """(trade time, trade number) as one exact decimal sort key.

    Microseconds times 1e20 plus the trade number shifted to be non-negative
    keeps the lexicographic order in 38 digits. A decimal key, unlike a
    struct, keeps ``min_by``/``max_by`` on the hash aggregate path.
    """
    micros = F.unix_micros(F.col(ts)).cast("decimal(38,0)")
    shifted = F.col(tick).cast("decimal(38,0)") + F.expr("CAST('9223372036854775808' AS DECIMAL(38,0))")
    return (micros * F.expr("CAST('100000000000000000000' AS DECIMAL(38,0))") + shifted).cast("decimal(38,0)")


def ist_date(ts) -> F.Column:
    """The IST calendar date of a UTC instant column."""
    return F.to_date(F.from_utc_timestamp(F.col(ts) if isinstance(ts, str) else ts, IST))


def in_market_hours(ts: str = "trade_ts") -> F.Column:
    """Monday to Friday, 09:15:00 to 15:30:00 IST inclusive, to the microsecond."""
    local = F.from_utc_timestamp(F.col(ts), IST)
    micros = F.unix_micros(local) - F.unix_micros(F.date_trunc("day", local))
    start = (9 * 3600 + 15 * 60) * 1_000_000
    end = (15 * 3600 + 30 * 60) * 1_000_000
    return (F.dayofweek(local).between(2, 6)) & micros.between(start, end)


def latest_navs(cat: Catalog, cols: list[str] | None = None) -> DataFrame:
    """One NAV per (scheme_code, nav_date): greatest loaded_at, then greatest nav_id."""
    cols = cols or ["nav", "nav_id", "loaded_at", "scheme_name", "amc_name", "category", "sub_category", "isin_payout", "isin_growth"]
    nav = cat.nav_history.select("scheme_code", "nav_date", *[c for c in cols if c not in ("scheme_code", "nav_date")])
    if "nav_id" not in nav.columns or "loaded_at" not in nav.columns:
        raise ValueError("latest_navs needs nav_id and loaded_at")
    return latest_by(nav, ["scheme_code", "nav_date"], ["loaded_at", "nav_id"])


def latest_results(cat: Catalog) -> DataFrame:
    """One result per (symbol, period_end_date, consolidated): greatest (result_date, result_id)."""
    r = cat.quarterly_results
    return latest_by(r, ["symbol", "period_end_date", "consolidated"], ["result_date", "result_id"])


def option_snapshots(cat: Catalog) -> DataFrame:
    """One snapshot per instrument and IST date: the latest quote of that day."""
    q = cat.option_quotes.withColumn("quote_date", ist_date("quote_ts"))
    return latest_by(q, ["instrument_id", "quote_date"], ["quote_ts"])
