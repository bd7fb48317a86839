"""Segment, pledge and insider analytics; each function takes its feeds as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.operators.merge import earliest_by, latest_by

# Pledges above this share of the promoter's holding are material events.
MATERIAL_PLEDGE_PCT = 50.0
# Acquirer categories a filing may state plainly.
CLEAR_CATEGORIES = ["Promoter", "KMP", "Director", "Connected"]


def segment_mix(segments: DataFrame) -> DataFrame:
    """Each segment's share of its company's period revenue and its EBIT margin.

    ``segments``: symbol, period_end_date, segment_type, segment_name,
    revenue_cr, ebit_cr. Shares are within (symbol, period, segment type), so
    business and geographic splits each add up to 100.
    """
    w = Window.partitionBy("symbol", "period_end_date", "segment_type")
    total = F.sum("revenue_cr").over(w)
    return segments.select(
        "symbol", "period_end_date", "segment_type", "segment_name", "revenue_cr", "ebit_cr",
        (F.try_divide(F.col("revenue_cr"), F.when(total != 0, total)) * 100).alias("revenue_pct"),
        (F.try_divide(F.col("ebit_cr"), F.when(F.col("revenue_cr") != 0, F.col("revenue_cr"))) * 100).alias("ebit_margin_pct"),
    )


def pledge_status(quarterly: DataFrame, events: DataFrame) -> DataFrame:
    """Promoter pledge per disclosure, with ad-hoc events overriding the quarterly snapshot.

    ``quarterly``: symbol, promoter_name, as_of (period end), total_shares_held,
    pledged_shares, total_equity_shares. ``events``: symbol, promoter_name,
    as_of (event date), pledged_shares after the creation or release. Every
    disclosure becomes a row; an event carries the holding and equity of the
    latest quarterly row before it, and on a shared date the event wins.
    Returns the pledge as a share of holding and of equity, the change from
    the previous disclosure and the material flag.
    """
    q = quarterly.select(
        "symbol", "promoter_name", "as_of", "total_shares_held", "pledged_shares", "total_equity_shares",
        F.lit("quarterly").alias("source"), F.lit(0).alias("_rank"),
    )
    e = events.select(
        "symbol", "promoter_name", "as_of", F.lit(None).cast("long").alias("total_shares_held"), "pledged_shares",
        F.lit(None).cast("long").alias("total_equity_shares"), F.lit("event").alias("source"), F.lit(1).alias("_rank"),
    )
    both = q.unionByName(e)
    key = ["symbol", "promoter_name"]
    w = Window.partitionBy(*key).orderBy("as_of", "_rank")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    held = F.last("total_shares_held", ignorenulls=True).over(running)
    equity = F.last("total_equity_shares", ignorenulls=True).over(running)
    rows = both.select(
        *key, "as_of", "source", "pledged_shares", held.alias("total_shares_held"), equity.alias("total_equity_shares"), "_rank"
    )
    # One row per promoter and date: the event, when there is one, overrides the snapshot.
    rows = latest_by(rows, [*key, "as_of"], ["_rank"])
    w2 = Window.partitionBy(*key).orderBy("as_of")
    pct_holding = F.try_divide(F.col("pledged_shares") * 100.0, F.when(F.col("total_shares_held") != 0, F.col("total_shares_held")))
    return rows.select(
        *key, "as_of", "source", "pledged_shares", "total_shares_held",
        pct_holding.alias("pledged_pct_of_holding"),
        F.try_divide(F.col("pledged_shares") * 100.0, F.when(F.col("total_equity_shares") != 0, F.col("total_equity_shares"))).alias(
            "pledged_pct_of_equity"
        ),
        (F.col("pledged_shares") - F.lag("pledged_shares").over(w2)).alias("change_shares"),
        (pct_holding > MATERIAL_PLEDGE_PCT).alias("material"),
    )


def insider_reconcile(feed_a: DataFrame, feed_b: DataFrame, directors: DataFrame) -> DataFrame:
    """One row per disclosed trade from two insider feeds, with unclear acquirers classified.

    Feeds carry symbol, acquirer_name, transaction_date, quantity, category
    and disclosed_at; a trade is the same when (symbol, acquirer, date,
    quantity) match, names compared trimmed and case-insensitively, and the
    earliest disclosure is kept. A category outside the plain ones is
    ``Director`` when the acquirer sits on the company's board
    (``directors``: symbol, director_name), else ``Connected``.
    """
    def norm(df: DataFrame, feed: str) -> DataFrame:
        return df.select(
            "symbol", F.upper(F.trim("acquirer_name")).alias("acquirer_key"), "acquirer_name", "transaction_date", "quantity",
            F.initcap(F.trim("category")).alias("category"), "disclosed_at", F.lit(feed).alias("feed"),
        )

    trades = norm(feed_a, "a").unionByName(norm(feed_b, "b"))
    key = ["symbol", "acquirer_key", "transaction_date", "quantity"]
    kept = earliest_by(trades, key, ["disclosed_at", "feed"])
    board = directors.select("symbol", F.upper(F.trim("director_name")).alias("acquirer_key")).distinct().withColumn("_on_board", F.lit(True))
    j = kept.join(board, ["symbol", "acquirer_key"], "left")
    clear = F.col("category").isin(CLEAR_CATEGORIES)
    resolved = F.when(clear, F.col("category")).when(F.col("_on_board"), F.lit("Director")).otherwise(F.lit("Connected"))
    return j.select(
        "symbol", "acquirer_name", "transaction_date", "quantity", "feed", "disclosed_at",
        F.col("category").alias("stated_category"), resolved.alias("category"),
    )


# Company news page address; the last part is the BSE code, else the slug.
NEWS_PAGE_TEMPLATE = "https://www.moneycontrol.com/company-article/{slug}/news/{code}"


def news_worklist(slugs: DataFrame, limit: int = 100) -> DataFrame:
    """Companies whose news pages to fetch next: mapped slugs, least recently refreshed first.

    ``slugs``: symbol, news_slug, bse_code, updated_at. Never-refreshed rows
    come first; ties go to the symbol. A limit is the point of a worklist.
    """
    limit = max(1, min(limit, 10_000))
    rows = slugs.where(F.col("news_slug").isNotNull())
    top = rows.orderBy(F.asc_nulls_first("updated_at"), "symbol").limit(limit)
    prefix, rest = NEWS_PAGE_TEMPLATE.split("{slug}")
    middle, _ = rest.split("{code}")
    url = F.concat(F.lit(prefix), F.col("news_slug"), F.lit(middle), F.coalesce(F.col("bse_code"), F.col("news_slug")))
    return top.select("symbol", "news_slug", "bse_code", "updated_at", url.alias("page_url"))


def report_lookup(
    table: DataFrame,
    filters: dict | None = None,
    date_col: str | None = None,
    start: str | None = None,
    end: str | None = None,
    order: list[str] | None = None,
    page: int = 1,
    limit: int = 100,
) -> DataFrame:
    """One page of a stored report: equality filters, an inclusive date range, a stable order.

    The order must end in a unique key for pages to be stable; the filters and
    the range reach the scan of a Parquet-backed table.
    """
    limit = max(1, min(limit, 5_000))
    page = max(1, page)
    out = table
    for name, value in (filters or {}).items():
        out = out.where(F.col(name).isin(list(value)) if isinstance(value, (list, tuple, set)) else (F.col(name) == value))
    if date_col is not None and start is not None:
        out = out.where(F.col(date_col) >= F.lit(start).cast("date"))
    if date_col is not None and end is not None:
        out = out.where(F.col(date_col) <= F.lit(end).cast("date"))
    out = out.orderBy(*(order or out.columns))
    return out.offset((page - 1) * limit).limit(limit)
