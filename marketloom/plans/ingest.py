"""Feed loads: landed payloads to keyed tables.

Each load reads the successful payloads that landed since the last one, conforms
their records, and appends them to its stored table with a run-log row. Per
natural key, the latest record in input order ``(fetched_at, payload_id, pos)`` counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.functions import classify
from marketloom.functions import cleaning as C
from marketloom.operators.loading import Feed, load_new
from marketloom.operators.merge import earliest_by, latest_by, write_table
from marketloom.plans import common
from marketloom.session import stored_table_path, work_path
from marketloom.sources import html_pages, landed
from marketloom.sources.nav_file import conform_nav, nav_file_scan
from marketloom.tables import catalog

ORDER = ["fetched_at", "payload_id", "pos"]


def load_current(spark: SparkSession, root: str, feed: Feed, path: str) -> DataFrame:
    """Load the feed's new payloads into the table at ``path`` and return its current rows."""
    load_new(spark, catalog(spark, root).landed_payloads, feed, path)
    return feed.table(path).read(spark)


# --- fund NAV files ---------------------------------------------------------

NAV_COLUMNS = ["scheme_code", "nav_date", "isin_payout", "isin_growth", "scheme_name", "amc_name", "category", "nav", "plan"]


def nav_file_rows(landed_df: DataFrame) -> DataFrame:
    """Conformed NAV rows of the landed files, before the keyed merge."""
    return conform_nav(nav_file_scan(landed_df))


NAV_FEED = Feed("amfi", ["nav_file"], nav_file_rows, ["scheme_code", "nav_date"], NAV_COLUMNS)


def nav_file_load(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Load the landed NAV files into the fund NAV table, latest line winning per (scheme, date)."""
    return load_current(spark, root, NAV_FEED, table_path or stored_table_path(spark, root, "mutual_funds")).select(*NAV_COLUMNS)


def nav_history_backfill(spark: SparkSession, root: str, as_of: str = "2025-12-31", days_back: int = 365) -> DataFrame:
    """Coverage of the daily NAV files for every weekday of the last ``days_back`` days.

    The weekday calendar is generated by Spark; a day counts when a NAV file
    was fetched on it, with the number of data lines it yields.
    """
    cat = catalog(spark, root)
    cal = spark.sql(
        f"SELECT explode(sequence(date_sub(DATE'{as_of}', {days_back - 1}), DATE'{as_of}')) AS file_date"
    ).where(F.dayofweek("file_date").between(2, 6))
    files = landed.ok_payloads(cat.landed_payloads, "nav_file").select(
        "payload_id", F.to_date("fetched_at").alias("file_date")
    )
    per_day = files.groupBy("file_date").agg(F.count("*").alias("payloads"))
    rows = nav_file_scan(cat.landed_payloads).groupBy(F.to_date("fetched_at").alias("file_date")).agg(
        F.count("*").alias("nav_rows")
    )
    out = cal.join(per_day, "file_date").join(rows, "file_date", "left")
    return out.select("file_date", "payloads", F.coalesce("nav_rows", F.lit(0)).cast("long").alias("nav_rows"))


def fund_plan_classes(spark: SparkSession, root: str) -> DataFrame:
    """Plan class of every distinct (scheme_code, scheme_name)."""
    nav = catalog(spark, root).nav_history.select("scheme_code", "scheme_name").distinct()
    return nav.withColumn("plan", classify.plan_class("scheme_name"))


# --- exchange snapshots -----------------------------------------------------

QUOTE_COLUMNS = ["symbol", "ts", "open", "high", "low", "close", "ltp", "volume"]


def quote_snapshot_table(landed_df: DataFrame) -> DataFrame:
    """One price snapshot per (symbol, ts), the latest in input order winning."""
    return latest_by(landed.quote_snapshots(landed_df), ["symbol", "ts"], ORDER, QUOTE_COLUMNS)


QUOTE_FEED = Feed("nse", ["quotes"], landed.quote_snapshots, ["symbol", "ts"], QUOTE_COLUMNS)


def quote_snapshot_load(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Landed quote payloads to the price snapshot table keyed by (symbol, ts)."""
    return load_current(spark, root, QUOTE_FEED, table_path or stored_table_path(spark, root, "stock_prices")).select(*QUOTE_COLUMNS)


MOVER_COLUMNS = ["symbol", "type", "ts", "ltp", "change_pct", "volume"]


def movers_table(landed_df: DataFrame) -> DataFrame:
    """One mover row per (symbol, type, ts), the latest in input order winning."""
    return latest_by(landed.mover_rows(landed_df), ["symbol", "type", "ts"], ORDER, MOVER_COLUMNS)


MOVER_FEED = Feed("nse", ["gainers", "losers"], landed.mover_rows, ["symbol", "type", "ts"], MOVER_COLUMNS)


def movers_load(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Gainer and loser payloads loaded into the stored movers table keyed by (symbol, type, ts)."""
    return load_current(spark, root, MOVER_FEED, table_path or stored_table_path(spark, root, "movers")).select(*MOVER_COLUMNS)


def _top_movers(spark: SparkSession, root: str, kind: str, limit: int) -> DataFrame:
    movers = movers_table(catalog(spark, root).landed_payloads).where(F.col("type") == kind)
    newest = latest_by(movers, ["symbol"], ["ts"], ["ts", "ltp", "change_pct"])
    order = F.desc("change_pct") if kind == "gainer" else F.asc("change_pct")
    top = newest.orderBy(order, F.asc("symbol")).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(order, F.asc("symbol")))).select(
        "symbol", "ts", "ltp", "change_pct", "rank"
    )


def top_gainers(spark: SparkSession, root: str, limit: int = 20) -> DataFrame:
    """Each symbol's newest gainer row, the top ``limit`` by change; ties to the lower symbol."""
    return _top_movers(spark, root, "gainer", max(1, min(limit, 200)))


def top_losers(spark: SparkSession, root: str, limit: int = 20) -> DataFrame:
    """Each symbol's newest loser row, most negative change first."""
    return _top_movers(spark, root, "loser", max(1, min(limit, 200)))


INDEX_COLUMNS = ["index_name", "ts", "open", "high", "low", "close", "change_pct", "advances", "declines"]


INDEX_FEED = Feed("nse", ["indices"], landed.index_rows, ["index_name", "ts"], INDEX_COLUMNS)


def index_snapshot_load(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Landed index payloads loaded into the stored index level table keyed by (index_name, ts)."""
    return load_current(spark, root, INDEX_FEED, table_path or stored_table_path(spark, root, "index_levels")).select(*INDEX_COLUMNS)


# --- security master --------------------------------------------------------

MASTER_COLUMNS = ["symbol", "exchange", "isin", "bse_code", "company_name", "industry", "sector", "is_active"]


def master_listings(landed_df: DataFrame) -> DataFrame:
    """The master records that each payload delivers: the first one per ISIN, and all without an ISIN."""
    rows = landed.master_rows(landed_df)
    first_per_isin = earliest_by(rows.where(F.col("isin").isNotNull()), ["payload_id", "isin"], ORDER)
    kept = first_per_isin.unionByName(rows.where(F.col("isin").isNull()).select(*first_per_isin.columns))
    return kept.withColumn("exchange", F.lit("BSE")).withColumn("is_active", F.lit(True))


MASTER_FEED = Feed("bse", ["master"], master_listings, ["payload_id", "pos"], [*MASTER_COLUMNS, "raw_payload"])


def security_master_split(listings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted master rows (one per symbol) and every row quarantined for an ISIN clash, from all listings delivered."""
    # An ISIN belongs to the symbol that held it first, whatever later payloads say.
    owner = earliest_by(listings.where(F.col("isin").isNotNull()), ["isin"], ORDER, ["symbol"]).withColumnRenamed(
        "symbol", "_owner"
    )
    tagged = listings.join(owner, "isin", "left")
    own = F.coalesce(F.col("_owner") == F.col("symbol"), F.lit(True))
    accepted = latest_by(tagged.where(own), ["symbol"], ORDER)
    rejected = tagged.where(~own).withColumn("reason", F.lit("isin_clash"))
    cols = [*MASTER_COLUMNS, "raw_payload", *ORDER]
    return accepted.select(*cols), rejected.select(*cols, "reason")


def security_master_load(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Landed master payloads loaded into the stored listings; returns the security master with one row per symbol.

    Rows with the ISIN of another symbol are written to a quarantine table and not returned.
    """
    path = table_path or stored_table_path(spark, root, "stocks_master")
    accepted, rejected = security_master_split(load_current(spark, root, MASTER_FEED, path))
    write_table(rejected, work_path(spark, "quarantine", "stocks_master"))
    return accepted.select(*MASTER_COLUMNS)


# --- filings ----------------------------------------------------------------

FILING_COLUMNS = ["symbol", "title", "filing_date", "filing_type", "document_url", "exchange"]
FILING_TIME_FORMATS = ["yyyy-MM-dd'T'HH:mm:ss.SSS", "yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd HH:mm:ss", "dd-MM-yyyy HH:mm:ss", "dd MMM yyyy HH:mm"]


def _filing_time(txt) -> F.Column:
    local = F.coalesce(*[F.try_to_timestamp(txt, F.lit(f)) for f in FILING_TIME_FORMATS])
    return F.to_utc_timestamp(local, landed.IST)


def _filed_at() -> F.Column:
    return F.coalesce(_filing_time(landed.first_field("item", "NEWS_DT", "DT_TM")), F.col("fetched_at"))


def board_meetings(landed_df: DataFrame) -> DataFrame:
    """The scrip code and IST date of every announced board meeting outcome."""
    recs = landed.filing_records(landed_df).where(F.lower("category_text").contains("board meeting outcome"))
    scrip = C.strip(landed.first_field("item", "SCRIP_CD", "scrip_id"))
    return recs.select(scrip.alias("bse_code"), common.ist_date(_filed_at()).alias("meeting_date")).distinct()


def filing_rows(landed_df: DataFrame) -> DataFrame:
    """Conformed announcement rows of every filings payload, in input order, before the keyed merge."""
    recs = landed.filing_records(landed_df)
    title = C.strip(landed.first_field("item", "HEADLINE", "NEWSSUB"))
    attach = landed.field("item", "ATTACHMENTNAME")
    link = F.when(
        attach.isNotNull() & (attach != ""),
        F.when(attach.startswith("http"), attach).otherwise(F.concat(F.lit(landed.FILING_LINK_BASE), attach)),
    )
    return recs.select(
        *ORDER,
        C.strip(landed.first_field("item", "SCRIP_CD", "scrip_id")).alias("symbol"),
        F.when(title.isNull() | (title == ""), F.lit("(no headline)")).otherwise(title).alias("title"),
        _filed_at().alias("filing_date"),
        classify.filing_type("category_text").alias("filing_type"),
        link.alias("document_url"),
        F.lit("BSE").alias("exchange"),
    )


FILING_FEED = Feed("bse", ["filings"], filing_rows, ["symbol", "title", "filing_date"], FILING_COLUMNS)


def filings_load(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Announcement payloads loaded into the stored filings table keyed by (symbol, title, filing_date)."""
    return load_current(spark, root, FILING_FEED, table_path or stored_table_path(spark, root, "filings")).select(*FILING_COLUMNS)


def filing_categories(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct announcement category text with its filing type and count."""
    recs = landed.filing_records(catalog(spark, root).landed_payloads)
    return recs.groupBy("category_text").agg(F.count("*").alias("n")).select(
        "category_text", classify.filing_type("category_text").alias("filing_type"), "n"
    )


# --- company pages ----------------------------------------------------------

def resolve_period_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct statement column label on company pages and its period end date."""
    cells = html_pages.company_page_cells(catalog(spark, root).landed_payloads)
    labels = cells.where(F.col("kind") == "header").select(C.strip("header").alias("label")).distinct()
    return labels.withColumn("period_end_date", classify.period_end("label"))


def ratio_panel_values(spark: SparkSession, root: str) -> DataFrame:
    """Each page's top ratio panel as cleaned numeric name-value pairs; the last duplicate wins."""
    cells = html_pages.company_page_cells(catalog(spark, root).landed_payloads).where(F.col("kind") == "ratio")
    pairs = cells.select("payload_id", "symbol", F.col("label").alias("name"), F.col("text").alias("raw"), "row_pos")
    last = latest_by(pairs, ["payload_id", "name"], ["row_pos"], ["symbol", "raw"])
    return last.select("payload_id", "symbol", "name", "raw", C.panel_number("raw").alias("value"))


FIN_COLUMNS = ["symbol", "period_type", "period_end_date", "revenue_cr", "ebitda_cr", "ebitda_margin_pct", "net_profit_cr"]
# Statement rows read for each financials column, in order of preference.
FIN_ROWS = {
    "revenue": ["Sales", "Revenue"],
    "ebitda": ["Operating Profit"],
    "margin": ["OPM %", "Operating Profit Margin"],
    "profit": ["Net Profit", "Net profit"],
}


def build_financials(cells: DataFrame) -> DataFrame:
    """Quarterly (Q) and annual (A) financials rows from the long page extraction."""
    stmt = cells.where((F.col("kind") == "cell") & F.col("section").isin("quarters", "profit-loss"))
    labels = [x for v in FIN_ROWS.values() for x in v]
    stmt = stmt.where(F.col("label").isin(labels))
    # A repeated row label replaces the earlier row of the same table.
    last_row = latest_by(stmt, ["payload_id", "section", "label", "col_pos"], ["row_pos"], ["header", "text", "fetched_at", "symbol"])
    slots = {name: f"_r{i}" for i, name in enumerate(labels)}
    wide = last_row.groupBy("payload_id", "section", "col_pos").agg(
        *[F.max(F.when(F.col("label") == name, F.col("text"))).alias(slot) for name, slot in slots.items()]
    )
    heads = cells.where((F.col("kind") == "header") & F.col("section").isin("quarters", "profit-loss")).select(
        "payload_id", "section", "col_pos", "header", "fetched_at", "symbol"
    )
    j = heads.join(wide, ["payload_id", "section", "col_pos"], "left")

    def pick(names):
        return F.coalesce(*[F.col(slots[n]) for n in names])

    rows = j.select(
        "payload_id",
        "fetched_at",
        "col_pos",
        "symbol",
        F.when(F.col("section") == "quarters", F.lit("Q")).otherwise(F.lit("A")).alias("period_type"),
        classify.period_end(C.strip("header")).alias("period_end_date"),
        C.to_crore(C.currency(pick(FIN_ROWS["revenue"]))).alias("revenue_cr"),
        C.to_crore(C.currency(pick(FIN_ROWS["ebitda"]))).alias("ebitda_cr"),
        C.percentage(pick(FIN_ROWS["margin"])).alias("ebitda_margin_pct"),
        C.to_crore(C.currency(pick(FIN_ROWS["profit"]))).alias("net_profit_cr"),
    ).where(F.col("period_end_date").isNotNull())
    return latest_by(rows, ["symbol", "period_type", "period_end_date"], ["fetched_at", "payload_id", "col_pos"], FIN_COLUMNS)


def company_page_financials(spark: SparkSession, root: str) -> DataFrame:
    """Financials table from landed company pages, latest page winning per period."""
    cells = html_pages.company_page_cells(catalog(spark, root).landed_payloads)
    return build_financials(cells).select(*FIN_COLUMNS)


# Rows of the yearly statements and entries of the ratio panel, by the column that they fill.
STATEMENT_ROWS = {
    "equity_capital": ("balance-sheet", "Equity Capital"),
    "reserves": ("balance-sheet", "Reserves"),
    "borrowings": ("balance-sheet", "Borrowings"),
    "total_assets": ("balance-sheet", "Total Assets"),
    "operating_cf": ("cash-flow", "Cash from Operating Activity"),
    "investing_cf": ("cash-flow", "Cash from Investing Activity"),
    "financing_cf": ("cash-flow", "Cash from Financing Activity"),
}
PANEL_RATIOS = {
    "pe_ratio": "stock_p/e",
    "pb_ratio": "price_to_book_value",
    "roe_pct": "roe",
    "roce_pct": "roce",
    "debt_equity_ratio": "debt_to_equity",
    "eps": "eps",
    "book_value": "book_value",
}
STATEMENT_COLUMNS = [*STATEMENT_ROWS, *PANEL_RATIOS]


def annual_statement_rows(cells: DataFrame) -> DataFrame:
    """Balance sheet, cash flow and page ratios of every page and period it shows, in input order.

    A page's cells are gathered into one row, so every page is parsed once.
    """
    kind, yearly = F.col("kind"), F.col("section").isin("balance-sheet", "cash-flow")
    period = classify.period_end(C.strip("header"))
    pages = cells.groupBy("symbol", "fetched_at", "payload_id").agg(
        F.collect_list(F.when((kind == "header") & yearly & period.isNotNull(), F.struct("section", "col_pos", period.alias("period")))).alias("heads"),
        F.collect_list(F.when((kind == "cell") & yearly, F.struct("section", "label", "row_pos", "col_pos", "text"))).alias("cells"),
        F.collect_list(F.when(kind == "ratio", F.struct("label", "row_pos", "text"))).alias("panel"),
    )
    periods = F.array_distinct(F.transform("heads", lambda h: h["period"]))
    pages = pages.select("*", F.explode(periods).alias("period_end_date"))

    def last(rows: F.Column, place: str) -> F.Column:
        return F.array_max(F.transform(rows, lambda r: r[place]))

    def amount(section: str, label: str) -> F.Column:
        column = last(F.filter("heads", lambda h: (h["section"] == section) & (h["period"] == F.col("period_end_date"))), "col_pos")
        row = F.filter("cells", lambda c: (c["section"] == section) & (c["label"] == label))
        cell = F.filter(row, lambda c: (c["row_pos"] == last(row, "row_pos")) & (c["col_pos"] == column))
        return C.numeric_text(F.get(cell, 0)["text"])

    def ratio(name: str) -> F.Column:
        entries = F.filter("panel", lambda p: p["label"] == name)
        return C.panel_number(F.get(F.filter(entries, lambda p: p["row_pos"] == last(entries, "row_pos")), 0)["text"])

    return pages.select(
        "symbol",
        "period_end_date",
        *[amount(*place).alias(name) for name, place in STATEMENT_ROWS.items()],
        *[ratio(entry).alias(name) for name, entry in PANEL_RATIOS.items()],
        "fetched_at",
        "payload_id",
        F.lit(0).alias("pos"),
    )


STATEMENT_KEYS = ["symbol", "period_end_date"]
STATEMENT_FEED = Feed(
    "screener",
    ["company_page"],
    lambda landed_df: annual_statement_rows(html_pages.company_page_cells(landed_df)),
    STATEMENT_KEYS,
    STATEMENT_COLUMNS,
)


def annual_statements(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Yearly balance sheets and cash flows from company pages, loaded into the stored statements; the latest page wins."""
    path = table_path or stored_table_path(spark, root, "annual_statements")
    return load_current(spark, root, STATEMENT_FEED, path).select(*STATEMENT_KEYS, *STATEMENT_COLUMNS)


def shareholding_pattern(spark: SparkSession, root: str) -> DataFrame:
    """Latest shareholding percentage per (symbol, holder category) from company pages."""
    cells = html_pages.company_page_cells(catalog(spark, root).landed_payloads).where(F.col("kind") == "share")
    rows = cells.select(
        "symbol", "payload_id", "fetched_at", "row_pos", F.col("label").alias("category"), F.col("header").alias("period"),
        C.percentage("text").alias("pct"),
    )
    return latest_by(rows, ["symbol", "category"], ["fetched_at", "payload_id", "row_pos"], ["period", "pct"]).select(
        "symbol", "category", "period", "pct"
    )


# --- news listings ----------------------------------------------------------

NEWS_COLUMNS = ["url_hash", "symbol", "headline", "full_url", "published_at"]


def news_rows(landed_df: DataFrame) -> DataFrame:
    """News items of every listing page with their full link and its SHA-256 hash, in input order."""
    items = html_pages.news_items(landed_df).where(F.col("headline") != "")
    full = F.when(F.col("href").startswith("http"), F.col("href")).otherwise(F.concat(F.lit(html_pages.NEWS_BASE), F.col("href")))
    return items.select(
        "fetched_at",
        "payload_id",
        F.col("item_pos").alias("pos"),
        "symbol",
        "headline",
        full.alias("full_url"),
        F.sha2(full, 256).alias("url_hash"),
        F.col("fetched_at").alias("published_at"),
    )


def news_table(landed_df: DataFrame) -> DataFrame:
    """One news item per link hash, the earliest sighting winning."""
    return earliest_by(news_rows(landed_df), ["url_hash"], ORDER, NEWS_COLUMNS[1:]).select(*NEWS_COLUMNS)


NEWS_FEED = Feed("moneycontrol", ["news_page"], news_rows, ["url_hash"], NEWS_COLUMNS, first_wins=True)


def news_listing_load(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """News items loaded into the stored news table, one per link hash, the earliest sighting winning."""
    return load_current(spark, root, NEWS_FEED, table_path or stored_table_path(spark, root, "news")).select(*NEWS_COLUMNS)


def news_feed(
    spark: SparkSession,
    root: str,
    symbol: str | None = None,
    min_sentiment: float | None = None,
    max_sentiment: float | None = None,
    limit: int = 50,
    offset: int = 0,
) -> DataFrame:
    """A page of each symbol's stored news, newest first (ties by link hash).

    Sentiment bounds are inclusive and either one excludes items without a
    score; listing pages carry no score, so a bounded feed is empty until a
    scored column is landed. ``limit`` is kept within 1 to 500.
    """
    limit = max(1, min(limit, 500))
    news = news_table(catalog(spark, root).landed_payloads).withColumn("sentiment", F.lit(None).cast("double"))
    if symbol is not None:
        news = news.where(F.col("symbol") == symbol.upper())
    if min_sentiment is not None:
        news = news.where(F.col("sentiment") >= min_sentiment)
    if max_sentiment is not None:
        news = news.where(F.col("sentiment") <= max_sentiment)
    w = Window.partitionBy("symbol").orderBy(F.desc("published_at"), "url_hash")
    ranked = news.withColumn("position", F.row_number().over(w))
    page = ranked.where((F.col("position") > offset) & (F.col("position") <= offset + limit))
    return page.select("symbol", "position", "published_at", "headline", "full_url", "url_hash", "sentiment")
