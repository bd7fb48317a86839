"""Company-page research views: holder changes and statement ratios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.functions import classify
from marketloom.functions import cleaning as C
from marketloom.operators.merge import latest_by
from marketloom.plans import common
from marketloom.plans.fundamentals import trailing_twelve_months
from marketloom.sources import html_pages
from marketloom.tables import catalog


# The newest page that shows a figure decides it, and on a page its last row.
PAGE_ORDER = ["fetched_at", "payload_id", "row_pos"]


def holder_changes(spark: SparkSession, root: str) -> DataFrame:
    """Change in each holder category's percentage between consecutive shareholding periods.

    Periods come from all pages of a company, each figure from the newest page
    that shows it. A full outer match on the previous period keeps both new
    entries and full exits, which a lag over present rows would miss.
    """
    cells = html_pages.company_page_cells(catalog(spark, root).landed_payloads)
    rows = cells.where(F.col("kind") == "sharecell").select(
        "symbol", F.col("label").alias("holder"), F.col("header").alias("period"),
        classify.period_end("header").alias("period_end"), C.percentage("text").alias("pct"), *PAGE_ORDER,
    ).where(F.col("period_end").isNotNull() & ~F.col("holder").contains("shareholders"))
    rows = latest_by(rows, ["symbol", "holder", "period_end"], PAGE_ORDER, ["period", "pct"])
    periods = rows.groupBy("symbol", "period_end").agg(F.min("period").alias("period"))
    periods = periods.withColumn("idx", F.dense_rank().over(Window.partitionBy("symbol").orderBy("period_end")))
    cur = rows.join(periods.select("symbol", "period_end", "idx"), ["symbol", "period_end"])
    holders = cur.select("symbol", "holder").distinct()
    grid = holders.join(periods, "symbol")
    now = grid.join(cur.select("symbol", "holder", "idx", "pct"), ["symbol", "holder", "idx"], "left")
    prev = cur.select("symbol", "holder", (F.col("idx") + 1).alias("idx"), F.col("pct").alias("prev_pct"))
    j = now.join(prev, ["symbol", "holder", "idx"], "left").where(F.col("idx") > 1)
    j = j.where(F.col("pct").isNotNull() | F.col("prev_pct").isNotNull())
    return j.select(
        "symbol", "holder", "period", "period_end", "prev_pct", "pct",
        (F.col("pct") - F.col("prev_pct")).alias("change"),
        (F.col("prev_pct").isNull() & F.col("pct").isNotNull()).alias("new_entry"),
        (F.col("pct").isNull() & F.col("prev_pct").isNotNull()).alias("exited"),
    )


# Statement rows used for the ratios, by section. Many pages lack some of them.
STATEMENT_ROWS = {
    "profit-loss": {
        "Sales": "revenue",
        "Revenue": "revenue",
        "Operating Profit": "operating_profit",
        "Interest": "interest",
        "Depreciation": "depreciation",
        "Profit before tax": "profit_before_tax",
        "Tax %": "tax_rate_pct",
        "Net Profit": "net_profit",
        "Net profit": "net_profit",
    },
    "balance-sheet": {
        "Equity Capital": "equity_capital",
        "Reserves": "reserves",
        "Borrowings": "borrowings",
        "Other Liabilities": "other_liabilities",
        "Other Assets": "other_assets",
        "Total Assets": "total_assets",
    },
    "cash-flow": {
        "Cash from Operating Activity": "cfo",
        "Cash from Investing Activity": "cfi",
        "Cash from Financing Activity": "cff",
    },
}


def _wide(rows: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """One row per key with a column for each of ``names``, from the newest page that shows it."""
    newest = latest_by(rows, [*keys, "item"], PAGE_ORDER, ["value"])
    return newest.groupBy(*keys).agg(*[F.max(F.when(F.col("item") == name, F.col("value"))).alias(name) for name in names])


def financial_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Annual working-capital, cash-flow, profitability, solvency, efficiency and valuation ratios per company.

    Statement figures are those of the newest page that shows them, as printed
    there (profit and loss, balance sheet and cash flow tables); the trailing
    standalone EPS of the same fiscal year end comes from the results table.
    Amounts are in crores, so an amount over the number of shares in crores is
    in rupees. Working capital is other assets less other liabilities. A page
    shows one price, today's, so only the newest year has a valuation. A ratio
    is null if the pages lack one of its figures.
    """
    cat = catalog(spark, root)
    cells = html_pages.company_page_cells(cat.landed_payloads)
    mapping = [(sec, label, name) for sec, rows in STATEMENT_ROWS.items() for label, name in rows.items()]
    m = spark.createDataFrame(mapping, "section string, label string, item string")
    # The label map is a fixed list of statement rows.
    c = cells.where("kind = 'cell'").join(F.broadcast(m), ["section", "label"]).select(
        "symbol", "item", F.last_day(classify.period_end("header")).alias("period_end_date"),
        C.panel_number("text").alias("value"), *PAGE_ORDER,
    ).where(F.col("period_end_date").isNotNull())
    wide = _wide(c, ["symbol", "period_end_date"], sorted({n for rows in STATEMENT_ROWS.values() for n in rows.values()}))
    panel = cells.where("kind = 'ratio' and label in ('current_price', 'face_value')").select(
        "symbol", F.col("label").alias("item"), C.panel_number("text").alias("value"), *PAGE_ORDER
    )
    wide = wide.join(_wide(panel, ["symbol"], ["current_price", "face_value"]), "symbol", "left")
    ttm = trailing_twelve_months(common.latest_results(cat).where(~F.col("consolidated"))).select("symbol", "period_end_date", "ttm_eps")
    wide = wide.join(ttm, ["symbol", "period_end_date"], "left")

    def ratio(a, b):
        return F.try_divide(a, F.when(b != 0, b))

    equity = F.col("equity_capital") + F.col("reserves")
    shares = ratio(F.col("equity_capital"), F.col("face_value"))
    working_capital = F.col("other_assets") - F.col("other_liabilities")
    newest = F.col("period_end_date") == F.max("period_end_date").over(Window.partitionBy("symbol"))
    market_cap = F.when(newest, F.col("current_price") * shares)
    return wide.select(
        "symbol", "period_end_date", "revenue", "net_profit", equity.alias("net_worth"), "borrowings", "total_assets",
        "cfo", (F.col("cfo") + F.col("cfi")).alias("free_cash_flow"),
        (ratio(F.col("net_profit"), F.col("revenue")) * 100).alias("net_margin_pct"),
        (ratio(F.col("net_profit"), equity) * 100).alias("roe_pct"),
        ratio(F.col("borrowings"), equity).alias("debt_equity"),
        ratio(F.col("revenue"), F.col("total_assets")).alias("asset_turnover"),
        ratio(F.col("cfo"), F.col("net_profit")).alias("cash_conversion"),
        "ttm_eps",
        working_capital.alias("working_capital"),
        (ratio(working_capital, F.col("revenue")) * 365).alias("working_capital_days"),
        "tax_rate_pct",
        ratio(F.col("profit_before_tax") + F.col("interest"), F.col("interest")).alias("interest_cover"),
        ratio(F.col("net_profit") + F.col("depreciation"), shares).alias("cash_eps"),
        market_cap.alias("market_cap"),
        ratio(market_cap, F.col("net_profit")).alias("price_earnings"),
        ratio(market_cap, equity).alias("price_book"),
        ratio(market_cap, F.col("revenue")).alias("price_sales"),
        ratio(market_cap + F.col("borrowings"), F.col("operating_profit")).alias("ev_ebitda"),
    )


DEPTH_LEVELS = 5
# Order-book arrays as the exchange quote feed names them.
DEPTH_PATHS = (("$.marketDeptOrderBook.bid", "$.marketDeptOrderBook.ask"), ("$.depth.buy", "$.depth.sell"))


def depth_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total buy and sell quantity over the first five order-book levels of every quote record."""
    from marketloom.sources import landed

    recs = landed.json_records(landed.ok_payloads(catalog(spark, root).landed_payloads, "quotes"), "$.data")

    def side(paths):
        arr = F.coalesce(*[F.try_variant_get("item", p, "array<variant>") for p in paths])
        levels = F.slice(arr, 1, DEPTH_LEVELS)
        qty = F.transform(levels, lambda lv: F.coalesce(F.try_variant_get(lv, "$.quantity", "long"), F.lit(0)))
        return F.when(arr.isNotNull(), F.aggregate(qty, F.lit(0).cast("long"), lambda a, q: a + q))

    bids = side([p[0] for p in DEPTH_PATHS])
    asks = side([p[1] for p in DEPTH_PATHS])
    ts = F.coalesce(landed.ist_text_to_utc("timestamp", "dd-MMM-yyyy HH:mm:ss"), F.col("fetched_at"))
    out = recs.select(C.symbol(landed.field("item", "symbol")).alias("symbol"), ts.alias("ts"), bids.alias("total_buy_qty"), asks.alias("total_sell_qty"))
    return out.where(F.col("symbol").isNotNull() & (F.col("total_buy_qty").isNotNull() | F.col("total_sell_qty").isNotNull()))
