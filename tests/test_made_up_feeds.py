"""Jobs over small landed tables that are made up here, with the expected rows written by hand."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pytest
from pyspark.sql import functions as F

from marketloom.plans import bars, funds, indicators, ingest, monitoring, reference, research, storage
from marketloom.sources import html_pages, landed
from marketloom.tables import read

LANDED = "payload_id string, run_id long, source string, entity string, url string, fetched_at timestamp, http_status int, latency_ms int, body string"


def land(spark, root, entity, bodies, url="https://example.org", first=0):
    rows = [
        (f"p{first + i}", 1, "made-up", entity, url, dt.datetime(2025, 1, 1, 10, first + i), 200, 5, body)
        for i, body in enumerate(bodies)
    ]
    spark.createDataFrame(rows, LANDED).write.mode("append").parquet(f"{root}/landed_payloads.parquet")


def test_a_load_sees_files_landed_since_the_last_one(spark, tmp_path):
    root = str(tmp_path)
    quote = lambda symbol: json.dumps({"timestamp": "01-Jan-2025 15:30:00", "data": [{"symbol": symbol, "lastPrice": "1,5"}]})
    land(spark, root, "quotes", [quote("AAA")])
    assert ingest.quote_snapshot_load(spark, root).count() == 1
    land(spark, root, "quotes", [quote("BBB")], first=1)
    assert {r.symbol for r in ingest.quote_snapshot_load(spark, root).collect()} == {"AAA", "BBB"}


def test_payload_is_not_parsed_again_above_the_explode(spark, tmp_path):
    root = str(tmp_path)
    land(spark, root, "quotes", [json.dumps({"data": []})])
    for scan in (landed.quote_snapshots, landed.index_rows):
        plan = scan(read(spark, root, "landed_payloads"))._jdf.queryExecution().optimizedPlan().toString()
        assert "parse_json" not in plan[: plan.index("Generate")].lower()


def test_an_isin_stays_with_its_first_holder(spark, tmp_path):
    root = str(tmp_path)
    row = lambda symbol: json.dumps([{"scrip_id": symbol, "ISIN_NUMBER": "INE000000001", "scrip_name": symbol}])
    land(spark, root, "master", [row("RIGHT"), row("WRONG"), row("RIGHT")])
    assert [r.symbol for r in ingest.security_master_load(spark, root).collect()] == ["RIGHT"]
    _accepted, rejected = ingest.security_master_split(ingest.master_listings(read(spark, root, "landed_payloads")))
    assert [(r.symbol, r.reason) for r in rejected.collect()] == [("WRONG", "isin_clash")]


def test_a_figure_of_zero_is_a_figure(spark, tmp_path):
    root = str(tmp_path)
    page = """<section id="quarters"><table><thead><tr><th></th><th>Mar 2024</th></tr></thead><tbody>
    <tr><td>Sales +</td><td>0</td></tr><tr><td>Revenue</td><td>9 Cr</td></tr><tr><td>Net Profit</td><td>2.5 Cr</td></tr>
    </tbody></table></section>"""
    land(spark, root, "company_page", [page], url="https://example.org/company/ACME/")
    (r,) = ingest.company_page_financials(spark, root).collect()
    assert (r.symbol, r.period_type, r.period_end_date) == ("ACME", "Q", dt.date(2024, 3, 28))
    assert (r.revenue_cr, r.ebitda_cr, r.net_profit_cr) == (0.0, None, 2.5)


@pytest.fixture(scope="module")
def zero_prices(spark, data_dir, tmp_path_factory):
    """The smallest tables with one zero close, previous close and NAV, and a bar without VWAP."""
    source, root = os.path.join(data_dir, "sf0.001"), str(tmp_path_factory.mktemp("zero"))
    for name in ("index_members", "securities", "fund_holdings", "corp_actions"):
        read(spark, source, name).write.parquet(f"{root}/{name}.parquet")
    eod, nav = read(spark, source, "eod_bars"), read(spark, source, "nav_history")
    last = eod.where("series = 'EQ'").agg(F.max("trade_date")).first()[0]
    symbol = eod.where(F.col("trade_date") == last).where("series = 'EQ'").agg(F.min("symbol")).first()[0]
    day = eod.where((F.col("symbol") == symbol) & (F.col("trade_date") < last)).agg(F.max("trade_date")).first()[0]
    own = F.col("symbol") == symbol
    eod = eod.withColumn("close", F.when(own & (F.col("trade_date") == day), 0.0).otherwise(F.col("close")))
    eod = eod.withColumn("prev_close", F.when(own & (F.col("trade_date") == last), 0.0).otherwise(F.col("prev_close")))
    eod.write.parquet(f"{root}/eod_bars.parquet")
    first = nav.agg(F.min_by("nav_id", F.struct(F.col("nav_date"), "nav_id"))).first()[0]
    nav.withColumn("nav", F.when(F.col("nav_id") == first, 0.0).otherwise(F.col("nav"))).write.parquet(f"{root}/nav_history.parquet")
    return root


@pytest.mark.parametrize(
    "job",
    [indicators.rolling_beta, indicators.volatility_history, reference.market_rankings, bars.combined_quote, funds.fund_risk,
     funds.fund_regression, funds.fund_factsheet, funds.fund_performance, funds.fund_flows, funds.rolling_returns, funds.fund_returns],
    ids=lambda job: job.__name__,
)
def test_a_zero_price_stops_no_job(spark, zero_prices, job):
    job(spark, zero_prices).write.format("noop").mode("overwrite").save()


def test_a_bar_without_vwap_has_no_weight(spark, data_dir, tmp_path):
    root, day, at = str(tmp_path), dt.date(2025, 1, 2), dt.datetime(2025, 1, 2, 12)
    rows = [("AAA", "NSE", "EQ", day, 10.0, 11.0, 100, at), ("AAA", "BSE", "EQ", day, 10.0, None, 900, at)]
    schema = "symbol string, exchange string, series string, trade_date date, close double, vwap double, volume long, loaded_at timestamp"
    like = read(spark, os.path.join(data_dir, "sf0.001"), "eod_bars").limit(0)
    like.unionByName(spark.createDataFrame(rows, schema), allowMissingColumns=True).write.parquet(f"{root}/eod_bars.parquet")
    (r,) = bars.combined_quote(spark, root).collect()
    assert (r.combined_volume, r.combined_vwap) == (1000, 11.0)


def test_a_second_master_load_updates_the_stored_master(spark, tmp_path):
    root = str(tmp_path)
    row = lambda symbol, name: json.dumps([{"scrip_id": symbol, "ISIN_NUMBER": "INE" + symbol, "scrip_name": name}])
    land(spark, root, "master", [row("AAA", "old name"), row("BBB", "other")])
    ingest.security_master_load(spark, root)
    land(spark, root, "master", [row("AAA", "new name")], first=2)
    assert {(r.symbol, r.company_name) for r in ingest.security_master_load(spark, root).collect()} == {("AAA", "new name"), ("BBB", "other")}


def test_checkpoints_and_run_log_build_on_the_stored_rows(spark, tmp_path):
    root = str(tmp_path)
    day = lambda n: dt.datetime(2025, 1, n, tzinfo=dt.timezone.utc)

    def runs(rows):
        table = spark.createDataFrame(rows, "run_id long, source string, status string, started_at timestamp")
        table.write.mode("overwrite").parquet(f"{root}/scraper_runs.parquet")

    def fetches(rows):
        table = spark.createDataFrame(rows, "run_id long, fetched_at timestamp, payload_id long, http_status int, body string")
        table.write.mode("overwrite").parquet(f"{root}/landed_payloads.parquet")

    runs([(1, "nse", "success", day(1))])
    fetches([(1, day(1), 1, 200, "x")])
    monitoring.checkpoint_merge(spark, root)
    monitoring.run_log_build(spark, root)
    # The older run has left both logs by now.
    runs([(2, "nse", "failed", day(2))])
    fetches([(2, day(2), 2, 500, None)])
    (row,) = monitoring.checkpoint_merge(spark, root).select(F.day("last_run_at"), F.day("last_success_at")).collect()
    assert tuple(row) == (2, 1)
    for _ in range(2):  # a repeated run changes nothing
        assert sorted((r.run_id, r.status) for r in monitoring.run_log_build(spark, root).collect()) == [(1, "success"), (2, "failed")]


def test_a_plan_that_is_days_old_has_its_yearly_rate(spark):
    flows = F.array(*[F.struct(F.lit(float(d)).alias("days"), F.lit(cf).alias("cf")) for d, cf in [(0, -100.0), (5, 110.0)]])
    (row,) = spark.range(1).select(funds._xirr(flows)).collect()
    assert abs(row[0] / (1.1 ** 73 - 1) - 1) < 1e-9


def test_a_run_that_was_logged_before_gets_its_later_attempts(spark, tmp_path):
    root = str(tmp_path)
    schema = "run_id long, fetched_at timestamp, payload_id long, http_status int, body string"
    attempt = lambda n, status: (1, dt.datetime(2025, 1, 1, 10, n), n, status, "x")
    spark.createDataFrame([(1, "nse")], "run_id long, source string").write.parquet(f"{root}/scraper_runs.parquet")
    for n, status, want in [(1, 200, (1, "success")), (2, 500, (2, "partial"))]:
        spark.createDataFrame([attempt(n, status)], schema).write.mode("append").parquet(f"{root}/landed_payloads.parquet")
        assert [(r.fetches, r.status) for r in monitoring.run_log_build(spark, root).collect()] == [want]


def statement(section, columns, rows):
    """A statement table as company pages have it."""
    head = "".join(f"<th>{c}</th>" for c in ["", *columns])
    body = "".join(f"<tr><td>{label}&nbsp;+</td>" + "".join(f"<td>{v}</td>" for v in values) + "</tr>" for label, values in rows.items())
    return f'<section id="{section}"><table><thead><tr>{head}</tr></thead><tbody>{body}</tbody></table></section>'


ENTRY = '<li><span class="name">{}</span><span class="value">{}</span></li>'
PAGE = (
    '<ul id="top-ratios">' + ENTRY.format("Current Price", "₹ 100") + ENTRY.format("Face Value", "₹ 2.0") + "</ul>"
    + statement("profit-loss", ["Mar 2023", "Mar 2024"], {
        "Sales": [100, 200], "Operating Profit": [20, 55], "Interest": ["", 5], "Depreciation": [4, 5],
        "Profit before tax": [8, 25], "Tax %": ["25%", "20%"], "Net Profit": [6, 20],
    })
    + statement("balance-sheet", ["Mar 2023", "Mar 2024"], {
        "Equity Capital": [10, 10], "Reserves": [70, 90], "Borrowings": [50, 50], "Other Liabilities": [30, 40],
        "Other Assets": [20, 60], "Total Assets": [160, 190],
    })
)


def without_end_tags(page):
    return re.sub("</(li|td|th|tr|thead|tbody)>", "", page)


@pytest.mark.parametrize("page", [PAGE, without_end_tags(PAGE)], ids=["whole", "without end tags"])
def test_ratios_of_a_page(spark, data_dir, tmp_path, page):
    root = str(tmp_path)
    land(spark, root, "company_page", [page], url="https://example.org/company/ACME/")
    read(spark, os.path.join(data_dir, "sf0.001"), "quarterly_results").limit(0).write.parquet(f"{root}/quarterly_results.parquet")
    before, now = research.financial_ratios(spark, root).orderBy("period_end_date").collect()
    assert (before.period_end_date, now.period_end_date) == (dt.date(2023, 3, 31), dt.date(2024, 3, 31))
    names = ["working_capital", "working_capital_days", "tax_rate_pct", "interest_cover", "cash_eps"]
    assert [before[n] for n in names] == [-10.0, -36.5, 25.0, None, 2.0]
    assert [now[n] for n in names] == [20.0, 36.5, 20.0, 6.0, 5.0]
    names = ["market_cap", "price_earnings", "price_book", "price_sales", "ev_ebitda"]
    assert [before[n] for n in names] == [None] * 5
    assert [now[n] for n in names] == [500.0, 25.0, 5.0, 2.5, 10.0]


def test_pages_may_omit_end_tags(spark, data_dir):
    pages = read(spark, os.path.join(data_dir, "sf0.01"), "landed_payloads").where("http_status = 200")
    for entity, rows in (("company_page", html_pages.company_page_rows), ("news_page", html_pages.news_rows)):
        bodies = [r.body for r in pages.where(f"entity = '{entity}' and body is not null").collect()]
        assert bodies
        for body in bodies:
            assert rows("p", without_end_tags(body)) == rows("p", body)


def test_a_failing_second_store_leaves_the_first(spark, tmp_path):
    batch = spark.createDataFrame([(1, "a"), (2, None)], "id int, text string")
    first, second = f"{tmp_path}/first", f"{tmp_path}/second"
    status = storage.dual_write(batch, first, second, fmt_secondary="no_such_format")
    assert [row[2] for row in status] == ["ok", "failed"] and status[1][3]
    assert sorted(map(tuple, spark.read.parquet(first).collect())) == [(1, "a"), (2, None)]
    with pytest.raises(Exception):
        storage.dual_write(batch, "no-such-store://first", second)
    assert not os.path.exists(second)


def test_factsheet_of_one_scheme(spark, data_dir, tmp_path):
    root, source = str(tmp_path), os.path.join(data_dir, "sf0.001")
    navs = [("F1", dt.date(2025, m, d), nav, i, dt.datetime(2025, 6, 1)) for i, (m, d, nav) in enumerate([(1, 30, 10.0), (1, 31, 20.0), (2, 27, 25.0)])]
    schema = "scheme_code string, nav_date date, nav double, nav_id long, loaded_at timestamp"
    like = read(spark, source, "nav_history").limit(0)
    like.unionByName(spark.createDataFrame(navs, schema), allowMissingColumns=True).write.parquet(f"{root}/nav_history.parquet")
    held = [("F1", dt.date(2025, 2, 28), kind, weight, weight * 2) for kind, weight in
            [("Equity", 60.0), ("Equity", 10.0), ("Debt", 15.0), ("Money Market", 5.0), ("Cash", 10.0)]]
    schema = "scheme_code string, as_of_month date, instrument_type string, weight_pct double, market_value_cr double"
    like = read(spark, source, "fund_holdings").limit(0)
    like.unionByName(spark.createDataFrame(held, schema), allowMissingColumns=True).write.parquet(f"{root}/fund_holdings.parquet")
    january, february = funds.fund_factsheet(spark, root).orderBy("as_of_month").collect()
    names = ["nav", "aum_cr", "ret_1m", "ret_1y", "equity_pct", "debt_pct", "cash_pct"]
    assert [january[n] for n in names] == [20.0, None, None, None, None, None, None]
    assert [february[n] for n in names] == [25.0, 200.0, 25.0, None, 70.0, 20.0, 10.0]
