"""Physical-plan properties the jobs rely on at scale.

These read the executed plan text: keyed picks must cut rows per key before
the shuffle, trade aggregations must stay on the hash-aggregate path, scans
must read only the columns a job uses, and calendar-sized sides must be
broadcast only after their size check.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from marketloom.operators.merge import latest_by
from marketloom.plans import bars, funds, indicators
from marketloom.tables import read


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(text: str, table: str) -> list[list[str]]:
    out = []
    for line in text.split("\n"):
        if f"/{table}.parquet" in line and "ReadSchema" in line:
            schema = re.search(r"ReadSchema: struct<(.*)>", line).group(1)
            out.append(re.findall(r"(?:^|,)(\w+):", schema))
    return out


def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_latest_row_per_key_limits_before_the_shuffle(spark, data_dir):
    ticks = read(spark, root(data_dir), "ticks").select("symbol", "trade_ts", "tick_id", "price")
    text = plan(latest_by(ticks, ["symbol"], ["trade_ts", "tick_id"]))
    assert re.search(r"WindowGroupLimit .*Partial", text), text
    partial = text.index("Partial")
    assert "Exchange" in text[:partial], "the partial limit must sit below the exchange"


def test_trade_bars_use_hash_aggregation(spark, data_dir):
    text = plan(bars.daily_bars(spark, root(data_dir)))
    assert "HashAggregate" in text and "SortAggregate" not in text, text


def test_scans_read_only_used_columns(spark, data_dir):
    schemas = read_schemas(plan(bars.daily_bars(spark, root(data_dir))), "ticks")
    assert schemas and all(set(s) <= {"tick_id", "symbol", "trade_ts", "price", "quantity"} for s in schemas), schemas
    nav = read_schemas(plan(funds.fund_returns(spark, root(data_dir))), "nav_history")
    assert nav and all("scheme_name" not in s and "amc_name" not in s for s in nav), nav


def test_market_filters_reach_the_scan(spark, data_dir):
    text = plan(indicators.moving_averages(spark, root(data_dir)))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(exchange,NSE\)", text), text
