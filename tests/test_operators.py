"""Merges, surrogate ids, value cleaners and snapshot round trips on small built tables."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from marketloom.operators.merge import assign_ids, insert_if_absent, upsert_columns, upsert_latest
from marketloom.sources.snapshots import json_to_variant, nested_to_json, read_csv_snapshot, write_csv_snapshot

UTC = dt.timezone.utc


def test_upsert_latest_overwrites_with_nulls_and_keeps_unsupplied(spark):
    target = spark.createDataFrame([("A", 1.0, "x"), ("B", 2.0, "y")], "k string, v double, note string")
    batch = spark.createDataFrame([("A", None, 1), ("A", 5.0, 0), ("C", 3.0, 0)], "k string, v double, seq int")
    got = {r.k: (r.v, r.note) for r in upsert_latest(target, batch, ["k"], ["seq"]).collect()}
    # The later row of A (seq 1) carries a null, and nulls overwrite.
    assert got == {"A": (None, "x"), "B": (2.0, "y"), "C": (3.0, None)}


def test_upsert_columns_changes_only_listed_columns_and_stamps(spark):
    target = spark.createDataFrame(
        [("A", "old", 1.0, dt.datetime(2025, 1, 1, tzinfo=UTC))], "k string, name string, cap double, updated_at timestamp"
    )
    batch = spark.createDataFrame([("A", "new", 9.0, 0), ("B", "bee", 2.0, 0)], "k string, name string, cap double, seq int")
    rows = upsert_columns(target, batch.drop("seq").withColumn("seq", F.lit(0)), ["k"], ["seq"], ["cap"], as_of="2025-06-01 00:00:00")
    got = {r.k: r for r in rows.collect()}
    assert got["A"].name == "old" and got["A"].cap == 9.0
    assert got["A"].updated_at.replace(tzinfo=None) == dt.datetime(2025, 6, 1)
    assert got["B"].name == "bee" and got["B"].cap == 2.0


def test_insert_if_absent_keeps_stored_and_first_new(spark):
    target = spark.createDataFrame([("h1", "stored")], "h string, v string")
    batch = spark.createDataFrame([("h1", "again", 0), ("h2", "first", 1), ("h2", "second", 2)], "h string, v string, seq int")
    got = {r.h: r.v for r in insert_if_absent(target, batch.select("h", "v", "seq"), ["h"], ["seq"]).select("h", "v").collect()}
    assert got == {"h1": "stored", "h2": "first"}


def test_assign_ids_continue_from_stored_maximum_in_input_order(spark):
    target = spark.createDataFrame([(7, "X")], "id long, sym string")
    rows = [("p2", dt.datetime(2025, 1, 2), 0, "C"), ("p1", dt.datetime(2025, 1, 1), 1, "B"), ("p1", dt.datetime(2025, 1, 1), 0, "A")]
    new = spark.createDataFrame(rows, "payload_id string, fetched_at timestamp, pos int, sym string")
    got = assign_ids(target, new, "id", "payload_id", ["pos"], ["fetched_at"])
    assert sorted((r.sym, r.id) for r in got.collect()) == [("A", 8), ("B", 9), ("C", 10)]
    again = assign_ids(target, new, "id", "payload_id", ["pos"], ["fetched_at"])
    assert sorted((r.sym, r.id) for r in again.collect()) == [("A", 8), ("B", 9), ("C", 10)]


def test_csv_snapshot_round_trip_keeps_nulls_and_instants(spark):
    df = spark.createDataFrame(
        [Row(symbol="A", ts=dt.datetime(2025, 1, 1, 3, 45, tzinfo=UTC), close=1.5, volume=10), Row(symbol="B", ts=None, close=None, volume=None)],
        "symbol string, ts timestamp, close double, volume bigint",
    )
    path = os.path.join(tempfile.mkdtemp(prefix="snapshot-"), "prices")
    write_csv_snapshot(df, path)
    back = read_csv_snapshot(spark, path, df.schema)
    assert sorted(back.collect(), key=lambda r: r.symbol) == sorted(df.collect(), key=lambda r: r.symbol)


def test_json_round_trip_keeps_malformed_text(spark):
    df = spark.createDataFrame([({"a": "1"},)], "m map<string,string>")
    text = nested_to_json(df, ["m"])
    assert text.first().m == '{"a":"1"}'
    back = json_to_variant(spark.createDataFrame([('{"a":"1"}',), ("not json",)], "m string"), ["m"])
    vals = [r.v for r in back.select(F.try_variant_get("m", "$.a", "string").alias("v")).collect()]
    assert vals == ["1", None]
    kept = [r.v for r in back.select(F.try_variant_get("m", "$", "string").alias("v")).collect()]
    assert kept[1] == "not json"


def test_deliveries_give_one_current_row_per_key(spark, tmp_path):
    from marketloom.operators.deliveries import DeliveryTable

    def rows(*values):
        return spark.createDataFrame(values, "k string, at int, v string")

    latest = DeliveryTable(str(tmp_path / "latest"), ["k"], ["at"], ["v"])
    first = DeliveryTable(str(tmp_path / "first"), ["k"], ["at"], ["v"], first_wins=True)
    assert latest.deliveries(spark) is None
    for table in (latest, first):
        table.append(rows(("a", 2, "x"), ("a", 3, "y"), (None, 1, "n")), 10)
        table.append(rows(("a", 1, "late"), ("b", 1, None), (None, 1, "parsed anew")), 20)
    current = lambda table: {(r.k, r.at, r.v) for r in table.read(spark).collect()}
    assert current(latest) == {("a", 3, "y"), ("b", 1, None), (None, 1, "parsed anew")}
    assert current(first) == {("a", 1, "late"), ("b", 1, None), (None, 1, "parsed anew")}


def test_enforce_contract_lists_broken_rules_in_order(spark):
    from marketloom.operators.contracts import COMPANY_NEWS, enforce_contract

    good = ("ABC", "Results out", "a" * 64, "https://news.example.test/a", dt.datetime(2025, 1, 1, tzinfo=UTC), "extra")
    bad = ("  ", "", "short", "not a url", None, "extra")
    df = spark.createDataFrame([good, bad], "symbol string, headline string, url_hash string, full_url string, published_at timestamp, junk string")
    rows = {r.url_hash: r for r in enforce_contract(df, COMPANY_NEWS).collect()}
    assert "junk" not in enforce_contract(df, COMPANY_NEWS).columns
    assert rows["a" * 64].valid and rows["a" * 64].failed == []
    assert rows["short"].failed == [
        "symbol_missing", "headline_missing", "url_hash_too_short", "full_url_url", "published_at_missing",
    ]


def test_enforce_contract_types_and_defaults(spark):
    from marketloom.operators.contracts import STOCKS_MASTER, enforce_contract

    df = spark.createDataFrame(
        [("ABC", "NSE", "INE000000001", "Abc Ltd", "12.5", "2020-01-01"), ("XYZ", "NYSE", "INE1", "Xyz", "lots", "someday")],
        "symbol string, exchange string, isin string, company_name string, market_cap_cr string, listing_date string",
    )
    rows = {r.symbol: r for r in enforce_contract(df, STOCKS_MASTER).collect()}
    assert rows["ABC"].valid and rows["ABC"].market_cap_cr == 12.5 and rows["ABC"].is_active is True
    assert rows["XYZ"].failed == ["exchange_value", "isin_too_short", "market_cap_cr_type", "listing_date_type"]


def test_stitch_symbol_history_follows_rename_chains(spark):
    from marketloom.operators.aliases import stitch_symbol_history

    d = dt.date
    bars = spark.createDataFrame(
        [
            ("OLDCO", d(2024, 1, 5), 100.0, 1000), ("OLDCO", d(2024, 1, 9), 110.0, 1000),
            ("MIDCO", d(2024, 1, 10), 111.0, 500), ("MIDCO", d(2024, 5, 31), 120.0, 500),
            ("NEWCO", d(2024, 6, 1), 60.0, 2000), ("OTHER", d(2024, 1, 5), 5.0, 10),
        ],
        "symbol string, trade_date date, close double, volume long",
    )
    # Made-up corporate history: OLDCO renamed to MIDCO, which later split 1:2 into NEWCO.
    aliases = spark.createDataFrame(
        [("OLDCO", "MIDCO", d(2024, 1, 10), 1.0), ("MIDCO", "NEWCO", d(2024, 6, 1), 2.0)],
        "old_symbol string, new_symbol string, effective_date date, ratio double",
    )
    got = sorted((r.symbol, r.trade_date, r.close, r.volume, r.source_symbol) for r in stitch_symbol_history(bars, aliases).collect())
    assert got == [
        ("NEWCO", d(2024, 1, 5), 50.0, 2000, "OLDCO"), ("NEWCO", d(2024, 1, 9), 55.0, 2000, "OLDCO"),
        ("NEWCO", d(2024, 1, 10), 55.5, 1000, "MIDCO"), ("NEWCO", d(2024, 5, 31), 60.0, 1000, "MIDCO"),
        ("NEWCO", d(2024, 6, 1), 60.0, 2000, "NEWCO"), ("OTHER", d(2024, 1, 5), 5.0, 10, "OTHER"),
    ]


def test_a_reused_symbol_belongs_to_one_series_at_a_time(spark):
    from marketloom.operators.aliases import stitch_symbol_history

    d = dt.date
    aliases = [("A", "B", d(2018, 1, 1), None), ("A", "C", d(2020, 1, 1), None), ("B", "D", d(2021, 1, 1), None)]
    aliases = spark.createDataFrame(aliases, "old_symbol string, new_symbol string, effective_date date, ratio double")
    bars = [("A", d(2017, 5, 1)), ("A", d(2019, 5, 1)), ("A", d(2022, 5, 1)), ("B", d(2019, 5, 1)), ("C", d(2020, 5, 1))]
    found = stitch_symbol_history(spark.createDataFrame(bars, "symbol string, trade_date date"), aliases)
    assert {(r.symbol, r.trade_date.year, r.source_symbol) for r in found.collect()} == {
        ("D", 2017, "A"), ("C", 2019, "A"), ("A", 2022, "A"), ("D", 2019, "B"), ("C", 2020, "C")
    }
