"""Portfolio, result-date and snapshot jobs against plain Python over rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from itertools import combinations

import numpy as np
import pytest

from marketloom.plans import portfolios, result_dates, sectors, storage
from marketloom.sources.snapshots import read_csv_snapshot, write_csv_snapshot
from marketloom.tables import catalog

JAN, FEB = dt.date(2025, 1, 31), dt.date(2025, 2, 28)


@pytest.mark.parametrize("block_schemes", [1, 4, 400])
def test_overlaps_are_the_same_in_any_number_of_blocks(spark, block_schemes):
    rng = random.Random(5)
    held = {
        (month, f"S{i}"): {f"stock {j}": rng.randint(1, 9) / 4 for j in rng.sample(range(30), rng.randint(1, 9))}
        for month in (JAN, FEB)
        for i in range(12)
    }
    held[(JAN, "alone")] = {"STOCK 1": 3.0}
    rows = [(*key, stock, weight) for key, stocks in held.items() for stock, weight in stocks.items()]
    frame = spark.createDataFrame(rows, "as_of_month date, scheme_code string, symbol string, weight double")
    want = set()
    for (a, one), (b, two) in combinations(sorted(held.items()), 2):
        both = one.keys() & two.keys()
        if a[0] == b[0] and both:
            shared = sum(min(one[s], two[s]) for s in both)
            want.add((a[0], a[1], b[1], len(both), shared, len(one) - len(both), len(two) - len(both)))
    got = [tuple(r) for r in portfolios.portfolio_overlaps(frame, block_schemes).collect()]
    assert len(got) == len(want) and set(got) == want


def test_only_equity_with_a_symbol_counts_and_repeated_stocks_add_up(spark):
    rows = [
        (JAN, "S1", "A", "Equity", 2.0),
        (JAN, "S1", "A", "Equity", 1.5),
        (JAN, "S1", None, "Equity", 1.0),
        (JAN, "S1", "B", "Debt", 5.0),
    ]
    schema = "as_of_month date, scheme_code string, symbol string, instrument_type string, weight_pct double"
    assert [tuple(r) for r in portfolios.stock_weights(spark.createDataFrame(rows, schema)).collect()] == [(JAN, "S1", "A", 3.5)]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_stress_of_the_newest_portfolio(spark, data_dir, dataset):
    root = os.path.join(data_dir, dataset)
    if not os.path.isdir(root):
        pytest.skip(f"no {dataset} tables")
    cat = catalog(spark, root)
    own = {(r.symbol, r.trade_date): r.r * 100 for r in sectors.daily_moves(spark, root).collect()}
    by_sector = {(r.sector, r.trade_date): r.ret_1d for r in sectors.sector_performance(spark, root).collect()}
    sector_of = {r.symbol: r.sector for r in sectors.nse_listings(cat).collect()}
    days = sorted({day for _symbol, day in own})
    held: dict = {}
    for r in cat.fund_holdings.where("instrument_type = 'Equity' and symbol is not null").collect():
        stocks = held.setdefault(r.scheme_code, {}).setdefault(r.as_of_month, {})
        stocks[r.symbol] = stocks.get(r.symbol, 0) + r.weight_pct
    got = {r.scheme_code: r for r in portfolios.fund_stress_test(spark, root).collect()}
    assert got.keys() == held.keys()
    for scheme, months in held.items():
        month = max(months)
        returns = {}
        for day in days:
            found = [(own.get((s, day), by_sector.get((sector_of.get(s), day))), w) for s, w in months[month].items()]
            found = [(r, w) for r, w in found if r is not None]
            if sum(w for _r, w in found):
                returns[day] = sum(r * w for r, w in found) / sum(w for _r, w in found)
        every = np.array(list(returns.values()))
        p1, p5 = np.percentile(every, [1, 5])
        row = got[scheme]
        assert (row.as_of_month, row.days, row.worst_date) == (month, len(every), min(returns, key=returns.get))
        figures = [row.var_95_pct, row.var_99_pct, row.shortfall_95_pct, row.worst_pct]
        assert np.allclose(figures, [-p5, -p1, -every[every <= p5].mean(), every.min()])


@pytest.mark.parametrize("block_schemes", [1, 3, 50])
def test_replayed_days_are_the_same_in_any_number_of_blocks(spark, block_schemes):
    rng = random.Random(3)
    days = [JAN + dt.timedelta(n) for n in range(40)]
    sector_of = {f"stock {i}": (None, "Banks", "Metals", "not traded")[i % 4] for i in range(16)}
    own = {(s, day): rng.gauss(0, 2) for s in list(sector_of)[:10] for day in days if rng.random() > 0.3}
    by_sector = {(s, day): rng.gauss(0, 1) for s in ("Banks", "Metals") for day in days[5:]}
    held = {f"S{i}": {"stock 1": 2.5} | {s: rng.randint(1, 9) / 4 for s in rng.sample(list(sector_of), 5)} for i in range(12)}
    held |= {"no returns": {"stock 11": 1.0}, "no weight": {"stock 2": 0.0}, "evened out": {"stock 13": 1.5, "stock 14": -1.5}}
    want = {}
    for scheme, stocks in held.items():
        for day in days:
            found = [(own.get((s, day), by_sector.get((sector_of[s], day))), w) for s, w in stocks.items()]
            total = sum(w for r, w in found if r is not None)
            if total:
                want[(scheme, JAN, day)] = sum(r * w for r, w in found if r is not None) / total

    table = lambda rows, key: spark.createDataFrame([(*k, r) for k, r in rows.items()], f"{key} string, trade_date date, r double")
    rows = [(scheme, JAN, s, sector_of[s], w) for scheme, stocks in held.items() for s, w in stocks.items()]
    portfolio = spark.createDataFrame(rows, "scheme_code string, as_of_month date, symbol string, sector string, weight double")
    got = portfolios.replayed_days(portfolio, table(own, "symbol"), table(by_sector, "sector"), block_schemes).collect()
    assert len(got) == len(want) and {tuple(r)[:3]: r.r for r in got} == pytest.approx(want)


def test_a_stock_has_one_row_for_all_its_days(spark):
    """However long the history is, so that funds can share it without a row per stock, day and fund."""
    rows = [(f"stock {i}", JAN + dt.timedelta(n), None if n == 7 else float(n)) for i in range(3) for n in range(50)]
    got = portfolios.return_series(spark.createDataFrame(rows, "symbol string, trade_date date, r double"), "symbol").collect()
    first = (JAN - dt.date(1970, 1, 1)).days
    assert sorted(r.symbol for r in got) == ["stock 0", "stock 1", "stock 2"]
    assert all(dict(zip(r.days, r.returns)) == {first + n: float(n) for n in range(50) if n != 7} for r in got)


def test_backtest_against_a_plain_loop(spark):
    rng = random.Random(11)
    days = [dt.date(2024, 1, 1) + dt.timedelta(n) for n in range(0, 300, 3)]
    prices = {}
    for i in range(14):
        price = 100.0
        for day in days:
            price *= math.exp(rng.gauss(0, 0.05))
            # One stock stops trading, one starts late, and others miss days.
            if not (i == 0 and day > dt.date(2024, 6, 15)) and not (i == 1 and day < dt.date(2024, 5, 1)) and rng.random() > 0.05:
                prices[(f"S{i:02}", day)] = price
    month_of = lambda day: (day.year, day.month)
    month_end = lambda day: (day.replace(day=28) + dt.timedelta(4)).replace(day=1) - dt.timedelta(1)
    members = [(month_end(d), index, f"S{i:02}") for d in {x.replace(day=1) for x in days} for i in range(14)
               for index in ("one", "two") if rng.random() > 0.3]
    levels = {day: 1000.0 + n for n, day in enumerate(days) if day > dt.date(2024, 4, 20)}

    lookback = 8
    dates = sorted({max(d for _s, d in prices if month_of(d) == m) for m in {month_of(d) for _s, d in prices}})
    latest = lambda series, day: max(((d, v) for d, v in series.items() if d <= day), default=(None, None))[1]
    want, before, value = [], {}, 100.0
    for date, following in zip(dates, dates[1:]):
        scores = []
        for symbol in {s for end, _index, s in members if end == month_end(date)}:
            own = {d: p for (s, d), p in prices.items() if s == symbol}
            past = sorted(d for d in own if d <= date)
            if date in own and len(past) > lookback:
                scores.append((-(own[date] / own[past[-1 - lookback]] - 1), symbol, latest(own, following) / own[date] - 1))
        if not scores:
            continue
        picked = sorted(scores)[: math.ceil(len(scores) / 5)]
        weights = {symbol: 1 / len(picked) for _m, symbol, _g in picked}
        gain = sum(g for _m, _s, g in picked) / len(picked) * 100
        value *= 1 + gain / 100
        start = latest(levels, date)
        bench = (latest(levels, following) / start - 1) * 100 if start else None
        bought = sum(max(w - before.get(s, 0), 0) for s, w in weights.items()) * 100
        want.append((date, len(picked), gain, bench, bought, value))
        before = weights
    assert len(want) > 6 and any(0 < row[4] < 100 for row in want)

    got = portfolios.backtest(
        spark.createDataFrame([(s, d, p) for (s, d), p in prices.items()], "symbol string, trade_date date, adj_close double"),
        spark.createDataFrame(members, "as_of date, index_name string, symbol string"),
        spark.createDataFrame(list(levels.items()), "trade_date date, close double"),
        lookback,
    )
    rows = sorted(tuple(r) for r in got.collect())
    assert [r[:2] for r in rows] == [w[:2] for w in want]
    for row, expected in zip(rows, want):
        assert row[2:] == pytest.approx(expected[2:], nan_ok=True) if expected[3] is not None else row[3] is None


def test_result_dates_follow_habit_until_a_meeting_is_announced(spark):
    day = dt.date.fromisoformat
    results = [
        ("ACME", day("2024-03-31"), day("2024-04-20")),  # 20 days
        ("ACME", day("2024-03-31"), day("2024-05-30")),  # restated later
        ("ACME", day("2024-06-30"), day("2024-07-25")),  # 25 days
        ("ACME", day("2024-09-30"), day("2024-10-30")),  # 30 days
        ("SOLO", day("2024-11-30"), None),
    ]
    meetings = [
        ("ACME", day("2024-04-02")),  # early: no habit is known yet
        ("ACME", day("2024-04-20")),
        ("ACME", day("2024-10-21")),  # two days before the estimate
        ("ACME", day("2024-10-25")),  # two days after it: the earlier one counts
        ("ACME", day("2025-03-31")),  # late: the last day that belongs to the quarter
        ("OTHER", day("2024-07-20")),
    ]
    got = result_dates.expected_dates(
        spark.createDataFrame(results, "symbol string, period_end_date date, result_date date"),
        spark.createDataFrame(meetings, "symbol string, meeting_date date"),
    )
    text = lambda v: v.isoformat() if isinstance(v, dt.date) else v
    assert sorted((tuple(map(text, r)) for r in got.collect()), key=lambda r: r[:2]) == [
        ("ACME", "2024-03-31", None, "2024-04-02", "2024-04-02", True, "2024-04-20", 18),
        ("ACME", "2024-06-30", "2024-07-20", None, "2024-07-20", False, "2024-07-25", 5),
        ("ACME", "2024-09-30", "2024-10-23", "2024-10-21", "2024-10-21", True, "2024-10-30", 9),
        ("ACME", "2024-12-31", "2025-01-25", "2025-03-31", "2025-03-31", True, None, None),
        ("SOLO", "2024-11-30", None, None, None, False, None, None),
        ("SOLO", "2025-02-28", None, None, None, False, None, None),
    ]


# Texts made up to be hard to keep in a CSV file.
HARD_TEXTS = [
    None, "", " ", "  both sides  ", "a,b", 'say "hi"', '"', '""', "\\", 'ends with \\"', "\\n", "two\nlines", "dos\r\nlines", "mac\rline",
    "\n", "\t tab", "#note", "\x00", "\x00text", "null", "NULL", "é ज 😀", " ", "﻿mark", " ", "'", ",", "\x1f", "\x85",
]


def test_snapshots_keep_every_value(spark, tmp_path):
    when = dt.datetime(2025, 3, 1, 10, 0, 0, 123456)
    schema = "word string, n long, x double, at timestamp, day date, flag boolean, text string"
    values = [0.1, 1 / 3, 1e-300, 1.7976931348623157e308, -0.0, 123456789.123456789, None]
    rows = [(t, i, values[i % 7], when if i % 3 else None, JAN, bool(i % 2), t) for i, t in enumerate(HARD_TEXTS)]
    table = spark.createDataFrame(rows, schema)
    write_csv_snapshot(table, str(tmp_path / "hard"))
    back = read_csv_snapshot(spark, str(tmp_path / "hard"), table.schema)
    assert back.schema == table.schema
    plain = lambda row: tuple(v or "" if i in (0, 6) else v for i, v in enumerate(row))
    assert sorted(map(plain, back.collect()), key=lambda r: r[1]) == [plain(r) for r in rows]
    assert tuple(storage.snapshot_changes(table, back, ["n"]).first()) == (len(rows), len(rows), 0)


def test_changed_keys_are_counted_once(spark):
    before = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (4, "d")], "id int, text string")
    after = spark.createDataFrame([(1, "a"), (2, "B"), (3, ""), (5, "e")], "id int, text string")
    assert tuple(storage.snapshot_changes(before, after, ["id"]).first()) == (4, 4, 3)
    assert tuple(storage.snapshot_changes(before.limit(0), after.limit(0), ["id"]).first()) == (0, 0, 0)
