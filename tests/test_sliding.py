"""Sliding extremes, drawdowns and duration quantiles against the direct computation."""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np
import pytest

from marketloom.operators.sliding import sliding_drawdown, sliding_range
from marketloom.plans import monitoring
from marketloom.tables import catalog


@pytest.mark.parametrize("n", [1, 2, 5, 40])
def test_frames_of_blocks(spark, n):
    rng = random.Random(n)
    prices = {key: [rng.randint(1, 30) for _ in range(count)] for key, count in {"a": 33, "b": 5, "c": 1, "d": 40}.items()}
    rows = [(key, i, float(v)) for key, own in prices.items() for i, v in enumerate(own)]
    frame = spark.createDataFrame(rows, "k string, i int, v double").repartition(3)
    ranges = {(r.k, r.i): (r.top, r.bottom) for r in sliding_range(frame, "k", "i", n, "v", "v").collect()}
    falls = {(r.k, r.i): r.drawdown for r in sliding_drawdown(frame, "k", "i", n, "v").collect()}
    assert len(ranges) == len(falls) == len(rows)
    for key, own in prices.items():
        for i in range(len(own)):
            last = np.array(own[max(0, i - n + 1) : i + 1], dtype=float)
            assert ranges[key, i] == (last.max(), last.min())
            if len(last) == n:
                assert falls[key, i] == pytest.approx((last / np.maximum.accumulate(last) - 1).min())
            else:
                assert falls[key, i] is None


def test_duration_quantiles_of_sliding_windows(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    runs = catalog(spark, root).scraper_runs.where("ended_at is not null").select("source", "started_at", "ended_at").toPandas()
    runs["ms"] = (runs.ended_at - runs.started_at).dt.total_seconds() * 1000
    windows: dict = {}
    for run in runs.itertuples():
        for m in range(1, 61):
            end = run.ended_at.floor("min") + dt.timedelta(minutes=m)
            windows.setdefault((run.source, end), []).append(run.ms)
    got = monitoring.run_duration_windows(spark, root, minutes=60).toPandas()
    assert len(got) == len(windows)
    for row in got.itertuples():
        known = np.sort(windows[row.source, row.window_end])
        assert row.runs == len(known)
        rank = np.searchsorted(known, [row.p95_ms - 1e-3, row.p95_ms + 1e-3]) / len(known)
        assert rank[0] - 0.02 <= 0.95 <= rank[1] + 0.02
