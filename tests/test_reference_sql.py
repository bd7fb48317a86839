"""Every query that has reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from marketloom.plans import (
    bars,
    derivatives,
    fundamentals,
    funds,
    indicators,
    ingest,
    monitoring,
    portfolios,
    quality,
    reference,
    research,
    sectors,
)
from marketloom.plans.reference_sql import all_sql
from tests.frames import diff, duck

MODULES = [ingest, bars, monitoring, reference, funds, fundamentals, derivatives, indicators, quality, research, sectors, portfolios]


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    return None


CASES = [(n, s) for n, s in all_sql().items() if job(n) is not None]
DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, data_dir, name, sql, dataset):
    root = os.path.join(data_dir, dataset)
    if not os.path.isdir(root):
        pytest.skip(f"no {dataset} tables")
    got = job(name)(spark, root).toPandas()
    want = duck(root).execute(sql).df()
    problem = diff(got, want)
    assert problem is None, f"{name} on {dataset}: {problem}"
