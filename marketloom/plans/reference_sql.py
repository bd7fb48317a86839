"""Reference SQL for DuckDB, one file per query under ``plans/sql``.

Each file states in plain SQL what a query returns, over views named after
the tables. Tests run both and compare the rows; the SQL shares no code with
the Spark job it checks.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def all_sql() -> dict[str, str]:
    """Every query's DuckDB SQL, keyed by query name."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


def sql_for(name: str) -> str:
    """The DuckDB SQL of one query."""
    return (SQL_DIR / f"{name}.sql").read_text()
