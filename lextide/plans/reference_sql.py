"""DuckDB reference SQL for the queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file computes what the query of the same name
returns, over views named after the input tables.  Tests run both and
compare the results as multisets.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load(name: str) -> str:
    """The reference SQL of one query."""
    return (SQL_DIR / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    """Query name -> reference SQL, for every query that has one."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
