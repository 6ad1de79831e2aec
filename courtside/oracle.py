"""Reference SQL of queries whose result plain SQL can state.

Each query with one has a .sql file named after it in operators/sql, written
independently of the Spark plan for DuckDB over the same tables (each table
registered as a view under its own name). Tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "operators" / "sql"


def load_oracle_sql() -> dict[str, str]:
    """Query name -> SQL text, for every .sql file in operators/sql."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


ORACLE_SQL = load_oracle_sql()
