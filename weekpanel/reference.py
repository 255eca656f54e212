"""Reference SQL of the jobs (DuckDB dialect), used by the tests to check the Spark plans."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, from ``weekpanel/sql/<job>.sql``."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
