"""Reference SQL for the jobs, written for DuckDB over the same source tables.

Each ``plans/sql/<job>.sql`` states what the job returns in plain SQL with
the source tables as views under their own names (``sale_feed``,
``dw_fact_sales``, ...). The tests run both and compare the results.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"


def oracle_sql() -> dict[str, str]:
    """Job name to reference SQL."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
