"""Reference SQL for DuckDB, one file per query in ``sql/``, used to test the Spark queries.

Each file is written against DuckDB views named after the tables
(``flood_panel``, ``district_lookup``, ...) and states what its query
returns in plain SQL.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
