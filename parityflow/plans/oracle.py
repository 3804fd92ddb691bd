"""Reference SQL (DuckDB dialect) stating what some jobs return, used as a test oracle.

Each statement reads the tables as views under their own names. Statements live
in ``.sql`` files beside this module, named for the job they describe.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
