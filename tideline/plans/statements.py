"""Standalone SQL statements of what the jobs return, kept in ``plans/sql/<name>.sql``.

Each statement is written for DuckDB over views named after the tables; the
test suite runs it next to the Spark job and compares the two results.  Where a
statement names another one as ``@name``, that one's text takes its place.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


@cache
def statement(name: str) -> str:
    """Text of ``plans/sql/<name>.sql``, complete in itself."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    return re.sub(r"@(\w+)", lambda used: f"(\n{statement(used[1])})", text)


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
