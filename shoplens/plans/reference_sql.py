"""Reference SQL (DuckDB dialect) stating what each job returns.

Each ``sql/<job>.sql`` file holds the body of one query over the raw tables,
registered as views under their table names. The shared decoding rules live
once in ``sql/shared_views.sql`` and are prepended as common table
expressions. Used by the test suite to check the Spark jobs against an
independent, single-process implementation on small tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
SHARED = "shared_views"


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != SHARED)


def with_shared_views(body: str) -> str:
    """Prefix a query body (optionally starting with its own CTEs) with the shared views."""
    shared = (SQL_DIR / f"{SHARED}.sql").read_text().strip().rstrip(",")
    body = body.strip().rstrip(";")
    joiner = "\n" if body.upper().startswith("SELECT") else ",\n"
    return f"WITH {shared}{joiner}{body}"


def reference_sql(name: str) -> str:
    return with_shared_views((SQL_DIR / f"{name}.sql").read_text())
