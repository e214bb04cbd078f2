"""Reference SQL of the batch queries, written for DuckDB.

Each query has its own file in ``sql/`` named after it.  A first line
``-- with: a, b`` names shared common-table-expression files (``a.sql``,
``b.sql``) that the query builds on; ``reference_sql`` joins them into one
self-contained statement over the raw input tables.  The tests run these
statements in DuckDB and compare the results with the Spark queries.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    first, _, rest = text.partition("\n")
    if not first.startswith("-- with:"):
        return text.strip()
    parts = [p.strip() for p in first[len("-- with:"):].split(",") if p.strip()]
    ctes = ",\n".join((SQL_DIR / f"{p}.sql").read_text().strip() for p in parts)
    body = rest.strip()
    if body.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def reference_queries() -> list[str]:
    """Names of the queries that have reference SQL."""
    common = {"recharge_common", "topup_common", "order_common", "ip_common"}
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in common)
