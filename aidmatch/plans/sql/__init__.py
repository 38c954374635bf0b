"""Reference implementations of the queries in DuckDB SQL, over views named after the tables.

The statements favour simplicity (step-by-step logic, all-pairs joins, global sorts) over scalability, so that
they verify the Spark jobs independently. A ``-- with: a b=c`` directive includes the shared CTE
``common/a.sql`` as ``a``, and ``common/c.sql`` as ``b``. Timestamps are returned as timezone-naive UTC.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def _collect_ctes(sql: str, ctes: dict[str, str]) -> dict[str, str]:
    for dependency in " ".join(
        re.findall(r"^-- with: (.+)$", sql, re.MULTILINE)
    ).split():
        name, _, source = dependency.partition("=")
        if name not in ctes:
            cte_sql = (_SQL_DIR / "common" / f"{source or name}.sql").read_text(
                encoding="utf-8"
            )
            _collect_ctes(cte_sql, ctes)[name] = cte_sql
    return ctes


def complete(sql: str) -> str:
    """Prepend the shared CTEs that a statement declares in its ``-- with:`` directives."""
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{cte_sql})"
        for name, cte_sql in _collect_ctes(sql, {}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def build_statement(query_name: str) -> str:
    """Return the full SQL statement for a query, including its shared CTEs."""
    return complete((_SQL_DIR / f"{query_name}.sql").read_text(encoding="utf-8"))


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL file."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    )
