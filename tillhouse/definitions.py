"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each package stores them in its ``sql`` folder, named after the query. They specify the expected
result without regard to performance, and the tests validate the Spark jobs against them. They read
the input tables by name and may use the views in ``sources/sql/common_views.sql``.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def get_sql_definition(query: Callable) -> str | None:
    """Return the SELECT statement for a query function, or None if it has no SQL equivalent."""
    sql = read_query_sql(query)
    return with_common_views(sql) if sql else None


def read_query_sql(query: Callable) -> str | None:
    """Read a query's SQL file, if any. The SQL is self-contained unless it uses the common views."""
    package = query.__module__.rpartition(".")[0]
    sql_file = files(package) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text("utf-8") if sql_file.is_file() else None


def with_common_views(sql: str) -> str:
    views = (files("tillhouse.sources") / "sql" / "common_views.sql").read_text("utf-8")
    return f"WITH\n{views}\nSELECT * FROM (\n{sql}\n)"
