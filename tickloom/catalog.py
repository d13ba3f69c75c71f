"""Registry of named queries, and the reference SQL that defines the results of most of them."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = ("plans", "streaming", "quality", "analytics", "models")
_SQL_PACKAGES = ("sources", "operators", *_QUERY_PACKAGES)


def get_query_registry() -> dict[str, Query]:
    """Return each `queries` module's public functions; all take a session and a data directory."""
    modules = [
        import_module(f"tickloom.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }


def get_reference_sql(name: str) -> str | None:
    """Return a query's unoptimised DuckDB SQL over the input tables, or None if it has none.

    A SQL file's `-- uses:` line lists its dependencies, which are included as CTEs.
    """
    sql_by_name = {}

    def load_with_dependencies(query_name: str) -> None:
        sql = _read_sql_file(query_name)
        uses_match = re.search(r"^-- uses: (.+)$", sql, re.MULTILINE)
        for dependency in uses_match.group(1).split(", ") if uses_match else ():
            load_with_dependencies(dependency)
        sql_by_name.setdefault(query_name, sql)

    if _read_sql_file(name) is None:
        return None
    load_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _read_sql_file(name: str) -> str | None:
    root = resources.files("tickloom")
    files = (root / package / "sql" / f"{name}.sql" for package in _SQL_PACKAGES)
    return next((file.read_text("utf-8") for file in files if file.is_file()), None)
