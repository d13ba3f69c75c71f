"""Helpers for building columns from SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def named(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, for use in `select` and `agg`."""
    return [expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def compute_once(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add columns for expensive expressions, such as parsing, evaluating each once per row.

    Predicate pushdown inlines a column's expression into every downstream filter that references
    it. Passing the columns through a generator prevents this.
    """
    column_list = ", ".join(expressions)
    computed = rows.select("*", *named(**expressions))
    return computed.selectExpr(
        f"* EXCEPT ({column_list})", f"inline(array(struct({column_list})))"
    )


def first_match(**conditions: str) -> str:
    """Build a CASE expression that yields the name of the first true condition, or null."""
    branches = " ".join(f"WHEN {sql} THEN '{name}'" for name, sql in conditions.items())
    return f"CASE {branches} END"


def any_null(*columns: str) -> str:
    """Build a predicate that is true if any of the columns is null."""
    return "(" + " OR ".join(f"{column} IS NULL" for column in columns) + ")"
