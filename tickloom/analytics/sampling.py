"""Reproducible random sampling of ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom.functions.columns import named
from tickloom.operators.validation import filter_usable_ticks
from tickloom.sources.layers import TICK_COLUMNS


def sample_per_day(silver: DataFrame, sample_size: int = 5, seed: int = 0) -> DataFrame:
    """Sample up to `sample_size` ticks per date and symbol, each with its sampling `weight`.

    Each tick gets an exponential waiting time derived from a hash of its values, and the smallest
    are selected, regardless of input order. Duplicate ticks would get the same time, so they are
    counted and sampled as a group: with n copies left, the next wait is exponential with rate n.
    """
    ticks = filter_usable_ticks(silver)
    stratum_cols = ["symbol", "date"]

    def wait_time_expr(copy_index: int) -> str:
        # xxhash64 skips nulls, so without the flag, rows with a null in adjacent columns could collide.
        hash_expr = f"xxhash64({seed}, {copy_index}, exchange IS NULL, {', '.join(TICK_COLUMNS)})"
        uniform_expr = f"(shiftrightunsigned({hash_expr}, 11) + 1) / {2**53}"
        return f"IF(copy >= {copy_index}, -ln({uniform_expr}) / (copies - {copy_index}), 0)"

    rank_expr = "row_number() OVER (PARTITION BY symbol, date ORDER BY drawn_at)"
    tick_counts = ticks.groupBy("date", *TICK_COLUMNS).agg(*named(copies="count(*)"))
    sampled = (
        tick_counts.selectExpr(
            "*", f"explode(sequence(0, least(copies, {sample_size}) - 1)) AS copy"
        )
        .selectExpr(
            "*", f"{' + '.join(map(wait_time_expr, range(sample_size)))} AS drawn_at"
        )
        .selectExpr("*", f"{rank_expr} AS place")
        .filter(f"place <= {sample_size}")
    )
    weight_expr = f"sum(copies) / least(sum(copies), {sample_size})"
    weights = tick_counts.groupBy(*stratum_cols).agg(*named(weight=weight_expr))
    return sampled.join(weights, stratum_cols).selectExpr(
        "date", *TICK_COLUMNS, "weight"
    )
