"""Read-only views across the layers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from tickloom.functions.columns import named
from tickloom.functions.prices import OHLCV_AGGS
from tickloom.operators.bars import daily_bars
from tickloom.operators.validation import filter_usable_ticks


def preview(
    bronze: DataFrame, silver: DataFrame, gold: DataFrame, num_rows: int = 10
) -> DataFrame:
    """Union up to `num_rows` unfiltered rows from each `layer`, to spot-check a load."""
    layers = {"bronze": bronze, "silver": silver, "gold": gold}
    samples = (
        df.limit(num_rows).selectExpr(f"'{name}' AS layer", "*")
        for name, df in layers.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), samples
    )


def bars_with_provisional(
    silver: DataFrame, bronze: DataFrame, listed: DataFrame
) -> DataFrame:
    """Return daily bars for listed symbols from silver, falling back to `provisional` bronze bars.

    Bronze rows are deduplicated because the stream can deliver a tick more than once.
    """
    final = daily_bars(filter_usable_ticks(silver)).selectExpr(
        "*", "false AS provisional"
    )
    provisional = daily_bars(filter_usable_ticks(bronze).distinct()).selectExpr(
        "*", "true"
    )
    return (
        final.union(provisional)
        .join(listed, "symbol", "semi")
        .groupBy("symbol", "date")
        .agg(*named(bar=f"min(struct(provisional, {', '.join(OHLCV_AGGS)}))"))
        .selectExpr(
            "date",
            "symbol",
            *(f"bar.{column}" for column in OHLCV_AGGS),
            "bar.provisional",
        )
    )
