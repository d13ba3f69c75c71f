"""Skew-tolerant window functions for keys that may be too large for one task.

A window partitioned by symbol would send all ticks of the busiest symbol to one task. Instead, hot
keys are detected by sampling and range-partitioned into slices of bounded size. Windows run within
each slice, and one summary row per slice carries state across the range boundaries (`cuts`).

Other keys are not split. With no hot keys, this reduces to a plain window after one shuffle.

The sample also estimates the row count. The number of tasks scales with it, so the amount of data
that each task sorts and groups does not grow with the input.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, rand

from tickloom.functions.columns import compute_once, named
from tickloom.session import shuffle_partitions
from tickloom.sources.scratch import cached, materialize

ROWS_PER_TASK = 500_000
SLICES_PER_TASK = 2
SAMPLE_ROWS_PER_SLICE = 50

# Limits the size of the boundary and carry tables, both of which are broadcast.
_MAX_SLICES = 200_000

_CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

# A hot tie (a sort key with more rows than fit in a slice) is chosen as a boundary more than once.
_AT_DUPLICATE_BOUNDARY = "get(cuts, cuts_passed - 2) <=> sought"

# Maps an output column to an aggregate function (sum, min or max) and its input expression.
AggregateSpecs = Mapping[str, tuple[str, str]]


def in_order(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> RangePartitioned:
    """Range-partition rows for window functions, salting the sort key if too many rows tie.

    The input is scanned once up front to choose the boundaries. These are then fixed, so a retried
    task assigns the same slices.
    """
    cuts, has_hot_ties, tasks = _compute_range_boundaries(rows, keys, order)
    if has_hot_ties:
        # Only a random salt can split duplicates. Materialize it so every read sees the same value.
        salted = in_order(
            materialize(rows.withColumn("lot", rand())), keys, [*order, "lot"]
        )
        return replace(salted, rows=salted.rows.drop("lot"), order=order)
    sliced = _assign_slices(rows, keys, order, cuts)
    if tasks:
        sliced = repartition_by_keys(sliced, tasks, *_slice_keys(keys, cuts))
    return RangePartitioned(sliced, keys, order, cuts.num_rows > 0, tasks)


def distinct_in_order(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: str
) -> RangePartitioned:
    """Like `in_order`, but deduplicate on `keys` and `order`, computing the given aggregates."""
    cuts, has_hot_ties, tasks = _compute_range_boundaries(rows, keys, order)
    dedup_keys = [*keys, "slice", *order]

    def repartition_by_slice(sliced: DataFrame) -> DataFrame:
        return repartition_by_keys(sliced, tasks, *_slice_keys(keys, cuts))

    def deduplicate(sliced: DataFrame) -> DataFrame:
        if aggregates:
            return sliced.groupBy(*dedup_keys).agg(*named(**aggregates))
        return sliced.select(*dedup_keys).distinct()

    if not has_hot_ties:
        # No map-side deduplication is needed, so the aggregation and the window share one shuffle.
        deduplicated = deduplicate(
            repartition_by_slice(_assign_slices(rows, keys, order, cuts))
        )
    elif tasks:
        # Hot ties form few groups and are aggregated map-side. The other rows may each form their
        # own group, so repartition them first to bound the size of each task.
        flagged = _assign_slices(
            rows, keys, order, cuts, in_hot_tie=_AT_DUPLICATE_BOUNDARY
        )
        non_skewed = deduplicate(repartition_by_slice(flagged.filter("NOT in_hot_tie")))
        deduplicated = repartition_by_slice(
            non_skewed.union(deduplicate(flagged.filter("in_hot_tie")))
        )
    else:
        deduplicated = deduplicate(_assign_slices(rows, keys, order, cuts))
    return RangePartitioned(deduplicated, keys, order, cuts.num_rows > 0, tasks)


def repartition_by_keys(rows: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Repartition by the keys into `tasks` partitions, or let Spark choose the number if None."""
    return rows.repartition(tasks, *keys) if tasks else rows.repartition(*keys)


def merge_aggregates(aggregate: str, left: str, right: str) -> str:
    """Return SQL that merges two partial sum, min or max results; null means no rows."""
    if aggregate == "sum":
        return f"coalesce({left} + {right}, {left}, {right})"
    return f"{'least' if aggregate == 'min' else 'greatest'}({left}, {right})"


@dataclass(frozen=True)
class RangePartitioned:
    """Rows with a `slice` column: 0 for an unsplit key, otherwise numbered from 1 in sort order.

    `tasks` is the partition count, or None if the input is small enough to leave that to Spark.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    has_cuts: bool
    tasks: int | None = None

    def within_slice(self, order: Sequence[str] = (), frame: str = "") -> str:
        """Return the window spec for a single slice."""
        return _window_spec([*self.keys, "slice"], order or self.order, frame)

    def across_slices(self, order: Sequence[str] = ("slice",), frame: str = "") -> str:
        """Return the window spec for an entire key. Use only with a few rows per slice."""
        return _window_spec(self.keys, order, frame)

    def with_totals(
        self,
        *,
        so_far: AggregateSpecs | None = None,
        from_here: AggregateSpecs | None = None,
        overall: AggregateSpecs | None = None,
    ) -> DataFrame:
        """Add cumulative (`so_far`), reverse cumulative (`from_here`) and `overall` aggregates.

        All are computed per key and include the current row.
        """
        summary, carried, local, merged = {}, {}, {}, {}
        for specs, direction in (so_far, "ASC"), (overall, "ASC"), (from_here, "DESC"):
            is_overall = specs is overall
            slice_frame, row_frame = (
                (_UNBOUNDED_FRAME,) * 2
                if is_overall
                else (_PRECEDING_FRAME, _CUMULATIVE_FRAME)
            )
            slice_window = self.across_slices([f"slice {direction}"], slice_frame)
            row_window = self.within_slice(
                [f"{column} {direction}" for column in self.order], row_frame
            )
            for name, (aggregate, value_expr) in (specs or {}).items():
                carried_col = f"carried_{name}"
                local_col = f"local_{name}"
                summary[name] = f"{aggregate}({value_expr})"
                carried[carried_col] = f"{aggregate}({name}) OVER {slice_window}"
                local[local_col] = f"{aggregate}({value_expr}) OVER {row_window}"
                merged[name] = (
                    f"coalesce({carried_col}, {local_col})"
                    if is_overall
                    else merge_aggregates(aggregate, carried_col, local_col)
                )
        return self._with_carries(summary, carried, local, merged)

    def with_previous(self) -> DataFrame:
        """Add `previous`, a struct of the order columns of the key's preceding row."""
        sort_key = _sort_key(self.order)
        return self._with_carries(
            summary={"last_row": f"max({sort_key})"},
            carried={"carried_row": f"lag(last_row) OVER {self.across_slices()}"},
            local={"local_row": f"lag({sort_key}) OVER {self.within_slice()}"},
            merged={"previous": "coalesce(local_row, carried_row)"},
        )

    def with_neighbours(self, value_expr: str, reach: int) -> DataFrame:
        """Add `neighbours`: the values of the `reach` rows on either side, null-padded at the ends.

        Rows far enough from a boundary use a window within their slice. The rest use the first and
        last `2 * reach` rows of each slice, which are few enough to sort per key.
        """
        local_window = self.within_slice()

        def neighbours_expr(window: str) -> str:
            offsets = [offset for offset in range(-reach, reach + 1) if offset]
            values = ", ".join(
                f"lead({value_expr}, {offset}) OVER {window}" for offset in offsets
            )
            return f"array({values}) AS neighbours"

        def is_near_boundary(rows: int) -> str:
            both_sides = f"lag(slice, {rows}) OVER {local_window} + lead(slice, {rows}) OVER {local_window}"
            return f"slice > 0 AND {both_sides} IS NULL"

        if not self.has_cuts:
            return self.rows.selectExpr("*", neighbours_expr(local_window))
        local_rows = self.rows.selectExpr(
            "*", f"{is_near_boundary(reach)} AS crosses", neighbours_expr(local_window)
        )
        boundary_rows = (
            self.rows.filter("slice > 0")
            .select(
                "*",
                *named(
                    crosses=is_near_boundary(reach),
                    is_needed=is_near_boundary(2 * reach),
                ),
            )
            .filter("is_needed")
            .selectExpr(
                "* EXCEPT (is_needed)", neighbours_expr(self.across_slices(self.order))
            )
        )
        return (
            local_rows.filter("NOT crosses")
            .union(boundary_rows.filter("crosses"))
            .drop("crosses")
        )

    def _with_carries(
        self,
        summary: Mapping[str, str],
        carried: Mapping[str, str],
        local: Mapping[str, str],
        merged: Mapping[str, str],
    ) -> DataFrame:
        """Add `merged` columns from `local` windows and `carried` windows over slice summaries."""
        if not self.has_cuts:
            return self.rows.select("*", *named(**dict(zip(merged, local.values()))))
        join_keys = [*self.keys, "slice"]
        carries = (
            self.rows.filter("slice > 0")
            .groupBy(*join_keys)
            .agg(*named(**summary))
            .select(
                *named(
                    **{f"carried_{column}": column for column in join_keys}, **carried
                )
            )
        )
        join_condition = expr(
            " AND ".join(f"{column} <=> carried_{column}" for column in join_keys)
        )
        return (
            self.rows.select("*", *named(**local))
            .join(broadcast(carries), join_condition, "left")
            .select(*self.rows.columns, *named(**merged))
        )


def _window_spec(
    partition_cols: Sequence[str], order: Sequence[str], frame: str
) -> str:
    partition_by = f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
    return f"({partition_by} ORDER BY {', '.join(order)} {frame})"


def _sort_key(order: Sequence[str]) -> str:
    return f"struct({', '.join(order)})"


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(['0', *keys])})"


def _slice_keys(keys: Sequence[str], cuts: pa.Table) -> list[str]:
    return [*keys, "slice"] if cuts.num_rows else [*keys]


def _task_count(rows: DataFrame, total: int) -> int | None:
    """Return a task count that fits `total` rows and uses every core, or None if one task suffices.

    Spark would size tasks by compressed bytes, far less than the memory that sorts and hash tables
    need, and would never exceed the session's shuffle partition count.
    """
    if total <= ROWS_PER_TASK:
        return None
    return max(
        ceil(total / ROWS_PER_TASK), rows.sparkSession.sparkContext.defaultParallelism
    )


def _weighted_sample(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Sample key hashes and sort keys, each weighted by the number of rows it represents.

    The sampling rate decreases as a task reads more rows, so no up-front count is needed.
    """
    row_index = f"monotonically_increasing_id() & {2**33 - 1}"
    rows_per_weight = 4 * SLICES_PER_TASK * SAMPLE_ROWS_PER_SLICE
    weighted = rows.selectExpr(
        *keys, *order, f"1 + ({row_index}) DIV {rows_per_weight} AS sample_weight"
    )
    return weighted.filter("rand(0) * sample_weight < 1").select(
        *named(key_hash=_key_hash(keys), cut=_sort_key(order), weight="sample_weight")
    )


def _compute_range_boundaries(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[pa.Table, bool, int | None]:
    """Return sorted `cuts` per hot `key_hash`, whether there are hot ties, and the task count."""
    with cached(_weighted_sample(rows, keys, order)) as sample:
        total = sample.selectExpr("coalesce(sum(weight), 0)").first()[0]
        tasks = _task_count(rows, total)
        partition_count = max(tasks or 0, shuffle_partitions(rows.sparkSession))
        slice_count = min(SLICES_PER_TASK * partition_count, _MAX_SLICES)
        rows_per_slice = f"{max(total / slice_count, SAMPLE_ROWS_PER_SLICE)}D"
        cumulative_weight = (
            f"sum(weight) OVER (PARTITION BY key_hash ORDER BY cut {_CUMULATIVE_FRAME})"
        )
        hot_keys = (
            sample.selectExpr("*", f"{cumulative_weight} AS passed")
            .filter(
                f"floor(passed / {rows_per_slice}) > floor((passed - weight) / {rows_per_slice})"
            )
            .groupBy("key_hash")
            .agg(*named(cuts="sort_array(collect_list(cut))"))
            .selectExpr("*", "size(array_distinct(cuts)) < size(cuts) AS has_hot_ties")
            .toArrow()
        )
    return (
        hot_keys.select(["key_hash", "cuts"]),
        any(hot_keys["has_hot_ties"].to_pylist()),
        tasks,
    )


def _assign_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    cuts: pa.Table,
    **extra_columns: str,
) -> DataFrame:
    """Add `slice`: 0 for an unsplit key, else 1 plus the number of boundaries at or before the row.

    If there are any boundaries, `extra_columns` are added too. They can reference the key's `cuts`,
    the row's sort key `sought` and the boundary count `cuts_passed`.
    """
    if not cuts.num_rows:
        return rows.selectExpr("*", "0 AS slice")
    boundaries = broadcast(rows.sparkSession.createDataFrame(cuts))
    joined = rows.join(
        boundaries, expr(f"key_hash = {_key_hash(keys)}"), "left"
    ).select("*", *named(sought=_sort_key(order), cuts_passed="0"))
    # Unrolled binary search with one projection per step. A loop in `aggregate` would fall out of
    # codegen, and Spark would copy all of a key's boundaries into each of its rows.
    max_cuts = max(len(key_cuts) for key_cuts in cuts["cuts"])
    for stride in (1 << bit for bit in reversed(range(max_cuts.bit_length()))):
        step = f"IF(get(cuts, cuts_passed + {stride - 1}) <= sought, {stride}, 0)"
        joined = joined.withColumn("cuts_passed", expr(f"cuts_passed + {step}"))
    sliced = compute_once(
        joined, slice="IF(cuts IS NULL, 0, 1 + cuts_passed)", **extra_columns
    )
    return sliced.select(*rows.columns, "slice", *extra_columns)
