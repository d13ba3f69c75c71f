"""Data quality checks on the stored layers: profiling, completeness and reconciliation."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tickloom.analytics.corporate_actions import closes_with_factors
from tickloom.functions.columns import first_match, named
from tickloom.functions.prices import is_finite
from tickloom.functions.times import utc_date
from tickloom.operators.bars import SYMBOL_WINDOW, MAX_PLAUSIBLE_RETURN, daily_bars
from tickloom.operators.calendar import sessions_in_date_range
from tickloom.operators.ordered import distinct_in_order
from tickloom.operators.validation import filter_unusable_ticks, filter_usable_ticks
from tickloom.sources.layers import GOLD, REPORT_KEY, SILVER, TRADE_KEY
from tickloom.sources.table import Layout, Table

SUMMARY_QUARANTINE = Layout(f"{SILVER.schema}, reason string")

_CELL_VALUES = {
    "string": ("text", "{}"),
    "bigint": ("whole", "{}"),
    "timestamp": ("whole", "unix_micros({})"),
    "date": ("whole", "bigint(unix_date({}))"),
    "double": ("real", "{}"),
}


def quarantine_unusable(silver: Table, quarantine: Table) -> DataFrame:
    """Overwrite the quarantine with silver rows the daily summary rejects, and their `reason`."""
    return quarantine.overwrite(filter_unusable_ticks(silver.read())).rows()


def profile_columns(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Compute null counts, exact distinct counts and numeric ranges for every column.

    Each layer is scanned once, and all cells are counted by value in a single aggregation.
    """
    cells = reduce(
        DataFrame.union, (_unpivot_cells(df, layer) for layer, df in layers.items())
    )
    numeric_value = "IF(is_number, coalesce(real, whole), NULL)"
    finite_value = f"IF({is_finite(numeric_value)}, {numeric_value}, NULL)"
    is_null = "text IS NULL AND whole IS NULL AND real IS NULL"
    profile_aggs = named(
        row_count="sum(cells)",
        null_count=f"sum(IF({is_null}, cells, 0))",
        distinct_count=f"count_if(NOT ({is_null}))",
        non_finite=f"sum(IF(NOT {is_finite(numeric_value)}, cells, 0))",
        min_value=f"min({finite_value})",
        max_value=f"max({finite_value})",
    )
    value_counts = cells.groupBy(cells.drop("cells").columns).agg(
        *named(cells="sum(cells)")
    )
    return value_counts.groupBy("layer", "column_name").agg(*profile_aggs)


def _unpivot_cells(df: DataFrame, layer: str) -> DataFrame:
    """Unpivot to one row per cell, with the value in `text`, `whole` or `real` by data type."""

    def build_stack_args(name: str, dtype: str) -> str:
        target, template = _CELL_VALUES[dtype]
        values = dict.fromkeys(["text", "whole", "real"], "NULL") | {
            target: template.format(name)
        }
        return (
            f"'{name}', {dtype in ('bigint', 'double')}, {', '.join(values.values())}"
        )

    # Add a zero-count placeholder row so an empty table still gets a profile.
    placeholder = df.sparkSession.range(0, 1, 1, 1).selectExpr("0 AS cells")
    padded = df.selectExpr("*", "1 AS cells").unionByName(
        placeholder, allowMissingColumns=True
    )
    stack_expr = f"stack({len(df.dtypes)}, {', '.join(build_stack_args(*column) for column in df.dtypes)})"
    return padded.selectExpr(
        f"'{layer}' AS layer",
        f"{stack_expr} AS (column_name, is_number, text, whole, real)",
        "cells",
    )


def reconcile(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Count matched and unmatched distinct trades per date and symbol, for dates in both tables."""

    def tag_trades(ticks: DataFrame, *, is_bronze: bool) -> DataFrame:
        layer_flags = f"{is_bronze} AS in_bronze", f"{not is_bronze} AS in_silver"
        valid_ticks = filter_usable_ticks(ticks).filter("exchange IS NOT NULL")
        return valid_ticks.selectExpr("date", *TRADE_KEY, *layer_flags)

    trades = tag_trades(bronze, is_bronze=True).union(
        tag_trades(silver, is_bronze=False)
    )
    flag_aggs = {"in_bronze": "max(in_bronze)", "in_silver": "max(in_silver)"}
    shared_dates = (
        trades.groupBy("date")
        .agg(*named(**flag_aggs))
        .filter("in_bronze AND in_silver")
    )
    return (
        trades.join(broadcast(shared_dates), "date", "semi")
        .groupBy("date", *TRADE_KEY)
        .agg(*named(**flag_aggs))
        .groupBy("date", "symbol")
        .agg(
            *named(
                matched="count_if(in_bronze AND in_silver)",
                bronze_only="count_if(NOT in_silver)",
                silver_only="count_if(NOT in_bronze)",
                volume_gap="sum(volume * (int(in_bronze) - int(in_silver)))",
            )
        )
    )


def find_missing_bars(
    gold: DataFrame, listed: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Find ranges of consecutive trading days on which a listed symbol has no bar in gold."""
    # The calendar bounds the size of both collected arrays: trading dates and dates per symbol.
    sessions = sessions_in_date_range(gold, calendar)
    trading_dates = sessions.selectExpr("sort_array(collect_list(trade_date))").scalar()
    dates_by_symbol = gold.groupBy("symbol").agg(
        *named(stored_dates="collect_set(date)")
    )
    missing = (
        listed.join(dates_by_symbol, "symbol", "left")
        .withColumn("trading_dates", trading_dates)
        .selectExpr(
            "*",
            "explode(array_except(trading_dates, coalesce(stored_dates, array()))) AS date",
        )
        .filter("listed_on IS NULL OR date >= listed_on")
        .selectExpr(
            "symbol", "date", "array_position(trading_dates, date) AS day_number"
        )
    )
    gap_id = "day_number - row_number() OVER (PARTITION BY symbol ORDER BY date)"
    return (
        missing.selectExpr("symbol", "date", f"{gap_id} AS run")
        .groupBy("symbol", "run")
        .agg(
            *named(
                first_date="min(date)", last_date="max(date)", missing_days="count(*)"
            )
        )
        .drop("run")
    )


def find_stale_bars(gold: DataFrame, silver: DataFrame) -> DataFrame:
    """Find mismatches between gold and bars recomputed from silver, on dates with silver ticks.

    The `finding` is missing (no gold row), orphaned (no ticks), outdated (no gold row has the
    expected values) or duplicated (one does, but the key has multiple rows). Uses a union and an
    aggregation because Spark cannot split skewed keys in a full outer join.
    """
    ticks = filter_usable_ticks(silver)
    expected = daily_bars(ticks).selectExpr(*GOLD.columns, "true AS is_due")
    actual = gold.join(broadcast(ticks.selectExpr("date").distinct()), "date", "semi")
    finding = first_match(
        missing="stored_rows = 0",
        orphaned="silver_volume IS NULL",
        outdated="NOT has_right_row",
        duplicated="stored_rows > 1",
    )
    return (
        expected.union(actual.selectExpr(*GOLD.columns, "false AS is_due"))
        .groupBy(*GOLD.columns)
        .agg(*named(copies="count_if(NOT is_due)", is_due="max(is_due)"))
        .groupBy("date", "symbol")
        .agg(
            *named(
                stored_rows="sum(copies)",
                stored_volume="max(IF(copies > 0, total_volume, NULL))",
                silver_volume="max(IF(is_due, total_volume, NULL))",
                has_right_row="max(is_due AND copies > 0)",
            )
        )
        .selectExpr("* EXCEPT (has_right_row)", f"{finding} AS finding")
        .filter("finding IS NOT NULL")
    )


def find_price_gaps(gold: DataFrame, corporate_actions: DataFrame) -> DataFrame:
    """Find implausibly large close-to-close returns, raw or adjusted for splits and dividends.

    The `finding` is explained if corporate actions account for the move. Otherwise it is
    contradicted if a recorded action is suspect, because it is a split or its adjustment caused
    the gap. The remaining gaps are unannounced: a split record is probably missing, even if there
    was a dividend on that date.
    """

    def build_return_expr(base_price: str) -> str:
        return f"try_divide(close_price, lag({base_price}) OVER {SYMBOL_WINDOW}) - 1"

    def is_gap(return_column: str) -> str:
        """Build the threshold predicate, with a tolerance for rounding error at the boundary."""
        return f"abs({return_column}) > {MAX_PLAUSIBLE_RETURN} + 1e-9D"

    window_columns = named(
        previous_date=f"lag(date) OVER {SYMBOL_WINDOW}",
        raw_return=build_return_expr("close_price"),
        adjusted_return=build_return_expr(
            "close_price * split_factor * dividend_factor"
        ),
        has_split=f"lag(split_factor) OVER {SYMBOL_WINDOW} != 1",
    )
    finding = first_match(
        explained=f"NOT {is_gap('adjusted_return')}",
        contradicted=f"has_split OR NOT {is_gap('raw_return')}",
        unannounced="true",
    )
    return (
        closes_with_factors(gold, corporate_actions)
        .select("date", "symbol", *window_columns)
        .filter(f"{is_gap('raw_return')} OR {is_gap('adjusted_return')}")
        .selectExpr("* EXCEPT (has_split)", f"{finding} AS finding")
    )


def compute_load_delays(silver: DataFrame) -> DataFrame:
    """Compute silver load latency per trading date and vendor.

    A tick is on time if it was loaded by the end of the next UTC day.
    """
    delay_days = f"datediff({utc_date('processed_at')}, date)"
    return (
        filter_usable_ticks(silver)
        .filter("processed_at IS NOT NULL")
        .groupBy("date", "data_source")
        .agg(
            *named(
                ticks="count(*)",
                on_time_share=f"avg(int({delay_days} <= 1))",
                worst_delay_days=f"max({delay_days})",
                first_load="min(processed_at)",
                last_load="max(processed_at)",
            )
        )
    )


def count_restatements(silver: DataFrame) -> DataFrame:
    """Count first reports, restatements and duplicates per trading date and vendor.

    A restatement is a (price, volume) pair that was absent from the vendor's first load for that
    timestamp, symbol and exchange. A high duplicate count suggests that a load ran twice.
    """
    ticks = filter_usable_ticks(silver).filter("processed_at IS NOT NULL")
    dedup_aggs = {"loaded_at": "min(processed_at)", "ticks": "count(*)"}
    return (
        distinct_in_order(ticks, REPORT_KEY, ["price", "volume"], **dedup_aggs)
        .with_totals(overall={"first_load": ("min", "loaded_at")})
        .groupBy(*named(date=utc_date()), "data_source")
        .agg(
            *named(
                ticks="sum(ticks)",
                first_reports="count_if(loaded_at = first_load)",
                restatements="count_if(loaded_at > first_load)",
                copies="sum(ticks - 1)",
            )
        )
    )
