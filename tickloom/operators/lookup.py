"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tickloom.session import shuffle_partitions

BROADCAST_BYTES = 32 << 20
BLOCK_ROWS = 64
_ROW_OVERHEAD_BYTES = 32
_MAX_SALTS = 2_000


class LookupTable:
    """A lookup table that is broadcast if small enough, and otherwise joined with salted hot keys.

    Estimating its size scans the table once, so it should be materialized or cheap to compute.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self._table = table
        self._keys = list(keys)

    @cached_property
    def _bytes(self) -> int:
        size_exprs = [
            _estimated_size_sql(field.name, field.dataType)
            for field in self._table.schema
        ]
        total_expr = (
            f"coalesce(sum({' + '.join(size_exprs)} + {_ROW_OVERHEAD_BYTES}), 0)"
        )
        return self._table.selectExpr(total_expr).first()[0]

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join `rows` to the lookup table; `how` is inner, left, semi or anti."""
        if self._bytes <= BROADCAST_BYTES:
            return rows.join(broadcast(self._table), self._keys, how)

        num_salts = min(max(shuffle_partitions(rows.sparkSession), 2), _MAX_SALTS)
        key_hash = xxhash64(*self._keys)
        hot_hashes = (
            rows.select(key_hash.alias("key"))
            .freqItems(["key"], 0.5 / num_salts)
            .first()[0]
        )
        is_hot = key_hash.isin(hot_hashes)
        # Salting by input partition ID also distributes identical rows and, unlike a random salt,
        # is deterministic across task retries.
        salt = when(is_hot, spark_partition_id() % num_salts).otherwise(0)
        all_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
        salted_table = self._table.withColumn("salt", all_salts).hint("merge")
        salted_rows = rows.withColumn("salt", salt)
        return salted_rows.join(salted_table, [*self._keys, "salt"], how).drop("salt")


def join_in_blocks(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hash_by: str,
    right_count_col: str,
) -> DataFrame:
    """Inner join on keys that may be skewed on both sides.

    The key column `right_count_col` holds the number of right rows per key. Those rows are hashed
    on `hash_by` into blocks of bounded size, and the left rows are replicated to every block.
    """
    num_blocks = f"ceil({right_count_col} / {BLOCK_ROWS})"
    left = left.selectExpr("*", f"explode(sequence(0, {num_blocks} - 1)) AS block")
    right = right.selectExpr("*", f"pmod(xxhash64({hash_by}), {num_blocks}) AS block")
    return left.join(right, [*keys, "block"]).drop("block")


def _estimated_size_sql(expr: str, kind: DataType) -> str:
    """Build a SQL expression that estimates a value's size in a Spark row, in bytes."""
    if isinstance(kind, (StringType, BinaryType)):
        return f"coalesce(octet_length({expr}), 0) + 8L"
    if isinstance(kind, StructType):
        return " + ".join(
            [
                "16L",
                *(_estimated_size_sql(f"{expr}.{f.name}", f.dataType) for f in kind),
            ]
        )
    if isinstance(kind, ArrayType):
        merge_lambda = (
            f"(total, item) -> total + {_estimated_size_sql('item', kind.elementType)}"
        )
        return f"coalesce(aggregate({expr}, 24L, {merge_lambda}), 8L)"
    return "8L"
