"""Parquet tables partitioned by day and written with Spark's built-in writers.

    <table>/day=2025-03-24/*.parquet

Any Parquet reader can read a table and will see two extra columns: `day`, and the `load_id` of the
batch that wrote the row. Writes use Spark's append mode or dynamic partition overwrite, so a write
whose tasks fail leaves the table unchanged. A job that fails after that stage identifies its own
rows by `load_id` on retry.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, field
from datetime import date
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.functions.times import SECONDS_PER_DAY, utc_date
from tickloom.sources.folder import Folder

log = logging.getLogger(__name__)

# Partition name for rows with a null day, and the value Spark uses in its directory name.
NULL_PARTITION = "none"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class TableError(RuntimeError):
    """Raised when a table or its input rows do not match the expected schema or layout."""


@dataclass(frozen=True)
class WriteBatch:
    """A unit of work, such as a micro-batch. A retry may find rows from an earlier attempt."""

    load_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    is_retry: bool = False

    @property
    def wrote_row(self) -> str:
        """SQL predicate matching the rows written by this batch."""
        return f"load_id <=> '{self.load_id}'"


@dataclass(frozen=True)
class Layout:
    """A table's flat schema and the date or timestamp column used to partition it by UTC date.

    A row's `day` is null if `dated_by` is unset or the row does not satisfy `dated_if`.
    """

    schema: str
    dated_by: str | None = None
    dated_if: str = "true"

    @property
    def types(self) -> dict[str, str]:
        return dict(map(str.split, self.schema.split(",")))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def day(self) -> str:
        """SQL expression for the `day` partition column."""
        day = (
            utc_date(self.dated_by) if self._is_timed else self.dated_by or "date(NULL)"
        )
        return f"IF({self.dated_if}, {day}, NULL)"

    @property
    def partition_name(self) -> str:
        """SQL expression for a row's partition name."""
        return f"coalesce(string({self.day}), '{NULL_PARTITION}')"

    @property
    def _is_timed(self) -> bool:
        return self.types.get(self.dated_by) == "timestamp"

    def in_partitions(self, partitions: Collection[str]) -> str:
        """Build a SQL filter for the given partitions, using ranges to allow predicate pushdown."""
        bound = (
            f"timestamp_seconds({{}}L * {SECONDS_PER_DAY})"
            if self._is_timed
            else "date_from_unix_date({})"
        )
        epoch_days = {
            (date.fromisoformat(name) - date(1970, 1, 1)).days
            for name in {*partitions} - {NULL_PARTITION}
        }
        predicates = [
            f"{self.dated_by} IS NULL" if NULL_PARTITION in partitions else "false"
        ]
        for _, consecutive_days in groupby(
            enumerate(sorted(epoch_days)), lambda pair: pair[1] - pair[0]
        ):
            consecutive_days = [day for _, day in consecutive_days]
            start = bound.format(consecutive_days[0])
            end = bound.format(consecutive_days[-1] + 1)
            predicates.append(f"{self.dated_by} >= {start} AND {self.dated_by} < {end}")
        return " OR ".join(predicates)

    def at(self, spark: SparkSession, path: str) -> Table:
        """Return a table with this spec at `path`. The table need not exist yet."""
        return Table(spark, path, self)


@dataclass(frozen=True)
class WriteResult:
    """The target table and batch of a completed write."""

    table: Table
    step: WriteBatch

    def rows(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the rows written by this batch. Pass `partitions` to avoid listing the others."""
        return self.table.read(partitions, self.step.wrote_row)

    def other_rows(self) -> DataFrame:
        """Read the rows that were not written by this batch."""
        return self.table.read(where=f"NOT {self.step.wrote_row}")


class Table:
    """A Parquet table at a path. Data that is not partitioned by day is read-only."""

    def __init__(self, spark: SparkSession, path: str, layout: Layout):
        self.spark = spark
        self.layout = layout
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        # True from table creation until the first write, so lookups can skip the empty table.
        self.is_new = False
        self._is_checked = False

    @classmethod
    def open(cls, spark: SparkSession, path: str, dated_by: str) -> Table:
        """Open an existing table, inferring the schema from its files."""
        dtypes = spark.read.parquet(path).drop("day", "load_id").dtypes
        return cls(spark, path, Layout(", ".join(map(" ".join, dtypes)), dated_by))

    def create(self) -> Table:
        """Create the table with a schema-only Parquet file, or validate it if it exists."""
        if self._is_checked:
            return self
        if not all(
            name.startswith(("day=", "_", ".")) for name in self._folder.entries()
        ):
            raise TableError(
                f"{self.path} holds other data; import it into a new table"
            )
        if existing_partitions := self.partitions():
            dtypes = (
                self.spark.read.parquet(self._folder_of(existing_partitions[-1]))
                .drop("load_id")
                .dtypes
            )
            if dict(dtypes) != self.layout.types:
                raise TableError(f"{self.path} has other columns: {dtypes}")
        else:
            self._store_schema()
        self.is_new, self._is_checked = not existing_partitions, True
        return self

    def read(
        self, partitions: Iterable[str] | None = None, where: str | None = None
    ) -> DataFrame:
        """Read the table, listing files only in the requested partitions (all by default).

        The result is valid only until those partitions are overwritten.
        """
        df = self._stored(partitions)
        return (df.where(where) if where else df).select(self.layout.columns)

    def read_dates(self, dates: Sequence[date]) -> DataFrame:
        """Read the given dates, or the whole table if `dates` is empty."""
        return self.read(map(str, dates) if dates else None)

    def partitions(self) -> list[str]:
        """List the names of existing partitions, including empty ones."""
        folders = (name for name in self._folder.entries() if name.startswith("day="))
        return sorted(map(_parse_partition_value, folders))

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Collect the distinct partition names for `rows`, one per date."""
        partitions_df = rows.selectExpr(self.layout.partition_name).distinct()
        return [name for (name,) in partitions_df.collect()]

    def reached_by(
        self, batch: WriteBatch, partitions: Iterable[str] | None = None
    ) -> list[str]:
        """Find the partitions containing rows from the batch, using Parquet file statistics."""
        return self.partitions_of(self.read(partitions, batch.wrote_row))

    def file_digests(self) -> dict[str, str]:
        """Return a hash of each partition's file names, which changes on every write to it."""
        digests = defaultdict(hashlib.sha256)
        for file_path in sorted(self.read().inputFiles()):
            digests[_parse_partition_value(file_path.split("/")[-2])].update(
                file_path.encode()
            )
        return {name: digest.hexdigest() for name, digest in digests.items()}

    def append(
        self, rows: DataFrame, batch: WriteBatch | None = None, *, cluster: bool = True
    ) -> WriteResult:
        """Append rows. On retry, first roll back any rows from earlier attempts of the batch.

        Use `cluster=False` to avoid a shuffle when each task holds rows for only a few days.
        """
        batch = batch or WriteBatch()
        batch_df = self._stamped(rows, batch)
        if batch.is_retry:
            self.withdraw(batch)
        try:
            self._save(batch_df, "append", cluster)
        except Exception:
            self._try_to_withdraw(batch)
            raise
        return WriteResult(self, batch)

    def replace(
        self,
        rows: DataFrame,
        batch: WriteBatch | None = None,
        *,
        cluster: bool = True,
        sort_by: Sequence[str] = (),
    ) -> WriteResult:
        """Overwrite only the partitions present in `rows` (dynamic partition overwrite)."""
        batch = batch or WriteBatch()
        self._save(self._stamped(rows, batch), "overwrite", cluster, sort_by)
        return WriteResult(self, batch)

    def overwrite(
        self,
        rows: DataFrame,
        batch: WriteBatch | None = None,
        *,
        dates: Collection[date | str] = (),
        sort_by: Sequence[str] = (),
    ) -> WriteResult:
        """Overwrite the given dates (all by default), truncating those that receive no rows."""
        stale = set() if self.create().is_new else set(self.partitions())
        result = self.replace(rows, batch, sort_by=sort_by)
        if stale := stale & set(map(str, dates)) if dates else stale:
            self.clear(stale.difference(self.reached_by(result.step, stale)))
        return result

    def withdraw(self, batch: WriteBatch) -> None:
        """Roll back a batch by rewriting the affected partitions without its rows."""
        if affected_partitions := self.reached_by(batch):
            remaining_df = self._stored(affected_partitions).where(
                f"NOT {batch.wrote_row}"
            )
            if remaining_partitions := self.partitions_of(remaining_df):
                self._save(remaining_df, "overwrite", cluster=False)
            self.clear(set(affected_partitions).difference(remaining_partitions))

    def clear(self, partitions: Iterable[str]) -> None:
        """Truncate the given partitions, which dynamic partition overwrite cannot do."""
        for name in sorted(partitions):
            self._no_rows().write.mode("overwrite").parquet(self._folder_of(name))

    def _store_schema(self) -> None:
        """Write a schema-only Parquet file with PyArrow to avoid launching a Spark job."""
        schema = to_arrow_schema(
            StructType.fromDDL(f"{self.layout.schema}, load_id string")
        )
        buffer = pa.BufferOutputStream()
        pq.ParquetWriter(buffer, schema).close()
        Folder(self.spark, self._folder_of(NULL_PARTITION)).add_file(
            ".parquet", bytes(buffer.getvalue())
        )

    def _try_to_withdraw(self, batch: WriteBatch) -> None:
        """Attempt a rollback, since an append that fails mid-commit may leave files behind."""
        try:
            self.withdraw(batch)
        except Exception:
            log.exception(
                "%s may still hold rows of the failed load %s", self.path, batch.load_id
            )

    def _stamped(self, rows: DataFrame, batch: WriteBatch) -> DataFrame:
        self.create()
        if missing_columns := sorted(self.layout.types.items() - set(rows.dtypes)):
            raise TableError(
                f"{self.path} needs the columns {', '.join(map(' '.join, missing_columns))}"
            )
        return rows.selectExpr(*self.layout.columns, f"'{batch.load_id}' AS load_id")

    def _save(
        self, rows: DataFrame, mode: str, cluster: bool, sort_by: Sequence[str] = ()
    ) -> None:
        self.is_new = False
        rows = rows.selectExpr("*", f"{self.layout.day} AS day")
        if cluster and self.layout.dated_by:
            # Unlike repartition, rebalance splits a skewed day partition across multiple tasks.
            rows = rows.hint("rebalance", "day")
        if sort_by:
            rows = rows.sortWithinPartitions("day", *sort_by)
        writer = rows.write.mode(mode).option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("day").parquet(self.path)

    def _stored(self, partitions: Iterable[str] | None) -> DataFrame:
        reader = self.spark.read.schema(f"{self.layout.schema}, load_id string")
        if partitions is None:
            return reader.parquet(self.path)
        requested_partitions = set(partitions)
        existing_partitions = self.partitions()
        if not existing_partitions:
            return reader.parquet(self.path).where(
                self.layout.in_partitions(requested_partitions)
            )
        folders = [
            self._folder_of(name)
            for name in existing_partitions
            if name in requested_partitions
        ]
        return reader.parquet(*folders) if folders else self._no_rows()

    def _no_rows(self) -> DataFrame:
        dtypes = {**self.layout.types, "load_id": "string"}
        null_exprs = (f"{dtype}(NULL) AS {name}" for name, dtype in dtypes.items())
        return self.spark.range(0).selectExpr(*null_exprs).limit(0)

    def _folder_of(self, partition: str) -> str:
        value = _HIVE_DEFAULT_PARTITION if partition == NULL_PARTITION else partition
        return f"{self.path}/day={value}"


def _parse_partition_value(folder: str) -> str:
    return folder.removeprefix("day=").replace(_HIVE_DEFAULT_PARTITION, NULL_PARTITION)
