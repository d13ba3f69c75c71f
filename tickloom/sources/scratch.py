"""Working space in the shared folder that `spark.checkpoint.dir` names."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.folder import Folder
from tickloom.sources.table import Layout, Table


def _shared_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


@cache
def _get_app_scratch_dir(context: SparkContext, shared_folder: str) -> str:
    folder = Folder(context, f"{shared_folder}/tickloom-{uuid.uuid4().hex}")
    folder.discard_at_exit()
    return folder.path


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in a scratch directory that is deleted when the application exits."""
    return f"{_get_app_scratch_dir(spark.sparkContext, _shared_folder(spark))}/{prefix}-{uuid.uuid4().hex}"


def new_scratch_table(spark: SparkSession, spec: Layout) -> Table:
    """Return a table handle at a unique scratch path, without creating the table."""
    return spec.at(spark, new_scratch_path(spark, "table"))


def copy_to_scratch(source: Table, *, cluster: bool = False) -> Table:
    """Copy a table to scratch storage, where jobs can safely modify it.

    No shuffle occurs unless `cluster` is set, which helps when every task spans many dates.
    """
    scratch_table = new_scratch_table(source.spark, source.layout)
    scratch_table.append(source.read(), cluster=cluster)
    return scratch_table


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to Parquet and read them back to truncate lineage and survive executor loss."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Temporarily persist rows for reuse across writes. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
