"""Run pipeline stages with checkpoints, so that a run can resume after an application failure.

    <output>/1-toxicity/<input digest>-<attempt>/*.parquet

A stage is complete if an attempt on the same input has Spark's `_SUCCESS` marker. Each attempt
writes to a new directory, so nothing is overwritten and output from failed attempts is never read.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.folder import Folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


class StageResult(NamedTuple):
    """A stage's output path, input and output row counts, and whether a checkpoint was reused."""

    name: str
    path: str
    rows_in: int
    rows_out: int
    is_reused: bool


def run_stages(
    stages: Sequence[tuple[str, Stage]], docs: DataFrame, data_dir: str, output_dir: str
) -> list[StageResult]:
    """Apply the stages in order to `docs`, which must be read directly from files.

    If these files change, all stages rerun. Changes to a stage's code, settings or other inputs,
    such as labels, are not detected; use a new `output_dir` in those cases.
    """
    spark = docs.sparkSession
    rows_in = docs.count()
    results = []
    lineage_id = _file_signature(docs)
    for stage_number, (name, stage) in enumerate(stages, 1):
        stage_dir = Folder(spark, f"{output_dir}/{stage_number}-{name}")
        digest = hashlib.sha256(lineage_id.encode()).hexdigest()[:16]
        successful_attempt = _find_successful_attempt(stage_dir, digest)
        lineage_id = successful_attempt or f"{digest}-{uuid.uuid4().hex}"
        path = f"{stage_dir.path}/{lineage_id}"
        if not successful_attempt:
            stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        results.append(
            StageResult(
                name, path, rows_in, docs.count(), successful_attempt is not None
            )
        )
        rows_in = results[-1].rows_out
    return results


def _find_successful_attempt(stage_dir: Folder, digest: str) -> str | None:
    attempts = (name for name in sorted(stage_dir.entries()) if name.startswith(digest))
    return next(
        (name for name in attempts if stage_dir.exists(f"{name}/_SUCCESS")), None
    )


def _file_signature(df: DataFrame) -> str:
    """Hash the path, size and mtime of every file that has rows, without reading data columns."""
    metadata_cols = (
        "_metadata.file_path, _metadata.file_size, _metadata.file_modification_time"
    )
    file_hashes_df = df.selectExpr(f"xxhash64({metadata_cols}) AS file").distinct()
    return str(file_hashes_df.selectExpr("bit_xor(file)").first()[0])
