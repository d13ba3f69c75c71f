"""Silver retention: move expired dates to an archive once their bars are in gold."""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickloom.functions.columns import named
from tickloom.functions.times import utc_date
from tickloom.operators.bars import daily_bars
from tickloom.operators.lookup import LookupTable
from tickloom.operators.validation import filter_usable_ticks
from tickloom.plans.refresh import freeze_bars
from tickloom.sources.layers import SILVER
from tickloom.sources.scratch import materialize
from tickloom.sources.table import Layout, Table, TableError

ARCHIVE = Layout(f"{SILVER.schema}, silver_file string", SILVER.dated_by)


def archive_ticks(silver: Table, gold: Table, archive: Table, cutoff: date) -> None:
    """Move the silver rows of all UTC dates before the cutoff to the archive, unchanged.

    Rows are copied, counts reconciled and daily bars rebuilt before silver is modified. Each
    archived row records its source file, so rerunning an interrupted job overwrites the earlier
    copies, while late-arriving rows for an archived date are added to the archive and its bars.
    """
    is_expired = col("timestamp") < datetime.combine(cutoff, time(), UTC)
    archive.create()
    if not (
        partitions := silver.partitions_of(silver.create().read().filter(is_expired))
    ):
        return
    expired = silver.read(partitions).selectExpr(
        *SILVER.columns, "_metadata.file_path AS silver_file"
    )
    counts_by_file = materialize(expired.groupBy("silver_file").count())
    source_files = LookupTable(counts_by_file, ["silver_file"])
    archive.replace(
        expired.unionByName(source_files.join(archive.read(partitions), "anti"))
    )

    archived = archive.read(partitions)
    if not counts_by_file.exceptAll(archived.groupBy("silver_file").count()).isEmpty():
        raise TableError(
            f"{archive.path} does not hold all expired rows of {silver.path}"
        )
    gold.replace(daily_bars(filter_usable_ticks(archived)))
    freeze_bars(gold, cutoff)
    silver.clear(partitions)


def build_retention_manifest(
    silver: DataFrame, archive: DataFrame, gold: DataFrame
) -> DataFrame:
    """Return per-date row counts for all three tables, and volume for the archive and gold."""
    combined = (
        silver.selectExpr(f"{utc_date()} AS date", "'silver' AS place", "0L AS volume")
        .union(archive.selectExpr(utc_date(), "'archived'", "volume"))
        .union(gold.selectExpr("date", "'gold'", "total_volume"))
    )
    layers = ("silver", "archived", "gold")
    counts = {f"{layer}_rows": f"count_if(place = '{layer}')" for layer in layers}
    volumes = {
        f"{layer}_volume": f"coalesce(sum(IF(place = '{layer}', volume, 0)), 0)"
        for layer in layers[1:]
    }
    return combined.groupBy("date").agg(*named(**counts, **volumes))
