"""Audit ledger of input row counts by job and outcome."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from tickloom.functions.columns import named
from tickloom.sources.table import Layout, WriteBatch, Table

log = logging.getLogger(__name__)

LEDGER = Layout(
    "job string, outcome string, row_count bigint, counted_at timestamp", "counted_at"
)


def record_outcomes(
    job: str, counts: Mapping[str, int], ledger: Table | None, batch: WriteBatch
) -> None:
    """Log a batch's row counts by outcome and append them to the ledger, if one is given."""
    counts = {outcome: count for outcome, count in sorted(counts.items()) if count}
    log.info("%s %s: %s", job, batch.load_id, counts)
    if ledger and counts:
        values = ", ".join(
            f"('{job}', '{outcome}', {count}L)" for outcome, count in counts.items()
        )
        entries = ledger.spark.sql(
            f"VALUES {values} AS entries(job, outcome, row_count)"
        )
        timestamped_entries = entries.selectExpr(
            "*", "current_timestamp() AS counted_at"
        )
        ledger.append(timestamped_entries.coalesce(1), batch, cluster=False)


def ledger_totals(ledger: Table) -> DataFrame:
    """Sum `row_count` by `job` and `outcome` across all runs."""
    entries = ledger.create().read()
    return entries.groupBy("job", "outcome").agg(*named(row_count="sum(row_count)"))
