"""The daily batch from vendor files through silver to gold, for scheduled and manual runs."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from tickloom.operators.validation import Whitelist
from tickloom.plans.refresh import refresh
from tickloom.plans.retry import RETRY_WAITS_SECONDS, with_retries
from tickloom.sources.table import Table
from tickloom.streaming.ingest import ingest_vendor_files
from tickloom.streaming.run import StreamRun

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """A run's final status (success or error) and the number of attempts per stage."""

    status: str
    attempts: dict[str, int]


class RunFailedError(RuntimeError):
    """Raised when a stage exhausts its retries. Rerunning resumes from where the run stopped."""

    def __init__(self, stage: str, report: RunReport):
        super().__init__(f"the {stage} stage failed {report.attempts[stage]} times")
        self.report = report


def run_daily(
    input_dir: str,
    silver: Table,
    gold: Table,
    checkpoint_dir: str,
    whitelist: Whitelist,
    retry_delays: Sequence[float] = RETRY_WAITS_SECONDS,
    ledger: Table | None = None,
) -> RunReport:
    """Ingest new vendor files into silver, then rebuild the affected gold dates.

    The checkpoint tracks ingested files and gold tracks how far it has read silver, so restarts
    and reruns are idempotent. Validation results for all lines are logged, and appended to the
    `ledger` if one is given.
    """

    def load_new_files(attempt: int) -> None:
        config = StreamRun(checkpoint_dir)
        ingest_vendor_files(
            input_dir, silver, whitelist, config, ledger=ledger
        ).awaitTermination()

    stages = {"silver": load_new_files, "gold": lambda attempt: refresh(silver, gold)}
    attempts = {}
    for stage, action in stages.items():
        try:
            attempts[stage] = with_retries(f"daily run, {stage}", action, retry_delays)
        except Exception as error:
            report = RunReport("error", {**attempts, stage: len(retry_delays) + 1})
            log.error("daily run: %s", report)
            raise RunFailedError(stage, report) from error
    report = RunReport("success", attempts)
    log.info("daily run: %s", report)
    return report
