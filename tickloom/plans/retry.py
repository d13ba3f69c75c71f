"""Job-level retries for failures that Spark's task retries cannot recover from."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from time import sleep

log = logging.getLogger(__name__)

RETRY_WAITS_SECONDS = (5, 10)


def with_retries(
    name: str,
    action: Callable[[int], object],
    retry_waits: Sequence[float] = RETRY_WAITS_SECONDS,
) -> int:
    """Run `action`, retrying on failure after each delay in `retry_waits` (in seconds).

    `action` receives the 1-based attempt number. Returns the number of attempts made, or raises
    the last error if all attempts fail.
    """
    for attempt, wait in enumerate(retry_waits, start=1):
        try:
            action(attempt)
            return attempt
        except Exception:
            log.warning(
                "%s: attempt %d failed, next in %s s",
                name,
                attempt,
                wait,
                exc_info=True,
            )
            sleep(wait)
    action(len(retry_waits) + 1)
    return len(retry_waits) + 1
