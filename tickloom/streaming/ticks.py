"""Tick extraction and lateness rules shared by the streaming analytics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    micros_between,
)
from tickloom.operators.validation import filter_usable_ticks
from tickloom.sources.layers import TICK_SCHEMA
from tickloom.sources.messages import accepted_messages
from tickloom.sources.table import Layout, Table

OUT_OF_TOLERANCE_TICKS = Layout(
    f"message_id bigint, publish_time timestamp, {TICK_SCHEMA}, reason string",
    "publish_time",
)

# Maximum absolute difference between event time and publish time for a tick to be on time.
TOLERANCE_SECONDS = 10 * SECONDS_PER_MINUTE

# In publish order, an on-time tick lags the latest event time seen by less than this.
MAX_OUT_OF_ORDER_SECONDS = 2 * TOLERANCE_SECONDS + 1

DELAY_MICROS = micros_between("timestamp", "publish_time")
IS_LATE = f"{DELAY_MICROS} > {TOLERANCE_SECONDS * MICROS_PER_SECOND}"
IS_EARLY = f"{DELAY_MICROS} < {-TOLERANCE_SECONDS * MICROS_PER_SECOND}"
IS_ON_TIME = f"abs({DELAY_MICROS}) <= {TOLERANCE_SECONDS * MICROS_PER_SECOND}"


def live_ticks(messages: DataFrame) -> DataFrame:
    """Return usable ticks with `message_id` and `publish_time`, including redeliveries."""
    return filter_usable_ticks(accepted_messages(messages))


def get_overdue_ticks_table(target: Table) -> Table:
    """Return the table for on-time ticks that arrived after the watermark had passed them.

    This only happens when messages arrive out of publish order, e.g. from a lagging broker
    partition. The table is created lazily in a subfolder of `target` that its readers ignore.
    """
    return OUT_OF_TOLERANCE_TICKS.at(target.spark, f"{target.path}/_overdue")
