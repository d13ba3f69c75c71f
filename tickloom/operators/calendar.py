"""Joins with the session calendar, which has one row per date and stays small at any scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from tickloom.functions.times import utc_date


def filter_session_ticks(ticks: DataFrame, calendar: DataFrame) -> DataFrame:
    """Keep ticks within their UTC date's session, adding `date`, `open_time` and `close_time`."""
    sessions = calendar.selectExpr("trade_date AS date", "open_time", "close_time")
    return (
        ticks.withColumn("date", expr(utc_date()))
        .join(broadcast(sessions), "date")
        .filter("timestamp BETWEEN open_time AND close_time")
    )


def sessions_in_date_range(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the sessions between the minimum and maximum `date` in `df`, inclusive."""
    min_date, max_date = df.selectExpr("min(date)", "max(date)").first()
    return calendar.filter(col("trade_date").between(min_date, max_date))
