"""Start streaming queries that write micro-batches to tables exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom.sources.folder import Folder
from tickloom.sources.table import WriteBatch


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger interval for a streaming query.

    With an interval such as "5 seconds", the query runs until stopped. Without one, it processes
    all available data and terminates.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, WriteBatch], None],
    ) -> StreamingQuery:
        """Start a query that calls `process_batch` for each micro-batch.

        Spark retries an uncommitted batch on restart. Tables detect the retry by its `WriteBatch`.
        """
        spark = stream_df.sparkSession
        checkpoint_dir = Folder(spark, self.checkpoint)
        uncommitted_ids = set(checkpoint_dir.entries("offsets")).difference(
            checkpoint_dir.entries("commits")
        )

        def dispatch_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            process_batch(
                batch_df,
                WriteBatch(f"{query_id}-{batch_id}", str(batch_id) in uncommitted_ids),
            )

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(dispatch_batch).trigger(**trigger)
        return writer.option("checkpointLocation", self.checkpoint).start()
