"""Stream readers that return broker messages with the same schema for every transport."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

MESSAGE_SCHEMA = "message_id bigint, publish_time timestamp, payload binary"

# A message ID stores the offset in this many low bits and the broker partition in the high bits.
_OFFSET_BITS = 48
BROKER_PARTITION = f"shiftright(message_id, {_OFFSET_BITS})"


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader that reads all pending files per batch, up to an optional limit."""
    # By default Spark skips files over a week older than the newest, such as late-arriving copies.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_message_files(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream messages from Parquet files as they arrive in a directory."""
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(MESSAGE_SCHEMA)
        .parquet(input_dir)
    )


def stream_json_lines(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream messages from text files with one payload per line.

    Lines have no message ID, so they can feed bronze but not jobs that deduplicate redeliveries.
    """
    lines = create_file_stream_reader(spark, files_per_batch).text(input_dir)
    return lines.selectExpr(
        "bigint(NULL) AS message_id",
        "_metadata.file_modification_time AS publish_time",
        "binary(value) AS payload",
    )


def stream_kafka_topic(
    spark: SparkSession, bootstrap_servers: str, topic: str
) -> DataFrame:
    """Stream messages from a Kafka topic. Requires the Spark Kafka connector on the classpath."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    return from_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert a single topic's records to messages, deriving IDs from partition and offset."""
    return records.selectExpr(
        f"shiftleft(bigint(`partition`), {_OFFSET_BITS}) | `offset` AS message_id",
        "timestamp AS publish_time",
        "value AS payload",
    )
