"""Streaming sources that deliver topic records.

``topic_stream`` subscribes to a Kafka-compatible topic through Spark's Kafka
connector. ``file_topic_stream`` replays records that were landed as Parquet
files with the same seven columns, which is how archived topic data and tests
feed the same pipeline. Both yield the Kafka source's record shape, so the
parsing and enrichment code cannot tell them apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketflow.model import MESSAGE_SCHEMA


def topic_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    *,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to ``topic``; without a checkpoint, start at ``starting_offsets``.

    ``max_offsets_per_trigger`` bounds each micro-batch, so a large backlog is
    consumed in steps instead of one huge first batch. ``min_partitions`` splits
    topic partitions into more Spark tasks when the topic has few partitions.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger is not None:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions is not None:
        reader = reader.option("minPartitions", str(min_partitions))
    for name, value in (options or {}).items():
        reader = reader.option(name, value)
    return reader.load().select(*MESSAGE_SCHEMA.fieldNames())


def file_topic_stream(
    spark: SparkSession,
    folder: str,
    *,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream topic records stored as Parquet files under ``folder``.

    ``file_glob`` restricts the stream to matching file names, so one table of
    a folder holding several can be replayed. Files are taken in arrival order.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
