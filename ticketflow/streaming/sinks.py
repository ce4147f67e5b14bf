"""Where streams and tables of tickets are written.

Every file sink pairs an output folder with a checkpoint of its own, derived
from one root, so that a restart resumes exactly where the last committed
micro-batch ended: the file sink's commit log makes output exactly-once per
record. Two sinks never share a checkpoint.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ticketflow.operators.encode import JSON_TIMESTAMP_FORMAT

CHECKPOINT_DIR = "_checkpoint"


def sink_paths(output_root: str, name: str) -> tuple[str, str]:
    """(data folder, checkpoint folder) of sink ``name`` under ``output_root``.

    The JSON sink keeps the historical layout ``<root>/json`` with its
    progress under ``<root>/_checkpoint``; every other sink gets
    ``<root>/<name>`` and ``<root>/_checkpoint_<name>``.
    """
    root = output_root.rstrip("/")
    if name == "json":
        return f"{root}/json", f"{root}/{CHECKPOINT_DIR}"
    return f"{root}/{name}", f"{root}/{CHECKPOINT_DIR}_{name}"


def _with_trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    return writer.trigger(**trigger) if trigger else writer


def json_sink(stream: DataFrame, output_root: str, *, trigger: dict | None = None, query_name: str | None = None) -> StreamingQuery:
    """Append JSON Lines under ``<root>/json``; timestamps keep their microseconds."""
    path, checkpoint = sink_paths(output_root, "json")
    writer = (
        stream.writeStream.format("json")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
    )
    if query_name:
        writer = writer.queryName(query_name)
    return _with_trigger(writer, trigger).start()


def parquet_sink(stream: DataFrame, output_root: str, name: str = "parquet", *, trigger: dict | None = None,
                 partition_by: tuple[str, ...] = ()) -> StreamingQuery:
    """Append Parquet files under ``<root>/<name>`` with a checkpoint of their own."""
    path, checkpoint = sink_paths(output_root, name)
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _with_trigger(writer, trigger).start()


def console_sink(stream: DataFrame, *, trigger: dict | None = None, num_rows: int = 20) -> StreamingQuery:
    """Print the first rows of each micro-batch to standard output without truncating cells.

    Every record passes through the query, but each task sends no more rows to the driver than
    are printed, so a micro-batch may be of any size. Like any console sink it keeps no checkpoint,
    so after a restart it shows the stream again from the source's starting point.
    """

    def show(batch: DataFrame, batch_id: int) -> None:
        # Spark's own console format gathers all rows of the micro-batch in the driver before it prints the first ones.
        # One row more than is printed lets show() say that there are others.
        first = batch.withColumn("_place", F.monotonically_increasing_id()).orderBy("_place").limit(num_rows + 1).drop("_place")
        line = "-" * 43
        print(f"{line}\nBatch: {batch_id}\n{line}")
        first.show(num_rows, truncate=False)

    return _with_trigger(stream.writeStream.outputMode("append").foreachBatch(show), trigger).start()


def topic_sink(records: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str, *,
               trigger: dict | None = None) -> StreamingQuery:
    """Publish a stream of (key, value) records to a Kafka-compatible topic.

    Every record must be acknowledged by all in-sync replicas, with up to five
    retries, as the producer does.
    """
    writer = (
        records.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("kafka.acks", "all")
        .option("kafka.retries", "5")
        .option("checkpointLocation", checkpoint)
    )
    return _with_trigger(writer, trigger).start()


def publish_records(records: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish a table of (key, value) records to a topic, acknowledged by all replicas."""
    (
        records.write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("kafka.acks", "all")
        .option("kafka.retries", "5")
        .save()
    )


def overwrite_partitions(rows: DataFrame, path: str, column: str) -> None:
    """Write ``rows`` partitioned by ``column``, replacing only the partitions that occur in them."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)


def read_committed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parquet rows committed under ``path``, under ``schema``; empty when nothing was committed.

    A sink that received only empty micro-batches writes no data files, so a
    missing folder means "no rows", not an error.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return spark.createDataFrame([], schema)
        raise
