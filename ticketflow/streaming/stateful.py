"""Stateful streaming operators written through ``foreachBatch``.

Streaming aggregations keep their state in the checkpoint's state store, so a
restart continues counting from the last committed micro-batch. What they emit
is stored so that a micro-batch replayed after a crash writes the same rows
again, and nothing is counted twice:

- metrics and summaries alternate between two snapshots, so the one before stays
  readable while the next is written;
- tickets and alerts are stored tables with one row per key. A micro-batch
  rewrites only the parts that its keys fall in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ticketflow.functions.event_time import add_hours, floor_time
from ticketflow.model import RECORD_KEY, TICKET_FIELDS, TICKET_SCHEMA
from ticketflow.operators import heavy_hitters
from ticketflow.operators.enrich import enrich
from ticketflow.operators.metrics import METRIC_KEYS, ticket_metrics
from ticketflow.operators.versions import latest_versions
from ticketflow.streaming.sinks import overwrite_partitions, read_committed, sink_paths
from ticketflow.streaming.tables import PART_ROWS, StoredTable, merge_rows

_BATCH = T.StructField("batch", T.LongType(), True)
METRICS_SCHEMA = T.StructType([
    T.StructField("request_type", T.StringType(), True),
    T.StructField("priority", T.StringType(), True),
    T.StructField("support_team", T.StringType(), True),
    T.StructField("total_tickets", T.LongType(), True),
    _BATCH,
])
STATE_SCHEMA = T.StructType(list(TICKET_SCHEMA.fields) + [
    T.StructField("support_team", T.StringType(), True),
    T.StructField("sla_hours", T.IntegerType(), True),
    T.StructField("versions", T.LongType(), True),
    T.StructField("last_partition", T.IntegerType(), True),
    T.StructField("last_offset", T.LongType(), True),
])
ESCALATION_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType(), True),
    T.StructField("window_start", T.TimestampType(), True),
    T.StructField("window_end", T.TimestampType(), True),
    T.StructField("tickets", T.LongType(), True),
])
HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType(), True),
    T.StructField("window_end", T.TimestampType(), True),
    T.StructField("request_type", T.StringType(), True),
    T.StructField("records", T.LongType(), True),
])


def _write_snapshot(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store the snapshot of micro-batch N in place of that of N-2."""
    overwrite_partitions(rows.withColumns({"batch": F.lit(batch_id).cast("long"), "slot": F.lit(batch_id % 2)}), path, "slot")


# Metrics snapshots -----------------------------------------------------------

def start_metrics_snapshots(enriched: DataFrame, output_root: str, *, trigger: dict | None = None) -> StreamingQuery:
    """Keep ticket metrics current: after each micro-batch, a full snapshot of all groups.

    The aggregation runs in complete mode, so every micro-batch emits every
    group; the snapshot of batch N replaces that of batch N-1 for readers.
    """
    path, checkpoint = sink_paths(output_root, "metrics")

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_snapshot(batch, path, batch_id)

    writer = (
        ticket_metrics(enriched).writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_metrics_snapshot(spark: SparkSession, output_root: str) -> DataFrame:
    """The latest complete metrics snapshot."""
    path, _ = sink_paths(output_root, "metrics")
    snapshots = read_committed(spark, path, METRICS_SCHEMA)
    last = snapshots.agg(F.max("batch").alias("batch"))
    return snapshots.join(last, "batch").select(*METRIC_KEYS, "total_tickets")


# Latest ticket state ---------------------------------------------------------

def start_ticket_state(parsed: DataFrame, routing: DataFrame, sla: DataFrame, output_root: str, *,
                       trigger: dict | None = None, part_rows: int = PART_ROWS) -> StreamingQuery:
    """Merge the stream into a table keyed by ticket id holding each ticket's latest version.

    The state store keeps, per ticket id, the greatest (timestamp, partition,
    offset) record and the number of records; update mode emits the changed
    tickets of each micro-batch, which are enriched and merged into the table. An older record can never replace a newer one, and the
    result does not depend on how records are split into micro-batches.
    """
    path, checkpoint = sink_paths(output_root, "ticket_state")
    state = latest_versions(parsed)

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_rows(StoredTable(batch.sparkSession, path, STATE_SCHEMA), enrich(batch, routing, sla), ["ticket_id"], part_rows=part_rows)

    writer = state.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_ticket_state(spark: SparkSession, output_root: str) -> DataFrame:
    """The ticket table: one row per ticket id, its latest version."""
    path, _ = sink_paths(output_root, "ticket_state")
    return StoredTable(spark, path, STATE_SCHEMA).read()


# Escalation alerts -----------------------------------------------------------

def start_escalation_alerts(timed: DataFrame, output_root: str, threshold: int = 5, *,
                            trigger: dict | None = None, watermark: str | None = None,
                            part_rows: int = PART_ROWS) -> StreamingQuery:
    """Alert on customers with at least ``threshold`` distinct tickets in one UTC hour.

    (customer, hour, ticket) triples are de-duplicated in state, then counted
    per (customer, hour). Without ``watermark`` late records of any age still
    count, at the price of state that keeps every hour; with one, state older
    than the watermark is dropped.
    """
    path, checkpoint = sink_paths(output_root, "escalations")
    rows = (
        timed.where(F.col("customer_id").isNotNull() & F.col("ticket_id").isNotNull() & F.col("created_ts").isNotNull())
        .select("customer_id", "ticket_id", "created_ts", floor_time(F.col("created_ts"), 3600).alias("window_start"))
    )
    if watermark:
        rows = rows.withWatermark("window_start", watermark)
    counts = (
        rows.dropDuplicates(["customer_id", "window_start", "ticket_id"])
        .groupBy("customer_id", "window_start")
        .agg(F.count(F.lit(1)).alias("tickets"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        alerts = batch.where(F.col("tickets") >= threshold).select(
            "customer_id", "window_start", add_hours(F.col("window_start"), F.lit(1)).alias("window_end"), "tickets"
        )
        merge_rows(StoredTable(batch.sparkSession, path, ESCALATION_SCHEMA), alerts, ["customer_id", "window_start"], part_rows=part_rows)

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_escalation_alerts(spark: SparkSession, output_root: str) -> DataFrame:
    path, _ = sink_paths(output_root, "escalations")
    return StoredTable(spark, path, ESCALATION_SCHEMA).read()


# Watermarked hourly counts ---------------------------------------------------

def start_closed_hour_counts(timed: DataFrame, output_root: str, by: str = "request_type", *,
                             watermark: str = "1 hour", trigger: dict | None = None) -> StreamingQuery:
    """Hourly counts per ``by`` value, emitted when the hour closes.

    A ticket's time is its creation time or, if that is later than the time
    its record reached the topic, the latter: a wrong date in the future can't
    move the watermark (the latest time seen minus ``watermark``) past other
    tickets. An hour closes when the watermark passes its end; records arriving
    after that are dropped. Tickets are counted in their hour of creation. One
    dated ahead is emitted when the hour of its record closes, so the hour of
    its date may come in several rows, which the reader adds up.
    """
    hour = floor_time(F.col("created_ts"), 3600)
    counts = (
        timed.where(F.col("created_ts").isNotNull())
        .select(by, F.least("created_ts", "record_ts").alias("seen_ts"), hour.alias("window_start"))
        .withWatermark("seen_ts", watermark)
        .groupBy(F.window("seen_ts", "1 hour").alias("w"), "window_start", by)
        .agg(F.count(F.lit(1)).alias("records"))
        .select("window_start", add_hours(F.col("window_start"), F.lit(1)).alias("window_end"), by, "records")
    )
    path, checkpoint = sink_paths(output_root, "hourly_counts")
    writer = (
        counts.writeStream.format("parquet").outputMode("append")
        .option("path", path).option("checkpointLocation", checkpoint)
    )
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_closed_hour_counts(spark: SparkSession, output_root: str) -> DataFrame:
    path, _ = sink_paths(output_root, "hourly_counts")
    rows = read_committed(spark, path, HOURLY_SCHEMA)
    return rows.groupBy("window_start", "window_end", "request_type").agg(F.sum("records").alias("records"))


# Urgent alerts ---------------------------------------------------------------

def urgent_alerts(enriched_with_keys: DataFrame) -> DataFrame:
    """Records whose priority is exactly URGENT, with record key and enriched fields."""
    return enriched_with_keys.where(F.col("priority") == "URGENT").select(
        *RECORD_KEY, *TICKET_FIELDS, "support_team", "sla_hours", "processed_at"
    )


# Heavy hitters over a stream -------------------------------------------------

SUMMARY_SCHEMA = T.StructType([
    T.StructField("item", T.StringType(), True),
    T.StructField("count", T.LongType(), True),
    T.StructField("seen", T.LongType(), True),
    _BATCH,
])


def start_heavy_hitter_summary(stream: DataFrame, column: str, output_root: str, capacity: int = 2000, *,
                               trigger: dict | None = None) -> StreamingQuery:
    """Keep a Misra-Gries summary of ``column`` over the stream, in bounded memory.

    Micro-batch N summarises its own rows per task, merges them with the
    summary of batch N-1 (at most ``capacity`` counters) and stores the result in
    place of the summary of batch N-2. State never exceeds ``capacity`` counters, and a
    replayed batch reads the same predecessor and writes the same summary.
    """
    path, checkpoint = sink_paths(output_root, "heavy_hitters")

    def write(batch: DataFrame, batch_id: int) -> None:
        parts = heavy_hitters.summarise(batch, column, capacity)
        if batch_id > 0:
            previous = read_committed(batch.sparkSession, path, SUMMARY_SCHEMA).where(F.col("batch") == batch_id - 1).drop("batch", "slot")
            parts = parts.unionByName(previous)
        _write_snapshot(heavy_hitters.merge(parts, capacity), path, batch_id)

    writer = stream.select(column).writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_heavy_hitters(spark: SparkSession, output_root: str, column: str, min_share: float,
                       capacity: int = 2000) -> DataFrame:
    """Keys holding at least ``min_share`` of the stream so far, from the latest summary."""
    path, _ = sink_paths(output_root, "heavy_hitters")
    summaries = read_committed(spark, path, SUMMARY_SCHEMA)
    last = summaries.agg(F.max("batch").alias("batch"))
    latest = summaries.join(last, "batch").drop("batch", "slot")
    return heavy_hitters.hitters_of(latest, column, min_share, capacity)
