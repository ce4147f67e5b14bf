"""Streaming jobs over the ticket topic, run to completion over what has arrived.

Each job replays the ``ticket_messages`` records found under ``root`` as a
stream (the same record shape a Kafka source yields), runs with the
``availableNow`` trigger so it stops once all arrived records are committed,
and returns what its sink committed, read back from storage. Output and
checkpoints go to a new folder under the session's shared checkpoint root.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import types as T

from ticketflow.model import ENRICHED_SCHEMA, MESSAGE_SCHEMA, RECORD_KEY, STATUS_CHANGE_SCHEMA, TICKET_FIELDS
from ticketflow.operators.encode import encode_tickets
from ticketflow.operators.enrich import enrich
from ticketflow.operators.parse import parse_messages, with_event_times
from ticketflow.session import new_run_folder
from ticketflow.sources import file_topic_stream, read_routing_rules, read_sla_rules, read_status_changes, read_ticket_messages
from ticketflow.streaming import open_tickets, pipeline, records, sinks, stateful

# A pattern rather than a path: it matches a table that is one file as well as one that is a folder of files.
TOPIC_TABLE = "ticket_messages.parque[t]"
CHANGES_TABLE = "ticket_status_changes.parque[t]"

ALERT_SCHEMA = T.StructType(
    [f for f in MESSAGE_SCHEMA.fields if f.name in RECORD_KEY] + list(ENRICHED_SCHEMA.fields)
)
RECORD_SCHEMA = T.StructType([f for f in MESSAGE_SCHEMA.fields if f.name in ("key", "value")])


def topic_records(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic records stored under ``root``, as a stream. A missing table is an error."""
    read_ticket_messages(spark, root)
    return file_topic_stream(spark, f"{root}/{TOPIC_TABLE}", max_files_per_trigger=max_files_per_trigger)


def stream_tickets_to_json(spark: SparkSession, root: str) -> DataFrame:
    """The processor's main job: every record parsed, enriched and appended as JSON Lines."""
    output = new_run_folder(spark, "stream_tickets_to_json")
    pipeline.run_processor(
        spark, topic_records(spark, root), read_routing_rules(spark, root), read_sla_rules(spark, root),
        output, trigger=pipeline.AVAILABLE_NOW,
    )
    return pipeline.read_json_output(spark, output)


def stream_tickets_to_parquet(spark: SparkSession, root: str) -> DataFrame:
    """The processor writing Parquet beside JSON, each sink with its own checkpoint."""
    output = new_run_folder(spark, "stream_tickets_to_parquet")
    pipeline.run_processor(
        spark, topic_records(spark, root), read_routing_rules(spark, root), read_sla_rules(spark, root),
        output, parquet=True, console=False, trigger=pipeline.AVAILABLE_NOW,
    )
    return pipeline.read_parquet_output(spark, output)


def stream_ticket_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Ticket metrics kept current over the stream; returns the last snapshot."""
    output = new_run_folder(spark, "stream_ticket_metrics")
    enriched = pipeline.enriched_tickets(topic_records(spark, root), read_routing_rules(spark, root),
                                         read_sla_rules(spark, root))
    query = stateful.start_metrics_snapshots(enriched, output, trigger=pipeline.AVAILABLE_NOW)
    pipeline.await_all(spark, [query])
    return stateful.read_metrics_snapshot(spark, output)


def upsert_ticket_state(spark: SparkSession, root: str) -> DataFrame:
    """The ticket table built from the stream: latest version of every ticket id, enriched."""
    output = new_run_folder(spark, "upsert_ticket_state")
    parsed = parse_messages(topic_records(spark, root), keep=("timestamp",))
    query = stateful.start_ticket_state(parsed, read_routing_rules(spark, root), read_sla_rules(spark, root),
                                        output, trigger=pipeline.AVAILABLE_NOW)
    pipeline.await_all(spark, [query])
    return stateful.read_ticket_state(spark, output)


def stream_open_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Open tickets with their team and due time, kept current by tickets and status changes as they arrive."""
    output = new_run_folder(spark, "stream_open_tickets")
    read_status_changes(spark, root)
    changes = spark.readStream.schema(STATUS_CHANGE_SCHEMA).parquet(f"{root}/{CHANGES_TABLE}")
    parsed = parse_messages(topic_records(spark, root), keep=("timestamp",))
    query = open_tickets.start_open_tickets(parsed, changes, read_routing_rules(spark, root), read_sla_rules(spark, root),
                                            output, trigger=pipeline.AVAILABLE_NOW)
    pipeline.await_all(spark, [query])
    return open_tickets.read_open_tickets(spark, output)


def stream_unique_tickets(spark: SparkSession, root: str, horizon_seconds: int | None = 3600) -> DataFrame:
    """Enriched records without the copies that send retries leave within ``horizon_seconds``."""
    output = new_run_folder(spark, "stream_unique_tickets")
    query = records.start_unique_records(topic_records(spark, root), read_routing_rules(spark, root), read_sla_rules(spark, root),
                                         output, horizon_seconds, trigger=pipeline.AVAILABLE_NOW)
    pipeline.await_all(spark, [query])
    return records.records_table(spark, output).read()


def erase_customer_tickets(spark: SparkSession, root: str, customer: int = 7310) -> DataFrame:
    """Store every enriched record, then erase those of one customer and of their tickets; returns what remains."""
    output = new_run_folder(spark, "erase_customer_tickets")
    query = records.start_records(topic_records(spark, root), read_routing_rules(spark, root), read_sla_rules(spark, root),
                                  output, trigger=pipeline.AVAILABLE_NOW)
    pipeline.await_all(spark, [query])
    table = records.records_table(spark, output)
    records.erase_customer(table, customer)
    return table.read()


def urgent_ticket_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Urgent tickets routed from the stream to an alert sink of their own."""
    output = new_run_folder(spark, "urgent_ticket_alerts")
    parsed = parse_messages(topic_records(spark, root), keep=())
    enriched = enrich(parsed, read_routing_rules(spark, root), read_sla_rules(spark, root))
    query = sinks.parquet_sink(stateful.urgent_alerts(enriched), output, "urgent_alerts",
                               trigger=pipeline.AVAILABLE_NOW)
    pipeline.await_all(spark, [query])
    path, _ = sinks.sink_paths(output, "urgent_alerts")
    return sinks.read_committed(spark, path, ALERT_SCHEMA)


def publish_enriched_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Enriched tickets as keyed JSON records on an output topic, with their own checkpoint.

    With no broker configured the output topic is a folder of (key, value)
    Parquet files, committed exactly once per record like any file sink.
    """
    output = new_run_folder(spark, "publish_enriched_tickets")
    enriched = pipeline.enriched_tickets(topic_records(spark, root), read_routing_rules(spark, root),
                                         read_sla_rules(spark, root))
    records = encode_tickets(enriched, (*TICKET_FIELDS, "support_team", "sla_hours", "processed_at"))
    query = sinks.parquet_sink(records, output, "topic", trigger=pipeline.AVAILABLE_NOW)
    pipeline.await_all(spark, [query])
    path, _ = sinks.sink_paths(output, "topic")
    return sinks.read_committed(spark, path, RECORD_SCHEMA)


def customer_escalation_alerts(spark: SparkSession, root: str, threshold: int = 5) -> DataFrame:
    """Streaming alert: customers with ``threshold`` or more distinct tickets in one hour."""
    output = new_run_folder(spark, "customer_escalation_alerts")
    timed = with_event_times(parse_messages(topic_records(spark, root), keep=("timestamp",)))
    query = stateful.start_escalation_alerts(timed, output, threshold, trigger=pipeline.AVAILABLE_NOW)
    pipeline.await_all(spark, [query])
    return stateful.read_escalation_alerts(spark, output)


def stream_windowed_counts_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Hourly counts per request type, emitted as each hour closes under a one-hour watermark."""
    output = new_run_folder(spark, "stream_windowed_counts_watermark")
    timed = with_event_times(parse_messages(topic_records(spark, root), keep=("timestamp",)))
    query = stateful.start_closed_hour_counts(timed, output, trigger=pipeline.AVAILABLE_NOW)
    pipeline.await_all(spark, [query])
    return stateful.read_closed_hour_counts(spark, output)


def approx_heavy_customers(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Customers sending at least ``min_share`` of all ticket records, in one bounded-memory pass over the stream."""
    output = new_run_folder(spark, "approx_heavy_customers")
    parsed = parse_messages(topic_records(spark, root), keep=())
    capacity = math.ceil(20 / min_share)  # counts are short by a twentieth of the least share at most
    query = stateful.start_heavy_hitter_summary(parsed, "customer_id", output, capacity, trigger=pipeline.AVAILABLE_NOW)
    pipeline.await_all(spark, [query])
    return stateful.read_heavy_hitters(spark, output, "customer_id", min_share, capacity)
