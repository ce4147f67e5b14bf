"""Jobs over dropped ticket files, the send log and the topic as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.operators import delivery, metrics, parse, versions
from ticketflow.operators.encode import encode_tickets
from ticketflow.model import TICKET_FIELDS
from ticketflow.operators.enrich import enrich
from ticketflow.session import new_run_folder
from ticketflow.sources import (
    read_routing_rules,
    read_send_log,
    read_sla_rules,
    read_ticket_files,
    read_ticket_messages,
)


# DuckDB statement of the file metrics.
FILE_TICKET_METRICS_SQL = """
SELECT f.request_type, f.priority, coalesce(r.support_team, 'Helpdesk_Tier1') AS support_team,
       count(f.ticket_id) AS total_tickets
FROM ticket_files AS f LEFT JOIN routing_rules AS r ON f.request_type = r.request_type
GROUP BY ALL
"""

# DuckDB statement of the per-partition topic description.
TOPIC_PARTITION_STATS_SQL = """
SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp,
       count(*) FILTER (WHERE value IS NULL) AS tombstones, count(*) FILTER (WHERE key IS NULL) AS null_keys
FROM ticket_messages GROUP BY topic, "partition"
"""

# DuckDB statement of the send summary over distinct log rows, by UTC hour.
SEND_ERROR_SUMMARY_SQL = """
SELECT to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS hour, status, error, count(*) AS attempts
FROM (SELECT DISTINCT * FROM send_log)
GROUP BY ALL
"""


# DuckDB statement of ticket ids per source.
CROSS_SOURCE_TICKETS_SQL = """
WITH topic AS (
  SELECT ticket_id, count(*) AS topic_records FROM (
    SELECT CASE WHEN json_valid(p) AND json_type(p) = 'OBJECT' THEN json_extract_string(p, '$.ticket_id') END AS ticket_id
    FROM (SELECT decode(value) AS p FROM ticket_messages)
  ) WHERE ticket_id IS NOT NULL GROUP BY ticket_id
), files AS (
  SELECT ticket_id, count(*) AS file_rows FROM ticket_files WHERE ticket_id IS NOT NULL GROUP BY ticket_id
)
SELECT coalesce(t.ticket_id, f.ticket_id) AS ticket_id,
       coalesce(topic_records, 0) AS topic_records, coalesce(file_rows, 0) AS file_rows,
       coalesce(topic_records, 0) > 0 AND coalesce(file_rows, 0) > 0 AS in_both
FROM topic AS t FULL OUTER JOIN files AS f ON t.ticket_id = f.ticket_id
"""

# DuckDB statement of the first delivery of each set of copies, plus tombstones.
DEDUPE_RETRIED_MESSAGES_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType
FROM ticket_messages WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY key, value ORDER BY "timestamp", "partition", "offset", topic) = 1
UNION ALL
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM ticket_messages WHERE value IS NULL
"""

# DuckDB statement of priority changes per ticket id, NULL counting as a value.
PRIORITY_CHANGES_SQL = """
WITH parsed AS (
  SELECT CASE WHEN json_valid(p) AND json_type(p) = 'OBJECT' THEN json_extract_string(p, '$.ticket_id') END AS ticket_id,
         CASE WHEN json_valid(p) AND json_type(p) = 'OBJECT' THEN json_extract_string(p, '$.priority') END AS priority,
         "timestamp", "partition", "offset"
  FROM (SELECT decode(value) AS p, "timestamp", "partition", "offset" FROM ticket_messages)
), ordered AS (
  SELECT ticket_id, priority, "timestamp",
         row_number() OVER (PARTITION BY ticket_id ORDER BY "timestamp", "partition", "offset") AS first_n,
         row_number() OVER (PARTITION BY ticket_id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS last_n
  FROM parsed WHERE ticket_id IS NOT NULL
)
SELECT ticket_id,
       max(CASE WHEN first_n = 1 THEN priority END) AS first_priority,
       max(CASE WHEN last_n = 1 THEN priority END) AS last_priority,
       max(CASE WHEN first_n = 1 THEN "timestamp" END) AS first_ts,
       max(CASE WHEN last_n = 1 THEN "timestamp" END) AS last_ts,
       count(*) AS versions
FROM ordered GROUP BY ticket_id
HAVING count(DISTINCT priority) + max(CASE WHEN priority IS NULL THEN 1 ELSE 0 END) >= 2
"""

# DuckDB statement of the send log reconciled with the topic.
DELIVERY_RECONCILIATION_SQL = """
WITH log AS (SELECT DISTINCT * FROM send_log),
acks AS (
  SELECT l.ticket_id, bool_and(m."offset" IS NOT NULL) AS ack_found
  FROM log AS l LEFT JOIN ticket_messages AS m
    ON l.topic = m.topic AND l."partition" = m."partition" AND l."offset" = m."offset"
  WHERE l.status = 'acked' GROUP BY l.ticket_id
),
copies AS (SELECT decode(key) AS ticket_id, count(*) AS n FROM ticket_messages WHERE key IS NOT NULL GROUP BY 1),
per_ticket AS (SELECT ticket_id, max(attempt) AS attempts, bool_or(status = 'acked') AS acked FROM log GROUP BY ticket_id)
SELECT p.ticket_id, p.attempts, p.acked, CASE WHEN p.acked THEN a.ack_found END AS ack_found,
       coalesce(c.n, 0) AS topic_records,
       CASE WHEN coalesce(c.n, 0) = 0 THEN 'lost' WHEN c.n = 1 THEN 'delivered' ELSE 'duplicated' END AS outcome
FROM per_ticket AS p LEFT JOIN acks AS a ON p.ticket_id = a.ticket_id LEFT JOIN copies AS c ON p.ticket_id = c.ticket_id
"""


def batch_enrich_ticket_files(spark: SparkSession, root: str) -> DataFrame:
    """Every dropped ticket row with support team, SLA hours and processing time."""
    return enrich(read_ticket_files(spark, root), read_routing_rules(spark, root), read_sla_rules(spark, root))


def file_ticket_metrics(spark: SparkSession, root: str) -> DataFrame:
    """File tickets per request type, priority and support team."""
    return metrics.ticket_metrics(batch_enrich_ticket_files(spark, root))


def publish_tickets_to_topic(spark: SparkSession, root: str) -> DataFrame:
    """Publish dropped ticket rows as keyed JSON records to a file-backed topic; return what it holds.

    :func:`publish_ticket_files` sends the same records to a broker.
    """
    records, topic = encode_tickets(read_ticket_files(spark, root)), new_run_folder(spark, "publish_tickets_to_topic")
    records.write.parquet(topic)
    return spark.read.schema(records.schema).parquet(topic)


def publish_ticket_files(spark: SparkSession, root: str, bootstrap_servers: str, topic: str) -> DataFrame:
    """Publish every dropped ticket row to ``topic`` as a keyed JSON record; return the records.

    Each record must be acknowledged by all in-sync replicas, with up to five
    retries. Needs Spark's Kafka connector on the classpath.
    """
    from ticketflow.streaming.sinks import publish_records

    records = encode_tickets(read_ticket_files(spark, root))
    publish_records(records, bootstrap_servers, topic)
    return records


def cross_source_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Ticket ids of the topic and the file drops, with counts per source."""
    topic = parse.parse_messages(read_ticket_messages(spark, root), keep=())
    return delivery.cross_source(topic, read_ticket_files(spark, root))


def delivery_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Send log against topic: lost, delivered and duplicated tickets."""
    return delivery.reconcile_deliveries(read_send_log(spark, root), read_ticket_messages(spark, root))


def send_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Send attempts per hour, status and error text."""
    return delivery.send_error_summary(read_send_log(spark, root))


def topic_partition_stats(spark: SparkSession, root: str) -> DataFrame:
    """Records, offsets, times, tombstones and keyless records per topic partition."""
    return delivery.partition_stats(read_ticket_messages(spark, root))


def dedupe_retried_messages(spark: SparkSession, root: str) -> DataFrame:
    """Topic records without re-delivered copies."""
    return versions.dedupe_copies(read_ticket_messages(spark, root))


def priority_changes(spark: SparkSession, root: str) -> DataFrame:
    """Tickets whose priority changed between their records."""
    parsed = parse.parse_messages(read_ticket_messages(spark, root), keep=("timestamp",))
    return versions.priority_changes(parsed)


def latest_ticket_state(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of every ticket id on the topic, enriched (batch form)."""
    parsed = parse.parse_messages(read_ticket_messages(spark, root), keep=("timestamp",))
    latest = versions.latest_versions(parsed)
    enriched = enrich(latest, read_routing_rules(spark, root), read_sla_rules(spark, root))
    return enriched.select(
        *TICKET_FIELDS, "support_team", "sla_hours", "versions", "last_partition", "last_offset"
    )


def distinct_ticket_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Tickets counted once, by latest version, per type, priority and team."""
    state = latest_ticket_state(spark, root)
    return state.groupBy(*metrics.METRIC_KEYS).agg(F.count("ticket_id").alias("tickets"))
