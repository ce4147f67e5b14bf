"""Reports over the topic records, parsed and enriched.

Every job takes the session and the folder holding the ticket tables, and
returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.model import RECORD_KEY, TICKET_FIELDS
from ticketflow.operators import enrich as enrich_ops
from ticketflow.operators import metrics, parse, timing
from ticketflow.sources import read_routing_rules, read_sla_rules, read_ticket_messages


# DuckDB statement of the topic metrics: payloads that are not one JSON object
# give NULL fields; count(ticket_id) skips NULL ids.
TOPIC_TICKET_METRICS_SQL = """
WITH objects AS (
  SELECT CASE WHEN json_valid(p) AND json_type(p) = 'OBJECT' THEN p END AS j
  FROM (SELECT decode(value) AS p FROM ticket_messages)
), fields AS (
  SELECT json_extract_string(j, '$.ticket_id') AS ticket_id,
         json_extract_string(j, '$.request_type') AS request_type,
         json_extract_string(j, '$.priority') AS priority
  FROM objects
)
SELECT f.request_type, f.priority, coalesce(r.support_team, 'Helpdesk_Tier1') AS support_team,
       count(f.ticket_id) AS total_tickets
FROM fields AS f LEFT JOIN routing_rules AS r ON f.request_type = r.request_type
GROUP BY ALL
"""

# DuckDB statement of the rule misses: values equal to no rule key, NULL included.
RULE_MISSES_SQL = """
WITH objects AS (
  SELECT CASE WHEN json_valid(p) AND json_type(p) = 'OBJECT' THEN p END AS j
  FROM (SELECT decode(value) AS p FROM ticket_messages)
), fields AS (
  SELECT json_extract_string(j, '$.request_type') AS request_type,
         json_extract_string(j, '$.priority') AS priority
  FROM objects
)
SELECT 'request_type' AS field, request_type AS value, count(*) AS records
FROM fields WHERE request_type IS NULL OR request_type NOT IN (SELECT request_type FROM routing_rules)
GROUP BY request_type
UNION ALL
SELECT 'priority' AS field, priority AS value, count(*) AS records
FROM fields WHERE priority IS NULL OR priority NOT IN (SELECT priority FROM sla_rules)
GROUP BY priority
"""


# DuckDB statement of the decoded payloads.
DECODE_PAYLOADS_SQL = """
SELECT topic, "partition", "offset", decode(value) AS json_payload FROM ticket_messages
"""


def enriched_messages(spark: SparkSession, root: str, keep: tuple[str, ...] = ("timestamp", "key")) -> DataFrame:
    """Every topic record parsed and enriched: record key, ``keep`` columns, ticket and rule columns."""
    parsed = parse.parse_messages(read_ticket_messages(spark, root), keep=keep)
    return enrich_ops.enrich(parsed, read_routing_rules(spark, root), read_sla_rules(spark, root))


def decode_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Each record's value bytes as text."""
    return parse.decode_payloads(read_ticket_messages(spark, root))


def parse_ticket_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Each record's JSON as the six ticket fields."""
    return parse.parse_ticket_payloads(read_ticket_messages(spark, root))


def ticket_event_times(spark: SparkSession, root: str) -> DataFrame:
    """Each record's creation instant and how long it took to reach the topic."""
    return parse.ticket_event_times(read_ticket_messages(spark, root))


def topic_ticket_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Tickets per request type, priority and support team over all topic records."""
    return metrics.ticket_metrics(enriched_messages(spark, root, keep=()))


def ticket_metrics_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Topic ticket counts with per-team subtotals and a grand total."""
    return metrics.metrics_rollup(enriched_messages(spark, root, keep=()))


def daily_team_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Tickets per UTC creation day, support team and priority."""
    enriched = parse.with_event_times(enriched_messages(spark, root, keep=("timestamp",)))
    return metrics.daily_team_metrics(enriched)


def hourly_ticket_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records per UTC hour of ticket creation and request type."""
    timed = parse.with_event_times(parse.parse_messages(read_ticket_messages(spark, root), keep=("timestamp",)))
    return metrics.hourly_counts(timed, "request_type")


def sliding_team_load(spark: SparkSession, root: str) -> DataFrame:
    """Records per support team over one-hour windows sliding every 15 minutes."""
    enriched = parse.with_event_times(enriched_messages(spark, root, keep=("timestamp",)))
    return metrics.sliding_load(enriched, "support_team")


def rule_misses(spark: SparkSession, root: str) -> DataFrame:
    """Request types and priorities that fall to the default team or SLA."""
    parsed = parse.parse_messages(read_ticket_messages(spark, root), keep=())
    return enrich_ops.rule_misses(parsed, read_routing_rules(spark, root), read_sla_rules(spark, root))


def enriched_ticket_columns() -> list[str]:
    return [*TICKET_FIELDS, "support_team", "sla_hours", "processed_at"]


def urgent_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Records whose priority is exactly URGENT, enriched, with their record key."""
    enriched = enriched_messages(spark, root, keep=())
    return enriched.where(F.col("priority") == "URGENT").select(*RECORD_KEY, *enriched_ticket_columns())


def late_ticket_report(spark: SparkSession, root: str) -> DataFrame:
    """Records that reached the topic more than an hour after the ticket was created."""
    timed = parse.with_event_times(parse.parse_messages(read_ticket_messages(spark, root), keep=("timestamp",)))
    return timing.late_tickets(timed)


def ingest_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile ingest delay per topic partition."""
    timed = parse.with_event_times(parse.parse_messages(read_ticket_messages(spark, root), keep=("timestamp",)))
    return timing.lag_quantiles(timed)


def sla_deadlines(spark: SparkSession, root: str) -> DataFrame:
    """Each record's SLA due time from its creation time and priority."""
    return timing.sla_deadlines(parse.with_event_times(enriched_messages(spark, root, keep=("timestamp",))))


def team_due_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Distinct tickets falling due per support team and hour."""
    return metrics.team_due_schedule(sla_deadlines(spark, root))
