"""Customer activity reports over parsed topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketflow.operators import customers, heavy_hitters, parse
from ticketflow.sources import read_ticket_messages


# DuckDB statement of the top twenty customers by distinct tickets.
TOP_CUSTOMERS_BY_TICKETS_SQL = """
WITH pairs AS (
  SELECT DISTINCT json_extract_string(p, '$.customer_id') AS customer_id, json_extract_string(p, '$.ticket_id') AS ticket_id
  FROM (SELECT decode(value) AS p FROM ticket_messages)
  WHERE json_valid(p) AND json_type(p) = 'OBJECT'
), counts AS (
  SELECT customer_id, count(*) AS tickets FROM pairs
  WHERE customer_id IS NOT NULL AND ticket_id IS NOT NULL GROUP BY customer_id
)
SELECT CAST(row_number() OVER (ORDER BY tickets DESC, customer_id) AS INTEGER) AS rank, customer_id, tickets
FROM counts ORDER BY tickets DESC, customer_id LIMIT 20
"""


def _timed(spark: SparkSession, root: str) -> DataFrame:
    return parse.with_event_times(parse.parse_messages(read_ticket_messages(spark, root), keep=("timestamp",)))


def customer_ticket_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: records, distinct and urgent tickets, first and last creation time."""
    return customers.customer_profile(_timed(spark, root))


def top_customers_by_tickets(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The customers with the most distinct tickets, ranked."""
    return customers.top_customers(parse.parse_messages(read_ticket_messages(spark, root), keep=()), k)


def repeated_requests(spark: SparkSession, root: str) -> DataFrame:
    """Customers filing the same request text under several ticket ids."""
    return customers.repeated_requests(_timed(spark, root))


def customer_ticket_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's tickets grouped into bursts split by 30 quiet minutes."""
    return customers.ticket_bursts(_timed(spark, root))


def customer_escalations(spark: SparkSession, root: str, threshold: int = 5) -> DataFrame:
    """Customers with at least ``threshold`` distinct tickets created in one hour (batch form)."""
    return customers.hourly_customer_tickets(_timed(spark, root), threshold)


def approx_distinct_customers_daily(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers opening tickets per UTC day."""
    return customers.approx_daily_customers(_timed(spark, root))


def approx_heavy_customers(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Customers sending at least ``min_share`` of all ticket records, in one bounded-memory pass."""
    parsed = parse.parse_messages(read_ticket_messages(spark, root), keep=())
    return heavy_hitters.heavy_hitters(parsed, "customer_id", min_share)


def infer_request_type(spark: SparkSession, root: str) -> DataFrame:
    """Suggested request type and confidence for every record with request text."""
    from ticketflow.operators import classify

    parsed = parse.parse_messages(read_ticket_messages(spark, root), keep=())
    model = classify.train(parsed)
    return classify.predict(model, parsed, ("topic", "partition", "offset"))
