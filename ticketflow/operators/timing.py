"""Ingest delays, late tickets and SLA due times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.functions.event_time import add_hours
from ticketflow.model import RECORD_KEY


def late_tickets(timed: DataFrame, threshold_seconds: float = 3600.0) -> DataFrame:
    """Records that reached the topic more than ``threshold_seconds`` after creation."""
    return timed.where(F.col("ingest_delay_seconds") > threshold_seconds).select(
        *RECORD_KEY, "ticket_id", "customer_id", "created_ts", "record_ts",
        F.col("ingest_delay_seconds").alias("delay_seconds"),
    )


def lag_quantiles(timed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate 50th, 90th and 99th percentile delay per partition.

    ``percentile_approx`` keeps a mergeable quantile summary per group with
    rank error about 1/``accuracy`` of the count, combined map-side.
    """
    delays = timed.where(F.col("ingest_delay_seconds").isNotNull())
    quantiles = F.percentile_approx("ingest_delay_seconds", [0.5, 0.9, 0.99], accuracy)
    return (
        delays.groupBy("topic", "partition")
        .agg(F.count(F.lit(1)).alias("n"), quantiles.alias("q"))
        .select("topic", "partition", "n",
                F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def sla_deadlines(enriched_timed: DataFrame) -> DataFrame:
    """Per record with a ticket id and creation time: its SLA due instant."""
    return enriched_timed.where(F.col("ticket_id").isNotNull() & F.col("created_ts").isNotNull()).select(
        *RECORD_KEY, "ticket_id", "priority", "support_team", "sla_hours", "created_ts",
        add_hours(F.col("created_ts"), F.col("sla_hours")).alias("due_at"),
    )
