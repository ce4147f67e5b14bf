"""Ticket counts by type, priority, team and time.

Every count here is an algebraic aggregate, so Spark combines it map-side
before the shuffle: the shuffle carries one row per group per task, and a hot
group costs no more than a cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.functions.event_time import add_hours, floor_time, utc_date

METRIC_KEYS = ("request_type", "priority", "support_team")


def ticket_metrics(enriched: DataFrame) -> DataFrame:
    """Records with a ticket id per (request_type, priority, support_team).

    NULL is a group value of its own, so unreadable records form the group
    (NULL, NULL, default team) with a count of 0.
    """
    return enriched.groupBy(*METRIC_KEYS).agg(F.count("ticket_id").alias("total_tickets"))


def metrics_rollup(enriched: DataFrame) -> DataFrame:
    """Detail rows, one subtotal per team and a grand total, told apart by ``level``.

    The detail rows are counted once; subtotals and total add up these few
    rows. Without any record the total is 0.
    """
    detail = ticket_metrics(enriched)
    nothing = F.lit(None).cast("string")
    total = F.coalesce(F.sum("total_tickets"), F.lit(0)).alias("total_tickets")
    return (
        detail.select(F.lit("detail").alias("level"), "request_type", "priority", "support_team", "total_tickets")
        .union(detail.groupBy("support_team").agg(total).select(F.lit("team"), nothing, nothing, "support_team", "total_tickets"))
        .union(detail.agg(total).select(F.lit("total"), nothing, nothing, nothing, "total_tickets"))
    )


def daily_team_metrics(enriched_timed: DataFrame) -> DataFrame:
    """Records with a ticket id per UTC creation day, team and priority."""
    return (
        enriched_timed.groupBy(utc_date(F.col("created_ts")).alias("created_date"), "support_team", "priority")
        .agg(F.count("ticket_id").alias("total_tickets"))
    )


def hourly_counts(timed: DataFrame, by: str) -> DataFrame:
    """Records per UTC creation hour and ``by`` value; rows without a creation time are left out."""
    hour = floor_time(F.col("created_ts"), 3600)
    return (
        timed.where(F.col("created_ts").isNotNull())
        .groupBy(hour.alias("window_start"), by)
        .agg(F.count(F.lit(1)).alias("records"))
        .select("window_start", add_hours(F.col("window_start"), F.lit(1)).alias("window_end"), by, "records")
    )


def sliding_load(timed: DataFrame, by: str, length: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    """Records per epoch-aligned sliding window of creation time and ``by`` value.

    ``length`` is a multiple of ``slide``. Records are counted once per slide; only these
    counts are copied into the windows that cover the slide.
    """
    slides = (
        timed.where(F.col("created_ts").isNotNull())
        .groupBy(F.window("created_ts", slide)["start"].alias("slide"), by)
        .agg(F.count(F.lit(1)).alias("records"))
    )
    return (
        slides.groupBy(F.window("slide", length, slide).alias("w"), by)
        .agg(F.sum("records").alias("records"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), by, "records")
    )


def team_due_schedule(deadlines: DataFrame) -> DataFrame:
    """Distinct tickets falling due per team and UTC hour of the due time.

    Pairs are de-duplicated by a grouping on (team, hour, ticket) first, which
    spreads a hot team over many tasks, then counted per (team, hour).
    """
    pairs = deadlines.select(
        "support_team", floor_time(F.col("due_at"), 3600).alias("due_hour"), "ticket_id"
    ).distinct()
    return pairs.groupBy("support_team", "due_hour").agg(F.count("ticket_id").alias("tickets"))
