"""Customer activity: volumes, rankings, repeated requests, bursts, escalations.

Distinct counts per customer are computed in two aggregations — first per
(customer, ticket), then per customer — so the rows of a hot customer are
spread by ticket id in the first shuffle and pre-combined before the second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketflow.functions.event_time import MICROS_PER_SECOND, add_hours, floor_time, utc_date
from ticketflow.functions.text import normalize_request
from ticketflow.operators.sessions import assign_sessions
from ticketflow.session import shared_root


def customer_profile(timed: DataFrame) -> DataFrame:
    """Per customer: records, distinct tickets, distinct urgent tickets, first and last creation."""
    per_ticket = (
        timed.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "ticket_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.max((F.col("priority") == "URGENT").cast("int")).alias("urgent"),
            F.min("created_ts").alias("first_created_ts"),
            F.max("created_ts").alias("last_created_ts"),
        )
    )
    return per_ticket.groupBy("customer_id").agg(
        F.sum("records").cast("long").alias("records"),
        F.count("ticket_id").alias("tickets"),
        F.count(F.when(F.col("ticket_id").isNotNull() & (F.col("urgent") == 1), True)).alias("urgent_tickets"),
        F.min("first_created_ts").alias("first_created_ts"),
        F.max("last_created_ts").alias("last_created_ts"),
    )


def distinct_tickets_per_customer(parsed: DataFrame) -> DataFrame:
    pairs = (
        parsed.where(F.col("customer_id").isNotNull() & F.col("ticket_id").isNotNull())
        .select("customer_id", "ticket_id")
        .distinct()
    )
    return pairs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("tickets"))


def top_customers(parsed: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customers with the most distinct tickets, ties by id in code-point order.

    ``orderBy(...).limit(k)`` runs as a per-task top-k merged once, so only
    ``k`` rows per task travel; the rank is numbered over those ``k`` rows.
    """
    ranked = distinct_tickets_per_customer(parsed).orderBy(F.desc("tickets"), F.asc("customer_id")).limit(k)
    order = Window.orderBy(F.desc("tickets"), F.asc("customer_id"))
    return ranked.select(F.row_number().over(order).cast("int").alias("rank"), "customer_id", "tickets")


def repeated_requests(timed: DataFrame) -> DataFrame:
    """(customer, normalised request) pairs filed under two or more ticket ids."""
    normed = (
        timed.where(F.col("customer_id").isNotNull() & F.col("ticket_id").isNotNull() & F.col("request").isNotNull())
        .withColumn("request_norm", normalize_request(F.col("request")))
        .where(F.col("request_norm") != "")
    )
    per_ticket = normed.groupBy("customer_id", "request_norm", "ticket_id").agg(
        F.min("created_ts").alias("first_created_ts"), F.max("created_ts").alias("last_created_ts")
    )
    return (
        per_ticket.groupBy("customer_id", "request_norm")
        .agg(
            F.count(F.lit(1)).alias("tickets"),
            F.min("first_created_ts").alias("first_created_ts"),
            F.max("last_created_ts").alias("last_created_ts"),
        )
        .where(F.col("tickets") >= 2)
    )


def ticket_bursts(timed: DataFrame, quiet_minutes: int = 30) -> DataFrame:
    """Per customer, records grouped into bursts split by ``quiet_minutes`` or more of silence.

    Needs ``spark.checkpoint.dir`` (see ``ticketflow.session``).
    """
    rows = timed.where(F.col("customer_id").isNotNull() & F.col("created_ts").isNotNull()).select(
        "customer_id", "ticket_id", "created_ts"
    )
    # Sessionisation reads its rows twice (per-bucket summary and join back).
    # Checkpointing the three narrow columns to the shared checkpoint folder
    # parses the topic once instead of twice.
    shared_root(timed.sparkSession)
    rows = rows.checkpoint(eager=True)
    sessions = assign_sessions(rows, "customer_id", "created_ts", quiet_minutes * 60)
    per_ticket = sessions.groupBy("customer_id", "session_start", "ticket_id").agg(
        F.count(F.lit(1)).alias("records"), F.max("created_ts").alias("last_ts")
    )
    quiet = F.lit(quiet_minutes * 60 * MICROS_PER_SECOND)
    return per_ticket.groupBy("customer_id", "session_start").agg(
        F.timestamp_micros(F.unix_micros(F.max("last_ts")) + quiet).alias("session_end"),
        F.sum("records").cast("long").alias("records"),
        F.count("ticket_id").alias("tickets"),
    ).select("customer_id", "session_start", "session_end", "records", "tickets")


def hourly_customer_tickets(timed: DataFrame, threshold: int = 5) -> DataFrame:
    """Customers with at least ``threshold`` distinct tickets created within one UTC hour."""
    pairs = (
        timed.where(F.col("customer_id").isNotNull() & F.col("ticket_id").isNotNull() & F.col("created_ts").isNotNull())
        .select("customer_id", floor_time(F.col("created_ts"), 3600).alias("window_start"), "ticket_id")
        .distinct()
    )
    return (
        pairs.groupBy("customer_id", "window_start")
        .agg(F.count(F.lit(1)).alias("tickets"))
        .where(F.col("tickets") >= threshold)
        .select("customer_id", "window_start", add_hours(F.col("window_start"), F.lit(1)).alias("window_end"), "tickets")
    )


def approx_daily_customers(timed: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per UTC creation day (HyperLogLog++).

    Each task keeps one fixed-size sketch per day, so memory and shuffle do not
    grow with the number of customers. ``relative_sd`` 0.01 keeps the error
    well inside 5%.
    """
    return (
        timed.where(F.col("customer_id").isNotNull() & F.col("created_ts").isNotNull())
        .groupBy(utc_date(F.col("created_ts")).alias("created_date"))
        .agg(F.approx_count_distinct("customer_id", rsd=relative_sd).alias("est_customers"))
    )
