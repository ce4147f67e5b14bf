"""Reports with one row per ticket behind them: SLA, backlog, routing, and the merged ticket table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketflow.functions.event_time import parse_created_at
from ticketflow.operators import consolidate, lifecycle
from ticketflow.operators.enrich import enrich
from ticketflow.operators.parse import parse_messages
from ticketflow.operators.versions import latest_versions
from ticketflow.session import new_run_folder
from ticketflow.sources import read_routing_rules, read_sla_rules, read_status_changes, read_ticket_files, read_ticket_messages
from ticketflow.streaming.tables import StoredTable

HISTORY_SCHEMA = T.StructType([
    T.StructField("ticket_id", T.StringType(), True),
    T.StructField("valid_from", T.TimestampType(), True),
    T.StructField("valid_to", T.TimestampType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("support_team", T.StringType(), True),
])


def current_tickets(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of each ticket on the topic, enriched, with its creation time."""
    latest = latest_versions(parse_messages(read_ticket_messages(spark, root), keep=("timestamp",)))
    return enrich(latest, read_routing_rules(spark, root), read_sla_rules(spark, root)).withColumn("created_ts", parse_created_at(F.col("created_at")))


def sla_breaches(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """How many of each team's tickets were still open past their SLA due time."""
    return lifecycle.sla_breaches(current_tickets(spark, root), read_status_changes(spark, root), as_of)


def daily_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Tickets opened, resolved and open at the day's end, per team and day."""
    return lifecycle.daily_backlog(current_tickets(spark, root), read_status_changes(spark, root))


def routing_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """The teams that tickets were routed to against those that resolved them."""
    return lifecycle.routing_outcomes(current_tickets(spark, root), read_status_changes(spark, root))


def ticket_history(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write who held each ticket when, and in which status, as a stored table in ``output``, and return it.

    A rerun replaces the table's rows in one step. Without ``output`` the folder is a new one.
    """
    table = StoredTable(spark, f"{output or new_run_folder(spark, 'ticket_history')}/history", HISTORY_SCHEMA)
    table.sweep()  # what the run before this one replaced
    before = table.parts()
    table.commit(table.write(lifecycle.ticket_history(current_tickets(spark, root), read_status_changes(spark, root))), before)
    return table.read()


def consolidate_tickets(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write all tickets from topic and files as the table ``tickets`` in the folder ``output``, and return it.

    A rerun replaces that table and nothing else there. Without ``output`` the folder is a new one.
    """
    table = f"{output or new_run_folder(spark, 'consolidate_tickets')}/tickets"
    parsed = parse_messages(read_ticket_messages(spark, root), keep=("timestamp",))
    merged = consolidate.consolidate_tickets(parsed, read_ticket_files(spark, root), read_routing_rules(spark, root), read_sla_rules(spark, root))
    merged.write.mode("overwrite").parquet(table)
    return spark.read.schema(merged.schema).parquet(table)
