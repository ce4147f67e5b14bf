"""Bounded ticket tables, read under declared schemas.

Each table is a Parquet dataset named ``<root>/<name>.parquet``. Schemas are
declared, never inferred, so a drifting file fails loudly at read time instead
of silently changing column types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketflow.model import (
    MESSAGE_SCHEMA,
    ROUTING_SCHEMA,
    SEND_LOG_SCHEMA,
    SLA_SCHEMA,
    STATUS_CHANGE_SCHEMA,
    TICKET_SCHEMA,
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_ticket_messages(spark: SparkSession, root: str) -> DataFrame:
    """Raw topic records: key, value, topic, partition, offset, timestamp, timestampType."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(root, "ticket_messages"))


def read_ticket_files(spark: SparkSession, root: str) -> DataFrame:
    """Dropped ticket rows under the fixed schema of six nullable strings."""
    return spark.read.schema(TICKET_SCHEMA).parquet(table_path(root, "ticket_files"))


def read_send_log(spark: SparkSession, root: str) -> DataFrame:
    """The producer's delivery log, one row per send attempt."""
    return spark.read.schema(SEND_LOG_SCHEMA).parquet(table_path(root, "send_log"))


def read_status_changes(spark: SparkSession, root: str) -> DataFrame:
    """The helpdesk's status feed, one row per change of a ticket."""
    return spark.read.schema(STATUS_CHANGE_SCHEMA).parquet(table_path(root, "ticket_status_changes"))


def read_routing_rules(spark: SparkSession, root: str) -> DataFrame:
    """Request type -> support team."""
    return spark.read.schema(ROUTING_SCHEMA).parquet(table_path(root, "routing_rules"))


def read_sla_rules(spark: SparkSession, root: str) -> DataFrame:
    """Priority -> SLA hours."""
    return spark.read.schema(SLA_SCHEMA).parquet(table_path(root, "sla_rules"))
