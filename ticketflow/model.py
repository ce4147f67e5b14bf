"""Ticket data model: schemas, value domains and the default rules."""

from __future__ import annotations

from types import MappingProxyType

from pyspark.sql import types as T

# The six ticket fields, in schema order.
TICKET_FIELDS = ("ticket_id", "customer_id", "created_at", "request", "request_type", "priority")

# Every field is nullable: a parsed message may lack any of them.
TICKET_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in TICKET_FIELDS])

# Valid request types and priorities of the ticket contract.
REQUEST_TYPES = ("TECHNICAL", "BILLING", "BUG", "FEATURE_REQUEST", "GENERAL")
PRIORITIES = ("LOW", "MEDIUM", "HIGH", "URGENT")

# Id prefixes the ticket contract requires.
TICKET_ID_PREFIX = "TCK-"
CUSTOMER_ID_PREFIX = "CUST-"

# Default routing: request type -> support team, and the team for anything else.
DEFAULT_ROUTING = MappingProxyType({
    "TECHNICAL": "TechSupport_Tier2",
    "BILLING": "Finance_Ops",
    "BUG": "DevOps_Squad",
    "FEATURE_REQUEST": "Product_Team",
    "GENERAL": "Helpdesk_Tier1",
})
DEFAULT_TEAM = "Helpdesk_Tier1"

# Default SLA: priority -> hours to resolve, and the hours for anything else.
DEFAULT_SLA_HOURS = MappingProxyType({"URGENT": 2, "HIGH": 6, "MEDIUM": 24, "LOW": 48})
FALLBACK_SLA_HOURS = 48

# Columns appended by enrichment, in order.
ENRICHED_COLUMNS = ("support_team", "sla_hours", "processed_at")

# A record as a Kafka source delivers it.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

# One row per send attempt of a producer.
SEND_LOG_SCHEMA = T.StructType([
    T.StructField("ticket_id", T.StringType(), True),
    T.StructField("attempt", T.IntegerType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("sent_at", T.TimestampType(), True),
    T.StructField("error", T.StringType(), True),
])

# One row per status change of a ticket at the helpdesk.
STATUS_CHANGE_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType(), True),
    T.StructField("ticket_id", T.StringType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("support_team", T.StringType(), True),
    T.StructField("changed_at", T.TimestampType(), True),
])

ROUTING_SCHEMA = T.StructType([
    T.StructField("request_type", T.StringType(), True),
    T.StructField("support_team", T.StringType(), True),
])

SLA_SCHEMA = T.StructType([
    T.StructField("priority", T.StringType(), True),
    T.StructField("sla_hours", T.IntegerType(), True),
])

ENRICHED_SCHEMA = T.StructType(list(TICKET_SCHEMA.fields) + [
    T.StructField("support_team", T.StringType(), True),
    T.StructField("sla_hours", T.IntegerType(), True),
    T.StructField("processed_at", T.TimestampType(), True),
])

# The identity of a topic record.
RECORD_KEY = ("topic", "partition", "offset")
