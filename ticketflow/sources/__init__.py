"""Readers for ticket tables, topics and file drops."""

from ticketflow.sources.tables import (
    read_routing_rules,
    read_send_log,
    read_sla_rules,
    read_status_changes,
    read_ticket_files,
    read_ticket_messages,
    table_path,
)
from ticketflow.sources.topic import file_topic_stream, topic_stream

__all__ = [
    "file_topic_stream",
    "read_routing_rules",
    "read_send_log",
    "read_sla_rules",
    "read_status_changes",
    "read_ticket_files",
    "read_ticket_messages",
    "table_path",
    "topic_stream",
]
