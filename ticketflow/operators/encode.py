"""Tickets as topic records: key and JSON value, as a producer publishes them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.functions.payload import ticket_key
from ticketflow.model import TICKET_FIELDS

# Timestamps in published JSON: ISO-8601 with microseconds and the zone offset.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def encode_tickets(tickets: DataFrame, fields: tuple[str, ...] = TICKET_FIELDS) -> DataFrame:
    """One (key, value) record per row: key = ticket id bytes (NULL when NULL or
    empty), value = UTF-8 JSON object of ``fields``; NULL fields are omitted."""
    value = F.to_json(
        F.struct(*[F.col(name) for name in fields]),
        {"timestampFormat": JSON_TIMESTAMP_FORMAT, "ignoreNullFields": "true"},
    )
    return tickets.select(ticket_key(F.col("ticket_id")).alias("key"), value.cast("binary").alias("value"))
