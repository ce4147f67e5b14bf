"""Record copies and ticket versions on the topic.

A ticket may reach the topic several times: the same record re-delivered after
a send retry (a copy), or an edited ticket with the same id (a new version).
All operators here are aggregations with map-side combining: a group of a
million copies of one record is reduced inside each task before the shuffle,
never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.model import MESSAGE_SCHEMA, TICKET_FIELDS


def dedupe_copies(messages: DataFrame) -> DataFrame:
    """Keep the first delivery of each set of copies (equal key and value bytes).

    First means earliest timestamp, then lowest partition, then lowest offset.
    Records without a value (tombstones) are all kept: each forms a group of
    its own through its position. One pass, one shuffle; copies are combined
    map-side, so a record re-delivered a million times never gathers in one
    task. Applying this to its own output changes nothing.
    """
    own_group = F.when(F.col("value").isNull(), F.struct("topic", "partition", "offset"))
    first = F.min(F.struct("timestamp", "partition", "offset", "topic", "timestampType")).alias("first")
    kept = messages.groupBy("key", "value", own_group.alias("_tombstone")).agg(first)
    return kept.select("key", "value", "first.*").select(*MESSAGE_SCHEMA.fieldNames())


def latest_versions(parsed: DataFrame) -> DataFrame:
    """One row per ticket id: the fields of its latest record and its record count.

    Latest means greatest timestamp, then greatest partition, then greatest
    offset; ``max`` over a struct ordered that way is algebraic, so it combines
    map-side. Records without a ticket id are skipped.
    """
    latest = F.max(F.struct("timestamp", "partition", "offset", *TICKET_FIELDS)).alias("latest")
    return (
        parsed.where(F.col("ticket_id").isNotNull())
        .groupBy("ticket_id")
        .agg(latest, F.count(F.lit(1)).alias("versions"))
        .select(
            "ticket_id",
            *[F.col(f"latest.{name}").alias(name) for name in TICKET_FIELDS if name != "ticket_id"],
            "versions",
            F.col("latest.partition").alias("last_partition"),
            F.col("latest.offset").alias("last_offset"),
        )
    )


def priority_changes(parsed: DataFrame) -> DataFrame:
    """Tickets whose records carry two or more distinct priorities (NULL counts).

    The first and last records come from ``min``/``max`` over (timestamp,
    partition, offset) structs, and "two or more distinct values" is tested as
    smallest != largest over a NULL-aware encoding, so no set of values is
    ever built per ticket.
    """
    # NULL sorts before every string once wrapped as (is_present, value).
    encoded = F.struct(F.col("priority").isNotNull().alias("present"), F.coalesce("priority", F.lit("")).alias("value"))
    order = ("timestamp", "partition", "offset")
    return (
        parsed.where(F.col("ticket_id").isNotNull())
        .groupBy("ticket_id")
        .agg(
            F.min(F.struct(*order, "priority")).alias("first"),
            F.max(F.struct(*order, "priority")).alias("last"),
            F.min(encoded).alias("low"),
            F.max(encoded).alias("high"),
            F.count(F.lit(1)).alias("versions"),
        )
        .where(F.col("low") != F.col("high"))
        .select(
            "ticket_id",
            F.col("first.priority").alias("first_priority"),
            F.col("last.priority").alias("last_priority"),
            F.col("first.timestamp").alias("first_ts"),
            F.col("last.timestamp").alias("last_ts"),
            "versions",
        )
    )
