"""Producer delivery: send log against topic, sources against each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.functions.event_time import floor_time
from ticketflow.functions.payload import decode_utf8


def send_error_summary(send_log: DataFrame) -> DataFrame:
    """Distinct send attempts per UTC hour, status and error text."""
    return (
        send_log.distinct()
        .groupBy(floor_time(F.col("sent_at"), 3600).alias("hour"), "status", "error")
        .agg(F.count(F.lit(1)).alias("attempts"))
    )


def reconcile_deliveries(send_log: DataFrame, messages: DataFrame) -> DataFrame:
    """Per logged ticket: attempts, acknowledgement, whether acks landed, and topic copies.

    Each side is reduced before any join: the log to one row per ticket, the
    acknowledged positions to a semi-join flag, and the topic to one count per
    key. The joins then run on ticket ids and record positions, both shuffled
    by hash, with no side assumed small. Repeated log rows change no maximum or
    minimum, so they stay in.
    """
    acks = send_log.where(F.col("status") == "acked").select("ticket_id", "topic", "partition", "offset")
    positions = messages.select("topic", "partition", "offset")
    ack_checks = (
        acks.join(positions.withColumn("_found", F.lit(True)), ["topic", "partition", "offset"], "left")
        .groupBy("ticket_id")
        .agg(F.min(F.coalesce("_found", F.lit(False))).alias("ack_found"))
    )
    per_ticket = send_log.groupBy("ticket_id").agg(
        F.max("attempt").alias("attempts"),
        F.max((F.col("status") == "acked").cast("int")).alias("_acked"),
    )
    copies = (
        messages.where(F.col("key").isNotNull())
        .groupBy(decode_utf8(F.col("key")).alias("ticket_id"))
        .agg(F.count(F.lit(1)).alias("topic_records"))
    )
    joined = per_ticket.join(ack_checks, "ticket_id", "left").join(copies, "ticket_id", "left")
    topic_records = F.coalesce("topic_records", F.lit(0)).cast("long")
    return joined.select(
        "ticket_id",
        F.col("attempts").cast("int"),
        (F.col("_acked") == 1).alias("acked"),
        F.when(F.col("_acked") == 1, F.col("ack_found")).alias("ack_found"),
        topic_records.alias("topic_records"),
        F.when(topic_records == 0, "lost").when(topic_records == 1, "delivered").otherwise("duplicated").alias("outcome"),
    )


def cross_source(topic_tickets: DataFrame, file_tickets: DataFrame) -> DataFrame:
    """Ticket ids of topic and files side by side, counted per source before the join."""
    topic = (
        topic_tickets.where(F.col("ticket_id").isNotNull())
        .groupBy("ticket_id").agg(F.count(F.lit(1)).alias("topic_records"))
    )
    files = (
        file_tickets.where(F.col("ticket_id").isNotNull())
        .groupBy("ticket_id").agg(F.count(F.lit(1)).alias("file_rows"))
    )
    joined = topic.join(files, "ticket_id", "full_outer")
    topic_records = F.coalesce("topic_records", F.lit(0)).cast("long")
    file_rows = F.coalesce("file_rows", F.lit(0)).cast("long")
    return joined.select(
        "ticket_id",
        topic_records.alias("topic_records"),
        file_rows.alias("file_rows"),
        ((topic_records > 0) & (file_rows > 0)).alias("in_both"),
    )


def partition_stats(messages: DataFrame) -> DataFrame:
    """Per topic partition: records, offset and time range, tombstones, keyless records."""
    return messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.count_if(F.col("value").isNull()).alias("tombstones"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
    )
