"""Enriched topic records in a stored table: written by a stream, packed, erased on request, or free of re-deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ticketflow.model import ENRICHED_SCHEMA, MESSAGE_SCHEMA, RECORD_KEY
from ticketflow.operators.enrich import enrich
from ticketflow.operators.parse import parse_messages
from ticketflow.streaming.sinks import sink_paths
from ticketflow.streaming.tables import StoredTable, replace_where

RECORD_SCHEMA = T.StructType([f for f in MESSAGE_SCHEMA.fields if f.name in RECORD_KEY] + list(ENRICHED_SCHEMA.fields))
_SEEN_SCHEMA = T.StructType([T.StructField("mark", T.StringType()), T.StructField("timestamp", T.TimestampType())])


def records_table(spark: SparkSession, output_root: str) -> StoredTable:
    """The table of enriched records under ``output_root``."""
    return StoredTable(spark, sink_paths(output_root, "records")[0], RECORD_SCHEMA)


def start_records(messages: DataFrame, routing: DataFrame, sla: DataFrame, output_root: str, *, trigger: dict | None = None) -> StreamingQuery:
    """Append every topic record, parsed and enriched, to the table of records, each exactly once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = enrich(parse_messages(batch, keep=()), routing, sla)
        records_table(batch.sparkSession, output_root).append_batch(rows, "records", batch_id)

    return _start(messages, write, output_root, trigger)


def _start(messages: DataFrame, write, output_root: str, trigger: dict | None) -> StreamingQuery:
    writer = messages.writeStream.option("checkpointLocation", sink_paths(output_root, "records")[1]).foreachBatch(write)
    return (writer.trigger(**trigger) if trigger else writer).start()


def names_customer(customer_id: Column, customer: int) -> Column:
    """Whether a customer id is the number ``customer``, alone or behind a prefix without digits."""
    return F.coalesce(F.trim(customer_id).rlike(rf"\A[^0-9]*{customer}\z"), F.lit(False))


def erase_customer(table: StoredTable, customer: int) -> None:
    """Erase a customer's records, and all records with a ticket id of theirs, from the table of records.

    What remains is written beside the old files and switched to in one step, so a job that stops half way loses nothing;
    run it again. Afterwards no file of the table that the same process wrote holds an erased record.
    :meth:`StoredTable.sweep` names replaced files of earlier runs, which are still to be deleted.
    """
    rows = table.read()
    own = names_customer(F.col("customer_id"), customer)
    tickets = rows.where(own & F.col("ticket_id").isNotNull()).select("ticket_id").distinct()
    erased = rows.where(own).select(*RECORD_KEY).union(rows.join(tickets, "ticket_id", "left_semi").select(*RECORD_KEY))
    replace_where(table, erased.distinct(), list(RECORD_KEY))


def start_unique_records(messages: DataFrame, routing: DataFrame, sla: DataFrame, output_root: str, horizon_seconds: int | None = 3600, *,
                         trigger: dict | None = None) -> StreamingQuery:
    """Like :func:`start_records`, without the copies that send retries leave.

    A record is dropped if one with the same key and value came at most ``horizon_seconds`` before it, by record time;
    with None, if one ever came before it. Records without a value are all kept. The stream must deliver records in order of
    time, partition and offset; within a micro-batch any order will do. Beside the records, a table holds the last time of
    each distinct record within the horizon, and each micro-batch replaces that of the one before.
    """
    seen_path = sink_paths(output_root, "seen")[0]

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = StoredTable(spark, seen_path, _SEEN_SCHEMA)
        earlier = [part for part in seen.parts() if part["batch"] < batch_id]
        before = seen.read(earlier[-1:])
        kept = unique_records(batch, before, horizon_seconds)
        records_table(spark, output_root).append_batch(enrich(parse_messages(kept, keep=()), routing, sla), "records", batch_id)
        if seen.version()[1]["batches"].get("seen", -1) < batch_id:
            last = before.unionByName(batch.where("value is not null").select(_mark().alias("mark"), "timestamp")).groupBy("mark").agg(F.max("timestamp").alias("timestamp"))
            if horizon_seconds is not None:
                newest = batch.agg(F.max(F.unix_micros("timestamp"))).first()[0]
                last = last.where(F.unix_micros("timestamp") >= (newest or 0) - horizon_seconds * 1_000_000)
            # A replay of this micro-batch reads the part of the one before, so that one stays until the next.
            seen.commit(seen.write(last, batch=batch_id), earlier[:-1], ("seen", batch_id))
            seen.sweep()

    return _start(messages, write, output_root, trigger)


def _mark() -> Column:
    """One text for each distinct key and value."""
    return F.concat_ws(":", F.coalesce(F.sha2("key", 256), F.lit("none")), F.sha2("value", 256))


def unique_records(messages: DataFrame, seen: DataFrame, horizon_seconds: int | None) -> DataFrame:
    """``messages`` without copies of others, or of those in ``seen(mark, timestamp)``, that came at most a horizon before.

    Copies are compared within spans of time as long as the horizon, and with the last one of the span before, so
    that a record sent over and over doesn't fill a task.
    """
    order = [F.struct(*messages.columns).alias("record"), "timestamp", "partition", "offset"]
    rows = messages.where("value is not null").select(_mark().alias("mark"), *order)
    rows = rows.unionByName(seen.withColumns({"partition": F.lit(-1), "offset": F.lit(-1).cast("long")}), allowMissingColumns=True)
    micros = F.unix_micros("timestamp")
    width = None if horizon_seconds is None else max(1, horizon_seconds * 1_000_000)
    rows = rows.withColumns({"at": micros, "span": F.lit(0).cast("long") if width is None else F.floor(micros / width)})
    before = F.lag("at").over(Window.partitionBy("mark", "span").orderBy("at", "partition", "offset"))
    last = rows.groupBy("mark", (F.col("span") + 1).alias("span")).agg(F.max("at").alias("last"))
    rows = rows.withColumn("before", before).join(last, ["mark", "span"], "left").withColumn("before", F.coalesce("before", "last"))
    is_copy = F.col("before").isNotNull() if width is None else F.coalesce(F.col("at") - F.col("before") <= horizon_seconds * 1_000_000, F.lit(False))
    return rows.where(~is_copy & F.col("record").isNotNull()).select("record.*").unionByName(messages.where("value is null"))
