"""A live list of open tickets, fed by the ticket stream and the helpdesk's status changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ticketflow.functions.event_time import add_hours, parse_created_at
from ticketflow.model import TICKET_FIELDS
from ticketflow.operators.enrich import enrich
from ticketflow.operators.lifecycle import RESOLVED
from ticketflow.streaming.sinks import sink_paths
from ticketflow.streaming.tables import PART_ROWS, StoredTable, merge_rows

OPEN_SCHEMA = T.StructType([
    T.StructField("ticket_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("priority", T.StringType()),
    T.StructField("current_team", T.StringType()),
    T.StructField("due_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
])


def start_open_tickets(parsed: DataFrame, changes: DataFrame, routing: DataFrame, sla: DataFrame, output_root: str, *,
                       trigger: dict | None = None, part_rows: int = PART_ROWS) -> StreamingQuery:
    """Keep the table of open tickets current while tickets and status changes arrive, each from its own stream.

    Both streams feed one state per ticket id: the latest version of the ticket, its
    last change and its last change that names a team. All three are maxima, so
    neither copies nor the order of arrival matter, and a change may come before
    its ticket. A resolved ticket leaves the table; a reopened one returns.
    """
    path, checkpoint = sink_paths(output_root, "open_tickets")
    version = F.struct("timestamp", "partition", "offset", *TICKET_FIELDS)
    tickets = parsed.where("ticket_id is not null").select("ticket_id", version.alias("version"))
    change = F.struct("changed_at", "change_id", "status")
    move = F.when(F.col("support_team").isNotNull(), F.struct("changed_at", "change_id", "support_team"))
    events = tickets.unionByName(changes.select("ticket_id", change.alias("change"), move.alias("move")), allowMissingColumns=True)
    state = events.groupBy("ticket_id").agg(*[F.max(name).alias(name) for name in ("version", "change", "move")])

    def write(batch: DataFrame, batch_id: int) -> None:
        known = batch.where("version is not null").select("ticket_id", "version.customer_id", "version.created_at", "version.request_type",
                                                          "version.priority", "change", "move")
        rows = enrich(known, routing, sla).select(
            "ticket_id", "customer_id", "priority", F.coalesce("move.support_team", "support_team").alias("current_team"),
            add_hours(parse_created_at(F.col("created_at")), F.col("sla_hours")).alias("due_at"), "change.status", "change.changed_at",
        )
        is_open = F.coalesce(F.col("status") != RESOLVED, F.lit(True))
        merge_rows(StoredTable(batch.sparkSession, path, OPEN_SCHEMA), rows, ["ticket_id"], is_open, part_rows)

    writer = state.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_open_tickets(spark: SparkSession, output_root: str) -> DataFrame:
    path, _ = sink_paths(output_root, "open_tickets")
    return StoredTable(spark, path, OPEN_SCHEMA).read()
