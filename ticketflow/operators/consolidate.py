"""One clean row per ticket from several sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.functions.event_time import parse_created_at
from ticketflow.model import TICKET_FIELDS, TICKET_ID_PREFIX
from ticketflow.operators.enrich import enrich

MERGED_FIELDS = ("customer_id", "created_ts", "request", "request_type", "priority")
_CLEANED = ("ticket_id", "customer_id", "request_type", "priority")


def consolidate_tickets(parsed: DataFrame, files: DataFrame, routing: DataFrame, sla: DataFrame) -> DataFrame:
    """Merge topic records and dropped file rows into one row per ticket id.

    Ids, types and priorities lose surrounding spaces and become upper case; rows
    whose id then lacks the ticket prefix are left out. A field takes its latest value
    on the topic, whichever record holds one; failing that, the greatest value in the
    files, where the priority with the fewest SLA hours comes first. All of it is one
    aggregation of maxima, so the copies of a ticket are combined before the shuffle.
    """
    position = [F.col("timestamp"), F.col("partition"), F.col("offset")]
    nowhere = [F.lit(None).cast(t).alias(n) for n, t in (("timestamp", "timestamp"), ("partition", "int"), ("offset", "bigint"))]
    rows = parsed.select(F.lit(True).alias("on_topic"), *position, *TICKET_FIELDS).unionByName(files.select(F.lit(False).alias("on_topic"), *nowhere, *TICKET_FIELDS))
    rows = rows.withColumns({name: F.upper(F.trim(name)) for name in _CLEANED} | {"created_ts": parse_created_at(F.col("created_at"))})
    rows = enrich(rows.where(F.col("ticket_id").startswith(TICKET_ID_PREFIX)), routing, sla)
    urgency = F.when(~F.col("on_topic"), -F.col("sla_hours")).alias("urgency")

    def best(name: str):
        order = [urgency] if name == "priority" else []
        held = F.struct("on_topic", *position, *order, F.col(name).alias("value"))
        return F.max(F.when(F.col(name).isNotNull(), held))["value"].alias(name)

    merged = rows.groupBy("ticket_id").agg(
        *[best(name) for name in MERGED_FIELDS],
        F.max("on_topic").alias("in_topic"),
        F.max(~F.col("on_topic")).alias("in_files"),
    )
    columns = ["ticket_id", *MERGED_FIELDS, "support_team", "sla_hours", "in_topic", "in_files"]
    return enrich(merged, routing, sla).select(*columns)
