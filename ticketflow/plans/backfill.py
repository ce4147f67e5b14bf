"""Reprocess a time range of topic records, replacing earlier output for that range.

Output is Parquet partitioned by the UTC date of the record time. A backfill
of [start, end) rewrites only the dates the range touches: their rows from
outside the range are kept, their rows inside it are replaced by the new run.
The merged rows are checkpointed to the shared checkpoint folder before they
overwrite those dates, so the write never reads the files it replaces. A date
left without records is overwritten with an empty file.
Running the same backfill twice leaves one copy of every record.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketflow.functions.event_time import utc_date
from ticketflow.model import ENRICHED_SCHEMA, MESSAGE_SCHEMA, RECORD_KEY, TICKET_FIELDS
from ticketflow.operators.enrich import enrich
from ticketflow.operators.parse import parse_messages
from ticketflow.session import new_run_folder, shared_root
from ticketflow.sources import read_routing_rules, read_sla_rules, read_ticket_messages

OUTPUT_COLUMNS = (*RECORD_KEY, *TICKET_FIELDS, "support_team", "sla_hours", "processed_at")
_STORED_SCHEMA = T.StructType(
    [f for f in MESSAGE_SCHEMA.fields if f.name in RECORD_KEY]
    + [*ENRICHED_SCHEMA.fields, T.StructField("record_ts", T.TimestampType()), T.StructField("record_date", T.DateType())]
)


def _in_range(ts, start: dt.datetime, end: dt.datetime):
    return (ts >= F.lit(start)) & (ts < F.lit(end))


def backfill(records: DataFrame, routing: DataFrame, sla: DataFrame, start: dt.datetime, end: dt.datetime,
             output: str) -> None:
    """Reprocess records whose timestamp lies in [start, end) into ``output``."""
    spark = records.sparkSession
    shared_root(spark)
    selected = records.where(_in_range(F.col("timestamp"), start, end))
    fresh = enrich(parse_messages(selected, keep=("timestamp",)), routing, sla).select(
        *OUTPUT_COLUMNS, F.col("timestamp").alias("record_ts"), utc_date(F.col("timestamp")).alias("record_date")
    )
    existing = _stored(spark, output)
    first_day = utc_date(F.lit(start))
    last_day = utc_date(F.lit(end) - F.expr("INTERVAL 1 MICROSECOND"))
    touched = existing.where((F.col("record_date") >= first_day) & (F.col("record_date") <= last_day))
    kept = touched.where(~_in_range(F.col("record_ts"), start, end)).select(*fresh.columns)
    fresh = fresh.unionByName(kept).checkpoint(eager=True)
    days = touched.select("record_date").distinct().join(fresh.select("record_date"), "record_date", "left_anti")
    emptied = [row.record_date for row in days.collect()]  # one row per day of the range at most
    (
        fresh.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("record_date")
        .parquet(output)
    )
    for day in emptied:
        fresh.drop("record_date").limit(0).write.mode("overwrite").parquet(f"{output}/record_date={day}")


def _stored(spark: SparkSession, output: str) -> DataFrame:
    """The rows in ``output``; none if it does not exist yet. Any other read error stops the job."""
    try:
        return spark.read.schema(_STORED_SCHEMA).parquet(output)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _STORED_SCHEMA)


def read_range(spark: SparkSession, output: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """The backfilled rows whose record time lies in [start, end)."""
    first_day = utc_date(F.lit(start))
    last_day = utc_date(F.lit(end) - F.expr("INTERVAL 1 MICROSECOND"))
    rows = _stored(spark, output)
    return rows.where(
        (F.col("record_date") >= first_day) & (F.col("record_date") <= last_day) & _in_range(F.col("record_ts"), start, end)
    ).select(*OUTPUT_COLUMNS)


def backfill_time_range(spark: SparkSession, root: str, start: dt.datetime | None = None,
                        end: dt.datetime | None = None) -> DataFrame:
    """Backfill [start, end) of the topic into a new output folder and return its rows.

    Without a range, the whole span of record times is reprocessed.
    """
    records = read_ticket_messages(spark, root)
    if start is None or end is None:
        span = records.agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")).first()
        if span.lo is None:
            return spark.createDataFrame([], _STORED_SCHEMA).select(*OUTPUT_COLUMNS)
        start = start or span.lo
        end = end or (span.hi + dt.timedelta(microseconds=1))
    output = new_run_folder(spark, "backfill_time_range")
    backfill(records, read_routing_rules(spark, root), read_sla_rules(spark, root), start, end, output)
    return read_range(spark, output, start, end)
