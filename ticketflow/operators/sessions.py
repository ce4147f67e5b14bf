"""Gap-based sessions per key that stay parallel when one key is huge.

A plain window partitioned by key sends every row of a key to one task; with
one customer filing a third of all tickets, that task would hold a third of
the data. Here rows are shuffled once, by (key, time bucket), so a hot key's
rows spread over as many tasks as it has buckets. Sessions are first found
inside each bucket; then a summary with one row per (key, bucket) — tiny next
to the rows — stitches sessions that run across bucket edges.

Semantics: per key, rows ordered by time; a row starts a new session when it
comes ``gap`` or more after the previous row of the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketflow.functions.event_time import MICROS_PER_SECOND


def assign_sessions(rows: DataFrame, key: str, time_col: str, gap_seconds: int, bucket_seconds: int = 3600) -> DataFrame:
    """Add ``session_start`` (the first time of the row's session) to every row.

    ``bucket_seconds`` sets the spreading grain: the rows of one key and
    bucket are ordered in one task, so it bounds the largest window partition
    of a hot key. Rows are read once; the per-bucket pass and the join back
    share one shuffle.
    """
    gap = F.lit(gap_seconds * MICROS_PER_SECOND)
    step = F.lit(bucket_seconds * MICROS_PER_SECOND)
    timed = rows.withColumn("_t", F.unix_micros(F.col(time_col))).withColumn("_bucket", F.floor(F.col("_t") / step))

    # Sessions inside each bucket. The bucket's first row always starts one
    # here; whether it continues the previous bucket's session is decided below.
    # A RANGE frame makes rows with equal times peers, so ties cannot change
    # the result.
    in_bucket = Window.partitionBy(key, "_bucket").orderBy("_t")
    prev = F.lag("_t").over(in_bucket)
    local = timed.withColumn("_local_first", prev.isNull() | ((F.col("_t") - prev) >= gap))
    local = local.withColumn(
        "_local_start",
        F.max(F.when(F.col("_local_first"), F.col("_t"))).over(
            in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )

    # One row per (key, bucket): where its first session begins, where its
    # last one starts and ends, and how many sessions it holds.
    buckets = local.groupBy(key, "_bucket").agg(
        F.min("_t").alias("_first_t"),
        F.max("_t").alias("_last_t"),
        F.max("_local_start").alias("_last_local_start"),
        F.count_distinct("_local_start").alias("_sessions"),
    )
    by_key = Window.partitionBy(key).orderBy("_bucket")
    prev_last = F.lag("_last_t").over(by_key)
    buckets = buckets.withColumn("_merged", prev_last.isNotNull() & ((F.col("_first_t") - prev_last) < gap))
    # Start of the bucket's last session when it begins in this bucket; NULL
    # when the bucket is a single session continuing the previous one.
    own = F.when(~((F.col("_sessions") == 1) & F.col("_merged")), F.col("_last_local_start"))
    buckets = buckets.withColumn("_own", own).withColumn(
        "_carried", F.last("_own", ignorenulls=True).over(by_key.rowsBetween(Window.unboundedPreceding, -1))
    ).select(key, "_bucket", "_first_t", "_merged", "_carried")

    joined = local.join(buckets, [key, "_bucket"])
    continues = F.col("_merged") & (F.col("_local_start") == F.col("_first_t"))
    session = F.when(continues, F.col("_carried")).otherwise(F.col("_local_start"))
    return joined.withColumn("session_start", F.timestamp_micros(session)).drop(
        "_t", "_bucket", "_local_first", "_local_start", "_first_t", "_merged", "_carried"
    )
