"""Heavy hitters in one bounded-memory pass: a mergeable Misra-Gries summary.

Each task summarises its rows with at most ``capacity`` counters: batches of
rows are counted, added to the counters, and whenever more than ``capacity``
remain, the (capacity+1)-th largest count is subtracted from all and the
non-positive ones dropped. A counter then under-estimates its key's count by
at most (rows seen) / (capacity + 1). Summaries merge the same way: the
per-task summaries are summed per key in a shuffle and pruned once more, so the
final estimate is off by at most N / (capacity + 1) for N rows in total.

Memory per task is O(capacity), whatever the number of distinct keys, and the
shuffle carries at most ``capacity`` rows per task.
"""

from __future__ import annotations

import sys

from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship this module's task code by value, so executors need no install of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SUMMARY_SCHEMA = "item string, count long, seen long"


def _prune(counts: pd.Series, capacity: int) -> pd.Series:
    if len(counts) <= capacity:
        return counts
    cut = counts.nlargest(capacity + 1).iloc[-1]
    reduced = counts - cut
    return reduced[reduced > 0]


def _summarise(capacity: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            items = batch["item"]
            seen += len(items)
            counts = items.value_counts()
            counters = _prune(counters.add(counts, fill_value=0).astype("int64"), capacity)
        out = pd.DataFrame({"item": counters.index.astype(str), "count": counters.values.astype("int64")})
        out["seen"] = 0
        # One extra row carries the number of rows this task saw.
        out = pd.concat([out, pd.DataFrame({"item": [None], "count": [0], "seen": [seen]})], ignore_index=True)
        yield out
    return summarise


def summarise(items: DataFrame, column: str, capacity: int) -> DataFrame:
    """Per-task summaries of the non-NULL values of ``column``: (item, count, seen) rows.

    A row with a NULL item carries the number of values the task saw.
    """
    values = items.where(F.col(column).isNotNull()).select(F.col(column).cast("string").alias("item"))
    return values.mapInPandas(_summarise(capacity), _SUMMARY_SCHEMA)


def merge(summaries: DataFrame, capacity: int) -> DataFrame:
    """Merge (item, count, seen) summaries into one of at most ``capacity`` counters.

    Counts are summed per item, then the (capacity+1)-th largest count is
    subtracted from all. That cut is the smallest of the top capacity+1
    counts, found by a per-task top-k merged once, so no task ever holds all
    counters. The total number of values seen is kept on the NULL-item row.
    """
    merged = summaries.groupBy("item").agg(F.sum("count").alias("count"), F.sum("seen").alias("seen"))
    totals = merged.where(F.col("item").isNull()).select("item", F.lit(0).cast("long").alias("count"), "seen")
    counters = merged.where(F.col("item").isNotNull()).select("item", "count")
    top = counters.orderBy(F.desc("count")).limit(capacity + 1)
    # A global aggregate: exactly one row, so it is safe to broadcast.
    cut = top.agg(
        F.when(F.count(F.lit(1)) > capacity, F.min("count")).otherwise(F.lit(0)).alias("cut")
    ).withColumn("_one", F.lit(1))
    pruned = (
        counters.withColumn("_one", F.lit(1))
        .join(F.broadcast(cut), "_one")
        .select("item", (F.col("count") - F.col("cut")).alias("count"), F.lit(0).cast("long").alias("seen"))
        .where(F.col("count") > 0)
    )
    return pruned.unionByName(totals)


def hitters_of(summary: DataFrame, column: str, min_share: float, capacity: int) -> DataFrame:
    """Keys of a merged summary whose share may reach ``min_share``, with estimated counts."""
    totals = summary.where(F.col("item").isNull()).select(F.col("seen").alias("n"), F.lit(1).alias("_one"))
    counters = summary.where(F.col("item").isNotNull()).withColumn("_one", F.lit(1))
    # ``totals`` is one row: the NULL-item row of a merged summary.
    joined = counters.join(F.broadcast(totals), "_one")
    slack = F.col("n") / F.lit(capacity + 1)
    return joined.where(F.col("count") + slack >= F.col("n") * F.lit(min_share)).select(
        F.col("item").alias(column), F.col("count").cast("long").alias("est_records")
    )


def heavy_hitters(items: DataFrame, column: str, min_share: float, capacity: int = 2000) -> DataFrame:
    """Keys with a share of at least ``min_share`` of the non-NULL rows, with estimated counts.

    Every key at or above ``min_share`` is returned; a returned key's share is
    at least ``min_share`` minus 1/(capacity+1). Estimates are within
    N/(capacity+1) of the true count, never above it.
    """
    return hitters_of(merge(summarise(items, column, capacity), capacity), column, min_share, capacity)
