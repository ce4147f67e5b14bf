"""Exact duplicates by sorting texts by content."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketflow.llm.tables import RunTables

#: Leading characters in a range splitter. A hash of the whole text follows
#: them, so texts with a common opening still spread over many ranges.
OPENING = 24


def exact_duplicates(
    docs: DataFrame,
    text_column: str = "text",
    id_column: str = "doc_id",
    keep: str = "smallest",
    normalise: Column | None = None,
) -> DataFrame:
    """Find documents with the same text and choose the one of each group that stays.

    Sampled splitters deal the texts out by range; each range is sorted, which
    puts equal texts next to each other, and neighbours are compared in full. A
    text with so many copies that they would fill a range is dealt out to
    several ranges, whose groups are then joined by their SHA-256 digest.

    ``normalise`` is the column expression compared in place of the text. ``keep`` is
    ``smallest`` or ``largest``: which id of a group stays. Returns, for each row
    of ``docs``, its id, ``keep_id``, ``group_size`` (rows with that text),
    ``kept`` and ``text_sha256``. A null text counts as empty, and empty texts
    are equal. Rows that repeat an id count as further copies. Other columns are
    ignored. An empty table gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be smallest or largest, not {keep!r}")
    best = F.min if keep == "smallest" else F.max
    tables = RunTables(docs.sparkSession, "exact_duplicates")
    text = F.coalesce(F.col(text_column).cast("string") if normalise is None else normalise, F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text")).withColumn("hash", F.xxhash64("text"))

    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = max(1, rows.count() // (4 * ranges))
    # At most 4 * ranges texts can have that many copies, so this side is small.
    copied = rows.groupBy("hash").count().where(F.col("count") > share)
    parts = F.coalesce(F.ceil(F.col("count") / share), F.lit(1))
    dealt = rows.join(F.broadcast(copied), "hash", "left").select(
        "id", "text", "hash", F.left("text", F.lit(OPENING)).alias("opening"), F.pmod(F.xxhash64("id"), parts).alias("part")
    )
    place = ["opening", "hash", "part"]
    equal = Window.partitionBy(*place, "text")
    grouped = tables.save(
        dealt.repartitionByRange(ranges, *place).select(
            "id",
            "part",
            F.sha2("text", 256).alias("text_sha256"),
            best("id").over(equal).alias("part_keep"),
            F.count("*").over(equal).alias("part_size"),
        ),
        "groups",
    )
    spread = grouped.where("part > 0").select("text_sha256").distinct()
    whole = (
        grouped.join(F.broadcast(spread), "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(best("part_keep").alias("all_keep"), F.count("*").alias("all_size"))
    )
    keep_id = F.coalesce("all_keep", "part_keep")
    return grouped.join(F.broadcast(whole), "text_sha256", "left").select(
        F.col("id").alias(id_column),
        keep_id.alias("keep_id"),
        F.coalesce("all_size", "part_size").alias("group_size"),
        (F.col("id") == keep_id).alias("kept"),
        "text_sha256",
    )
