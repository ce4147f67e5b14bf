"""Intermediate tables and small helpers that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.session import new_run_folder


class RunTables:
    """Intermediate results of one run, written as Parquet in the shared folder.

    A written table cuts the lineage: when an executor is lost, the steps after
    it read the table again instead of repeating the work before it.
    """

    def __init__(self, spark: SparkSession, job: str):
        self._spark, self._folder, self._count = spark, new_run_folder(spark, job), 0

    def save(self, df: DataFrame, name: str) -> DataFrame:
        self._count += 1
        path = f"{self._folder}/{self._count:03d}-{name}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)


def hash_share(*columns: str | Column, seed: int = 0) -> Column:
    """A number in [0, 1) that depends only on the columns' values and ``seed``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def bounded_sample(rows: DataFrame, id_column: str, stratum: str, most: int, seed: int = 0) -> DataFrame:
    """About ``most`` rows of each value of ``stratum``, the same ones in every run.

    Strata with fewer rows are taken whole. The strata are meant to be few
    (classes, languages): their counts are held by the driver.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(stratum).count().collect()}
    share = F.lit(0.0)
    for value, count in counts.items():
        share = F.when(F.col(stratum).eqNullSafe(F.lit(value)), min(1.0, most / count)).otherwise(share)
    return rows.where(hash_share(F.col(id_column), seed=seed) < share)


def join_hot_keys(rows: DataFrame, values: DataFrame, keys: list[str], size: str, spread_by: str) -> DataFrame:
    """Left-join ``rows`` with ``values``, which has one row for each key and in ``size`` the number of rows with it.

    Rows of a key that would fill a task are dealt out to parts by ``spread_by``, and the key's values go to each part.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = values.agg(F.sum(size)).first()[0] or 0
    share = max(1, total // (4 * tasks))
    # At most 4 * tasks keys can have that many rows, so this side is small.
    hot = F.broadcast(values.where(F.col(size) > share).select(*keys, F.ceil(F.col(size) / share).cast("int").alias("_parts")))
    parts = F.coalesce("_parts", F.lit(1))
    dealt = rows.join(hot, keys, "left").withColumn("_part", F.pmod(F.xxhash64(spread_by), parts).cast("int")).drop("_parts")
    copied = values.withColumn("_parts", F.when(F.col(size) > share, F.ceil(F.col(size) / share)).cast("int"))
    copied = copied.withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_parts")
    return dealt.join(copied, [*keys, "_part"], "left").drop("_part")
