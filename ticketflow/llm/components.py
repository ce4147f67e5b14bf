"""Connected components of a link table, as repeated joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.llm.tables import RunTables


def connected_components(links: DataFrame, tables: RunTables) -> DataFrame:
    """``(id, component_id)`` of every id in ``links(a, b)``: the smallest id it is linked with, over any number of steps.

    Each round points every id at the smallest neighbour of its neighbourhood,
    first among larger ids and then among smaller ones, until each component is
    a star around its smallest id. The number of rounds grows with the
    logarithm of a component's size; links never leave the executors.
    """
    edges = tables.save(_directed(links).distinct(), "links")
    before = None
    while True:
        edges = _towards_smallest(edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low"))), True)
        edges = tables.save(_towards_smallest(edges, False).distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component_id")).union(
        edges.select("low", "low").distinct()
    )


def _directed(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))


def _towards_smallest(edges: DataFrame, large: bool) -> DataFrame:
    """Link the neighbours of each ``high`` (only its larger ones if ``large``) with its smallest neighbour."""
    smallest = edges.groupBy("high").agg(F.min("low").alias("least"))
    if large:
        smallest = smallest.withColumn("least", F.least("high", "least"))
    linked = edges.join(smallest, "high")
    moved = linked.where("low > high" if large else "low <> least").select(F.col("low").alias("a"), F.col("least").alias("b"))
    own = smallest.select(F.col("high").alias("a"), F.col("least").alias("b"))
    return _directed(moved.union(own))
