"""Support team and SLA assignment from rule tables.

Rules are data: a table of request type -> team and one of priority -> hours.
Matching is exact (case and spaces matter). A value with no rule, NULL
included, gets the default team or the default hours. Rule tables
are reduced to one row per key first; Spark picks the join by their size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.model import (
    DEFAULT_ROUTING,
    DEFAULT_SLA_HOURS,
    DEFAULT_TEAM,
    ENRICHED_COLUMNS,
    FALLBACK_SLA_HOURS,
    ROUTING_SCHEMA,
    SLA_SCHEMA,
)


def default_routing_rules(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(DEFAULT_ROUTING.items()), ROUTING_SCHEMA)


def default_sla_rules(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(DEFAULT_SLA_HOURS.items()), SLA_SCHEMA)


def _lookup(df: DataFrame, rules: DataFrame, key: str, value: str, default) -> DataFrame:
    """Left-join one rule value per exact key match; unmatched rows get ``default``."""
    table = (
        rules.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(value).alias("_rule_value"))
        .withColumnRenamed(key, "_rule_key")
    )
    joined = df.join(table, df[key] == table["_rule_key"], "left")
    return joined.withColumn(f"_rule_{value}", F.coalesce(F.col("_rule_value"), F.lit(default))).drop(
        "_rule_key", "_rule_value"
    )


def enrich(
    tickets: DataFrame,
    routing_rules: DataFrame,
    sla_rules: DataFrame,
    processed_at: Column | None = None,
) -> DataFrame:
    """Append ``support_team``, ``sla_hours`` and ``processed_at``, keeping every row.

    Columns of those names already present are replaced. ``processed_at``
    defaults to the query's (or micro-batch's) current time; pass a column to
    make output reproducible.
    """
    stamp = processed_at if processed_at is not None else F.current_timestamp()
    kept = [c for c in tickets.columns if c not in ENRICHED_COLUMNS]
    out = tickets.select(*kept)
    out = _lookup(out, routing_rules, "request_type", "support_team", DEFAULT_TEAM)
    out = _lookup(out, sla_rules, "priority", "sla_hours", FALLBACK_SLA_HOURS)
    return out.select(
        *kept,
        F.col("_rule_support_team").alias("support_team"),
        F.col("_rule_sla_hours").cast("int").alias("sla_hours"),
        stamp.alias("processed_at"),
    )


def rule_misses(parsed: DataFrame, routing_rules: DataFrame, sla_rules: DataFrame) -> DataFrame:
    """Types and priorities that no rule matches, with their record counts.

    One pass over the records: each record yields a (field, value) pair per
    rule field, the pairs are counted with map-side combining (a small result
    even for huge inputs), and matched values are removed with an anti join
    against the rule keys.
    """
    pairs = parsed.select(F.explode(F.array(
        F.struct(F.lit("request_type").alias("field"), F.col("request_type").alias("value")),
        F.struct(F.lit("priority").alias("field"), F.col("priority").alias("value")),
    )).alias("pair")).select("pair.*")
    counts = pairs.groupBy("field", "value").agg(F.count(F.lit(1)).alias("records"))
    keys = (
        routing_rules.select(F.lit("request_type").alias("field"), F.col("request_type").alias("value"))
        .unionByName(sla_rules.select(F.lit("priority").alias("field"), F.col("priority").alias("value")))
        .where(F.col("value").isNotNull())
        .distinct()
    )
    return counts.join(keys, ["field", "value"], "left_anti").select("field", "value", "records")
