"""The ticket processor: topic -> parse -> enrich -> JSON files (+ Parquet, console).

Configuration comes from KAFKA_BOOTSTRAP_SERVERS, KAFKA_TOPIC and OUTPUT_PATH
(defaults ``localhost:9092``, ``client_tickets``, ``./data/output/tickets``).
MAX_RECORDS_PER_BATCH bounds each micro-batch, so that a backlog is taken in
steps; without it the first one takes all records there are.
The stream is map-only: no shuffle, one stage per micro-batch, and rule tables
are broadcast. Each sink is its own query with its own checkpoint; all are
watched together, and when any fails the others are stopped and the error is
raised, so a supervisor sees the failure.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ticketflow.model import ENRICHED_SCHEMA, TICKET_FIELDS
from ticketflow.operators.enrich import enrich
from ticketflow.operators.parse import parse_messages
from ticketflow.streaming import sinks

AVAILABLE_NOW = {"availableNow": True}


@dataclass(frozen=True)
class ProcessorSettings:
    bootstrap_servers: str = "localhost:9092"
    topic: str = "client_tickets"
    output_path: str = "./data/output/tickets"
    max_records_per_batch: int | None = None

    @classmethod
    def from_env(cls, env: dict[str, str] | None = None) -> "ProcessorSettings":
        env = os.environ if env is None else env
        return cls(
            bootstrap_servers=env.get("KAFKA_BOOTSTRAP_SERVERS", cls.bootstrap_servers),
            topic=env.get("KAFKA_TOPIC", cls.topic),
            output_path=env.get("OUTPUT_PATH", cls.output_path),
            max_records_per_batch=int(env["MAX_RECORDS_PER_BATCH"]) if env.get("MAX_RECORDS_PER_BATCH") else None,
        )


def enriched_tickets(records: DataFrame, routing: DataFrame, sla: DataFrame) -> DataFrame:
    """Topic records (batch or stream) as enriched tickets, one row per record."""
    parsed = parse_messages(records, keep=()).select(*TICKET_FIELDS)
    return enrich(parsed, routing, sla)


def start_sinks(
    tickets: DataFrame,
    output_root: str,
    *,
    json: bool = True,
    parquet: bool = False,
    console: bool = True,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Start one streaming query per requested sink; stop the started ones if one fails to start."""
    started: list[StreamingQuery] = []
    try:
        if json:
            started.append(sinks.json_sink(tickets, output_root, trigger=trigger))
        if parquet:
            started.append(sinks.parquet_sink(tickets, output_root, trigger=trigger))
        if console:
            started.append(sinks.console_sink(tickets, trigger=trigger))
    except Exception:
        stop_all(started)
        raise
    return started


def stop_all(queries: list[StreamingQuery]) -> None:
    for query in queries:
        try:
            query.stop()
        except Exception:
            pass


def await_all(spark: SparkSession, queries: list[StreamingQuery], timeout_seconds: float | None = None) -> None:
    """Wait until every query ends; on the first failure stop the rest and raise it.

    Only the given queries are watched, so a failure of some unrelated query
    of the session does not end this wait. ``timeout_seconds`` bounds the wait
    for continuous runs; bounded runs (``availableNow``) end by themselves.
    """
    import time

    deadline = None if timeout_seconds is None else time.monotonic() + timeout_seconds
    pending = list(queries)
    try:
        while pending:
            for query in list(pending):
                # Raises the query's own error if it failed.
                if query.awaitTermination(0.5):
                    pending.remove(query)
            if deadline is not None and time.monotonic() >= deadline:
                return
    except BaseException:
        stop_all(queries)
        raise


def run_processor(
    spark: SparkSession,
    records: DataFrame,
    routing: DataFrame,
    sla: DataFrame,
    output_root: str,
    *,
    parquet: bool = False,
    console: bool = True,
    trigger: dict | None = None,
    timeout_seconds: float | None = None,
) -> None:
    """Run the processor over a record stream until it ends or a sink fails."""
    tickets = enriched_tickets(records, routing, sla)
    queries = start_sinks(tickets, output_root, parquet=parquet, console=console, trigger=trigger)
    await_all(spark, queries, timeout_seconds)


def read_json_output(spark: SparkSession, output_root: str) -> DataFrame:
    """The enriched tickets committed by the JSON sink under ``output_root``."""
    path, _ = sinks.sink_paths(output_root, "json")
    return spark.read.schema(ENRICHED_SCHEMA).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path)


def read_parquet_output(spark: SparkSession, output_root: str) -> DataFrame:
    """The enriched tickets committed by the Parquet sink under ``output_root``."""
    path, _ = sinks.sink_paths(output_root, "parquet")
    return sinks.read_committed(spark, path, ENRICHED_SCHEMA)


def main() -> None:
    """Run the processor against a Kafka-compatible broker, configured from the environment."""
    from ticketflow.operators.enrich import default_routing_rules, default_sla_rules
    from ticketflow.sources import topic_stream

    settings = ProcessorSettings.from_env()
    spark = SparkSession.builder.appName("ticketflow-processor").getOrCreate()
    records = topic_stream(spark, settings.bootstrap_servers, settings.topic, max_offsets_per_trigger=settings.max_records_per_batch)
    run_processor(spark, records, default_routing_rules(spark), default_sla_rules(spark), settings.output_path)


if __name__ == "__main__":
    main()
