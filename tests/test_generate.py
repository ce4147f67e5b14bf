"""Generated tickets: contract invariants, determinism and distinct ids."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ticketflow.model import PRIORITIES, REQUEST_TYPES
from ticketflow.operators import generate, parse, quality
from ticketflow.operators.encode import encode_tickets
from ticketflow.streaming import pipeline, sinks


def test_invariants_and_distinct_ids(spark):
    tickets = generate.generate_tickets(spark, 5000, seed=7)
    rows = tickets.collect()
    assert len(rows) == 5000
    assert len({r.ticket_id for r in rows}) == 5000
    for r in rows:
        assert r.ticket_id.startswith("TCK-") and len(r.ticket_id) == 12
        assert r.customer_id.startswith("CUST-") and 1000 <= int(r.customer_id[5:]) <= 9999
        assert r.request_type in REQUEST_TYPES and r.priority in PRIORITIES
        assert r.request in generate.REQUEST_SENTENCES[r.request_type]
    assert {r.request_type for r in rows} == set(REQUEST_TYPES)
    assert rows[1].created_at == "2026-03-01T00:00:01.000000+00:00"


def test_output_does_not_depend_on_partitioning(spark):
    one = generate.generate_tickets(spark, 3000, seed=3, partitions=1)
    many = generate.generate_tickets(spark, 3000, seed=3, partitions=13)
    assert sorted(one.collect()) == sorted(many.collect())
    other = generate.generate_tickets(spark, 3000, seed=4, partitions=1)
    assert sorted(one.collect()) != sorted(other.collect())


def test_zero_rows_and_limits(spark):
    assert generate.generate_tickets(spark, 0).count() == 0
    with pytest.raises(ValueError):
        generate.generate_tickets(spark, (1 << 32) + 1)


def test_generated_tickets_are_valid_messages(spark):
    tickets = generate.generate_tickets(spark, 2000, seed=11)
    records = encode_tickets(tickets).select(
        "key", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    validated = quality.validate_messages(parse.parse_messages(records, keep=()))
    assert validated.where(~F.col("valid")).count() == 0


def test_generated_stream_runs_one_bounded_batch(spark):
    from ticketflow.session import new_run_folder

    out = new_run_folder(spark, "test_generate_stream")
    stream = generate.generate_ticket_stream(spark, 500, seed=1)
    query = sinks.parquet_sink(stream, out, "tickets", trigger=pipeline.AVAILABLE_NOW)
    pipeline.await_all(spark, [query])
    path, _ = sinks.sink_paths(out, "tickets")
    rows = spark.read.parquet(path)
    assert rows.count() == 500
    assert rows.select("ticket_id").distinct().count() == 500


def test_created_at_is_utc_in_any_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = generate.generate_tickets(spark, 2, start=dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)).collect()[1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row.created_at == "2026-03-01T12:00:01.000000+00:00"
