"""Small hand-built inputs with known answers, odd rows included."""

import datetime as dt
import itertools
import json

from pyspark.sql import functions as F
from pyspark.sql import types as T

import brute
from helpers import assert_same, expected_rows, spark_rows
from ticketflow.functions.event_time import floor_time, parse_created_at, utc_date
from ticketflow.functions.payload import _MAYBE_DECIMAL, decode_utf8
from ticketflow.model import MESSAGE_SCHEMA, TICKET_SCHEMA
from ticketflow.operators import encode, heavy_hitters, metrics, parse, quality, sessions
from ticketflow.operators.enrich import default_routing_rules, default_sla_rules, enrich

UTC = dt.timezone.utc


def messages(spark, payloads):
    """Topic records around the given payload texts (made up for the tests)."""
    rows = [
        (None if p is None else p.encode("utf-8"), None if p is None else p.encode("utf-8"), "t", 0, i,
         dt.datetime(2026, 3, 1, tzinfo=UTC), 0)
        for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_enrichment_keeps_fields_and_adds_team_and_sla(spark):
    # Made-up tickets.
    rows = [
        ("A1", "C9", "2026-03-02T08:00:00Z", "Please add a dark theme", "FEATURE_REQUEST", "MEDIUM"),
        ("A2", "C9", None, "", "GENERAL", None),
        ("A3", None, "2026-03-02T09:30:00Z", "Where is my invoice?", "billing", "URGENT"),
        ("A4", "C4", "soon", "Crash on start", "BUG", "URGENT"),
    ]
    out = enrich(spark.createDataFrame(rows, TICKET_SCHEMA), default_routing_rules(spark), default_sla_rules(spark), F.lit(0).cast("timestamp"))
    added = {"A1": ("Product_Team", 24), "A2": ("Helpdesk_Tier1", 48), "A3": ("Helpdesk_Tier1", 2), "A4": ("DevOps_Squad", 2)}
    got = out.withColumn("processed_at", F.unix_micros("processed_at")).collect()
    assert sorted(map(tuple, got), key=repr) == sorted([(*r, *added[r[0]], 0) for r in rows], key=repr)


def test_metrics_leave_out_records_without_an_id(spark):
    kinds = [("BUG", "URGENT")] * 3 + [("GENERAL", None)] + [("GENERAL", "MEDIUM")] * 2
    rows = [(f"B{i}" if i != 1 else None, None, None, None, *kind) for i, kind in enumerate(kinds)]
    enriched = enrich(spark.createDataFrame(rows, TICKET_SCHEMA), default_routing_rules(spark), default_sla_rules(spark))
    got = {tuple(r)[:3]: r.total_tickets for r in metrics.ticket_metrics(enriched).collect()}
    assert got == {("BUG", "URGENT", "DevOps_Squad"): 2, ("GENERAL", None, "Helpdesk_Tier1"): 1, ("GENERAL", "MEDIUM", "Helpdesk_Tier1"): 2}


def test_an_empty_topic_has_a_total_of_zero(spark):
    enriched = enrich(spark.createDataFrame([], TICKET_SCHEMA), default_routing_rules(spark), default_sla_rules(spark))
    assert [tuple(r) for r in metrics.metrics_rollup(enriched).collect()] == [("total", None, None, None, 0)]


def test_time_buckets_are_exact_far_from_now(spark):
    last = 253_402_300_799_999_999  # the last microsecond of year 9999
    got = spark.range(1).select(
        F.unix_micros(floor_time(F.timestamp_micros(F.lit(last)), 3600)), utc_date(F.timestamp_micros(F.lit(last))).cast("string")
    ).first()
    assert tuple(got) == (last // 3_600_000_000 * 3_600_000_000, "9999-12-31")


def test_rule_matrix(spark):
    types = ["TECHNICAL", "BILLING", "BUG", "FEATURE_REQUEST", "GENERAL", "technical", "OTHER", "", None]
    prios = ["LOW", "MEDIUM", "HIGH", "URGENT", "urgent", "CRITICAL", "", None]
    rows = [(f"TCK-{i}", None, None, None, t, p) for i, (t, p) in enumerate(itertools.product(types, prios))]
    assert len(rows) == 72
    out = enrich(spark.createDataFrame(rows, TICKET_SCHEMA), default_routing_rules(spark), default_sla_rules(spark))
    routing = {"TECHNICAL": "TechSupport_Tier2", "BILLING": "Finance_Ops", "BUG": "DevOps_Squad",
               "FEATURE_REQUEST": "Product_Team", "GENERAL": "Helpdesk_Tier1"}
    sla = {"URGENT": 2, "HIGH": 6, "MEDIUM": 24, "LOW": 48}
    for r in out.collect():
        assert r.support_team == routing.get(r.request_type, "Helpdesk_Tier1")
        assert r.sla_hours == sla.get(r.priority, 48)
    assert out.count() == 72


def test_lenient_json_parsing(spark):
    payloads = [
        '{"ticket_id":"x","customer_id":"y"}',
        '{"ticket_id":"x","customer_id":null}',
        '{"ticket_id":"x","customer_id":"y","extra":1}',
        '{"ticket_id":12,"customer_id":true}',
        '{"ticket_id":{"k": 1},"customer_id":[1, 2]}',
        '{"Ticket_id":"x","customer_id":"y"}',
        '{"ticket_id":"\\u00e9","customer_id":""}',
        '{"ticket_id":"a\\ud83d\\ude4f","request":{"s":"b\\ud83d\\ude4f"}}',
        "{}", "oops", "42", "null", '{"ticket_id":"x","customer_id":', '[{"ticket_id":"x"}]',
        None, "", " ", "﻿", '{"ticket_id":"x"}', '{"ticket_id":"x"} junk', '{"ticket_id":"x"}\n',
    ]
    actual = spark_rows(parse.parse_messages(messages(spark, payloads), keep=()),
                        ["offset", "payload_kind", "ticket_id", "customer_id", "request"])
    expected = []
    for i, p in enumerate(payloads):
        kind, fields = brute.kind_and_fields(None if p is None else p.encode())
        expected.append((i, kind, fields[0], fields[1], fields[3]))
    assert_same(actual, expected_rows(expected))


def test_parsed_members_are_exact(spark):
    # Made-up payloads: pasted JSON and logs as text, long numbers, text after an object.
    texts = ["[log] \\ud83d\\ude4f", "[log] \\ud83d\\ude4f\nnext", '{"a": 1.50}', '["\\u00011.5"]', "\x011.5", "\U0001f64f ] } \\"]
    payloads = [json.dumps({"request": text, "customer_id": 0.5}) for text in texts]
    numbers = ["12345678901234567890.1230", "1.50", "-2e400", '{"a":[1.10,"\U0001f64f 1.5"]}', "[7]", "true"]
    payloads += ['{"request": %s, "ticket_id": "T 1.5"}' % n for n in numbers]
    rows = parse.parse_messages(messages(spark, payloads)).orderBy("offset").collect()
    assert [r.request for r in rows] == texts + numbers
    assert {r.customer_id for r in rows[: len(texts)]} == {"0.5"} and {r.ticket_id for r in rows[len(texts) :]} == {"T 1.5"}
    bad = ['{"a":1}{"b":2}', '{"a":1} junk}', '{"a":1},{"_end":"1"}', '{"a":1}]', "[{}]", "null", '{"a":01.5}', '{"a":1', '"{}"', "{},"]
    assert {r.payload_kind for r in parse.parse_messages(messages(spark, bad)).collect()} == {"malformed"}


def test_text_that_looks_like_a_decimal_member_leaves_the_payload_as_it_is(spark):
    # Made-up payloads: a colon before a number within text, beside whole numbers and nested members.
    texts = ["ratio:3.5", "at :1e5, then: -2.50", 'he wrote "x":7.0', "10:15:50.47"]
    payloads = [json.dumps({"request": text, "customer_id": 7, "priority": {"a": [1, "2:3.0"]}}) for text in texts]
    rows = parse.parse_messages(messages(spark, payloads)).orderBy("offset").collect()
    assert [r.request for r in rows] == texts
    assert {(r.customer_id, r.priority) for r in rows} == {("7", '{"a":[1,"2:3.0"]}')}


def test_only_payloads_with_decimal_numbers_are_rewritten(spark):
    payloads = ['{"created_at": "2026-03-01T10:15:50.470000+00:00", "request": "x"}', '{"priority": 3, "a": ["1.5"]}', '{"a": 1.5}', '{"a" :[1, 2e3]}']
    rows = messages(spark, payloads).orderBy("offset").select(F.col("value").cast("string").rlike(_MAYBE_DECIMAL).alias("rewritten"))
    assert [r.rewritten for r in rows.collect()] == [False, False, True, True]


def test_profile_counts_payloads_that_repeat_a_name_in_a_nested_object(spark):
    payloads = ['{"a": {"x": 1, "x": 2}, "b": "s"}', '{"a": 1, "b": ""}', '{"a": "{\\"x\\": 1}", "b": [null, "\\\\"]}', '{"": null}']
    parsed = parse.parse_messages(messages(spark, payloads))
    assert {tuple(r) for r in quality.payload_field_profile(parsed).collect()} == {("a", 3, 0, 2), ("b", 3, 0, 1), ("", 1, 1, 0)}


def test_profile_counts_payloads_that_repeat_a_name(spark):
    parsed = parse.parse_messages(messages(spark, ['{"a": 1, "b": null, "a": "x"}', '{"a": null, "a": 2}', "{}"]))
    assert {tuple(r) for r in quality.payload_field_profile(parsed).collect()} == {("a", 2, 0, 1), ("b", 1, 1, 0)}


def test_message_error_codes(spark):
    payloads = [
        None, " \t\n", "ping", "[]",
        json.dumps({"ticket_id": "TCK-1", "customer_id": "CUST-1", "created_at": "t", "request": "r",
                    "request_type": "BUG", "priority": "LOW"}),
        json.dumps({"ticket_id": "tck-1", "customer_id": 5, "request": "", "request_type": "bug",
                    "priority": " LOW", "channel": "web"}),
        "{}",
    ]
    out = quality.validate_messages(parse.parse_messages(messages(spark, payloads), keep=()))
    got = {r.offset: (list(r.errors), r.valid) for r in out.collect()}
    assert got[0] == (["empty_payload"], False)
    assert got[1] == (["empty_payload"], False)
    assert got[2] == (["malformed"], False)
    assert got[3] == (["malformed"], False)
    assert got[4] == ([], True)
    assert got[5] == (["missing_created_at", "bad_ticket_id", "bad_customer_id", "unknown_request_type",
                       "unknown_priority", "empty_request"], False)
    assert got[6][0] == [f"missing_{f}" for f in brute.FIELDS]


def test_created_at_forms(spark):
    texts = [
        "2026-03-01T10:00:00Z", "2026-03-01T10:00:00.123Z", "2026-03-01T10:00:00.123456+00:00",
        "2026-03-01 10:00:00", "2026-03-01T10:00:00+05:30", "2026-03-01T10:00:00-05:00",
        "2026-03-01T10:00:00.1234567Z", " 2026-03-01T10:00:00Z", "2026-02-30T10:00:00Z",
        "2026-03-01T25:00:00Z", "0000-01-01T10:00:00Z", "N/A", "hier soir", "2026-03-01", None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_created_at(F.col("t")).alias("ts"))
    actual = spark_rows(df)
    assert_same(actual, expected_rows((t, brute.parse_created(t)) for t in texts))


def test_invalid_utf8_becomes_replacement_character(spark):
    df = spark.createDataFrame([(b"a\xffb",), (None,), (b"",)], "v binary")
    assert [r.t for r in df.select(decode_utf8(F.col("v")).alias("t")).collect()] == ["a�b", None, ""]


def test_sessions_with_ties_and_a_hot_key(spark):
    base = dt.datetime(2026, 3, 1, tzinfo=UTC)
    rows = []
    # One hot customer with many rows across bucket edges, ties included.
    for i in range(400):
        rows.append(("hot", f"T{i % 50}", base + dt.timedelta(minutes=7 * i + (40 if i % 37 == 0 else 0))))
    rows += [("hot", "T1", base + dt.timedelta(minutes=7)), ("cold", "T9", base), ("cold", "T9", base)]
    df = spark.createDataFrame(rows, "customer_id string, ticket_id string, created_ts timestamp")
    out = sessions.assign_sessions(df, "customer_id", "created_ts", 1800, bucket_seconds=3600)
    actual = spark_rows(out, ["customer_id", "created_ts", "session_start"])
    expected = []
    for cid, recs in brute.grouped([dict(customer_id=c, created_ts=t) for c, _, t in rows], lambda r: r["customer_id"]).items():
        for start, times in brute.sessions([r["created_ts"] for r in recs], dt.timedelta(minutes=30)):
            expected += [(cid, t, start) for t in times]
    assert_same(actual, expected_rows(expected))


def test_heavy_hitters_bounds(spark):
    rows = [("big",)] * 3000 + [("mid",)] * 150 + [("low",)] * 40 + [(f"c{i}",) for i in range(6000)] + [(None,)] * 10
    df = spark.createDataFrame(rows, "customer_id string").repartition(7)
    out = {r.customer_id: r.est_records for r in heavy_hitters.heavy_hitters(df, "customer_id", 0.01, capacity=500).collect()}
    n = 3000 + 150 + 40 + 6000
    assert "big" in out and "mid" in out
    assert "low" not in out or 40 >= 0.005 * n
    assert abs(out["big"] - 3000) <= 0.002 * n
    assert all(k in {"big", "mid", "low"} for k in out)


def test_encoded_tickets_parse_back(spark):
    rows = [
        ("TCK-1", "CUST-1", "2026-03-01T10:00:00Z", "café \U0001f64f \"quoted\"", "BUG", "LOW"),
        ("", "CUST-2", None, "line\nbreak", None, "HIGH"),
        (None, None, None, None, None, None),
    ]
    tickets = spark.createDataFrame(rows, TICKET_SCHEMA)
    records = encode.encode_tickets(tickets)
    keys = [r.key for r in records.collect()]
    assert keys == [b"TCK-1", None, None]
    back = records.select(
        F.col("key"), F.col("value"), F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    parsed = parse.parse_messages(back, keep=()).select(*brute.FIELDS)
    assert sorted(map(tuple, parsed.collect()), key=str) == sorted(rows, key=str)


def test_encoding_of_file_rows_keeps_every_row(spark, small):
    from ticketflow.plans import file_reports

    rows = brute.rows(small, "ticket_files")
    published = file_reports.publish_tickets_to_topic(spark, small).collect()
    expected = [(r["ticket_id"] or None, {k: v for k, v in r.items() if v is not None}) for r in rows]
    found = [(r.key and r.key.decode(), json.loads(r.value)) for r in published]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_enrich_keeps_rows_when_rules_repeat_keys(spark):
    rules = spark.createDataFrame([("BUG", "A"), ("BUG", "B")], "request_type string, support_team string")
    tickets = spark.createDataFrame([("TCK-1", None, None, None, "BUG", None)], TICKET_SCHEMA)
    assert enrich(tickets, rules, default_sla_rules(spark)).count() == 1


def test_enrich_without_broadcast_matches(spark):
    rows = [(f"TCK-{i}", None, None, None, t, p) for i, (t, p) in enumerate([("BUG", "HIGH"), ("X", None)])]
    tickets = spark.createDataFrame(rows, TICKET_SCHEMA)
    small = sorted(enrich(tickets, default_routing_rules(spark), default_sla_rules(spark)).drop("processed_at").collect())
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        big = enrich(tickets, default_routing_rules(spark), default_sla_rules(spark)).drop("processed_at").collect()
    finally:
        spark.conf.set(key, before)
    assert small == sorted(big)


def test_kafka_paths_reach_the_kafka_data_source(spark):
    import pytest

    from ticketflow.sources import topic_stream
    from ticketflow.streaming.sinks import publish_records

    # No Kafka connector is installed here: each call must fail at the kafka format lookup.
    with pytest.raises(Exception, match="(?i)kafka"):
        topic_stream(spark, "localhost:9092", "client_tickets", max_offsets_per_trigger=10)
    records = spark.createDataFrame([(b"TCK-1", b"{}")], "key binary, value binary")
    with pytest.raises(Exception, match="(?i)kafka"):
        publish_records(records, "localhost:9092", "client_tickets")


def test_processor_settings_from_environment():
    from ticketflow.streaming.pipeline import ProcessorSettings

    assert ProcessorSettings.from_env({}) == ProcessorSettings("localhost:9092", "client_tickets", "./data/output/tickets")
    custom = ProcessorSettings.from_env({"KAFKA_BOOTSTRAP_SERVERS": "a:1,b:2", "KAFKA_TOPIC": "t", "OUTPUT_PATH": "/o"})
    assert custom == ProcessorSettings("a:1,b:2", "t", "/o")
    assert ProcessorSettings.from_env({"MAX_RECORDS_PER_BATCH": "5000"}).max_records_per_batch == 5000


def test_cli_lists_every_job_and_writes_a_result(spark, small):
    import os
    import tempfile

    from ticketflow import cli

    assert {"topic_ticket_metrics", "stream_tickets_to_json", "backfill_time_range"} <= set(cli.jobs())
    assert all(callable(job) and job.__name__ == name for name, job in cli.jobs().items())
    out = os.path.join(tempfile.mkdtemp(prefix="cli-test-"), "metrics")
    cli.main(["topic_ticket_metrics", "--root", small, "--output", out])
    assert spark.read.parquet(out).count() > 0
