"""File-drop and send-log jobs against plain-Python versions, on odd data."""

import datetime as dt
from collections import Counter

import brute
from helpers import assert_same, expected_rows, spark_rows
from ticketflow.plans import file_reports, quality_reports


def test_batch_enrich_ticket_files(spark, odd):
    routing, sla = brute.rules(odd)
    out = file_reports.batch_enrich_ticket_files(spark, odd)
    assert out.select("processed_at").distinct().count() == 1
    actual = spark_rows(out.drop("processed_at"))
    expected = expected_rows(
        (*[r[f] for f in brute.FIELDS], brute.team(routing, r["request_type"]), brute.hours(sla, r["priority"]))
        for r in brute.rows(odd, "ticket_files")
    )
    assert_same(actual, expected)


def test_file_ticket_metrics(spark, odd):
    routing, _ = brute.rules(odd)
    actual = spark_rows(file_reports.file_ticket_metrics(spark, odd))
    counts = Counter()
    for r in brute.rows(odd, "ticket_files"):
        counts[(r["request_type"], r["priority"], brute.team(routing, r["request_type"]))] += r["ticket_id"] is not None
    assert_same(actual, expected_rows((*k, v) for k, v in counts.items()))


def test_validate_ticket_files(spark, odd):
    actual = spark_rows(quality_reports.validate_ticket_files(spark, odd))
    expected = Counter()
    for r in brute.rows(odd, "ticket_files"):
        fields = [r[f] for f in brute.FIELDS]
        codes = brute.errors_of(fields)
        expected[(*fields, tuple(codes), not codes)] += 1
    assert_same(actual, expected)


def test_duplicate_file_ticket_ids(spark, odd):
    actual = spark_rows(quality_reports.duplicate_file_ticket_ids(spark, odd))
    counts = Counter(r["ticket_id"] for r in brute.rows(odd, "ticket_files") if r["ticket_id"] is not None)
    assert_same(actual, expected_rows((k, v) for k, v in counts.items() if v > 1))


def test_send_error_summary(spark, odd):
    actual = spark_rows(file_reports.send_error_summary(spark, odd))
    raw = brute.rows(odd, "send_log")
    distinct = {tuple(r.values()) for r in raw}
    cols = list(raw[0].keys())
    counts = Counter()
    for values in distinct:
        r = dict(zip(cols, values))
        counts[(brute.floor_hour(r["sent_at"]), r["status"], r["error"])] += 1
    assert_same(actual, expected_rows((*k, v) for k, v in counts.items()))


def test_delivery_reconciliation(spark, odd):
    actual = spark_rows(file_reports.delivery_reconciliation(spark, odd))
    raw = brute.rows(odd, "send_log")
    cols = list(raw[0].keys())
    log = [dict(zip(cols, v)) for v in {tuple(r.values()) for r in raw}]
    positions = {(r["topic"], r["partition"], r["offset"]) for r in brute.rows(odd, "ticket_messages")}
    keys = Counter(brute.decode(r["key"]) for r in brute.rows(odd, "ticket_messages") if r["key"] is not None)
    expected = []
    for tid, rows in brute.grouped(log, lambda r: r["ticket_id"]).items():
        acks = [r for r in rows if r["status"] == "acked"]
        found = all((r["topic"], r["partition"], r["offset"]) in positions for r in acks) if acks else None
        n = keys[tid]
        expected.append((tid, max(r["attempt"] for r in rows), bool(acks), found, n,
                         "lost" if n == 0 else "delivered" if n == 1 else "duplicated"))
    assert_same(actual, expected_rows(expected))


def test_topic_partition_stats(spark, odd):
    actual = spark_rows(file_reports.topic_partition_stats(spark, odd))
    expected = []
    for (topic, part), rows in brute.grouped(brute.rows(odd, "ticket_messages"), lambda r: (r["topic"], r["partition"])).items():
        expected.append((topic, part, len(rows), min(r["offset"] for r in rows), max(r["offset"] for r in rows),
                         min(r["timestamp"] for r in rows), max(r["timestamp"] for r in rows),
                         sum(r["value"] is None for r in rows), sum(r["key"] is None for r in rows)))
    assert_same(actual, expected_rows(expected))


def test_dedupe_retried_messages_is_idempotent(spark, odd):
    from ticketflow.operators.versions import dedupe_copies

    out = file_reports.dedupe_retried_messages(spark, odd)
    actual = spark_rows(out)
    kept = {}
    tombstones = []
    for r in brute.rows(odd, "ticket_messages"):
        if r["value"] is None:
            tombstones.append(r)
            continue
        order = (r["timestamp"], r["partition"], r["offset"])
        k = (r["key"], r["value"])
        if k not in kept or order < kept[k][0]:
            kept[k] = (order, r)
    cols = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
    expected = expected_rows(tuple(r[c] for c in cols) for r in [v[1] for v in kept.values()] + tombstones)
    assert_same(actual, expected)
    assert spark_rows(dedupe_copies(out)) == actual


def test_backfill_replaces_its_range(spark, small):
    from ticketflow.plans import backfill
    from ticketflow.session import new_run_folder
    from ticketflow.sources import read_routing_rules, read_sla_rules, read_ticket_messages

    records = read_ticket_messages(spark, small)
    routing, sla = read_routing_rules(spark, small), read_sla_rules(spark, small)
    output = new_run_folder(spark, "test_backfill")
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    whole = (t0, t0 + dt.timedelta(days=40))
    part = (t0 + dt.timedelta(days=5, hours=7), t0 + dt.timedelta(days=9, hours=3))
    backfill.backfill(records, routing, sla, *whole, output)
    backfill.backfill(records, routing, sla, *part, output)
    backfill.backfill(records, routing, sla, *part, output)
    rows = spark.read.parquet(output)
    assert rows.count() == records.count()
    assert rows.select("topic", "partition", "offset").distinct().count() == records.count()
    in_part = backfill.read_range(spark, output, *part).count()
    assert in_part == records.where((records.timestamp >= part[0]) & (records.timestamp < part[1])).count()

    # Records of one day are gone at the source: the day is emptied, and other days stay.
    day = (t0 + dt.timedelta(days=6), t0 + dt.timedelta(days=7))
    rest = records.where((records.timestamp < day[0]) | (records.timestamp >= day[1]))
    assert 0 < rest.count() < records.count()
    backfill.backfill(rest, routing, sla, *day, output)
    assert backfill.read_range(spark, output, *day).count() == 0
    assert backfill.read_range(spark, output, *whole).count() == rest.count()


def test_backfill_of_nothing(spark, small):
    from ticketflow.plans import backfill

    before = (dt.datetime(1999, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(1999, 1, 2, tzinfo=dt.timezone.utc))
    assert backfill.backfill_time_range(spark, small, *before).count() == 0
