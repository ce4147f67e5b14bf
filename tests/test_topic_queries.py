"""Topic-record jobs against plain-Python versions of the same rules, on odd data."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

import brute
from helpers import assert_same, expected_rows, spark_rows
from ticketflow.model import RECORD_KEY
from ticketflow.plans import customer_reports, file_reports, quality_reports, topic_reports
from ticketflow.session import new_run_folder
from ticketflow.sources import read_routing_rules, read_sla_rules, read_ticket_messages
from ticketflow.streaming.tables import StoredTable


@pytest.fixture(scope="module")
def records(odd):
    return brute.parsed_messages(odd)


@pytest.fixture(scope="module")
def rules(odd):
    return brute.rules(odd)


def key(r):
    return (r["topic"], r["partition"], r["offset"])


def test_decode_payloads(spark, odd):
    actual = spark_rows(topic_reports.decode_payloads(spark, odd))
    expected = expected_rows((*key(r), brute.decode(r["value"])) for r in brute.rows(odd, "ticket_messages"))
    assert_same(actual, expected)


def test_parse_ticket_payloads(spark, odd, records):
    actual = spark_rows(topic_reports.parse_ticket_payloads(spark, odd))
    expected = expected_rows((*key(r), *[r[f] for f in brute.FIELDS]) for r in records)
    assert_same(actual, expected)


def test_ticket_event_times(spark, odd, records):
    actual = spark_rows(topic_reports.ticket_event_times(spark, odd))
    expected = expected_rows(
        (*key(r), r["ticket_id"], r["created_ts"], r["timestamp"],
         (r["timestamp"] - r["created_ts"]).total_seconds() if r["created_ts"] else None)
        for r in records
    )
    assert_same(actual, expected)


def test_topic_ticket_metrics(spark, odd, records, rules):
    actual = spark_rows(topic_reports.topic_ticket_metrics(spark, odd))
    expected = expected_rows((*k, v) for k, v in brute.ticket_metrics(records, rules[0]).items())
    assert_same(actual, expected)


def test_metrics_rollup_levels(spark, odd, records, rules):
    out = topic_reports.ticket_metrics_rollup(spark, odd).collect()
    detail = Counter({(r.request_type, r.priority, r.support_team): r.total_tickets for r in out if r.level == "detail"})
    assert detail == Counter(brute.ticket_metrics(records, rules[0]))
    teams = {r.support_team: r.total_tickets for r in out if r.level == "team"}
    for name, total in teams.items():
        assert total == sum(v for (_, _, t), v in detail.items() if t == name)
    (total,) = [r.total_tickets for r in out if r.level == "total"]
    assert total == sum(teams.values()) == sum(1 for r in records if r["ticket_id"] is not None)


def test_validate_ticket_messages(spark, odd, records):
    actual = spark_rows(quality_reports.validate_ticket_messages(spark, odd))
    expected = Counter()
    for r in records:
        codes = brute.message_errors(r["kind"], [r[f] for f in brute.FIELDS])
        expected[(*key(r), tuple(codes), not codes)] += 1
    assert_same(actual, expected)


def test_validation_error_summary(spark, odd, records):
    actual = spark_rows(quality_reports.validation_error_summary(spark, odd))
    counts = Counter()
    for r in records:
        codes = brute.message_errors(r["kind"], [r[f] for f in brute.FIELDS])
        counts.update(codes or ["valid"])
    counts.setdefault("valid", 0)
    assert_same(actual, expected_rows(counts.items()))


def test_quarantine_split_is_exact(spark, odd, records):
    quarantine = spark_rows(quality_reports.quarantine_ticket_messages(spark, odd))
    expected = Counter()
    for r in records:
        codes = brute.message_errors(r["kind"], [r[f] for f in brute.FIELDS])
        if codes:
            expected[(*key(r), brute.decode(r["value"]), tuple(codes))] += 1
    assert_same(quarantine, expected)


def test_replay_moves_repaired_records_out_of_the_quarantine(spark, odd, records, rules, monkeypatch):
    tables = read_routing_rules(spark, odd), read_sla_rules(spark, odd)
    split = quality_reports.quarantine_table(spark, new_run_folder(spark, "test_replay"))
    quality_reports.write_quarantine_split(read_ticket_messages(spark, odd), *tables, split)
    valid, released, held = Counter(), Counter(), Counter()
    for r in records:
        fields = [r[f] for f in brute.FIELDS]
        repaired = [v.strip(" ").upper() if v is not None and f not in ("created_at", "request") else v for f, v in zip(brute.FIELDS, fields)]
        codes = brute.message_errors(r["kind"], fields)
        if codes and brute.message_errors(r["kind"], repaired):
            held[(*key(r), brute.decode(r["value"]), tuple(codes))] += 1
        else:
            group = released if codes else valid
            group[(*key(r), *repaired, brute.team(rules[0], repaired[4]), brute.hours(rules[1], repaired[5]))] += 1
    assert released and held
    columns = [*RECORD_KEY, *brute.FIELDS, "support_team", "sla_hours"]
    with monkeypatch.context() as patch:  # a job that stops before the switch changes nothing
        patch.setattr(StoredTable, "commit", lambda *args, **kwargs: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            quality_reports.release_repaired(split, *tables)
    assert_same(spark_rows(quality_reports.read_valid_tickets(split), columns), valid)
    assert quality_reports.read_quarantine(split).count() == sum((released + held).values())
    moved = quality_reports.release_repaired(split, *tables)
    assert_same(spark_rows(moved, columns), released)
    assert moved.where("processed_at is null").count() == 0
    assert quality_reports.release_repaired(split, *tables).count() == 0
    assert_same(spark_rows(quality_reports.read_valid_tickets(split), columns), valid + released)
    assert_same(spark_rows(quality_reports.read_quarantine(split)), held)


def test_duplicate_ticket_ids(spark, odd, records):
    actual = spark_rows(quality_reports.duplicate_ticket_ids(spark, odd))
    counts = Counter(r["ticket_id"] for r in records if r["ticket_id"] is not None)
    assert_same(actual, expected_rows((k, v) for k, v in counts.items() if v > 1))


def test_key_payload_mismatch(spark, odd, records):
    actual = spark_rows(quality_reports.key_payload_mismatch(spark, odd))
    expected = expected_rows(
        (*key(r), brute.decode(r["key"]), r["ticket_id"]) for r in records if brute.decode(r["key"]) != r["ticket_id"]
    )
    assert_same(actual, expected)


def test_rule_misses(spark, odd, records, rules):
    routing, sla = rules
    actual = spark_rows(topic_reports.rule_misses(spark, odd))
    types = Counter(r["request_type"] for r in records if r["request_type"] not in routing)
    prios = Counter(r["priority"] for r in records if r["priority"] not in sla)
    expected = expected_rows([("request_type", k, v) for k, v in types.items()] + [("priority", k, v) for k, v in prios.items()])
    assert_same(actual, expected)


def test_daily_team_metrics(spark, odd, records, rules):
    actual = spark_rows(topic_reports.daily_team_metrics(spark, odd))
    counts = Counter()
    for r in records:
        day = r["created_ts"].date() if r["created_ts"] else None
        counts[(day, brute.team(rules[0], r["request_type"]), r["priority"])] += r["ticket_id"] is not None
    assert_same(actual, expected_rows((*k, v) for k, v in counts.items()))


def test_hourly_ticket_counts(spark, odd, records):
    actual = spark_rows(topic_reports.hourly_ticket_counts(spark, odd))
    counts = Counter((brute.floor_hour(r["created_ts"]), r["request_type"]) for r in records if r["created_ts"])
    expected = expected_rows((h, h + dt.timedelta(hours=1), t, v) for (h, t), v in counts.items())
    assert_same(actual, expected)


def test_sliding_team_load(spark, odd, records, rules):
    actual = spark_rows(topic_reports.sliding_team_load(spark, odd))
    counts = Counter()
    for r in records:
        ts = r["created_ts"]
        if ts is None:
            continue
        base = ts.replace(minute=(ts.minute // 15) * 15, second=0, microsecond=0)
        for i in range(4):
            start = base - dt.timedelta(minutes=15 * i)
            counts[(start, brute.team(rules[0], r["request_type"]))] += 1
    expected = expected_rows((s, s + dt.timedelta(hours=1), t, v) for (s, t), v in counts.items())
    assert_same(actual, expected)


def test_late_ticket_report(spark, odd, records):
    actual = spark_rows(topic_reports.late_ticket_report(spark, odd))
    expected = expected_rows(
        (*key(r), r["ticket_id"], r["customer_id"], r["created_ts"], r["timestamp"],
         (r["timestamp"] - r["created_ts"]).total_seconds())
        for r in records if r["created_ts"] and (r["timestamp"] - r["created_ts"]) > dt.timedelta(hours=1)
    )
    assert_same(actual, expected)


def test_sla_deadlines_and_schedule(spark, odd, records, rules):
    routing, sla = rules
    actual = spark_rows(topic_reports.sla_deadlines(spark, odd))
    expected = Counter()
    due = defaultdict(set)
    for r in records:
        if r["ticket_id"] is None or r["created_ts"] is None:
            continue
        h = brute.hours(sla, r["priority"])
        t = brute.team(routing, r["request_type"])
        due_at = r["created_ts"] + dt.timedelta(hours=h)
        expected[expected_rows([(*key(r), r["ticket_id"], r["priority"], t, h, r["created_ts"], due_at)]).most_common(1)[0][0]] += 1
        due[(t, brute.floor_hour(due_at))].add(r["ticket_id"])
    assert_same(actual, expected)
    schedule = spark_rows(topic_reports.team_due_schedule(spark, odd))
    assert_same(schedule, expected_rows((t, h, len(ids)) for (t, h), ids in due.items()))


def test_ingest_lag_quantiles_rank_error(spark, odd, records):
    out = topic_reports.ingest_lag_quantiles(spark, odd).collect()
    delays = defaultdict(list)
    for r in records:
        if r["created_ts"]:
            delays[(r["topic"], r["partition"])].append((r["timestamp"] - r["created_ts"]).total_seconds())
    assert len(out) == len(delays)
    for row in out:
        values = sorted(delays[(row.topic, row.partition)])
        n = len(values)
        assert row.n == n
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - est) < 1e-6]
            assert ranks and min(abs(rank - q * n) for rank in ranks) <= 0.01 * n + 1


def test_payload_field_profile(spark, odd):
    import json

    actual = spark_rows(quality_reports.payload_field_profile(spark, odd))
    counts = defaultdict(lambda: [0, 0, 0])
    for r in brute.rows(odd, "ticket_messages"):
        kind, _ = brute.kind_and_fields(r["value"])
        if kind != "object":
            continue
        for name, value in json.loads(brute.decode(r["value"])).items():
            counts[name][0] += 1
            counts[name][1] += value is None
            counts[name][2] += value is not None and not isinstance(value, str)
    assert_same(actual, expected_rows((k, *v) for k, v in counts.items()))


def test_priority_changes(spark, odd, records):
    actual = spark_rows(file_reports.priority_changes(spark, odd))
    expected = []
    for tid, recs in brute.grouped([r for r in records if r["ticket_id"] is not None], lambda r: r["ticket_id"]).items():
        recs.sort(key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
        if len({r["priority"] for r in recs}) >= 2:
            expected.append((tid, recs[0]["priority"], recs[-1]["priority"], recs[0]["timestamp"], recs[-1]["timestamp"], len(recs)))
    assert_same(actual, expected_rows(expected))


def test_distinct_ticket_metrics(spark, odd, records, rules):
    actual = spark_rows(file_reports.distinct_ticket_metrics(spark, odd))
    latest = {}
    for r in records:
        if r["ticket_id"] is None:
            continue
        order = (r["timestamp"], r["partition"], r["offset"])
        if r["ticket_id"] not in latest or order > latest[r["ticket_id"]][0]:
            latest[r["ticket_id"]] = (order, r)
    counts = Counter((r["request_type"], r["priority"], brute.team(rules[0], r["request_type"])) for _, r in latest.values())
    assert_same(actual, expected_rows((*k, v) for k, v in counts.items()))
    assert sum(counts.values()) == len(latest)


def test_customer_ticket_profile(spark, odd, records):
    actual = spark_rows(customer_reports.customer_ticket_profile(spark, odd))
    expected = []
    for cid, recs in brute.grouped([r for r in records if r["customer_id"] is not None], lambda r: r["customer_id"]).items():
        ids = {r["ticket_id"] for r in recs if r["ticket_id"] is not None}
        urgent = {r["ticket_id"] for r in recs if r["ticket_id"] is not None and r["priority"] == "URGENT"}
        times = [r["created_ts"] for r in recs if r["created_ts"]]
        expected.append((cid, len(recs), len(ids), len(urgent), min(times, default=None), max(times, default=None)))
    assert_same(actual, expected_rows(expected))


def test_top_customers(spark, odd, records):
    out = customer_reports.top_customers_by_tickets(spark, odd).collect()
    per = defaultdict(set)
    for r in records:
        if r["customer_id"] is not None and r["ticket_id"] is not None:
            per[r["customer_id"]].add(r["ticket_id"])
    ranked = sorted(((-len(v), k) for k, v in per.items()))[:20]
    assert [(r.rank, r.customer_id, r.tickets) for r in out] == [(i + 1, k, -n) for i, (n, k) in enumerate(ranked)]


def test_repeated_requests(spark, odd, records):
    actual = spark_rows(customer_reports.repeated_requests(spark, odd))
    groups = defaultdict(list)
    for r in records:
        if r["customer_id"] is None or r["ticket_id"] is None or r["request"] is None:
            continue
        norm = brute.normalize_request(r["request"])
        if norm:
            groups[(r["customer_id"], norm)].append(r)
    expected = []
    for (cid, norm), recs in groups.items():
        ids = {r["ticket_id"] for r in recs}
        if len(ids) >= 2:
            times = [r["created_ts"] for r in recs if r["created_ts"]]
            expected.append((cid, norm, len(ids), min(times, default=None), max(times, default=None)))
    assert_same(actual, expected_rows(expected))


def test_customer_ticket_bursts(spark, odd, records):
    actual = spark_rows(customer_reports.customer_ticket_bursts(spark, odd))
    gap = dt.timedelta(minutes=30)
    expected = []
    by_customer = brute.grouped([r for r in records if r["customer_id"] is not None and r["created_ts"]], lambda r: r["customer_id"])
    for cid, recs in by_customer.items():
        recs.sort(key=lambda r: r["created_ts"])
        current = []
        for r in recs:
            if current and r["created_ts"] - current[-1]["created_ts"] >= gap:
                expected.append(current)
                current = []
            current.append(r)
        expected.append(current)
    rows = [
        (s[0]["customer_id"], s[0]["created_ts"], s[-1]["created_ts"] + gap, len(s),
         len({r["ticket_id"] for r in s if r["ticket_id"] is not None}))
        for s in expected
    ]
    assert_same(actual, expected_rows(rows))


def test_escalations_batch(spark, odd, records):
    actual = spark_rows(customer_reports.customer_escalations(spark, odd))
    per = defaultdict(set)
    for r in records:
        if r["customer_id"] is not None and r["ticket_id"] is not None and r["created_ts"]:
            per[(r["customer_id"], brute.floor_hour(r["created_ts"]))].add(r["ticket_id"])
    expected = [(c, h, h + dt.timedelta(hours=1), len(v)) for (c, h), v in per.items() if len(v) >= 5]
    assert_same(actual, expected_rows(expected))


def test_approx_distinct_customers_daily(spark, odd, records):
    out = {r.created_date: r.est_customers for r in customer_reports.approx_distinct_customers_daily(spark, odd).collect()}
    exact = defaultdict(set)
    for r in records:
        if r["customer_id"] is not None and r["created_ts"]:
            exact[r["created_ts"].date()].add(r["customer_id"])
    assert set(out) == set(exact)
    for day, ids in exact.items():
        assert abs(out[day] - len(ids)) <= 0.05 * len(ids)


def test_approx_heavy_customers(spark, odd, records):
    out = {r.customer_id: r.est_records for r in customer_reports.approx_heavy_customers(spark, odd).collect()}
    counts = Counter(r["customer_id"] for r in records if r["customer_id"] is not None)
    n = sum(counts.values())
    for cid, c in counts.items():
        if c >= 0.01 * n:
            assert cid in out
    for cid, est in out.items():
        assert counts[cid] >= 0.005 * n
        assert abs(est - counts[cid]) <= 0.001 * n


def test_cross_source_tickets(spark, odd, records):
    actual = spark_rows(file_reports.cross_source_tickets(spark, odd))
    topic = Counter(r["ticket_id"] for r in records if r["ticket_id"] is not None)
    files = Counter(r["ticket_id"] for r in brute.rows(odd, "ticket_files") if r["ticket_id"] is not None)
    expected = [(t, topic[t], files[t], topic[t] > 0 and files[t] > 0) for t in set(topic) | set(files)]
    assert_same(actual, expected_rows(expected))
