"""Reports on whole tickets against plain-Python versions, on odd data and on rows made up for the tests."""

import datetime as dt
from collections import Counter, defaultdict

import brute
import pytest
from helpers import assert_same, expected_rows, spark_rows
from ticketflow.model import STATUS_CHANGE_SCHEMA
from ticketflow.operators import lifecycle
from ticketflow.plans import ticket_reports

UTC = dt.timezone.utc
TICKETS = "ticket_id string, request_type string, support_team string, sla_hours int, created_ts timestamp"


def utc(value):
    return value if value is None or value.tzinfo else value.replace(tzinfo=UTC)


def current_tickets(root):
    routing, sla = brute.rules(root)
    records = [r for r in brute.parsed_messages(root) if r["ticket_id"] is not None]
    for group in brute.grouped(records, lambda r: r["ticket_id"]).values():
        r = max(group, key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
        yield r | {"support_team": brute.team(routing, r["request_type"]), "sla_hours": brute.hours(sla, r["priority"])}


def changes_by_ticket(root):
    changes = defaultdict(set)
    for c in brute.rows(root, "ticket_status_changes"):
        changes[c["ticket_id"]].add((utc(c["changed_at"]), c["change_id"], c["status"], c["support_team"]))
    return {k: sorted(v, key=lambda c: c[:2]) for k, v in changes.items()}


def is_open(changes, passed):
    seen = [c for c in changes if passed(c[0])]
    return not seen or seen[-1][2] != "RESOLVED"


@pytest.mark.parametrize("folder", ["odd", "small"])
def test_sla_breaches(spark, folder, request):
    root = request.getfixturevalue(folder)
    changes = changes_by_ticket(root)
    as_of = max(c[0] for group in changes.values() for c in group)
    teams = defaultdict(lambda: [0, 0, 0])
    for t in current_tickets(root):
        if t["created_ts"] is None:
            continue
        due, own = t["created_ts"] + dt.timedelta(hours=t["sla_hours"]), changes.get(t["ticket_id"], [])
        if due < as_of:
            for i, n in enumerate((1, is_open(own, lambda at: at <= due), is_open(own, lambda at: at <= as_of))):
                teams[t["support_team"]][i] += n
    assert teams
    assert_same(spark_rows(ticket_reports.sla_breaches(spark, root)), expected_rows((k, *v) for k, v in teams.items()))


@pytest.mark.parametrize("folder", ["odd", "small"])
def test_daily_backlog(spark, folder, request):
    root = request.getfixturevalue(folder)
    changes = changes_by_ticket(root)
    teams = defaultdict(list)
    for t in current_tickets(root):
        if t["created_ts"] is not None:
            teams[t["support_team"]].append((t["created_ts"].date(), changes.get(t["ticket_id"], [])))
    expected = []
    for team, tickets in teams.items():
        for day in {d for d, _ in tickets} | {c[0].date() for _, own in tickets for c in own}:
            expected.append((
                team, day, sum(d == day for d, _ in tickets),
                sum(any(c[0].date() == day and c[2] == "RESOLVED" for c in own) for _, own in tickets),
                sum(d <= day and is_open(own, lambda at: at.date() <= day) for d, own in tickets),
            ))
    assert_same(spark_rows(ticket_reports.daily_backlog(spark, root)), expected_rows(expected))


def test_routing_outcomes(spark, odd):
    changes, counts = changes_by_ticket(odd), Counter()
    for t in current_tickets(odd):
        resolved = [c for c in changes.get(t["ticket_id"], []) if c[2] == "RESOLVED"]
        if resolved:
            counts[(t["request_type"], t["support_team"], resolved[-1][3])] += 1
    assert counts
    assert_same(spark_rows(ticket_reports.routing_outcomes(spark, odd)), expected_rows((*k, n) for k, n in counts.items()))


def test_changes_before_creation_and_at_the_due_time(spark):
    """Made-up tickets: one resolved before it was created, one resolved exactly when due, one without changes."""
    def at(day, hour):
        return dt.datetime(2026, 3, day, hour, tzinfo=UTC)

    tickets = spark.createDataFrame([("A", "BUG", "Dev", 2, at(3, 10)), ("B", "BUG", "Dev", 2, at(3, 10)), ("C", "BUG", "Dev", 2, at(3, 10)), ("D", "BUG", "Dev", 2, None)], TICKETS)
    changes = spark.createDataFrame([(1, "A", "RESOLVED", None, at(1, 9)), (2, "B", "RESOLVED", "Dev", at(3, 12)), (3, "B", "REOPENED", "Dev", at(5, 0)), (3, "B", "REOPENED", "Dev", at(5, 0)), (4, "?", "RESOLVED", "Dev", at(9, 0))], STATUS_CHANGE_SCHEMA)
    assert_same(spark_rows(lifecycle.sla_breaches(tickets, changes)), expected_rows([("Dev", 3, 1, 2)]))
    assert lifecycle.sla_breaches(tickets, changes.limit(0)).count() == 0
    days = [(dt.date(2026, 3, 1), 0, 1, 0), (dt.date(2026, 3, 3), 3, 1, 1), (dt.date(2026, 3, 5), 0, 0, 2)]
    assert_same(spark_rows(lifecycle.daily_backlog(tickets, changes)), expected_rows(("Dev", *d) for d in days))


@pytest.mark.parametrize("folder", ["odd", "small"])
def test_ticket_history(spark, folder, request, tmp_path):
    root = request.getfixturevalue(folder)
    changes, expected = changes_by_ticket(root), []
    for t in current_tickets(root):
        own, periods = changes.get(t["ticket_id"], []), []
        for at in sorted({c[0] for c in own} | ({t["created_ts"]} - {None})):
            past = [c for c in own if c[0] <= at]
            teams = [c[3] for c in past if c[3] is not None]
            state = (past[-1][2] if past else None, teams[-1] if teams else t["support_team"])
            if not periods or periods[-1][1] != state:
                periods.append((at, state))
        ends = [at for at, _ in periods[1:]] + [None]
        expected += [(t["ticket_id"], at, end, *state) for (at, state), end in zip(periods, ends)]
    assert any(row[2] for row in expected)
    for _ in range(2):  # a rerun leaves one copy
        assert_same(spark_rows(ticket_reports.ticket_history(spark, root, str(tmp_path))), expected_rows(expected))


def test_history_of_changes_before_creation_and_at_one_instant(spark):
    at = lambda hour: dt.datetime(2026, 3, 1, hour, tzinfo=UTC)
    tickets = spark.createDataFrame(
        [("early", "BUG", "Dev", 2, at(9)), ("same", "BUG", "Dev", 2, at(9)), ("unknown", "BUG", "Dev", 2, None), ("undated", "BUG", None, 2, None)], TICKETS
    )
    rows = [
        (1, "early", "TRANSFERRED", "Ops", at(8)), (2, "early", "RESOLVED", None, at(10)), (2, "early", "RESOLVED", None, at(10)),
        (3, "same", "TRANSFERRED", "Ops", at(9)), (4, "same", "RESOLVED", None, at(9)), (5, "undated", "REOPENED", None, at(7)), (6, "other", "RESOLVED", "Ops", at(7)),
    ]
    changes = spark.createDataFrame(rows, "change_id long, ticket_id string, status string, support_team string, changed_at timestamp")
    expected = [
        ("early", at(8), at(10), "TRANSFERRED", "Ops"), ("early", at(10), None, "RESOLVED", "Ops"),
        ("same", at(9), None, "RESOLVED", "Ops"), ("undated", at(7), None, "REOPENED", None),
    ]
    assert_same(spark_rows(lifecycle.ticket_history(tickets, changes)), expected_rows(expected))


def test_consolidate_tickets(spark, odd, tmp_path):
    routing, sla = brute.rules(odd)
    clean = {"ticket_id", "customer_id", "request_type", "priority"}
    groups = defaultdict(lambda: ([], []))
    topic = sorted(brute.parsed_messages(odd), key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
    for source, rows in enumerate((topic, brute.rows(odd, "ticket_files"))):
        for r in rows:
            r = {f: r[f].strip(" ").upper() if f in clean and r[f] is not None else r[f] for f in brute.FIELDS}
            r["created_ts"] = brute.parse_created(r["created_at"])
            if r["ticket_id"] and r["ticket_id"].startswith("TCK-"):
                groups[r["ticket_id"]][source].append(r)
    expected = []
    for ticket, (records, files) in groups.items():
        def merged(field):
            held = [r[field] for r in records if r[field] is not None]
            dropped = [r[field] for r in files if r[field] is not None]
            rank = (lambda v: (-brute.hours(sla, v), v)) if field == "priority" else None
            return held[-1] if held else max(dropped, key=rank, default=None)
        values = [merged(f) for f in ("customer_id", "created_ts", "request", "request_type", "priority")]
        expected.append((ticket, *values, brute.team(routing, values[3]), brute.hours(sla, values[4]), bool(records), bool(files)))
    for _ in range(2):  # a rerun leaves one copy
        assert_same(spark_rows(ticket_reports.consolidate_tickets(spark, odd, str(tmp_path))), expected_rows(expected))
