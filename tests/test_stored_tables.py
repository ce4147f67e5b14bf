"""Stored tables and the streams that write them, against plain Python, with jobs that stop half way."""

import datetime as dt
import json
import random
import re

import pytest
from pyspark.sql import functions as F

import brute
from helpers import norm, spark_rows
from ticketflow.model import MESSAGE_SCHEMA, STATUS_CHANGE_SCHEMA
from ticketflow.operators.parse import parse_messages
from ticketflow.operators.versions import dedupe_copies
from ticketflow.session import new_run_folder
from ticketflow.sources import file_topic_stream, read_routing_rules, read_sla_rules, read_ticket_messages
from ticketflow.streaming import jobs, open_tickets, pipeline, records, tables
from ticketflow.streaming.tables import StoredTable, merge_rows, pack, replace_where

UTC = dt.timezone.utc
SCHEMA = "id long, text string"


def new_table(spark, name):
    return StoredTable(spark, new_run_folder(spark, f"test_{name}"), spark.createDataFrame([], SCHEMA).schema)


def rows_of(table):
    return sorted(map(tuple, table.read().collect()))


def stored_rows(spark, table):
    """The rows of every Parquet file below the table's folder, in force or not."""
    return spark.read.schema(table.schema).option("recursiveFileLookup", "true").parquet(f"{table.path}/parts")


class Stopped(Exception):
    pass


def stopping(monkeypatch, method):
    def stop(*args, **kwargs):
        raise Stopped

    monkeypatch.setattr(StoredTable, method, stop)


# Stored tables -----------------------------------------------------------------

def test_merge_keeps_one_row_per_key_and_rewrites_few_parts(spark):
    table, expected, draw = new_table(spark, "merge"), {}, random.Random(3)
    for turn in range(5):
        changed = {draw.randrange(3000): None if draw.random() < 0.2 else f"{turn}" for _ in range(1000 if turn < 3 else 2)}
        before = {part["name"] for part in table.parts()}
        merge_rows(table, spark.createDataFrame(list(changed.items()), SCHEMA), ["id"], F.col("text").isNotNull(), part_rows=100)
        expected = {k: v for k, v in (expected | changed).items() if v is not None}
        assert rows_of(table) == sorted(expected.items())
        parts = table.parts()
        assert sum(part["rows"] for part in parts) == len(expected)
        if turn >= 3:
            assert len(before - {part["name"] for part in parts}) <= 2 < len(parts) // 4
    merge_rows(table, spark.createDataFrame([(k, None) for k in expected], SCHEMA), ["id"], F.lit(False), part_rows=100)
    assert rows_of(table) == []
    merge_rows(table, spark.createDataFrame([(5, "again")], SCHEMA), ["id"], part_rows=100)
    assert rows_of(table) == [(5, "again")]


@pytest.mark.parametrize("method", ["write", "commit", "sweep"])
def test_a_merge_that_stops_half_way_loses_nothing(spark, monkeypatch, method):
    table = new_table(spark, "stopped_merge")
    merge_rows(table, spark.createDataFrame([(i, "old") for i in range(50)], SCHEMA), ["id"], part_rows=10)
    changed = spark.createDataFrame([(i, "new") for i in range(5)], SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        stopping(patch, method)
        merge_rows(table, changed, ["id"], part_rows=10)
    assert rows_of(table) == [(i, "old") for i in range(50)]
    merge_rows(table, changed, ["id"], part_rows=10)
    assert rows_of(table) == [(i, "new" if i < 5 else "old") for i in range(50)]


def test_of_two_jobs_that_replace_the_same_part_the_second_fails(spark):
    table = new_table(spark, "two_jobs")
    table.commit(table.write(spark.createDataFrame([(1, "a")], SCHEMA)))
    part, other = table.parts(), StoredTable(spark, table.path, table.schema)
    other.commit(other.write(spark.createDataFrame([(2, "b")], SCHEMA)))
    table.commit(table.write(spark.createDataFrame([(1, "c")], SCHEMA)), part)
    with pytest.raises(RuntimeError, match="first"):
        other.commit(other.write(spark.createDataFrame([(1, "d")], SCHEMA)), part)
    assert rows_of(table) == [(1, "c"), (2, "b")]


def test_only_files_of_this_process_are_deleted(spark, monkeypatch):
    table = new_table(spark, "earlier_run")
    table.commit(table.write(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA)))
    monkeypatch.setattr(tables, "_written", set())  # as after a restart
    old = table.parts()[0]["name"]
    replace_where(table, spark.createDataFrame([(1,)], "id long"), ["id"])
    assert rows_of(table) == [(2, "b")]
    assert table.sweep() == [f"{table.path}/parts/{old}"]
    assert spark.read.parquet(table.sweep()[0]).count() == 2


@pytest.mark.parametrize("method", [None, "commit", "sweep"])
def test_packing_keeps_rows_and_leaves_few_files(spark, monkeypatch, method):
    table = new_table(spark, "pack")
    for i in range(12):
        table.append_batch(spark.createDataFrame([(i * 1000 + k, f"{random.Random(i * 1000 + k).random()}") for k in range(1000)], SCHEMA).coalesce(1), "s", i)
    table.append_batch(spark.createDataFrame([(1, "replayed")], SCHEMA), "s", 11)
    expected, target = rows_of(table), 60_000
    if method:
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            stopping(patch, method)
            pack(table, target)
            table.sweep()
        assert rows_of(table) == expected
    pack(table, target)
    table.sweep()
    sizes = [size for part in table.parts() for size in part["files"]]
    assert rows_of(table) == expected and len(expected) == 12_000
    assert sum(2 * size < target for size in sizes) <= 1 and max(sizes) <= 2 * target and len(sizes) < 12
    version = table.version()
    pack(table, target)
    assert table.version() == version
    if method != "commit":  # one that stopped before the switch leaves its unused files
        assert stored_rows(spark, table).count() == 12_000


# Open tickets --------------------------------------------------------------------

def expected_open(root):
    routing, sla = brute.rules(root)
    latest = {}
    for r in brute.parsed_messages(root):
        if r["ticket_id"] is not None:
            at = (r["timestamp"], r["partition"], r["offset"])
            latest[r["ticket_id"]] = max(latest.get(r["ticket_id"], (at, r)), (at, r), key=lambda pair: pair[0])
    changes = brute.grouped({tuple(c.items()): c for c in brute.rows(root, "ticket_status_changes")}.values(), lambda c: c["ticket_id"])
    found = []
    for ticket_id, (_, r) in latest.items():
        own = sorted(changes.get(ticket_id, []), key=lambda c: (c["changed_at"], c["change_id"]))
        if own and own[-1]["status"] == "RESOLVED":
            continue
        teams = [c["support_team"] for c in own if c["support_team"] is not None]
        due = r["created_ts"] and r["created_ts"] + dt.timedelta(hours=brute.hours(sla, r["priority"]))
        found.append((ticket_id, r["customer_id"], r["priority"], teams[-1] if teams else brute.team(routing, r["request_type"]), norm(due),
                      own[-1]["status"] if own else None, norm(own[-1]["changed_at"]) if own else None))
    return sorted(found, key=str)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_open_tickets_equal_the_tables(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert sorted(spark_rows(jobs.stream_open_tickets(spark, root)).elements(), key=str) == expected_open(root)


@pytest.mark.parametrize("seed", [1, 2])
def test_open_tickets_in_any_order_and_after_restarts(spark, small, seed):
    run = new_run_folder(spark, "test_open_tickets")
    routing, sla = read_routing_rules(spark, small), read_sla_rules(spark, small)
    pieces = [(table, i) for table in ("ticket_messages", "ticket_status_changes") for i in range(3)]
    random.Random(seed).shuffle(pieces)
    for name, schema in (("ticket_messages", MESSAGE_SCHEMA), ("ticket_status_changes", STATUS_CHANGE_SCHEMA)):
        spark.createDataFrame([], schema).write.parquet(f"{run}/{name}")
    for at, (name, i) in enumerate(pieces):
        rows = spark.read.parquet(f"{small}/{name}.parquet")
        rows.where(F.pmod(F.xxhash64(*rows.columns, F.lit(seed)), F.lit(3)) == i).coalesce(1).write.mode("append").parquet(f"{run}/{name}")
        if at % 2:
            parsed = parse_messages(file_topic_stream(spark, f"{run}/ticket_messages", max_files_per_trigger=1), keep=("timestamp",))
            changes = spark.readStream.schema(STATUS_CHANGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{run}/ticket_status_changes")
            query = open_tickets.start_open_tickets(parsed, changes, routing, sla, f"{run}/out", trigger=pipeline.AVAILABLE_NOW, part_rows=100)
            pipeline.await_all(spark, [query])
    assert sorted(spark_rows(open_tickets.read_open_tickets(spark, f"{run}/out")).elements(), key=str) == expected_open(small)


# Erasing a customer --------------------------------------------------------------

def expected_kept(root, customer):
    rows = brute.parsed_messages(root)
    own = [r for r in rows if r["customer_id"] is not None and re.fullmatch(rf"[^0-9]*{customer}", r["customer_id"].strip(" "))]
    tickets = {r["ticket_id"] for r in own} - {None}
    gone = {(r["partition"], r["offset"]) for r in own}
    return sorted((r["partition"], r["offset"]) for r in rows if r["ticket_id"] not in tickets and (r["partition"], r["offset"]) not in gone)


def positions(df):
    return sorted((r.partition, r.offset) for r in df.select("partition", "offset").collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_erasing_a_customer_leaves_all_other_records(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    kept = jobs.erase_customer_tickets(spark, root)
    assert positions(kept) == expected_kept(root, 7310)
    assert positions(kept) != positions(read_ticket_messages(spark, root))


def test_customer_numbers_with_and_without_a_prefix(spark):
    ids = ["CUST-7310", " CUST-7310 ", "c-7310", "7310", "CUST-17310", "CUST-73100", "7-7310", "", None, "\t7310\n"]
    rows = spark.createDataFrame([(i,) for i in ids], "id string").select(records.names_customer(F.col("id"), 7310)).collect()
    assert [r[0] for r in rows] == [True] * 4 + [False] * 5 + [False]


@pytest.mark.parametrize("method", ["write", "commit", "sweep"])
def test_an_erasure_that_stops_half_way_can_be_run_again(spark, small, monkeypatch, method):
    run = new_run_folder(spark, "test_erase")
    read_ticket_messages(spark, small).repartition(4).write.parquet(f"{run}/arrivals")
    stream = file_topic_stream(spark, f"{run}/arrivals", max_files_per_trigger=1)
    query = records.start_records(stream, read_routing_rules(spark, small), read_sla_rules(spark, small), run, trigger=pipeline.AVAILABLE_NOW)
    pipeline.await_all(spark, [query])
    table = records.records_table(spark, run)
    before, kept = positions(table.read()), expected_kept(small, 7310)
    stamps = spark_rows(table.read())
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        stopping(patch, method)
        records.erase_customer(table, 7310)
    assert positions(table.read()) == (kept if method == "sweep" else before)
    records.erase_customer(table, 7310)
    version = table.version()[1]["parts"]
    records.erase_customer(table, 7310)
    assert table.version()[1]["parts"] == version
    assert positions(table.read()) == kept and not spark_rows(table.read()) - stamps
    assert set(positions(stored_rows(spark, table))) == set(kept)


# Re-delivered records --------------------------------------------------------------

def expected_unique(rows, horizon):
    last, kept = {}, []
    for r in sorted(rows, key=lambda r: (r["timestamp"], r["partition"], r["offset"])):
        mark = (r["key"], r["value"])
        if r["value"] is None or mark not in last or (horizon is not None and r["timestamp"] - last[mark] > dt.timedelta(seconds=horizon)):
            kept.append((r["partition"], r["offset"]))
        last[mark] = r["timestamp"]
    return sorted(kept)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_unique_tickets_of_the_tables(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert positions(jobs.stream_unique_tickets(spark, root)) == expected_unique(brute.rows(root, "ticket_messages"), 3600)
    endless = positions(jobs.stream_unique_tickets(spark, root, None))
    assert endless == positions(dedupe_copies(read_ticket_messages(spark, root)))


def test_copies_are_dropped_across_micro_batches_and_old_state_is_released(spark, small):
    # Made-up records: few distinct values, sent again after pauses around the horizon of 60 seconds.
    draw, at, rows = random.Random(5), dt.datetime(2026, 3, 1, tzinfo=UTC), []
    for i in range(400):
        at += dt.timedelta(seconds=draw.choice([0, 1, 5, 20]))
        value = draw.choice([None, *[json.dumps({"ticket_id": f"TCK-{k}"}).encode() for k in range(12)]])
        rows.append((draw.choice([None, b"", b"k"]), value, "t", i % 3, i, at, 0))
    run = new_run_folder(spark, "test_unique")
    for start in range(0, 400, 80):
        spark.createDataFrame(rows[start : start + 80], MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{run}/arrivals")
        stream = file_topic_stream(spark, f"{run}/arrivals")
        query = records.start_unique_records(stream, read_routing_rules(spark, small), read_sla_rules(spark, small), run, 60, trigger=pipeline.AVAILABLE_NOW)
        pipeline.await_all(spark, [query])
    names = MESSAGE_SCHEMA.fieldNames()
    assert positions(records.records_table(spark, run).read()) == expected_unique([dict(zip(names, r)) for r in rows], 60)
    seen = StoredTable(spark, f"{run}/seen", records._SEEN_SCHEMA)
    assert len(seen.parts()) == 2
    newest = {norm(r.timestamp) for r in seen.read(seen.parts()[-1:]).collect()}
    assert min(newest) >= norm(at) - 60_000_000
