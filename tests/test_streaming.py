"""Streaming jobs on staged record files: stream equals batch, restarts, failures."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import spark_rows
from ticketflow.model import TICKET_FIELDS
from ticketflow.operators import customers, metrics, parse
from ticketflow.operators.enrich import enrich
from ticketflow.plans import file_reports, topic_reports
from ticketflow.session import new_run_folder
from ticketflow.sources import file_topic_stream, read_routing_rules, read_sla_rules, read_ticket_messages
from ticketflow.streaming import jobs, pipeline, stateful


@pytest.fixture(scope="module")
def staged(spark, small):
    """The small topic table split into three files by offset order, in a new folder."""
    folder = new_run_folder(spark, "test_staged_records")
    records = read_ticket_messages(spark, small)
    ordered = records.withColumn("_third", F.ntile(3).over(Window.orderBy("timestamp", "partition", "offset")))
    for third in (1, 2, 3):
        ordered.where(F.col("_third") == third).drop("_third").coalesce(1).write.parquet(f"{folder}/part{third}")
    return folder


def stage(spark, staged, folder, parts):
    for part in parts:
        spark.read.parquet(f"{staged}/part{part}").write.mode("append").parquet(folder)


def batch_enriched(spark, small):
    parsed = parse.parse_messages(read_ticket_messages(spark, small), keep=()).select(*TICKET_FIELDS)
    return enrich(parsed, read_routing_rules(spark, small), read_sla_rules(spark, small))


def test_stream_equals_batch_and_restart_adds_nothing(spark, small, staged):
    run = new_run_folder(spark, "test_stream_restart")
    arrivals, output = f"{run}/arrivals", f"{run}/out"
    routing, sla = read_routing_rules(spark, small), read_sla_rules(spark, small)

    def run_once():
        stream = file_topic_stream(spark, arrivals, max_files_per_trigger=1)
        pipeline.run_processor(spark, stream, routing, sla, output, parquet=True, console=False,
                               trigger=pipeline.AVAILABLE_NOW)

    stage(spark, staged, arrivals, [1, 2])
    run_once()
    stage(spark, staged, arrivals, [3])
    run_once()
    run_once()
    expected = spark_rows(batch_enriched(spark, small).drop("processed_at"))
    assert spark_rows(pipeline.read_json_output(spark, output).drop("processed_at")) == expected
    assert spark_rows(pipeline.read_parquet_output(spark, output).drop("processed_at")) == expected
    assert pipeline.read_json_output(spark, output).where(F.col("processed_at").isNull()).count() == 0


def test_failing_sink_stops_every_query(spark, small, staged):
    run = new_run_folder(spark, "test_sink_failure")
    stage(spark, staged, f"{run}/arrivals", [1])
    stream = pipeline.enriched_tickets(file_topic_stream(spark, f"{run}/arrivals"), read_routing_rules(spark, small),
                                       read_sla_rules(spark, small))
    good = pipeline.start_sinks(stream, f"{run}/out", console=False)

    def explode(batch, batch_id):
        raise RuntimeError("sink down")

    bad = stream.writeStream.option("checkpointLocation", f"{run}/bad_checkpoint").foreachBatch(explode).start()
    with pytest.raises(Exception):
        pipeline.await_all(spark, good + [bad], timeout_seconds=120)
    assert not any(q.isActive for q in spark.streams.active)


def test_metrics_snapshot_equals_batch_after_restart(spark, small, staged):
    run = new_run_folder(spark, "test_metrics")
    arrivals = f"{run}/arrivals"
    routing, sla = read_routing_rules(spark, small), read_sla_rules(spark, small)

    def run_once():
        enriched = pipeline.enriched_tickets(file_topic_stream(spark, arrivals, max_files_per_trigger=1), routing, sla)
        q = stateful.start_metrics_snapshots(enriched, f"{run}/out", trigger=pipeline.AVAILABLE_NOW)
        pipeline.await_all(spark, [q])

    stage(spark, staged, arrivals, [1])
    run_once()
    stage(spark, staged, arrivals, [2, 3])
    run_once()
    expected = spark_rows(metrics.ticket_metrics(batch_enriched(spark, small)))
    assert spark_rows(stateful.read_metrics_snapshot(spark, f"{run}/out")) == expected
    assert spark.read.parquet(f"{run}/out/metrics").select("batch").distinct().count() == 2


def test_ticket_state_matches_batch_whatever_the_split(spark, small, staged):
    run = new_run_folder(spark, "test_state")
    arrivals = f"{run}/arrivals"
    routing, sla = read_routing_rules(spark, small), read_sla_rules(spark, small)
    for parts in ([1], [2, 3]):
        stage(spark, staged, arrivals, parts)
        parsed = parse.parse_messages(file_topic_stream(spark, arrivals, max_files_per_trigger=1), keep=("timestamp",))
        q = stateful.start_ticket_state(parsed, routing, sla, f"{run}/out", trigger=pipeline.AVAILABLE_NOW)
        pipeline.await_all(spark, [q])
    expected = spark_rows(file_reports.latest_ticket_state(spark, small))
    assert spark_rows(stateful.read_ticket_state(spark, f"{run}/out")) == expected
    stored = stateful.read_ticket_state(spark, f"{run}/out")
    assert stored.count() == stored.select("ticket_id").distinct().count() == len(expected)


def test_escalation_alerts_match_batch(spark, medium):
    from ticketflow.streaming import jobs

    streamed = spark_rows(jobs.customer_escalation_alerts(spark, medium))
    timed = parse.with_event_times(parse.parse_messages(read_ticket_messages(spark, medium), keep=("timestamp",)))
    assert streamed == spark_rows(customers.hourly_customer_tickets(timed))


def test_urgent_alerts_match_batch(spark, small):
    from ticketflow.streaming import jobs

    streamed = jobs.urgent_ticket_alerts(spark, small)
    assert streamed.where(F.col("sla_hours") != 2).count() == 0
    assert spark_rows(streamed.drop("processed_at")) == spark_rows(topic_reports.urgent_tickets(spark, small).drop("processed_at"))


def test_published_records_parse_back(spark, small):
    from ticketflow.streaming import jobs

    records = jobs.publish_enriched_tickets(spark, small)
    assert records.count() == read_ticket_messages(spark, small).count()
    schema = "ticket_id string, customer_id string, created_at string, request string, request_type string, " \
             "priority string, support_team string, sla_hours int, processed_at string"
    parsed = records.select(F.from_json(F.col("value").cast("string"), schema).alias("v")).select("v.*")
    assert parsed.where(F.col("processed_at").isNull() | ~F.col("processed_at").rlike(r"[+-]\d{2}:\d{2}$|Z$")).count() == 0
    assert spark_rows(parsed.drop("processed_at")) == spark_rows(batch_enriched(spark, small).drop("processed_at"))


def test_heavy_hitters_over_a_stream_keep_their_bounds(spark, small, staged):
    from collections import Counter

    import brute

    run = new_run_folder(spark, "test_heavy_stream")
    arrivals = f"{run}/arrivals"
    capacity = 60
    for parts in ([1], [2], [3]):
        stage(spark, staged, arrivals, parts)
        parsed = parse.parse_messages(file_topic_stream(spark, arrivals, max_files_per_trigger=1), keep=())
        q = stateful.start_heavy_hitter_summary(parsed, "customer_id", f"{run}/out", capacity, trigger=pipeline.AVAILABLE_NOW)
        pipeline.await_all(spark, [q])
    out = {r.customer_id: r.est_records for r in stateful.read_heavy_hitters(spark, f"{run}/out", "customer_id", 0.01, capacity).collect()}
    counts = Counter(r["customer_id"] for r in brute.parsed_messages(small) if r["customer_id"] is not None)
    n = sum(counts.values())
    for cid, c in counts.items():
        if c >= 0.01 * n:
            assert cid in out
    for cid, est in out.items():
        assert counts[cid] - n / (capacity + 1) <= est <= counts[cid]


@pytest.mark.parametrize("dated_ahead", [False, True])
def test_closed_hours_emit_once_and_drop_late_records(spark, dated_ahead):
    import datetime as dt
    import json

    from ticketflow.model import MESSAGE_SCHEMA

    utc = dt.timezone.utc
    run = new_run_folder(spark, "test_watermark")
    arrivals = f"{run}/arrivals"

    def batch(offset, created):
        # Made-up tickets, one per creation time.
        rows = []
        for i, ts in enumerate(created):
            value = json.dumps({"ticket_id": f"TCK-{offset + i}", "created_at": ts.isoformat(), "request_type": "BUG"})
            sent = min(ts, h + dt.timedelta(minutes=20)) if ts.year == 2099 else ts + dt.timedelta(seconds=5)
            rows.append((None, value.encode(), "t", 0, offset + i, sent, 0))
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(arrivals)

    def run_once():
        timed = parse.with_event_times(parse.parse_messages(file_topic_stream(spark, arrivals, max_files_per_trigger=1),
                                                            keep=("timestamp",)))
        q = stateful.start_closed_hour_counts(timed, f"{run}/out", watermark="1 hour", trigger=pipeline.AVAILABLE_NOW)
        pipeline.await_all(spark, [q])

    h = dt.datetime(2026, 3, 1, 10, tzinfo=utc)
    future = [dt.datetime(2099, 1, 1, 7, tzinfo=utc)] if dated_ahead else []
    batch(0, [h + dt.timedelta(minutes=5), *future])
    run_once()
    batch(5, [h + dt.timedelta(minutes=50)])
    run_once()
    batch(10, [h + dt.timedelta(hours=3)])  # moves the watermark to 12:00
    run_once()
    batch(20, [h + dt.timedelta(minutes=30), h + dt.timedelta(hours=3, minutes=10)])  # 10:30 is now too late
    run_once()
    out = {(r.window_start.hour, r.request_type): r.records for r in stateful.read_closed_hour_counts(spark, f"{run}/out").collect()}
    assert out == {(10, "BUG"): 2} | ({(7, "BUG"): 1} if dated_ahead else {})


def test_console_sink_reports_every_record(spark, small, staged):
    from ticketflow.streaming import sinks

    run = new_run_folder(spark, "test_console")
    stage(spark, staged, f"{run}/arrivals", [1, 2, 3])
    stream = pipeline.enriched_tickets(file_topic_stream(spark, f"{run}/arrivals"), read_routing_rules(spark, small),
                                       read_sla_rules(spark, small))
    query = sinks.console_sink(stream, trigger=pipeline.AVAILABLE_NOW, num_rows=3)
    pipeline.await_all(spark, [query])
    seen = sum(p["numInputRows"] for p in query.recentProgress)
    assert seen == read_ticket_messages(spark, small).count()


def test_console_sink_sends_few_rows_to_the_driver(spark, medium, capsys):
    from ticketflow.streaming import sinks

    stream = pipeline.enriched_tickets(jobs.topic_records(spark, medium), read_routing_rules(spark, medium), read_sla_rules(spark, medium))
    conf = spark.sparkContext._jsc.sc().conf()
    before = conf.get("spark.driver.maxResultSize", "1g")
    conf.set("spark.driver.maxResultSize", "500k")  # the topic's rows take some megabytes
    try:
        query = sinks.console_sink(stream, trigger=pipeline.AVAILABLE_NOW, num_rows=3)
        pipeline.await_all(spark, [query])
    finally:
        conf.set("spark.driver.maxResultSize", before)
    printed = capsys.readouterr().out
    assert "Batch: 0" in printed and printed.count("|TCK-") == 3 and "only showing top 3 rows" in printed
    assert sum(p["numInputRows"] for p in query.recentProgress) == read_ticket_messages(spark, medium).count()


def test_escalations_across_restarts_include_late_records(spark, medium):
    run = new_run_folder(spark, "test_escalation_restarts")
    arrivals = f"{run}/arrivals"
    records = read_ticket_messages(spark, medium)
    thirds = records.withColumn("_third", F.ntile(3).over(Window.orderBy("timestamp", "partition", "offset")))
    for third in (1, 2, 3):
        thirds.where(F.col("_third") == third).drop("_third").coalesce(1).write.mode("append").parquet(arrivals)
        timed = parse.with_event_times(parse.parse_messages(file_topic_stream(spark, arrivals, max_files_per_trigger=1),
                                                            keep=("timestamp",)))
        q = stateful.start_escalation_alerts(timed, f"{run}/out", trigger=pipeline.AVAILABLE_NOW)
        pipeline.await_all(spark, [q])
    streamed = spark_rows(stateful.read_escalation_alerts(spark, f"{run}/out"))
    timed = parse.with_event_times(parse.parse_messages(records, keep=("timestamp",)))
    assert streamed == spark_rows(customers.hourly_customer_tickets(timed))


def test_main_job_on_odd_tables_equals_batch(spark, odd):
    from ticketflow.streaming import jobs

    streamed = jobs.stream_tickets_to_json(spark, odd)
    assert streamed.where(F.col("processed_at").isNull()).count() == 0
    assert spark_rows(streamed.drop("processed_at")) == spark_rows(batch_enriched(spark, odd).drop("processed_at"))


def test_jobs_read_a_topic_table_of_several_files(spark, small, tmp_path):
    root = str(tmp_path)
    whole = spark.read.parquet(f"{small}/ticket_messages.parquet")
    whole.repartition(3).write.parquet(f"{root}/ticket_messages.parquet")
    for rules in ("routing_rules", "sla_rules"):
        spark.read.parquet(f"{small}/{rules}.parquet").write.parquet(f"{root}/{rules}.parquet")
    assert jobs.stream_tickets_to_parquet(spark, root).count() == whole.count()
    for job in (jobs.stream_ticket_metrics, jobs.approx_heavy_customers, jobs.urgent_ticket_alerts):
        columns = [c for c in job(spark, small).columns if c != "processed_at"]
        assert spark_rows(job(spark, root), columns) == spark_rows(job(spark, small), columns)
