"""Run one ticketflow job over a folder of ticket tables and write its result.

    python -m ticketflow.cli topic_ticket_metrics --root /data/tickets --output /data/reports/metrics

The result is written as Parquet (or JSON / CSV with ``--format``), replacing
nothing: the output folder must not exist yet. Streaming jobs run with the
``availableNow`` trigger over the records present, keeping their checkpoints
under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job by name."""
    from ticketflow.plans import backfill, customer_reports, file_reports, quality_reports, ticket_reports, topic_reports
    from ticketflow.streaming import jobs as stream_jobs

    modules = (topic_reports, quality_reports, file_reports, customer_reports, ticket_reports, backfill, stream_jobs)
    names = {
        "decode_payloads", "parse_ticket_payloads", "ticket_event_times", "topic_ticket_metrics",
        "ticket_metrics_rollup", "daily_team_metrics", "hourly_ticket_counts", "sliding_team_load",
        "rule_misses", "late_ticket_report", "ingest_lag_quantiles", "sla_deadlines", "team_due_schedule",
        "validate_ticket_messages", "validation_error_summary", "duplicate_ticket_ids", "key_payload_mismatch",
        "payload_field_profile", "quarantine_ticket_messages", "validate_ticket_files", "duplicate_file_ticket_ids",
        "batch_enrich_ticket_files", "file_ticket_metrics", "publish_tickets_to_topic", "cross_source_tickets",
        "delivery_reconciliation", "send_error_summary", "topic_partition_stats", "dedupe_retried_messages",
        "priority_changes", "distinct_ticket_metrics", "customer_ticket_profile", "top_customers_by_tickets",
        "repeated_requests", "customer_ticket_bursts", "approx_distinct_customers_daily", "infer_request_type",
        "sla_breaches", "daily_backlog", "routing_outcomes", "consolidate_tickets", "ticket_history",
        "backfill_time_range", "stream_tickets_to_json", "stream_tickets_to_parquet", "stream_ticket_metrics",
        "upsert_ticket_state", "urgent_ticket_alerts", "publish_enriched_tickets", "customer_escalation_alerts",
        "stream_windowed_counts_watermark", "approx_heavy_customers", "stream_open_tickets", "stream_unique_tickets",
        "erase_customer_tickets", "replay_quarantined_tickets",
    }
    found: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module in modules:
        for name in names:
            if hasattr(module, name):
                found[name] = getattr(module, name)
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run a ticketflow job and write its result.")
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("--root", required=True, help="folder holding the ticket tables")
    parser.add_argument("--output", required=True, help="new folder for the result")
    parser.add_argument("--format", default="parquet", choices=("parquet", "json", "csv"))
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"ticketflow-{args.job}").getOrCreate()
    result = jobs()[args.job](spark, args.root)
    result.write.mode("errorifexists").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
