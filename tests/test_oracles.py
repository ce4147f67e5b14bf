"""Jobs against their DuckDB statements over the same tables."""

import duckdb
import pytest

from helpers import assert_same, expected_rows, spark_rows
from ticketflow.plans import customer_reports, file_reports, quality_reports, topic_reports

TABLES = ("ticket_messages", "ticket_files", "send_log", "routing_rules", "sla_rules")

CASES = [
    (topic_reports.TOPIC_TICKET_METRICS_SQL, topic_reports.topic_ticket_metrics),
    (topic_reports.RULE_MISSES_SQL, topic_reports.rule_misses),
    (quality_reports.DUPLICATE_TICKET_IDS_SQL, quality_reports.duplicate_ticket_ids),
    (quality_reports.DUPLICATE_FILE_TICKET_IDS_SQL, quality_reports.duplicate_file_ticket_ids),
    (file_reports.FILE_TICKET_METRICS_SQL, file_reports.file_ticket_metrics),
    (file_reports.TOPIC_PARTITION_STATS_SQL, file_reports.topic_partition_stats),
    (file_reports.SEND_ERROR_SUMMARY_SQL, file_reports.send_error_summary),
    (topic_reports.DECODE_PAYLOADS_SQL, topic_reports.decode_payloads),
    (quality_reports.VALIDATE_TICKET_FILES_SQL, quality_reports.validate_ticket_files),
    (quality_reports.KEY_PAYLOAD_MISMATCH_SQL, quality_reports.key_payload_mismatch),
    (file_reports.CROSS_SOURCE_TICKETS_SQL, file_reports.cross_source_tickets),
    (file_reports.DEDUPE_RETRIED_MESSAGES_SQL, file_reports.dedupe_retried_messages),
    (file_reports.PRIORITY_CHANGES_SQL, file_reports.priority_changes),
    (file_reports.DELIVERY_RECONCILIATION_SQL, file_reports.delivery_reconciliation),
    (customer_reports.TOP_CUSTOMERS_BY_TICKETS_SQL, customer_reports.top_customers_by_tickets),
]


def duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


@pytest.mark.parametrize("sql, job", CASES, ids=[job.__name__ for _, job in CASES])
@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_job_matches_duckdb(spark, data_dir, which, sql, job):
    root = f"{data_dir}/{which}"
    df = job(spark, root)
    expected = expected_rows(duck(root).execute(sql).fetchall())
    assert_same(spark_rows(df), expected)
