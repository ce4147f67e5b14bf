"""Contract checks over topic records and file drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T

from ticketflow.functions.validation import field_error_codes
from ticketflow.model import ENRICHED_SCHEMA, MESSAGE_SCHEMA, RECORD_KEY, TICKET_FIELDS
from ticketflow.operators import parse, quality
from ticketflow.operators.enrich import enrich
from ticketflow.session import new_run_folder
from ticketflow.sources import read_routing_rules, read_sla_rules, read_ticket_files, read_ticket_messages
from ticketflow.streaming.tables import StoredTable

_VALID_COLUMNS = (*RECORD_KEY, *TICKET_FIELDS, "support_team", "sla_hours", "processed_at")
_SPLIT_SCHEMA = T.StructType(
    [field for field in MESSAGE_SCHEMA.fields if field.name in RECORD_KEY]
    + list(ENRICHED_SCHEMA.fields)
    + [T.StructField("payload", T.StringType(), True), T.StructField("errors", T.ArrayType(T.StringType(), True), True)]
)


# DuckDB statement of the repeated topic ticket ids.
DUPLICATE_TICKET_IDS_SQL = """
WITH ids AS (
  SELECT CASE WHEN json_valid(p) AND json_type(p) = 'OBJECT' THEN json_extract_string(p, '$.ticket_id') END AS ticket_id
  FROM (SELECT decode(value) AS p FROM ticket_messages)
)
SELECT ticket_id, count(*) AS occurrences FROM ids
WHERE ticket_id IS NOT NULL GROUP BY ticket_id HAVING count(*) > 1
"""

# DuckDB statement of the repeated file ticket ids.
DUPLICATE_FILE_TICKET_IDS_SQL = """
SELECT ticket_id, count(*) AS occurrences FROM ticket_files
WHERE ticket_id IS NOT NULL GROUP BY ticket_id HAVING count(*) > 1
"""


# DuckDB statement of the file-row checks: codes in contract order.
VALIDATE_TICKET_FILES_SQL = """
SELECT ticket_id, customer_id, created_at, request, request_type, priority, errors, len(errors) = 0 AS valid
FROM (
  SELECT *, list_filter([
    CASE WHEN ticket_id IS NULL THEN 'missing_ticket_id' END,
    CASE WHEN customer_id IS NULL THEN 'missing_customer_id' END,
    CASE WHEN created_at IS NULL THEN 'missing_created_at' END,
    CASE WHEN request IS NULL THEN 'missing_request' END,
    CASE WHEN request_type IS NULL THEN 'missing_request_type' END,
    CASE WHEN priority IS NULL THEN 'missing_priority' END,
    CASE WHEN NOT starts_with(ticket_id, 'TCK-') THEN 'bad_ticket_id' END,
    CASE WHEN NOT starts_with(customer_id, 'CUST-') THEN 'bad_customer_id' END,
    CASE WHEN request_type NOT IN ('TECHNICAL', 'BILLING', 'BUG', 'FEATURE_REQUEST', 'GENERAL') THEN 'unknown_request_type' END,
    CASE WHEN priority NOT IN ('LOW', 'MEDIUM', 'HIGH', 'URGENT') THEN 'unknown_priority' END,
    CASE WHEN request = '' THEN 'empty_request' END
  ], lambda code: code IS NOT NULL) AS errors
  FROM ticket_files
)
"""

# DuckDB statement of records whose key differs from the payload's ticket id.
KEY_PAYLOAD_MISMATCH_SQL = """
SELECT topic, "partition", "offset", message_key, ticket_id
FROM (
  SELECT topic, "partition", "offset", decode(key) AS message_key,
         CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              THEN json_extract_string(decode(value), '$.ticket_id') END AS ticket_id
  FROM ticket_messages
)
WHERE message_key IS DISTINCT FROM ticket_id
"""


def validated_messages(spark: SparkSession, root: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return quality.validate_messages(parse.parse_messages(read_ticket_messages(spark, root), keep=keep))


def validate_ticket_messages(spark: SparkSession, root: str) -> DataFrame:
    """Error codes of every topic record under the ticket contract."""
    return validated_messages(spark, root).select(*RECORD_KEY, "errors", "valid")


def validation_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Topic records per error code, with the number of valid records."""
    return quality.error_summary(validated_messages(spark, root))


def duplicate_ticket_ids(spark: SparkSession, root: str) -> DataFrame:
    """Parsed ticket ids carried by more than one topic record."""
    parsed = parse.parse_messages(read_ticket_messages(spark, root), keep=())
    return quality.repeated_ids(parsed)


def key_payload_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Records whose message key does not name the ticket in the payload."""
    parsed = parse.parse_messages(read_ticket_messages(spark, root), keep=("key",))
    return quality.key_payload_mismatch(parsed)


def payload_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Top-level JSON members of topic payloads: presence, nulls and non-string values."""
    parsed = parse.parse_messages(read_ticket_messages(spark, root), keep=())
    return quality.payload_field_profile(parsed)


def quarantine_table(spark: SparkSession, path: str) -> StoredTable:
    """The stored table of valid and rejected records in the folder ``path``."""
    return StoredTable(spark, path, _SPLIT_SCHEMA)


def write_quarantine_split(records: DataFrame, routing: DataFrame, sla: DataFrame, table: StoredTable) -> None:
    """Write every record once: valid ones enriched, rejected ones with payload and codes.

    The input is parsed once, and both outcomes come into force in one step, in
    place of what the table held.
    """
    validated = quality.validate_messages(parse.parse_messages(records, keep=()))
    rows = enrich(validated, routing, sla).withColumns(
        {"payload": F.when(~F.col("valid"), F.col("payload")), "rejected": (~F.col("valid")).cast("int")}
    )
    before = table.parts()
    table.commit(table.write(rows, by="rejected"), before)


def _of_outcome(table: StoredTable, rejected: int) -> list[dict]:
    return [part for part in table.parts() if part["rejected"] == rejected]


def read_valid_tickets(table: StoredTable) -> DataFrame:
    """The enriched valid tickets of a split, those released from the quarantine included."""
    return table.read(_of_outcome(table, 0)).select(*_VALID_COLUMNS)


def read_quarantine(table: StoredTable) -> DataFrame:
    """The rejected records of a split, with payload and error codes."""
    return table.read(_of_outcome(table, 1)).select(*RECORD_KEY, "payload", "errors")


def release_repaired(table: StoredTable, routing: DataFrame, sla: DataFrame) -> DataFrame:
    """Move the records that :func:`quality.repair_fields` makes valid out of the quarantine, and return them.

    The released tickets and what is left of the quarantine are written in one pass and
    replace the old quarantine in one step, so a job that stops half way leaves every record
    where it was. Other records keep their payload and codes. A second run releases nothing.
    """
    quarantine = _of_outcome(table, 1)
    stored = table.read(quarantine).withColumn("stored", F.struct("*"))
    rows = enrich(quality.repair_fields(stored), routing, sla).withColumn("rejected", (F.size(field_error_codes()) > 0).cast("int"))
    rows = rows.withColumns({"payload": F.lit(None).cast("string"), "errors": F.array().cast("array<string>")})
    names = table.schema.fieldNames()
    columns = [F.when(F.col("rejected") == 1, F.col(f"stored.{name}")).otherwise(F.col(name)).alias(name) for name in names]
    written = table.write(rows.select("rejected", *columns), by="rejected")
    released = [part for part in written if not part["rejected"]]
    if released:
        table.commit(written, quarantine)
    else:
        table.discard(written)
    return table.read(released).select(*_VALID_COLUMNS)


def _new_split(spark: SparkSession, root: str, job: str) -> StoredTable:
    table = quarantine_table(spark, new_run_folder(spark, job))
    write_quarantine_split(read_ticket_messages(spark, root), read_routing_rules(spark, root), read_sla_rules(spark, root), table)
    return table


def quarantine_ticket_messages(spark: SparkSession, root: str) -> DataFrame:
    """Split topic records into valid enriched tickets and a quarantine; return the quarantine."""
    return read_quarantine(_new_split(spark, root, "quarantine_ticket_messages"))


def replay_quarantined_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Release rejected records whose only faults are letter case and surrounding spaces; return them repaired."""
    table = _new_split(spark, root, "replay_quarantined_tickets")
    return release_repaired(table, read_routing_rules(spark, root), read_sla_rules(spark, root))


def validate_ticket_files(spark: SparkSession, root: str) -> DataFrame:
    """Error codes of every dropped ticket row under the ticket contract."""
    return quality.validate_files(read_ticket_files(spark, root))


def duplicate_file_ticket_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ticket ids on more than one row of the dropped ticket files."""
    return quality.repeated_ids(read_ticket_files(spark, root))
