"""Data-quality checks: the ticket contract, repeated ids and payload drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.functions.payload import OBJECT, decode_utf8
from ticketflow.functions.validation import ERROR_CODES, field_error_codes, message_error_codes
from ticketflow.model import RECORD_KEY, TICKET_FIELDS

VALID = "valid"
_JSON_STRING = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'


def validate_messages(parsed: DataFrame) -> DataFrame:
    """Add ``errors`` (contract codes, in order) and ``valid`` to parsed topic records."""
    return (
        parsed.withColumn("errors", message_error_codes(F.col("payload_kind")))
        .withColumn("valid", F.size("errors") == 0)
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Add ``errors`` and ``valid`` to ticket file rows, keeping every row as it is."""
    return files.select(*TICKET_FIELDS, field_error_codes().alias("errors")).withColumn(
        "valid", F.size("errors") == 0
    )


def repair_fields(rows: DataFrame) -> DataFrame:
    """Ids, type and priority without surrounding spaces and in upper case; creation time and request as they are."""
    return rows.withColumns({name: F.upper(F.trim(name)) for name in ("ticket_id", "customer_id", "request_type", "priority")})


def error_summary(validated: DataFrame) -> DataFrame:
    """Records per error code that occurs, plus a 'valid' row that is present even at 0.

    Every known code is counted in one global aggregation (one conditional
    count per code, combined map-side into a single row per task), then the
    row is unpivoted. No array is exploded, so the codes are computed once per
    record and the shuffle carries one row per task.
    """
    counts = [F.count_if(F.array_contains("errors", code)).alias(code) for code in ERROR_CODES]
    wide = validated.agg(*counts, F.count_if(F.col("valid")).alias(VALID))
    long = wide.unpivot([], [*ERROR_CODES, VALID], "error", "records")
    return long.where((F.col("records") > 0) | (F.col("error") == VALID)).select(
        "error", F.col("records").cast("long").alias("records")
    )


def repeated_ids(rows: DataFrame, column: str = "ticket_id") -> DataFrame:
    """Non-NULL ids carried by more than one row, with their number of rows."""
    return (
        rows.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def key_payload_mismatch(parsed: DataFrame) -> DataFrame:
    """Records whose decoded key differs from the parsed ticket id (NULL-aware)."""
    message_key = decode_utf8(F.col("key"))
    return (
        parsed.select(*RECORD_KEY, message_key.alias("message_key"), "ticket_id")
        .where(~F.col("message_key").eqNullSafe(F.col("ticket_id")))
    )


def payload_field_profile(parsed: DataFrame) -> DataFrame:
    """Top-level JSON members of object payloads: how often present, null, or not a string.

    Members are counted per name with map-side combining, so the shuffle carries
    one row per name per task. A name that a payload repeats counts once, with
    its last value. Every JSON string gets U+0001 at its start before the payload is
    read, which tells strings from other values afterwards.
    """
    marked = F.regexp_replace("payload", _JSON_STRING, r'"\\u0001$1"')
    members = F.from_json(marked, "map<string,string>")
    entries = parsed.where(F.col("payload_kind") == OBJECT).select(F.map_entries(members).alias("entries"))
    later = F.expr("filter(entries, (e, i) -> array_position(slice(transform(entries, x -> x.key), i + 2, size(entries)), e.key) = 0)")
    rows = entries.select(F.inline(F.when(F.size(F.array_distinct("entries.key")) < F.size("entries"), later).otherwise(F.col("entries"))))
    return rows.groupBy(F.substring("key", 2, 1 << 30).alias("field")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.count_if(~F.col("value").startswith("\x01")).alias("non_string_values"),
    )
