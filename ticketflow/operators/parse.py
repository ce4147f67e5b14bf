"""From raw topic records to flat ticket columns.

One record in, one row out: nothing is filtered here. Unreadable payloads
become rows of NULL fields so that every record stays accounted for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.functions.event_time import parse_created_at, seconds_between
from ticketflow.functions.payload import (
    decode_utf8,
    parse_ticket_struct,
    payload_kind,
    ticket_fields,
)
from ticketflow.model import RECORD_KEY, TICKET_FIELDS


def decode_payloads(messages: DataFrame) -> DataFrame:
    """Each record's value bytes as UTF-8 text, keyed by topic, partition, offset."""
    return messages.select(*RECORD_KEY, decode_utf8(F.col("value")).alias("json_payload"))


def parse_messages(messages: DataFrame, keep: tuple[str, ...] = ("timestamp", "key")) -> DataFrame:
    """Parse every record's payload into the six ticket fields.

    Output: the record key, the ``keep`` columns, ``payload`` (decoded text),
    ``payload_kind`` ('empty', 'malformed' or 'object') and the six fields.

    The JSON is parsed exactly once per record. The parse result leaves its
    projection through ``inline(array(struct(...)))``: a filter on a parsed
    field (or one Spark infers, such as ``size(errors) > 0`` for an
    ``explode``) cannot be pushed below a generator, so the optimizer never
    copies the parser into a filter. Filters on record columns such as
    ``timestamp`` still reach the scan.
    """
    carried = (*RECORD_KEY, *keep)
    decoded = messages.select(*carried, decode_utf8(F.col("value")).alias("payload"))
    parsed = decoded.select(
        F.inline(F.array(F.struct(
            *[F.col(c) for c in carried], F.col("payload"),
            parse_ticket_struct(F.col("payload")).alias("_parsed"),
        )))
    )
    kind = payload_kind(F.col("payload"), F.col("_parsed"))
    with_kind = parsed.select("*", kind.alias("payload_kind"))
    return with_kind.select(
        *carried, "payload", "payload_kind",
        *ticket_fields(F.col("payload"), F.col("_parsed"), F.col("payload_kind")),
    )


def parse_ticket_payloads(messages: DataFrame) -> DataFrame:
    """Topic records as flat ticket columns: topic, partition, offset and six fields."""
    return parse_messages(messages, keep=()).select(*RECORD_KEY, *TICKET_FIELDS)


def with_event_times(parsed: DataFrame) -> DataFrame:
    """Add ``created_ts`` (creation instant), ``record_ts`` and ``ingest_delay_seconds``."""
    created = parse_created_at(F.col("created_at"))
    return (
        parsed.withColumn("created_ts", created)
        .withColumn("record_ts", F.col("timestamp"))
        .withColumn("ingest_delay_seconds", seconds_between(F.col("record_ts"), F.col("created_ts")))
    )


def ticket_event_times(messages: DataFrame) -> DataFrame:
    """Per record: ticket id, creation instant, record time and the delay between them."""
    parsed = parse_messages(messages, keep=("timestamp",))
    return with_event_times(parsed).select(
        *RECORD_KEY, "ticket_id", "created_ts", "record_ts", "ingest_delay_seconds"
    )
