"""The ticket contract as error codes.

A ticket is valid when all six fields are present, its ids carry the
``TCK-`` and ``CUST-`` prefixes, its type and priority are in their domains
and its request text is not empty. Codes come in a fixed order, so two runs
over the same data produce equal arrays.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketflow.functions.payload import EMPTY, MALFORMED
from ticketflow.model import (
    CUSTOMER_ID_PREFIX,
    PRIORITIES,
    REQUEST_TYPES,
    TICKET_FIELDS,
    TICKET_ID_PREFIX,
)

EMPTY_PAYLOAD = "empty_payload"
MALFORMED_CODE = "malformed"

# Every code, in the order the checks run.
ERROR_CODES = (
    (EMPTY_PAYLOAD, MALFORMED_CODE)
    + tuple(f"missing_{name}" for name in TICKET_FIELDS)
    + ("bad_ticket_id", "bad_customer_id", "unknown_request_type", "unknown_priority", "empty_request")
)


def field_error_codes() -> Column:
    """Codes for the six ticket columns of the current row, in contract order."""
    checks = [F.when(F.col(name).isNull(), F.lit(f"missing_{name}")) for name in TICKET_FIELDS]
    checks += [
        F.when(~F.col("ticket_id").startswith(TICKET_ID_PREFIX), F.lit("bad_ticket_id")),
        F.when(~F.col("customer_id").startswith(CUSTOMER_ID_PREFIX), F.lit("bad_customer_id")),
        F.when(~F.col("request_type").isin(*REQUEST_TYPES), F.lit("unknown_request_type")),
        F.when(~F.col("priority").isin(*PRIORITIES), F.lit("unknown_priority")),
        F.when(F.col("request") == "", F.lit("empty_request")),
    ]
    return F.filter(F.array(*checks), lambda code: code.isNotNull())


def message_error_codes(kind: Column) -> Column:
    """Codes for a topic record: a payload fault alone, else the field codes."""
    return (
        F.when(kind == EMPTY, F.array(F.lit(EMPTY_PAYLOAD)))
        .when(kind == MALFORMED, F.array(F.lit(MALFORMED_CODE)))
        .otherwise(field_error_codes())
    )
