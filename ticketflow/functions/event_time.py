"""Ticket creation times and time buckets, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted creation-time layout: date, 'T' or one space, time, an optional
# fraction of 1 to 6 digits, and an optional zone 'Z' or +HH:MM / -HH:MM.
CREATED_AT_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"
_ZONE_SUFFIX = r"(Z|[+-]\d{2}:\d{2})$"
_PARSE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"

MICROS_PER_SECOND = 1_000_000


def parse_created_at(text: Column) -> Column:
    """``created_at`` as an instant; NULL for any other layout or an impossible date.

    A time without a zone is UTC. Year 0000 is rejected as the ticket contract
    asks. Calendar checks (February 30, hour 25) come from the strict parser.
    """
    well_formed = text.rlike(CREATED_AT_PATTERN) & ~text.startswith("0000")
    iso = F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 1 << 20))
    zoned = F.when(iso.rlike(_ZONE_SUFFIX), iso).otherwise(F.concat(iso, F.lit("Z")))
    return F.when(well_formed, F.try_to_timestamp(zoned, F.lit(_PARSE_FORMAT)))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, as a double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def floor_time(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts`` (UTC-exact)."""
    step = seconds * MICROS_PER_SECOND
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    day, micros = F.lit(86_400 * MICROS_PER_SECOND), F.unix_micros(ts)
    return F.date_from_unix_date(((micros - F.pmod(micros, day)) / day).cast("int"))


def add_hours(ts: Column, hours: Column) -> Column:
    """``ts`` plus a whole number of hours, as an exact instant."""
    return F.timestamp_micros(F.unix_micros(ts) + hours.cast("long") * F.lit(3600 * MICROS_PER_SECOND))
