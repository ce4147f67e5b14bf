import datetime as dt
from collections import Counter

UTC = dt.timezone.utc


def norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=UTC)
        return (value - dt.datetime(1970, 1, 1, tzinfo=UTC)) // dt.timedelta(microseconds=1)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, list):
        return tuple(norm(v) for v in value)
    if isinstance(value, bytearray):
        return bytes(value)
    return value


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return Counter(tuple(norm(r[c]) for c in columns) for r in df.collect())


def expected_rows(tuples):
    return Counter(tuple(norm(v) for v in t) for t in tuples)


def assert_same(actual, expected):
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
