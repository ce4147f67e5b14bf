"""Plain-Python versions of the ticket semantics, for checking the Spark jobs.

They read the Parquet tables row by row with pyarrow and follow the ticket
rules literally: Python's ``json`` module parses payloads, ``re`` checks
creation times, ``collections`` counts. Slow and simple on purpose.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq

FIELDS = ("ticket_id", "customer_id", "created_at", "request", "request_type", "priority")
TYPES = ("TECHNICAL", "BILLING", "BUG", "FEATURE_REQUEST", "GENERAL")
PRIORITIES = ("LOW", "MEDIUM", "HIGH", "URGENT")
UTC = dt.timezone.utc

_CREATED = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$", re.ASCII)


def rows(root, table):
    return pq.read_table(f"{root}/{table}.parquet").to_pylist()


def decode(b):
    return None if b is None else b.decode("utf-8", "replace")


def kind_and_fields(value):
    text = decode(value)
    if text is None or re.fullmatch(r"[ \t\r\n]*", text):
        return "empty", (None,) * 6
    try:
        obj = json.loads(text)
    except ValueError:
        return "malformed", (None,) * 6
    if not isinstance(obj, dict):
        return "malformed", (None,) * 6
    out = []
    for name in FIELDS:
        v = obj.get(name)
        if v is None:
            out.append(None)
        elif isinstance(v, str):
            out.append(v)
        else:
            out.append(json.dumps(v, separators=(",", ":"), ensure_ascii=False))
    return "object", tuple(out)


def parse_created(text):
    if text is None:
        return None
    m = _CREATED.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        micros = int((frac[1:] + "000000")[:6]) if frac else 0
        tz = UTC
        if zone and zone != "Z":
            sign = 1 if zone[0] == "+" else -1
            tz = dt.timezone(sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6])))
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), micros, tzinfo=tz).astimezone(UTC)
    except ValueError:
        return None


def errors_of(fields):
    tid, cid, _, req, rtype, prio = fields
    codes = [f"missing_{n}" for n, v in zip(FIELDS, fields) if v is None]
    if tid is not None and not tid.startswith("TCK-"):
        codes.append("bad_ticket_id")
    if cid is not None and not cid.startswith("CUST-"):
        codes.append("bad_customer_id")
    if rtype is not None and rtype not in TYPES:
        codes.append("unknown_request_type")
    if prio is not None and prio not in PRIORITIES:
        codes.append("unknown_priority")
    if req == "":
        codes.append("empty_request")
    return codes


def message_errors(kind, fields):
    if kind == "empty":
        return ["empty_payload"]
    if kind == "malformed":
        return ["malformed"]
    return errors_of(fields)


def parsed_messages(root):
    """Per record: dict with record columns, kind, the six fields and created_ts."""
    out = []
    for r in rows(root, "ticket_messages"):
        kind, fields = kind_and_fields(r["value"])
        rec = dict(r)
        rec["kind"] = kind
        rec.update(zip(FIELDS, fields))
        rec["created_ts"] = parse_created(rec["created_at"])
        out.append(rec)
    return out


def rules(root):
    routing = {r["request_type"]: r["support_team"] for r in rows(root, "routing_rules")}
    sla = {r["priority"]: r["sla_hours"] for r in rows(root, "sla_rules")}
    return routing, sla


def team(routing, rtype):
    return routing.get(rtype, "Helpdesk_Tier1") if rtype is not None else "Helpdesk_Tier1"


def hours(sla, prio):
    return sla.get(prio, 48) if prio is not None else 48


def ticket_metrics(records, routing):
    counts = Counter()
    for r in records:
        key = (r["request_type"], r["priority"], team(routing, r["request_type"]))
        counts[key] += 1 if r["ticket_id"] is not None else 0
    return {k: v for k, v in counts.items()}


def normalize_request(text):
    t = unicodedata.normalize("NFC", text)
    t = re.sub(r"\s+", " ", t)
    return t.strip().lower()


def floor_hour(ts):
    return ts.replace(minute=0, second=0, microsecond=0)


def sessions(times, gap):
    """Split sorted times into sessions; yields (start, [times])."""
    out = []
    for t in sorted(times):
        if out and (t - out[-1][1][-1]) < gap:
            out[-1][1].append(t)
        else:
            out.append((t, [t]))
    return out


def grouped(records, key):
    groups = defaultdict(list)
    for r in records:
        groups[key(r)].append(r)
    return groups
