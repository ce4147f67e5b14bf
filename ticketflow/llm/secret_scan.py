"""Secrets in texts: known forms, and literals assigned to sensitive names.

Lines that assign are cut into the tokens of configuration or source code, which
give pairs of a name and a literal. A name that is assigned another name takes that name's literal. A
literal counts as a secret if a name that holds it is sensitive and the literal
looks neither like a word nor like a placeholder.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketflow.llm.words import slices

#: In the order in which kinds are listed at the same start.
KINDS = ("assign", "access", "hex", "literal")
_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_KEYWORD = re.compile(r"passw|secret|token|api_?key", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_HEX_LITERAL = re.compile(r"[0-9a-fA-F-]+")
#: A quoted text with its escapes, an operator that assigns, a word, or a sign that ends what stands before it.
_TOKEN = re.compile(r"""\s*(?:"((?:[^"\\]++|\\.)*+)"|'((?:[^'\\]++|\\.)*+)'|(:=|=>|[=:])|([^\s"'=:,;(){}\[\]]+)|([,;(){}])|.)""")
#: What is assigned: a quoted text, maybe with a prefix such as f or rb, or everything up to a blank or bracket.
_VALUE = re.compile(r"""\s*(?:[A-Za-z]{0,2}"((?:[^"\\]++|\\.)*+)"|[A-Za-z]{0,2}'((?:[^'\\]++|\\.)*+)'|(\$\{\w+\}|[^\s"',;(){}\[\]]+))""")
_NAME = re.compile(r"[A-Za-z_][\w.-]*", re.ASCII)
#: A type between a colon and an equals sign, as in ``name: str = "..."``.
_TYPE = re.compile(r"""\s*+[A-Za-z_][\w.|\x20]*+(?:\[[^\]=]*+\])?+[\w.|\x20]*+(?==(?!=))""")
_REFERENCE = re.compile(r"\$\{?(\w+)\}?|%(\w+)%|\$\((\w+)\)", re.ASCII)
#: Words before a credential in a header.
_SCHEME = re.compile(r"(?:bearer|basic|token|apikey)\s+", re.IGNORECASE)
#: Parts of names that hold secrets, and how surely they do: each enough for a random literal to reach the least score.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "pwd": 0.9, "secret": 0.9, "token": 0.8, "apikey": 0.9, "credential": 0.8, "credentials": 0.8, "auth": 0.8, "key": 0.8}
_MAYBE_SENSITIVE = re.compile("passw|pwd|secret|token|key|credential|auth", re.IGNORECASE)
PLACEHOLDERS = re.compile(r"(?i)x+|\*+|<.*>|\$\{?.*|%.*%|none|null|true|false|changeme|example|placeholder|your[_-].*")


def known_forms(text: str) -> list[tuple[int, int, str]]:
    """Spans of keyword assignments, access key ids and long hexadecimal runs."""
    spans = []
    if _KEYWORD.search(text):
        spans += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        spans += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
    spans += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    return spans


def _sensitivity(name: str) -> float:
    parts = [p.lower() for p in re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", name)]
    joined = [a + b for a, b in zip(parts, parts[1:])]
    return max((SENSITIVE.get(p, 0.0) for p in parts + joined), default=0.0)


def _randomness(literal: str) -> float:
    """Entropy of the characters in bits, over that of a random text: six bits a character, or four if all are hexadecimal."""
    counts, n = Counter(literal), len(literal)
    most = 4.0 if _HEX_LITERAL.fullmatch(literal) else 6.0
    return -sum(c / n * math.log2(c / n) for c in counts.values()) / min(most, math.log2(n))


def assignments(line: str) -> Iterator[tuple[str, int, int]]:
    """Each name in ``line`` that is assigned a value, and where the value stands."""
    name, at = None, 0
    while at < len(line):
        token = _TOKEN.match(line, at)
        if token is None:
            return
        at, quoted = token.end(), token[1] or token[2]
        if token[3]:
            kind = _TYPE.match(line, at) if token[3] == ":" and name else None
            if kind:
                at = kind.end()
                continue
            value = _VALUE.match(line, at)
            if value and name:
                yield name, *value.span(value.lastindex)
                at = value.end()
            name = None
        elif token[5]:
            name = None
        elif quoted or token[4]:
            found = _NAME.fullmatch(quoted or token[4])
            name = found and found[0]


def assigned_literals(text: str, least_score: float = 0.6) -> list[tuple[int, int, str]]:
    """Spans of literals that sensitive names hold, directly or through other names."""
    if not _MAYBE_SENSITIVE.search(text):
        return []
    held: dict[str, tuple[int, int]] = {}
    found = set()
    start = 0
    for line in text.split("\n") if "=" in text or ":" in text else ():
        for name, a, b in assignments(line) if "=" in line or ":" in line else ():
            reference = _REFERENCE.fullmatch(line, a, b)
            span = held.get(reference[reference.lastindex] if reference else line[a:b], (start + a, start + b))
            held[name] = span
            scheme = _SCHEME.match(text, *span)
            if scheme:
                span = (scheme.end(), span[1])
            literal = text[slice(*span)]
            if len(literal) >= 6 and not re.search(r"\s", literal) and not PLACEHOLDERS.fullmatch(literal):
                varied = any(c.isdigit() for c in literal) or _randomness(literal) > 0.95
                if _sensitivity(name) * (_randomness(literal) if varied else 0.5) >= least_score:
                    found.add(span)
        start += len(line) + 1
    return [(a, b, "literal") for a, b in found]


def _joined(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for a, b, kind in sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1])))


def scan_secrets(docs: DataFrame, text_column: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Find secrets in whole texts.

    Returns, for each row of ``docs``: its id; ``n_assign``, ``n_access`` and
    ``n_hex``, how often each known form occurs; ``known``, these places as
    ``kind:start:end`` in text order, joined by commas; and ``spans``, the same with
    the assigned literals (kind ``literal``). Places are in characters, ends exclusive.
    Null and empty texts hold nothing. Other columns are ignored.
    """
    source = docs.select(F.col(id_column), F.col(text_column).cast("string").alias("text" if id_column != "text" else "text_"))
    fields = T.StructType.fromDDL("n_assign long, n_access long, n_hex long, known string, spans string")
    schema, text_name = T.StructType([source.schema[0], *fields]), source.columns[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_name):
            rows = []
            for text in batch.column(text_name).to_pylist():
                known = known_forms(text or "")
                counts = Counter(kind for _, _, kind in known)
                rows.append((*(counts[k] for k in KINDS[:3]), _joined(known), _joined(known + assigned_literals(text or ""))))
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), [pa.int64()] * 3 + [pa.string()] * 2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=schema.names)

    return source.mapInArrow(run, schema)
