"""Message payloads: bytes to text, text to ticket fields, tickets to JSON.

Parsing is lenient, as a ticket stream must never stop on one bad message:
a payload that is not a JSON object yields six NULL fields, a missing member
or JSON null yields NULL, and a non-string member keeps its compact JSON text
(``3`` becomes ``'3'``). All of it runs as Spark's built-in ``from_json``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketflow.model import TICKET_FIELDS, TICKET_SCHEMA

# The ticket fields, and the member that marks the end of a payload.
_END = "_end"
_PARSE_SCHEMA = T.ArrayType(T.StructType(list(TICKET_SCHEMA.fields) + [T.StructField(_END, T.StringType(), True)]))

# Strict JSON: no single quotes, NaN, leading zeros or raw control characters.
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedControlChars": "false",
}

# A number with a fraction or exponent, as a member or list element. It may also match inside a string, but
# not in a time such as 10:15:50.47, as a member's colon never stands behind a digit. Every payload is searched,
# so the pattern begins with one set of characters: alternatives, or quotes, would be tried at many more places.
_MAYBE_DECIMAL = r"[:,\[](?<![0-9]:)[ \t\r\n]*+-?+[0-9]++[.eE]"
# From the end of the last match: anything but numbers, strings as a whole, then a number that is a value.
_NEXT_NUMBER = (
    r'\G((?:[^"0-9-]|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=[ \t\r\n]*[,}\]])"
)

# Kinds of payload, as told apart by the parser.
EMPTY = "empty"
MALFORMED = "malformed"
OBJECT = "object"

# A JSON escape of one character outside the Basic Multilingual Plane: a
# high-surrogate escape followed by a low-surrogate escape.
_SURROGATE_PAIR = r"\\u([dD][89abAB][0-9a-fA-F]{2})\\u([dD][c-fC-F][0-9a-fA-F]{2})"


def decode_utf8(col: Column) -> Column:
    """Bytes as UTF-8 text; invalid byte sequences become U+FFFD, NULL stays NULL."""
    return F.make_valid_utf8(col.cast("string"))


def is_blank(text: Column) -> Column:
    """True for NULL, empty text, or text of only spaces, tabs and line breaks."""
    return text.isNull() | text.rlike(r"^[ \t\r\n]*$")


def _end_mark(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def parse_ticket_struct(text: Column) -> Column:
    """``from_json`` of a payload against the ticket schema, as the first element of an array.

    The reader stops after the first complete value and ignores what follows,
    so a payload is read as ``[payload, {"_end": <its hash>}]``: only a single
    object leaves exactly two elements, the second being that mark. The reader
    also rounds numbers with a fraction or exponent; payloads that may hold some
    have their numbers turned into strings that start with U+0001.
    """
    exact = F.when(text.rlike(_MAYBE_DECIMAL), F.regexp_replace(text, _NEXT_NUMBER, r'$1"\\u0001$2"')).otherwise(text)
    return F.from_json(F.concat(F.lit("["), exact, F.lit(f',{{"{_END}":"'), _end_mark(text), F.lit('"}]')), _PARSE_SCHEMA, _JSON_OPTIONS)


def payload_kind(text: Column, parsed: Column) -> Column:
    """'empty', 'malformed' or 'object' for a decoded payload and its parse."""
    single = (F.size(parsed) == 2) & F.get(parsed, F.lit(0)).isNotNull() & (F.get(parsed, F.lit(1))[_END] == _end_mark(text))
    return F.when(is_blank(text), F.lit(EMPTY)).when(single, F.lit(OBJECT)).otherwise(F.lit(MALFORMED))


def decode_astral_escapes(text: Column) -> Column:
    """Turn surrogate-pair escapes such as ``\\uD83D\\uDE4F`` back into characters.

    When a member holds an object or array, Spark hands back its compact JSON
    text but escapes characters beyond U+FFFF as surrogate pairs, while keeping
    every other character literally. This restores those characters, so the
    text equals the member as it was sent. The text is turned into a JSON
    string literal in which only the surrogate-pair escapes stay escapes
    (every other backslash and quote is escaped), and Spark's JSON reader
    decodes it. It uses no higher-order functions, which are far slower per
    row, and only texts that hold such an escape take this branch.
    """
    doubled = F.regexp_replace(text, r"\\", r"\\\\")
    pairs_restored = F.regexp_replace(doubled, r"\\\\(u[dD][89abAB][0-9a-fA-F]{2})\\\\(u[dD][c-fC-F][0-9a-fA-F]{2})", r"\\$1\\$2")
    quoted = F.regexp_replace(pairs_restored, '"', '\\\\"')
    literal = F.concat(F.lit('["'), quoted, F.lit('"]'))
    decoded = F.from_json(literal, T.ArrayType(T.StringType()))[0]
    return F.when(text.rlike(_SURROGATE_PAIR), decoded).otherwise(text)


def member_text(text: Column, name: str, value: Column) -> Column:
    """Member ``name`` of payload ``text`` as text: a string as it is, anything else as its compact JSON.

    ``value`` is what the parse gave. Only numbers and nested members need a
    repair. The few values that look like one are read again for their type, as
    a string may hold the same characters.
    """
    number = value.startswith("\x01")
    nested = (value.startswith("{") | value.startswith("[")) & (value.contains(r"\u0001") | value.rlike(_SURROGATE_PAIR))
    kind = F.schema_of_variant(F.from_json(text, f"{name} variant", _JSON_OPTIONS)[name])
    is_string = F.coalesce(kind == "STRING", F.lit(False))
    numbers_restored = F.regexp_replace(value, r'"\\u0001(-?[0-9][0-9.eE+-]*)"', "$1")
    repaired = F.when(is_string, value).when(number, F.substring(value, 2, 1 << 30)).otherwise(decode_astral_escapes(numbers_restored))
    return F.when(number | nested, repaired).otherwise(value)


def ticket_fields(text: Column, parsed: Column, kind: Column) -> list[Column]:
    """The six ticket fields of a parse, all NULL unless the payload is an object."""
    fields = F.get(parsed, F.lit(0))
    return [F.when(kind == OBJECT, member_text(text, name, fields[name])).alias(name) for name in TICKET_FIELDS]


def ticket_key(ticket_id: Column) -> Column:
    """Message key: UTF-8 bytes of the ticket id, NULL when the id is NULL or empty."""
    return F.nullif(ticket_id, F.lit("")).cast("binary")
