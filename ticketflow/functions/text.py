"""Request text normalisation for matching repeated requests."""

from __future__ import annotations

import sys

import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Ship this module's task code by value, so executors need no install of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# White space as Unicode defines it (what Python's str.isspace accepts),
# non-breaking and ideographic spaces included; Java's own \s covers ASCII only.
_WHITESPACE = r"[\s\x1C-\x1F\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]+"


@pandas_udf(T.StringType())
def _nfc(texts: pd.Series) -> pd.Series:
    """Unicode NFC, the one step Spark has no built-in for; Arrow-batched."""
    return texts.map(lambda t: unicodedata.normalize("NFC", t) if isinstance(t, str) else t)


def normalize_request(text: Column) -> Column:
    """NFC, white-space runs collapsed to one space, trimmed, lower-cased.

    Spark runs a Python UDF on every row that reaches it, whatever condition
    surrounds it, so texts without characters from U+0300 on, where the first
    combining marks stand, are handed to it as NULL: they are NFC already and
    cost a null slot in the Arrow batch instead of a Python call.
    """
    composed = F.coalesce(_nfc(F.when(text.rlike(r"[^\x{0}-\x{2FF}]"), text)), text)
    collapsed = F.regexp_replace(composed, _WHITESPACE, " ")
    return F.lower(F.trim(collapsed))
