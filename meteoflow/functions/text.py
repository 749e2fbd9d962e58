"""Text cleaning expressions."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters with the Unicode White_Space property, as one regex character class.
# The same text is valid in Java regex and in RE2 (the reference SQL uses it).
WHITESPACE = (
    r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
# The same characters as a plain string, for trimming by character set.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

_PY_EDGE_WHITESPACE = re.compile(f"^[{re.escape(WHITESPACE_CHARS)}]+|[{re.escape(WHITESPACE_CHARS)}]+$")


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (Spark's plain trim only removes spaces)."""
    return F.btrim(col, F.lit(WHITESPACE_CHARS))


def canonical_name(value: str | None) -> str | None:
    """NFC-normalise, strip surrounding white space, then lower-case by the Unicode default mapping."""
    if value is None:
        return None
    return _PY_EDGE_WHITESPACE.sub("", unicodedata.normalize("NFC", value)).lower()


@F.pandas_udf(T.StringType())
def canonical_name_udf(names: pd.Series) -> pd.Series:
    """Vectorised canonical_name; Spark has no Unicode normalisation built in."""
    return names.map(canonical_name)
