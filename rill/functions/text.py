"""String expressions shared by the text jobs.

All of them are built-in Column expressions, so they run inside whole-stage
code generation with no Python on the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(expr: str | Column) -> Column:
    return F.col(expr) if isinstance(expr, str) else expr


def space_tokens(line: str | Column) -> Column:
    """Tokens of a line split at every single space, with classic string-split rules.

    Leading and inner empty tokens are kept, trailing empty tokens are dropped,
    an empty line gives one empty token and a line of spaces only gives none.
    Tabs and other white space are ordinary characters.
    """
    s = _col(line)
    trimmed = F.rtrim(s)  # removes trailing U+0020 only
    return (F.when(s == F.lit(""), F.array(F.lit("")))
            .when(trimmed == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def comma_fields(line: str | Column) -> Column:
    """All comma-separated fields of a line, trailing empty ones included."""
    return F.split(_col(line), ",", -1)


def comma_tokens(line: str | Column) -> Column:
    """Comma-separated tokens with trailing empty tokens dropped.

    An empty line gives one empty token and a line of commas only gives none.
    """
    s = _col(line)
    trimmed = F.regexp_replace(s, ",+\\z", "")
    return (F.when(s == F.lit(""), F.array(F.lit("")))
            .when(trimmed == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, ",", -1)))


def utf8_text(payload: str | Column) -> Column:
    """Decode bytes as UTF-8, replacing each maximal invalid subpart by U+FFFD."""
    return F.make_valid_utf8(_col(payload).cast("string"))


def is_utf8(payload: str | Column) -> Column:
    """True when the bytes are valid UTF-8 (null for null input)."""
    return F.is_valid_utf8(_col(payload).cast("string"))
