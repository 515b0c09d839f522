"""Token checks used when raw text lines are read into typed rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A whole number with an optional sign, in ASCII digits.  Whether it also
#: fits a signed 64-bit integer is checked by the cast.
LONG_PATTERN = r"\A[+-]?[0-9]+\z"


def as_long(token: Column) -> Column:
    """``token`` read as a signed 64-bit whole number; null when it is not one.

    The pattern rejects padding, decimals and exponents that a plain cast
    would accept; ``try_cast`` turns values outside the 64-bit range into
    null instead of failing the job.
    """
    return F.when(token.rlike(LONG_PATTERN), token.try_cast("bigint"))


def strip_trailing(text: Column, char: str) -> Column:
    """``text`` without any run of ``char`` at its end."""
    return F.rtrim(text, F.lit(char))


def trim_control(text: Column) -> Column:
    """``text`` without leading or trailing spaces and control characters (U+0000 to U+0020)."""
    return F.regexp_replace(text, r"^[\x00-\x20]+|[\x00-\x20]+$", "")
