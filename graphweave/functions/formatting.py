"""Text renderings of numbers, vertices and edges for the text sinks and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCI = r"^(-?)([0-9])\.([0-9]+)[eE]([-+]?[0-9]+)$"


def format_double(x: Column) -> Column:
    """Shortest decimal that reads back as the same double, never in exponent form.

    At least one digit follows the point (``2.0``, ``12.5``, ``-0.3``,
    ``0.0001``, ``12345678.0``); infinities read ``Infinity`` and
    ``-Infinity``, and null stays null.  The double-to-string cast sometimes gives
    17 digits where 16 would do, so 16 are tried first.  String functions then move
    the point of the exponent form into place.
    """
    short = F.format_string("%.15e", x)
    s = F.when(short.try_cast("double") == x, short).otherwise(x.cast("string"))
    sign = F.regexp_extract(s, _SCI, 1)
    lead = F.regexp_extract(s, _SCI, 2)
    frac = F.regexp_replace(F.regexp_extract(s, _SCI, 3), "0+$", "")
    exp = F.regexp_extract(s, _SCI, 4).cast("int")
    digits = F.concat(lead, frac)
    n = F.length(digits)
    whole_width = exp + F.lit(1)
    big = F.when(
        n <= whole_width,
        F.concat(digits, F.repeat(F.lit("0"), whole_width - n), F.lit(".0")),
    ).otherwise(
        F.concat(digits.substr(F.lit(1), whole_width), F.lit("."), digits.substr(whole_width + 1, n))
    )
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    expanded = F.concat(sign, F.when(exp >= 0, big).otherwise(small))
    plain = F.regexp_replace(s, r"(\.[0-9]*?[0-9])0+$", "$1")
    return F.when(x.isNull(), F.lit(None).cast("string")).when(s.rlike(_SCI), expanded).otherwise(plain)


def format_vertex_line(vertex_id: Column, label: Column) -> Column:
    """``(ID,LABEL)``, with ``null`` for a missing label."""
    return F.format_string("(%d,%s)", vertex_id, label)


def format_edge_line(src: Column, dst: Column, weight: Column) -> Column:
    """``Edge(SRC,DST,WEIGHT)``, the weight as :func:`format_double`, or ``null``."""
    return F.format_string("Edge(%d,%d,%s)", src, dst, format_double(weight))
