"""Column expressions shared by the ingest jobs, sinks and reports.

All of them are built from Spark's own SQL functions, so they compile into
whole-stage code and never call back into Python.
"""

from graphweave.functions.formatting import format_double, format_edge_line, format_vertex_line
from graphweave.functions.parsing import LONG_PATTERN, as_long, strip_trailing, trim_control

__all__ = [
    "LONG_PATTERN",
    "as_long",
    "strip_trailing",
    "trim_control",
    "format_double",
    "format_edge_line",
    "format_vertex_line",
]
