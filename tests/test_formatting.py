"""Text renderings: the shortest round-trip decimal and the vertex/edge lines."""

import math
import random

from pyspark.sql import functions as F

from graphweave.functions.formatting import format_double, format_edge_line, format_vertex_line


def python_plain(x: float) -> str:
    """Shortest round-trip digits of ``x`` without exponent, at least one decimal."""
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    r = repr(x)
    if "e" not in r:
        return r if "." in r else r + ".0"
    mantissa, exp = r.split("e")
    sign = "-" if mantissa.startswith("-") else ""
    digits = mantissa.lstrip("-").replace(".", "")
    point = (len(mantissa.lstrip("-").split(".")[0])) + int(exp)
    if point <= 0:
        return f"{sign}0.{'0' * -point}{digits}"
    if point >= len(digits):
        return f"{sign}{digits}{'0' * (point - len(digits))}.0"
    return f"{sign}{digits[:point]}.{digits[point:]}"


def test_format_double_examples(spark):
    values = [2.0, 12.5, -0.3, 0.0, 1e7, 1.5e-4, 0.002, 123456789.125, 1e22, -2.5e-7, float("inf"), 24.499999999999996, 5.684341886080802e-14, -0.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(format_double(F.col("x"))).collect()]
    assert got == [python_plain(v) for v in values]


def test_format_double_round_trips(spark):
    rng = random.Random(7)
    values = [round(rng.uniform(-100, 100), 1) for _ in range(200)]
    values += [rng.uniform(-1e-3, 1e-3) for _ in range(50)] + [rng.uniform(1e6, 1e12) for _ in range(50)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for v, s in zip(values, [r[0] for r in df.select(format_double(F.col("x"))).collect()]):
        assert "E" not in s and "." in s
        assert float(s) == v


def test_null_stays_null(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert df.select(format_double(F.col("x"))).first()[0] is None


def test_vertex_and_edge_lines(spark):
    df = spark.createDataFrame([(3, "North Hill", 17, 4.5), (99, None, 1, None)], "id bigint, label string, dst bigint, w double")
    rows = df.select(
        format_vertex_line(F.col("id"), F.col("label")).alias("v"),
        format_edge_line(F.col("id"), F.col("dst"), F.col("w")).alias("e"),
    ).collect()
    assert [tuple(r) for r in rows] == [("(3,North Hill)", "Edge(3,17,4.5)"), ("(99,null)", "Edge(99,1,null)")]
