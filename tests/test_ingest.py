"""Reading the raw names and adjacency lines, the quarantine and the summary."""

import pytest

from graphweave.sources.text import (
    MalformedLineError,
    adjacency_line_rejects,
    ingest_adjacency,
    ingest_summary,
    ingest_user_names,
    name_line_rejects,
    read_adjacency,
    read_user_names,
)

NAME_CASES = [
    ("1\tAda", [(1, "Ada")]),
    (" 2 \t Bo ", [(2, " Bo ")]),
    ("3\tCy\textra", [(3, "Cy")]),
    ("4\t\textra", [(4, "")]),
    ("+5\tEve", [(5, "Eve")]),
    ("-6\tFen\t\t", [(-6, "Fen")]),
    ("\x017\x1f\tGus", [(7, "Gus")]),
    ("5\t", []),
    ("5", []),
    ("junk", []),
    ("", []),
    ("\t", []),
    ("x\tAda", []),
    ("\tAda", []),
    ("1.5\tAda", []),
    ("9223372036854775808\tAda", []),
    ("1 2\tAda", []),
]

NAME_REJECTS = {
    "x\tAda": "x",
    "\tAda": "",
    "1.5\tAda": "1.5",
    "9223372036854775808\tAda": "9223372036854775808",
    "1 2\tAda": "1 2",
}

ADJACENCY_CASES = [
    ("5988 748 1722 3752", [(5988, 748), (5988, 1722), (5988, 3752)]),
    ("1 2 2", [(1, 2), (1, 2)]),
    ("1 1", [(1, 1)]),
    ("1 2  ", [(1, 2)]),
    ("-1 +2", [(-1, 2)]),
    ("9223372036854775807 -9223372036854775808", [(9223372036854775807, -9223372036854775808)]),
    ("8", []),
    ("junk", []),
    ("1\t2", []),
    ("", []),
    ("   ", []),
    ("1  2", []),
    (" 1 2", []),
    ("1 x", []),
    ("1 2\t", []),
    ("1 9223372036854775808", []),
    ("1 2.0", []),
]

ADJACENCY_REJECTS = {
    "1  2": "",
    " 1 2": "",
    "1 x": "x",
    "1 2\t": "2\t",
    "1 9223372036854775808": "9223372036854775808",
    "1 2.0": "2.0",
}


def lines_df(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


@pytest.mark.parametrize("line, expected", NAME_CASES)
def test_name_line(spark, line, expected):
    assert [tuple(r) for r in read_user_names(lines_df(spark, [line])).collect()] == expected


@pytest.mark.parametrize("line, expected", ADJACENCY_CASES)
def test_adjacency_line(spark, line, expected):
    assert [tuple(r) for r in read_adjacency(lines_df(spark, [line])).collect()] == expected


def test_name_rejects_keep_repeats(spark):
    lines = [c for c, _ in NAME_CASES] + ["x\tAda"]
    got = sorted(tuple(r) for r in name_line_rejects(lines_df(spark, lines)).collect())
    want = sorted(list(NAME_REJECTS.items()) + [("x\tAda", "x")])
    assert got == want


def test_adjacency_rejects(spark):
    lines = [c for c, _ in ADJACENCY_CASES]
    got = sorted(tuple(r) for r in adjacency_line_rejects(lines_df(spark, lines)).collect())
    assert got == sorted(ADJACENCY_REJECTS.items())


def test_every_line_is_used_skipped_or_rejected(spark):
    names = lines_df(spark, [c for c, _ in NAME_CASES])
    adjacency = lines_df(spark, [c for c, _ in ADJACENCY_CASES])
    rows = {r.source: r.asDict() for r in ingest_summary(names, adjacency).collect()}
    n = rows["name_lines"]
    assert (n["line_count"], n["used"], n["rejected"], n["output_rows"]) == (17, 7, 5, 7)
    a = rows["adjacency_lines"]
    assert (a["line_count"], a["used"], a["rejected"], a["output_rows"]) == (17, 6, 6, 9)
    for r in rows.values():
        assert r["line_count"] == r["used"] + r["skipped"] + r["rejected"]


def test_ingest_writes_rows_and_quarantine(spark, tmp_path):
    names = lines_df(spark, [c for c, _ in NAME_CASES])
    written = ingest_user_names(names, str(tmp_path / "names"))
    assert written.rows.count() == 7
    assert sorted(tuple(r) for r in written.rejects.collect()) == sorted(NAME_REJECTS.items())
    assert (tmp_path / "names" / "status=ok").is_dir()
    assert (tmp_path / "names" / "status=rejected").is_dir()
    adjacency = lines_df(spark, [c for c, _ in ADJACENCY_CASES])
    edges = ingest_adjacency(adjacency, str(tmp_path / "edges"))
    assert edges.rows.count() == 9
    assert sorted(tuple(r) for r in edges.rejects.collect()) == sorted(ADJACENCY_REJECTS.items())


def test_ingest_of_the_tables_is_a_partition_of_the_lines(spark, odd_tables):
    names = spark.read.parquet(f"{odd_tables}/name_lines.parquet")
    adjacency = spark.read.parquet(f"{odd_tables}/adjacency_lines.parquet")
    rows = {r.source: r for r in ingest_summary(names, adjacency).collect()}
    assert rows["name_lines"].line_count == names.count()
    assert rows["name_lines"].output_rows == read_user_names(names).count()
    assert rows["adjacency_lines"].output_rows == read_adjacency(adjacency).count()
    assert rows["adjacency_lines"].rejected == adjacency_line_rejects(adjacency).count()


def test_strict_ingest_fails_on_a_bad_line(spark, tmp_path):
    with pytest.raises(MalformedLineError):
        ingest_user_names(lines_df(spark, ["1\tAda", "x\tBo"]), str(tmp_path / "n"), strict=True)
    with pytest.raises(MalformedLineError):
        ingest_adjacency(lines_df(spark, ["1 2", "1  2"]), str(tmp_path / "a"), strict=True)
    assert not (tmp_path / "n").exists() and not (tmp_path / "a").exists()
    ok = ingest_adjacency(lines_df(spark, ["1 2", "8", ""]), str(tmp_path / "ok"), strict=True)
    assert [tuple(r) for r in ok.rows.collect()] == [(1, 2)]
