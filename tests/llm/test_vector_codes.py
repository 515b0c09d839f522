"""Vector codes against the same rounds written out with Python numbers."""

import hashlib
import math
import random
from collections import defaultdict

from graphweave.llm.vector_codes import LARGEST, vector_codes

SCHEMA = "vec_id long, embedding array<double>, label string, values string, error long"


def expected(rows, parts=8, size=16, rounds=6):
    kept = [(i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: r[0])
    width = len(kept[0][1]) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    books = [[cut(v, p) for _, v, _ in kept[:size]] for p in range(parts)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))

    def closest(v, p):
        return min((apart(cut(v, p), entry), k) for k, entry in enumerate(books[p]))

    for _ in range(rounds):
        members = defaultdict(list)
        for _, v, _ in kept:
            for p in range(parts):
                members[p, closest(v, p)[1]].append(cut(v, p))
        for (p, k), own in members.items():
            books[p][k] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    final = {i: [closest(v, p) for p in range(parts)] for i, v, _ in kept}
    by_label = defaultdict(int)
    for i, _, label in kept:
        by_label[label] += sum(e for e, _ in final[i])
    return {(i, "".join(f"{k:02x}" for _, k in final[i]), sum(e for e, _ in final[i]), by_label[label], digest) for i, _, label in kept}


def result(df):
    return {tuple(r) for r in df.collect()}


def test_equals_plain_rounds(spark):
    random.seed(8)
    rows = [(i * 3, [random.gauss(0, 0.3) for _ in range(16)], random.choice(("a", "a", "a", "b", f"l{i}", None))) for i in range(400)]
    rows += [(5000 + i, list(rows[7][1]), "a") for i in range(60)]
    rows += [(1, None, "a"), (2, [0.1] * 15 + [None], "a"), (4, [0.1] * 15 + [math.nan], "b"), (5, [-math.inf] * 16, None)]
    random.shuffle(rows)
    df = spark.createDataFrame([(*r, "own", 1) for r in rows], SCHEMA).repartition(5)
    assert result(vector_codes(df)) == expected(rows)


def test_fewer_vectors_than_entries(spark):
    rows = [(i, [i / 7] * 8, None) for i in range(3)]
    assert result(vector_codes(spark.createDataFrame([(*r, "", 0) for r in rows], SCHEMA))) == expected(rows)


def test_odd_tables(spark):
    assert vector_codes(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, [1e300] * 9, "x", "", 0), (1, [1e300] * 9, "x", "", 0), (None, [], None, "", 0), (2, [-1.0], "x", "", 0)]
    found = vector_codes(spark.createDataFrame(rows, SCHEMA), entries=1, rounds=0).collect()
    assert sorted((r.vec_id or 0, r.error) for r in found) == [(0, 9 * LARGEST**2), (1, 0), (1, 0), (2, 8 * LARGEST**2 + (LARGEST + 4096) ** 2)]
    assert {r.label_error for r in found if r.vec_id} == {8 * LARGEST**2 + (LARGEST + 4096) ** 2}
