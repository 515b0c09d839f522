"""Groups of similar documents, against a comparison of every pair of small sets."""

import itertools
import random

import numpy as np

from graphweave.llm.shingle_join import bands_of, segment_keys, similar_groups


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows, percent=80):
    """Components by comparing all pairs."""
    sets = {i: shingles(t) for i, t in rows}
    label = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        x, y = sets[a], sets[b]
        if x and y and 100 * len(x & y) >= percent * len(x | y) and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = {i: low if c == high else c for i, c in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


def result(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_every_linked_pair_shares_a_segment():
    rng = np.random.default_rng(2)
    for _ in range(3000):
        both = int(rng.integers(4, 400))
        apart = both // 4
        left = int(rng.integers(0, apart + 1))
        values = np.unique(rng.integers(0, 2**63, both + apart, dtype=np.uint64) * np.uint64(2))
        order = rng.permutation(len(values))
        one, other = np.delete(values, order[:left]), np.delete(values, order[left:apart])
        keys = [{(b, k) for b in bands_of(len(s)) for k in segment_keys(s, b)} for s in (one, other)]
        assert keys[0] & keys[1]


def test_groups_equal_a_comparison_of_all_pairs(spark):
    random.seed(6)
    word = lambda: random.choice("abcdefghij") + random.choice("klmnop") + str(random.randrange(40))
    passage = [word() for _ in range(60)]
    rows, n = [], 0
    for _ in range(40):
        base = [word() for _ in range(random.choice((3, 6, 30, 120, 400)))] + passage * random.choice((0, 1))
        for _ in range(random.choice((1, 2, 9))):
            copy = list(base)
            for _ in range(random.choice((0, 1, 2, 4, len(base) // 40))):
                copy[random.randrange(len(copy))] = word()
            rows.append((n, " ".join(copy[: random.choice((None, -len(copy) // 5 or None))])))
            n += 1
    rows += [(n, None), (n + 1, ""), (n + 2, " \n\t"), (n + 3, "One two"), (n + 4, "ONE\ttwo"), (n + 5, "Été two"), (n + 6, "very long " * 40_000)]
    random.shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found, wanted = result(similar_groups(df)), expected(rows)
    assert found == wanted
    assert len({c for _, c in wanted.values()}) < len(rows) - 20


def test_tables_with_odd_rows(spark):
    schema = "doc_id long, text string, component_id string, key long, segments string"
    assert similar_groups(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a b c", "x", 1, ""), (1, "a b c", "x", 1, ""), (None, "a b c", None, None, None), (2, None, "y", 2, ""), (3, "A b c", "", 0, "")]
    found = similar_groups(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in found) == [(0, 1, 0), (1, 1, 1), (1, 1, 1), (2, 0, 2), (3, 1, 1)]
