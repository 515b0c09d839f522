"""Near-duplicate groups against a comparison of every pair of small sets."""

import itertools
import random

import numpy as np

from graphweave.llm import near_duplicates as near_duplicates_module
from graphweave.llm.near_duplicates import near_duplicates, sketch


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows, percent=85):
    """Components by comparing all pairs."""
    sets = {i: shingles(t) for i, t in rows}
    label = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        x, y = sets[a], sets[b]
        if x and y and 100 * len(x & y) >= percent * len(x | y) and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = {i: low if c == high else c for i, c in label.items()}
    return {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


def result(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def test_groups_equal_a_comparison_of_all_pairs(spark):
    random.seed(5)
    word = lambda: random.choice("abcdefghij") + random.choice("klmnop") + str(random.randrange(40))
    rows, n = [], 0
    for _ in range(12):
        base = [word() for _ in range(random.choice((3, 30, 120, 400)))]
        for _ in range(random.choice((1, 2, 9))):
            copy = list(base)
            for _ in range(random.choice((0, 1, 2, 4))):
                copy[random.randrange(len(copy))] = word()
            rows.append((n, " ".join(copy)))
            n += 1
    rows += [(n, None), (n + 1, ""), (n + 2, " \n\t"), (n + 3, "One two"), (n + 4, "ONE\ttwo"), (n + 5, "Été two")]
    random.shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert result(near_duplicates(df)) == expected(rows)


def test_chain_of_edits_is_one_group(spark):
    words = [f"w{i}" for i in range(200)]
    rows = []
    for k in range(12):
        rows.append((k, " ".join(words)))
        words[k * 15] = f"new{k}"
    found = result(near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")))
    assert found == expected(rows)
    assert len({c for _, c, _ in found.values()}) == 1


def test_tables_with_odd_rows(spark):
    schema = "doc_id long, text string, component_id string, key long"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a b c", "x", 1), (1, "a b c", "x", 1), (None, "a b c", None, None), (2, None, "y", 2)]
    found = near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, True), (1, 1, True), (1, 1, True), (2, 2, True)
    ]


def test_every_coordinate_is_filled_and_agreement_follows_similarity():
    rng = np.random.default_rng(3)
    for size in (1, 3, 70, 2000):
        assert (sketch(rng.integers(0, 2**63, size).astype(np.uint64)) != np.uint64(2**64 - 1)).all()
    both, a, b = (rng.integers(0, 2**63, n).astype(np.uint64) for n in (800, 100, 100))
    agree = np.mean(sketch(np.append(both, a), 1000) == sketch(np.append(both, b), 1000))
    assert abs(agree - 0.8) < 0.06


def test_members_linked_to_each_other_but_not_to_the_centre(spark):
    random.seed(11)
    base = [f"w{i}" for i in range(100)]
    edits = [(k, random.randrange(100), random.choice(("drop", "swap", "add"))) for k in range(14)]
    rows = [(0, " ".join(base))]
    for n in range(1, 150):
        words = [[w] for w in base]
        for k, place, kind in random.sample(edits, random.choice((1, 2, 3, 4, 5))):
            words[place] = {"drop": [], "swap": [f"new{k}"], "add": [base[place], f"new{k}"]}[kind]
        rows.append((n, " ".join(w for part in words for w in part)))
    found = result(near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")))
    assert found == expected(rows)
    assert len({c for _, c, _ in found.values()}) > 1


def test_member_linked_only_to_a_copy_of_the_centre(spark):
    rows = []
    for group in range(12):
        centre = [f"g{group}w{i}" for i in range(504)]
        changed = lambda words, places, name: [f"{name}{i}" if i in places else w for i, w in enumerate(words)]
        near = changed(centre, {250}, f"g{group}near")
        far = changed(near, set(range(20, 180, 20)), f"g{group}far")
        copies = [changed(centre, {300 + 20 * k}, f"g{group}copy{k}") for k in range(3)]
        rows += [(10 * group + k, " ".join(words)) for k, words in enumerate([centre, *copies, near, far])]
    found = result(near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")))
    assert found == expected(rows)
    assert len({c for _, c, _ in found.values()}) == 12


def test_comparisons_grow_with_the_members_of_two_close_groups(spark, monkeypatch):
    made = []
    real = near_duplicates_module.compared
    monkeypatch.setattr(near_duplicates_module, "compared", lambda t, pairs, *a, **k: (made.append(pairs.count()), real(t, pairs, *a, **k))[1])
    counts = []
    for copies in (40, 80):
        made.clear()
        centre = [f"w{i}" for i in range(400)]
        close = [f"other{i}" if i % 50 == 7 else w for i, w in enumerate(centre)]
        rows = []
        for n in range(2 * copies):
            words = list((centre, close)[n % 2])
            words[n // 2 * 4] = f"new{n}"
            rows.append((n, " ".join(words)))
        found = result(near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")))
        assert found == expected(rows)
        counts.append(sum(made))
    assert counts[1] < 3 * counts[0]
