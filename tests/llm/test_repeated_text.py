"""Removal of repeated strings against looking every string up in all that came before."""

import random

import numpy as np

from graphweave.llm import repeated_text
from graphweave.llm.repeated_text import LENGTH, remove_repeats, suffix_order


def expected(rows):
    seen, out = set(), {}
    for number, text in sorted(rows):
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for i in range(len(raw) - LENGTH + 1):
            string = raw[i : i + LENGTH]
            if string in seen:
                gone[i : i + LENGTH] = [True] * LENGTH
            seen.add(string)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[number] = (bytes(b for b, g in zip(raw, gone, strict=True) if not g), len(raw), sum(gone), spans)
    return out


def test_suffixes_are_in_order():
    rng = np.random.default_rng(2)
    for high in (2, 4, 256):
        text = rng.integers(0, high, 400).astype(np.uint8)
        raw = text.tobytes()
        order = suffix_order(text)
        assert sorted(order.tolist()) == list(range(400))
        assert [raw[i:] for i in order] == sorted(raw[i:] for i in range(400))


def test_removal_equals_looking_up_every_string(spark):
    random.seed(4)
    word = lambda: "".join(random.choice("abcdeé") for _ in range(random.randrange(1, 9)))
    passages = [" ".join(word() for _ in range(60)) for _ in range(6)]
    rows = []
    for i in range(60):
        parts = [random.choice(passages) if random.random() < 0.5 else " ".join(word() for _ in range(30)) for _ in range(4)]
        text = " ".join(parts)
        at = random.randrange(len(text))
        rows.append((i * 3, text[:at] + "#" + text[at:]))
    rows += [(500, rows[0][1]), (501, rows[0][1]), (502, "x" * 350), (503, None), (504, ""), (505, "x" * 99), (506, "\0" * 250)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in remove_repeats(df).collect()}
    assert found == expected(rows)
    assert remove_repeats(df.limit(0)).count() == 0


def test_no_shard_holds_all_runs_at_the_edge_of_a_common_passage(spark, monkeypatch):
    random.seed(8)
    own = lambda n: "".join(random.choice("abcdefgh ") for _ in range(n))
    passage = own(300)
    rows = [(i, own(120) + passage + own(120)) for i in range(400)]
    sort_shard = repeated_text._sort_shard

    def bounded(runs):
        if len(runs) > 200:
            raise ValueError(f"{len(runs)} runs in one shard")
        return sort_shard(runs)

    monkeypatch.setattr(repeated_text, "_sort_shard", bounded)
    monkeypatch.setattr(repeated_text, "SHARD_RUNS", 50)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in remove_repeats(df).collect()}
    assert found == expected(rows)
