"""What sets sources apart, against a plain count over all words."""

import random
import re
from collections import Counter
from itertools import product

from graphweave.llm import source_audit
from graphweave.llm.source_audit import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, share long"


def expected(rows, min_docs, top):
    groups, in_docs = {}, Counter()
    for text, lang, source in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups.setdefault((lang or "", source or ""), Counter()).update(found)
        in_docs.update((lang or "", w) for w in set(found))
    out = set()
    for lang in {g[0] for g in groups}:
        own = {s: c for (name, s), c in groups.items() if name == lang}
        words = [w for (name, w), n in in_docs.items() if name == lang and n >= min_docs]
        whole = sum(own.values(), Counter())

        def shares(counts):
            total = sum(counts[w] for w in words) + 5 * len(words)
            return {w: 1 + 10**9 * (counts[w] + 5) // total for w in words}

        p, q = {s: shares(c) for s, c in own.items()}, shares(whole)
        for source in own:
            pairs = [(-sum(abs(p[source][w] - p[other][w]) for w in words), other) for other in own if other != source]
            more = [(q[w] - p[source][w], w) for w in words if own[source][w] and p[source][w] > q[w]]
            for part, ranked in (("pair", pairs), ("term", more)):
                ranked.sort(key=lambda r: (r[0], r[1].encode()))
                out |= {(lang, source, part, item, -v, n) for n, (v, item) in enumerate(ranked, 1) if part == "pair" or n <= top}
    return out


def result(df):
    return {tuple(r) for r in df.select("lang", "source", "part", "item", "value", "rank").collect()}


def made_up_rows():
    random.seed(4)
    vocabulary = ["the", "The", "été", "naïve", "x", "日本", "a1b", "don't", *[a + b for a, b in product("abcdef", repeat=2)]]
    rows = []
    for _ in range(300):
        source = random.choice(("s1", "s2", "s3", "", None))
        words = random.choices(vocabulary[: 20 if source == "s1" else None], k=random.choice((0, 3, 40)))
        rows.append((random.choice((" ", "\n", " - ")).join(words), random.choice(("en", "de", None)), source))
    return [*rows, (None, "en", "silent"), ("only here", "xx", "one"), ("", "xx", "two"), ("word " * 50_000, "en", "s2")]


def test_equals_a_plain_count(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(n, *r, "own", 1) for n, r in enumerate(rows)], SCHEMA).repartition(3)
    assert result(source_divergence(docs, 10, 7)) == expected(rows, 10, 7)


def test_divided_vocabulary_and_sources_change_nothing(spark, monkeypatch):
    rows = made_up_rows()
    monkeypatch.setattr(source_audit, "BLOCK_SHARES", 40)
    monkeypatch.setattr(source_audit, "TILE_SOURCES", 2)
    monkeypatch.setattr(source_audit, "HELD_WORDS", 30)
    docs = spark.createDataFrame([(n, *r, "own", 1) for n, r in enumerate(rows)], SCHEMA)
    assert result(source_divergence(docs, 10, 7)) == expected(rows, 10, 7)


def test_shares_beyond_64_bits_are_exact(spark):
    counts = [(9 * 10**17, 9 * 10**17 + 12_345), (10**10, 3 * 10**10), (0, 7)]
    df = spark.createDataFrame(counts, "n long, total long")
    found = [r[0] for r in df.select(source_audit.share(df.n, df.total)).collect()]
    assert found == [1 + 10**9 * (n + 5) // total for n, total in counts]


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
