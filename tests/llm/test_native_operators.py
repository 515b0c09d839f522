"""Sharding, quality rules and site boilerplate against plain Python."""

import re
from collections import Counter

from graphweave.llm.boilerplate import drop_boilerplate
from graphweave.llm.quality_rules import quality_rules
from graphweave.llm.sharding import assign_shards
from graphweave.sources.tables import read_table

SCHEMA = "doc_id long, text string, source string, row string, words int, line string"


def docs(spark, *rows):
    return spark.createDataFrame([(i, t, s, "x", 1, None) for i, t, s in rows], SCHEMA)


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def test_counts_of_quality_rules(spark, small_tables):
    odd = [None, "", " \x0b\r\n", "a b c a b c a", "x\nx\n\n\ny x y x y x", "a\x1cb c　 😀 é#|", "a b", "&&& " * 60]
    made = docs(spark, *[(9000 + i, t, None) for i, t in enumerate(odd)]).select("doc_id", "text", "source")
    table = read_table(spark, small_tables, "documents").select("doc_id", "text", "source").unionByName(made)
    texts = {r.doc_id: r.text for r in table.collect()}
    found = quality_rules(table).collect()
    assert len(found) == len(texts)
    for r in found:
        assert r[1:7] == counts(texts[r.doc_id]), r.doc_id
        assert not (r.base_failed and r.kept)


def test_documents_of_stock_lines_are_rejected(spark):
    stock = " ".join(f"stock{i}" for i in range(60))
    own = lambda i, n: " ".join(f"w{i}x{k}" for k in range(n))
    letters = lambda t: re.sub(r"\d", lambda m: "abcdefghij"[int(m[0])], t)
    rows = [(i, letters(f"{stock}\n{own(i, 20 if i % 2 else 90)}"), "s") for i in range(12)]
    rows.append((99, letters(stock), "other"))
    kept = {r.doc_id: r.kept for r in quality_rules(docs(spark, *rows), max_docs=4).collect()}
    assert kept == {i: i % 2 == 0 for i in range(12)} | {99: True}


def test_stock_lines_are_found_whatever_their_hash(spark):
    word = lambda *key: "".join(chr(97 + k) for k in key)
    stock = lambda host: " ".join(["stock", word(host)] * 30)
    own = lambda host, i: " ".join(word(host, i, k // 26, k % 26) for k in range(20))
    rows = [(10 * host + i, f"{stock(host)}\n{own(host, i)}", word(host)) for host in range(20) for i in range(6)]
    found = quality_rules(docs(spark, *rows), max_docs=5).collect()
    assert {r.n_words_left for r in found} == {20}


def test_shards_fit_and_cover_every_document(spark):
    rows = [(i, "x" * (i % 50), None) for i in range(2000)] + [(5000, "y" * 3000, None), (None, None, None)]
    rows += [(7, "same" * 20, None)] * 40
    found = assign_shards(docs(spark, *rows), limit=1000).collect()
    assert sorted(r.n_bytes for r in found) == sorted(len(t or "") for _, t, _ in rows)
    total, prefixes = Counter(), {}
    for r in found:
        total[r.shard] += r.n_bytes
        prefixes[r.shard] = r.shard_bytes
    assert total == prefixes
    assert all(n <= 1000 for shard, n in total.items() if n != 3000)
    plain = sorted(s for s in total if "+" not in s)
    assert not any(b.startswith(a) for a, b in zip(plain, plain[1:], strict=False))
    assert assign_shards(docs(spark)).count() == 0
    assert {r.shard for r in assign_shards(docs(spark, (1, "a", None), (2, "b", None))).collect()} == {""}


def test_boilerplate_leaves_only_its_own_site(spark):
    rows = [(i, f" Share this!\t\nbody {chr(97 + i) * 3}\n\nend {chr(97 + i)}", "a") for i in range(10)]
    rows += [(20 + i, "copied page\nwith two lines", "a") for i in range(10)]
    rows += [(40, "share this!\nbody", "b"), (41, None, "a"), (42, "", None)]
    found = drop_boilerplate(docs(spark, *rows), ratio=0.5)
    assert found.columns == SCHEMA.replace(" long", "").replace(" string", "").replace(" int", "").split(", ")
    texts = {r.doc_id: r.text for r in found.collect()}
    assert texts[0] == "body aaa\n\nend a" and texts[40] == "share this!\nbody"
    assert texts[20] == "copied page\nwith two lines" and texts[41] is None and texts[42] == ""
    assert len(texts) == len(rows)


def test_boilerplate_on_part_of_a_site_is_found_whatever_its_hash(spark):
    word = lambda *key: "".join(chr(97 + k) for k in key)
    page = lambda host, i: f"own {word(host, i)}" + (f"\nshare {word(host)}" if i < 10 else "")
    rows = [(20 * host + i, page(host, i), word(host)) for host in range(20) for i in range(20)]
    found = drop_boilerplate(docs(spark, *rows), ratio=0.45).collect()
    assert {r.doc_id: r.text for r in found} == {i: f"own {word(i // 20, i % 20)}" for i in range(400)}
