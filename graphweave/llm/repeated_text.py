"""Remove long byte strings that already occur earlier in the corpus, by suffix sorting.

Any two equal strings of ``LENGTH`` bytes hold the same least-hashing fragment at the same place.
Each document is cut into runs of strings with the same such fragment, and only runs
whose fragment occurs again are looked at further.  Equal runs, told by 64 bits of hash beside those of their fragment,
are reduced to their first occurrence.  Where a fragment has just one distinct run, that settles it.  Only
the other distinct runs are sent as text, those of a fragment to one shard.  There their suffixes are sorted in two stages: those smaller than
the suffix after them are sorted directly, and one scan over the buckets of first bytes induces the
rest.  Neighbours with a common prefix of ``LENGTH`` bytes are repeats.

A fragment near the edge of a widespread passage has a distinct run in every document, too many for one
shard.  The runs of such a fragment are split into their strings, which Spark groups by 128 bits of hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphweave.llm.words import mix
from graphweave.runtime import stored
from graphweave.sources.tables import read_table

LENGTH = 100
FRAGMENT = 32
#: Distinct runs sorted together in one shard, and the most that one fragment may bring there.
SHARD_RUNS = 20_000
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n - 1``, modulo 2**64."""
    factors = np.full(n, base % 2**64, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def runs(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Fragment key, first start, number of starts, repeats and hash of each run of ``LENGTH``-byte strings.

    Repeats are how often the run itself holds its fragment, which is more than once in periodic text.
    """
    if len(raw) < LENGTH:
        return (np.empty(0, np.int64),) * 5
    eight = np.lib.stride_tricks.sliding_window_view(np.frombuffer(raw, np.uint8), 8)
    eight = np.ascontiguousarray(eight).view(np.uint64).ravel()
    least = np.zeros(len(raw) - FRAGMENT + 1, np.uint64)
    for k in range(0, FRAGMENT, 8):
        least = mix(least ^ eight[k : k + len(least)])
    # Weighted by position, the fragments of a stretch add up to a hash of it, wherever in the text it stands.
    sums = np.append(np.uint64(0), np.cumsum(least * _powers(_BASE, len(least)), dtype=np.uint64))
    back = _powers(pow(_BASE, -1, 2**64), len(least))
    fragments = np.append(least, np.zeros(2 * LENGTH, np.uint64))
    width, span = LENGTH - FRAGMENT + 1, 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    starts = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    sizes = np.diff(np.append(starts, len(least)))
    if (sizes > width).any():
        starts = np.concatenate([np.arange(a, a + n, width) for a, n in zip(starts, sizes, strict=True)])
        sizes = np.diff(np.append(starts, len(least)))
    reach = np.arange(2 * width)
    held = (fragments[starts[:, None] + reach] == least[starts][:, None]) & (reach < (sizes + width - 1)[:, None])
    whole = mix((sums[starts + sizes + width - 1] - sums[starts]) * back[starts] + sizes.astype(np.uint64))
    return least[starts].astype(np.int64), starts, sizes, held.sum(axis=1), whole.astype(np.int64)


def suffix_order(text: np.ndarray) -> np.ndarray:
    """The suffixes of ``text`` (bytes) in order of their first ``LENGTH`` bytes."""
    n = len(text)
    after = np.append(text[1:], 0).astype(np.int16)
    step = np.sign(after - text)
    step[-1] = -1  # the empty suffix comes first
    change = np.flatnonzero(step)
    rising = step[change[np.searchsorted(change, np.arange(n))]] > 0  # smaller than the suffix after it
    direct = np.flatnonzero(rising)
    padded = np.append(text, np.zeros(LENGTH, np.uint8))
    keys = np.lib.stride_tricks.sliding_window_view(padded, LENGTH)[direct]
    direct = direct[np.argsort(keys.view(f"S{LENGTH}").ravel(), kind="stable")]
    direct = [direct[text[direct] == c] for c in range(256)]
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([n - 1]))
    order = []
    for c in range(256):
        level = np.concatenate(induced[c]) if induced[c] else np.empty(0, np.int64)
        bucket = []
        while len(level):
            bucket.append(level)
            level = level[level > 0] - 1
            level = level[text[level] == c]
        bucket = np.concatenate([*bucket, direct[c]])
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[text[before] > c]
        first = text[before]
        for d in np.unique(first):
            induced[d].append(before[first == d])
    return np.concatenate(order).astype(np.int64)


def repeats(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each neighbour pair in ``order``, whether the common prefix has ``LENGTH`` bytes."""
    view = np.lib.stride_tricks.sliding_window_view(text, LENGTH)
    left, right = order[:-1], order[1:]
    step = 50_000
    return np.concatenate(
        [(view[left[a : a + step]] == view[right[a : a + step]]).all(axis=1) for a in range(0, len(left), step)]
    )


def _sort_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """For each distinct run at its first occurrence, the starts in it whose string occurs earlier."""
    text = np.frombuffer(b"".join(rows["body"]), np.uint8)
    sizes = rows["body"].str.len().to_numpy()
    begin = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(rows)), sizes)
    offset = np.arange(len(text)) - begin[owner]
    order = suffix_order(text)
    order = order[offset[order] <= sizes[owner[order]] - LENGTH]  # whole strings only
    group = np.append(0, np.cumsum(~repeats(text, order))) if len(order) > 1 else np.zeros(len(order), int)
    docs, starts = rows["doc_id"].to_numpy(), rows["start"].to_numpy()
    found = pd.DataFrame({"group": group, "row": owner[order]})
    found["doc"], found["at"] = docs[found["row"]], starts[found["row"]] + offset[order]
    found = found.sort_values(["group", "doc", "at"])
    later = found[found["group"].duplicated()]
    later = later.sort_values(["row", "at"])
    again = np.split(later["at"].to_numpy(np.int32), np.searchsorted(later["row"], np.arange(1, len(rows))))
    return pd.DataFrame({"doc_id": docs, "start": starts, "again": again})


def _group_strings(rows: DataFrame) -> DataFrame:
    """As ``_sort_shard``, for any number of runs; a run whose strings all occur earlier is left out."""
    last = F.octet_length("body") - LENGTH

    def hashes(i: Column) -> Column:
        string = F.col("body").substr(i + 1, F.lit(LENGTH))
        return F.struct(F.xxhash64(string).alias("one"), F.xxhash64(F.lit(1), string).alias("two"))

    strings = F.transform(F.sequence(F.lit(0), last), hashes)
    each = rows.select("doc_id", "start", last.alias("last"), F.posexplode(strings).alias("at", "string"))
    place = F.struct("doc_id", (F.col("start") + F.col("at")).alias("at"), "start", "last")
    firsts = each.groupBy("string.one", "string.two").agg(F.min(place).alias("first")).select("first.*")
    firsts = firsts.groupBy("doc_id", "start", "last").agg(F.collect_set("at").alias("new"))
    every = F.sequence("start", F.col("start") + F.col("last"))
    return firsts.select("doc_id", "start", F.array_except(every, "new").alias("again"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, kept, n_bytes, n_removed, n_spans``: texts (UTF-8) without strings seen earlier.

    Each byte covered by a ``LENGTH``-byte string that also starts earlier, in a document with a smaller id
    or before it in the same one, is removed.  A null text is empty.  Documents without an id
    are left whole; rows that repeat an id count as one document.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start : start + 500]
                each = [runs(t.encode("utf-8", "surrogatepass")) for t in part["text"]]
                keys, starts, n, held, whole = (np.concatenate(x) for x in zip(*each, strict=True))
                owners = np.repeat(part["doc_id"].to_numpy(), [len(x[0]) for x in each])
                yield pd.DataFrame({"key": keys, "doc_id": owners, "start": starts, "n": n, "held": held, "whole": whole})

    schema = "key long, doc_id long, start int, n int, held int, whole long"
    every = docs.where("doc_id is not null").mapInPandas(cut, schema)
    twice = every.groupBy("key").agg(F.sum("held").alias("times")).where("times > 1").select("key")
    again, _ = stored(every.join(twice, "key"))
    flagged = again.groupBy("doc_id").agg(F.collect_set(F.struct("start", "n")).alias("runs"))

    firsts = again.groupBy("key", "whole").agg(F.min(F.struct("doc_id", "start", "n", "held")).alias("first"))
    firsts, _ = stored(firsts.select("key", "first.*"))
    # A fragment with one distinct run, which holds it once, has no repeats but whole runs.
    mixed = firsts.groupBy("key").agg(F.count("*").alias("distinct"), F.max("held").alias("held"))
    mixed = mixed.where("distinct > 1 or held > 1").select("key", (F.col("distinct") > SHARD_RUNS).alias("hot"))
    unsure = firsts.drop("held").join(mixed, "key")
    hot = F.sum(F.col("hot").cast("int"))
    unsure, seen = stored(unsure.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n", "key", "hot")).alias("runs"), F.count("*").alias("n"), hot.alias("n_hot")), n=F.sum("n"), n_hot=F.sum("n_hot"))

    def bodies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                part, rows = batch.iloc[first : first + 500], []
                for number, text, own in zip(part["doc_id"], part["text"], part["runs"], strict=True):
                    raw = text.encode("utf-8", "surrogatepass")
                    rows += [(r["key"], r["hot"], number, r["start"], raw[r["start"] : r["start"] + r["n"] + LENGTH - 1]) for r in own]
                yield pd.DataFrame(rows, columns=["key", "hot", "doc_id", "start", "body"])

    def cut_out(hot: bool) -> DataFrame:
        chosen = unsure.select("doc_id", F.filter("runs", lambda r: r["hot"] == hot).alias("runs")).where(F.size("runs") > 0)
        return docs.join(chosen, "doc_id").mapInPandas(bodies, "key long, hot boolean, doc_id long, start int, body binary")

    shard = F.pmod("key", F.lit((seen["n"] or 0) // SHARD_RUNS + 1)).alias("shard")
    sorted_ = cut_out(hot=False).select(shard, "body", "doc_id", "start").groupBy("shard")
    sorted_ = sorted_.applyInPandas(_sort_shard, "doc_id long, start int, again array<int>")
    if seen["n_hot"]:
        sorted_ = sorted_.unionByName(_group_strings(cut_out(hot=True)))
    settled = firsts.join(mixed, "key", "left_anti").select("doc_id", "start", F.array().cast("array<int>").alias("again"))
    own = sorted_.unionByName(settled).groupBy("doc_id").agg(F.collect_list(F.struct("start", "again")).alias("firsts"))
    joined = docs.join(flagged.join(own, "doc_id", "left"), "doc_id", "left")

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, found, kept in zip(batch["text"], batch["runs"], batch["firsts"], strict=True):
                raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
                edges = np.zeros(len(raw) + 1, np.int64)
                known = {r["start"]: r["again"] for r in kept} if kept is not None else {}
                for r in found if found is not None else ():
                    again = known.get(r["start"])
                    if again is None:  # the whole run occurs earlier
                        edges[r["start"]] += 1
                        edges[r["start"] + r["n"] - 1 + LENGTH] -= 1
                    elif len(again):
                        edges[again] += 1
                        edges[np.asarray(again) + LENGTH] -= 1
                gone = np.cumsum(edges)[:-1] > 0
                spans = int((np.diff(np.append(False, gone).astype(np.int8)) == 1).sum())
                rows.append((raw[~gone].tobytes(), len(raw), int(gone.sum()), spans))
            out = pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    schema = "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"
    return joined.select("doc_id", "text", "runs", "firsts").mapInPandas(remove, schema)


def repeated_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what is left."""
    found = remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
