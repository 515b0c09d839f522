"""Whom to follow next: the accounts that most of those an account follows already follow.

The two-step paths from an account lead through everyone it follows, and there are far more of them than links.  So accounts are
dealt into blocks, every block gets the lists of those whom its accounts follow, and each task makes and counts the paths of its block.

An account with too many paths for one task is left to joins: the followers of each middle account are paired with all
that it follows.  A popular account has too many such pairs for one task as well, so its larger side is dealt
into parts and the smaller side is repeated for each part.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphweave.operators.graph import Graph
from graphweave.operators.traversal import simple_links
from graphweave.runtime import broadcast_if_small, checkpoint, row_count, stored

#: Pairs of one middle account that are made in one task.
PAIRS_PER_PART = 1_000_000
#: Two-step paths of a block of accounts on average, and the most that one account in a block may have.
WAYS_PER_BLOCK, WAYS_PER_SOURCE = 4_000_000, 1_000_000


def two_step_pairs(links: DataFrame, onward: DataFrame, pairs_per_part: int = PAIRS_PER_PART) -> DataFrame:
    """``src, dst`` for every link of ``links`` followed by one of ``onward``, once for each way there."""
    count = F.count(F.lit(1))
    into = links.groupBy(F.col("dst").alias("middle")).agg(count.alias("followers"))
    out = onward.groupBy(F.col("src").alias("middle")).agg(count.alias("followed"))
    parts = F.ceil(F.col("followers") * F.col("followed") / pairs_per_part).cast("int")
    # One row for each middle account, stored first: Spark then knows its size and can split hot keys of the links.
    middles, m = checkpoint(into.join(out, "middle").withColumn("parts", parts), n=row_count())
    middles = broadcast_if_small(middles, m["n"])

    def dealt(rows: DataFrame, end: str, larger: Column) -> DataFrame:
        one = F.array(F.pmod(F.xxhash64(end), "parts").cast("int"))
        every = F.sequence(F.lit(0), F.col("parts") - 1)
        return rows.join(middles, "middle").select("middle", end, F.explode(F.when(larger, one).otherwise(every)).alias("part"))

    many_followers = F.col("followers") >= F.col("followed")
    first = dealt(links.toDF("src", "middle"), "src", many_followers)
    second = dealt(onward.toDF("middle", "dst"), "dst", ~many_followers)
    return first.join(second, ["middle", "part"]).select("src", "dst")


def _best_of_block(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def best(links: pd.DataFrame, lists: pd.DataFrame) -> pd.DataFrame:
        """The ``k`` best for every ``src`` of ``links``, given the ``ids`` that each ``middle`` follows."""
        columns = ["src", "place", "dst", "shared"]
        if not len(links) or not len(lists):
            return pd.DataFrame(columns=columns)
        lists = lists.sort_values("middle")
        middles, sizes = lists["middle"].to_numpy(), lists["ids"].map(len).to_numpy()
        ids, ends = np.unique(np.concatenate(lists["ids"].to_list()), return_inverse=True)
        sources, src = np.unique(links["src"].to_numpy(), return_inverse=True)
        followed = links["dst"].to_numpy()

        def paired(values: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            at = np.minimum(np.searchsorted(among, values), len(among) - 1)
            return at, among[at] == values

        at, found = paired(followed, middles)
        at, start = at[found], np.cumsum(sizes) - sizes
        n = sizes[at]
        steps = np.repeat(start[at] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        ways, shared = np.unique(np.repeat(src[found], n) * len(ids) + ends[steps], return_counts=True)
        known, listed = paired(np.concatenate([followed, sources]), ids)
        known = (np.concatenate([src, np.arange(len(sources))]) * len(ids) + known)[listed]
        new = ~np.isin(ways, known)
        src, dst, shared = ways[new] // len(ids), ids[ways[new] % len(ids)], shared[new]
        order = np.lexsort((dst, -shared, src))
        src, dst, shared = src[order], dst[order], shared[order]
        place = np.arange(len(src)) - np.searchsorted(src, src) + 1
        top = place <= k
        return pd.DataFrame(dict(zip(columns, (sources[src[top]], place[top], dst[top], shared[top]), strict=True)))

    return best


def _best_in_blocks(links: DataFrame, onward: DataFrame, ways: int, k: int) -> DataFrame:
    """Suggestions for the sources of ``links``, a block of sources in each task: ``src, place, dst, shared``.

    A block gets the list of every account that its sources follow once, however many of them follow it, and the two-step
    paths are made and counted where they are needed, so they are never moved.
    """
    blocks = max(links.sparkSession.sparkContext.defaultParallelism, -(-ways // WAYS_PER_BLOCK))
    block = F.pmod(F.xxhash64("src"), F.lit(blocks)).cast("int").alias("block")
    links = links.select(block, "src", "dst")
    lists = onward.groupBy(F.col("src").alias("middle")).agg(F.collect_list("dst").alias("ids"))
    lists = links.select(F.col("block").alias("to"), F.col("dst").alias("middle")).distinct().join(lists, "middle")
    lists = lists.repartitionById(blocks, F.col("to")).groupBy("to")
    return links.repartitionById(blocks, F.col("block")).groupBy("block").cogroup(lists).applyInPandas(_best_of_block(k), "src bigint, place bigint, dst bigint, shared bigint")


def _best_of_pairs(links: DataFrame, onward: DataFrame, followed: DataFrame, k: int, pairs_per_part: int) -> DataFrame:
    """Suggestions for sources with too many two-step paths for one task: ``src, place, dst, shared``."""
    ways = two_step_pairs(links, onward, pairs_per_part).where("src != dst").withColumn("known", F.lit(0))
    counted = ways.unionByName(followed.withColumn("known", F.lit(1))).groupBy("src", "dst")
    counted = counted.agg(F.count(F.lit(1)).alias("shared"), F.max("known").alias("known")).where("known = 0")
    place = F.row_number().over(Window.partitionBy("src").orderBy(F.desc("shared"), "dst"))
    return counted.select("src", place.cast("bigint").alias("place"), "dst", "shared").where(F.col("place") <= k)


def follow_suggestions(
    g: Graph, candidates: DataFrame, k: int = 10, pairs_per_part: int = PAIRS_PER_PART, ways_per_source: int = WAYS_PER_SOURCE
) -> DataFrame:
    """Up to ``k`` suggestions for every vertex: ``id, place, suggested_id, shared``.

    ``shared`` counts the accounts that ``id`` follows and that follow the suggested one.  Only ids in ``candidates``
    (column ``id``) that the vertex does not follow yet are suggested, most shared first, lower ids first among equals.
    """
    listed = candidates.select(F.col("id").alias("dst")).distinct().withColumn("listed", F.lit(True))
    links, _ = stored(simple_links(g).join(listed, "dst", "left").select("src", "dst", F.coalesce("listed", F.lit(False)).alias("listed")))
    onward = links.where("listed").select("src", "dst")
    followed = onward.groupBy(F.col("src").alias("dst")).agg(F.count(F.lit(1)).alias("ways"))
    ways = links.join(followed, "dst").groupBy("src").agg(F.sum("ways").alias("ways"))
    many = F.col("ways") > ways_per_source
    ways, m = stored(ways, many=F.count(F.when(many, 1)), few=F.sum(F.when(~many, F.col("ways"))))
    links = links.select("src", "dst")
    if not m["many"]:
        best = _best_in_blocks(links, onward, m["few"] or 0, k)
    else:
        busy = broadcast_if_small(ways.where(many).select("src"), m["many"])
        # Whoever follows an account with a longer list has too many paths as well.
        short = followed.where(F.col("ways") <= ways_per_source).select(F.col("dst").alias("src"))
        best = _best_in_blocks(links.join(busy, "src", "left_anti"), onward.join(short, "src", "left_semi"), m["few"] or 0, k)
        theirs = links.join(busy, "src", "left_semi")
        best = best.unionByName(_best_of_pairs(theirs, onward, onward.join(busy, "src", "left_semi"), k, pairs_per_part))
    return best.select(F.col("src").alias("id"), "place", F.col("dst").alias("suggested_id"), "shared")
