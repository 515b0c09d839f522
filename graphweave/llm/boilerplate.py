"""Line de-duplication within sites: drop lines that too large a share of a site's pages has.

For each host, the number of distinct pages with a line is divided by the host's
distinct pages.  Lines over the ratio are boilerplate and leave every page of that host.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphweave.llm.lines import line_keys, shared_lines
from graphweave.runtime import checkpoint
from graphweave.sources.tables import read_table

MAX_RATIO = 0.05
#: A line is boilerplate only if so many distinct pages of the host have it.
MIN_PAGES = 5


def drop_boilerplate(docs: DataFrame, ratio: float = MAX_RATIO) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``; all other columns stay as they are.

    Uses ``text, source``; documents without a source form one host.  A null text stays null, and
    a page of boilerplate alone becomes empty.  Blank lines stay.
    """
    host = F.coalesce("source", F.lit("")).alias("source")
    pages, _ = checkpoint(docs.select(host, F.xxhash64("text").alias("page"), line_keys("text").alias("lines")))
    pages = pages.where(F.array_min("lines").isNotNull())
    pages = pages.select("source", "page", "lines", F.xxhash64(F.array_compact("lines")).alias("origin"))
    rows = pages.select("source", "page", "origin", F.posexplode("lines").alias("at", "line")).where("line is not null")
    totals = pages.groupBy("source").agg(F.count_distinct("origin").alias("n_pages"))
    common = shared_lines(rows).where(F.col("n_docs") >= MIN_PAGES).join(totals, "source")
    common = common.where(F.col("n_docs") > ratio * F.col("n_pages")).select("source", "line")
    found = rows.join(common, ["source", "line"]).groupBy("source", "page").agg(F.collect_set("at").alias("drop"))
    found, _ = checkpoint(found)  # as stored rows, so that Spark can split a page with very many copies
    keyed = docs.select(F.struct("*").alias("doc"), host, F.xxhash64("text").alias("page"))
    keyed = keyed.join(found, ["source", "page"], "left")
    kept = F.filter(F.split("doc.text", "\n"), lambda _, at: ~F.array_contains("drop", at))
    text = F.when(F.col("drop").isNull(), F.col("doc.text")).otherwise(F.array_join(kept, "\n"))
    return keyed.select(*[text.alias(c) if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns])


def boilerplate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without its site's boilerplate lines."""
    return drop_boilerplate(read_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
