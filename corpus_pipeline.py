"""From raw documents to training tokens, in five stages.

Each stage works on what the one before it kept, written as Parquet in the session's shared
folder.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphweave.llm.boilerplate import drop_boilerplate
from graphweave.llm.decontamination import find_questions
from graphweave.llm.near_duplicates import near_duplicates
from graphweave.llm.perplexity import classify_quality
from graphweave.llm.pieces import default_pieces, encode_texts
from graphweave.runtime import new_output_dir
from graphweave.sources.tables import read_table


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` but for those with the given ids; rows without an id stay."""
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents whose perplexity is above their language's threshold."""
    found = classify_quality(docs, read_table(spark, sf_dir, "labels"))
    return _without(docs, found.where(~F.col("kept")))


def drop_site_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each site's boilerplate lines out of its documents."""
    return drop_boilerplate(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return _without(docs, near_duplicates(docs).where(~F.col("kept")))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold a benchmark question."""
    return _without(docs, find_questions(docs, read_table(spark, sf_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn the remaining texts into piece ids."""
    return encode_texts(docs, default_pieces())


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_site_lines),
    ("near-duplicates", keep_one_copy),
    ("decontamination", drop_benchmark_text),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return what the last one wrote."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_output_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
