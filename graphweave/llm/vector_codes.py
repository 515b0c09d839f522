"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

Components are whole numbers, and a task meets only so many different ones in a dimension.  They
form the dimension's dictionary.  The squared difference of every dictionary value to every entry is
tabulated once, and the distances of all vectors are then gathered from these tables by dictionary
code and added up, without another multiplication.

Codebooks are improved in rounds, each one pass over the vectors that adds up the members of
every entry.  Only these sums, as many as the codebooks have numbers, reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from graphweave.runtime import checkpoint, partitions, row_count
from graphweave.sources.tables import read_table

PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Components are rounded down to multiples of 1 / SCALE.
SCALE = 4096
#: Scaled components beyond this are cut to it, so that summed squares fit in 64 bits.
LARGEST = 1 << 26


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, values``: scaled whole components of vectors that have only finite ones."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    scaled = lambda x: F.greatest(F.least(F.floor(x.cast("double") * SCALE), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int")
    return vectors.where(finite).select("vec_id", "label", F.transform("embedding", scaled).alias("values"))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as the rows of a matrix; shorter lists end in zeros."""
    flat, lengths = column.flatten().to_numpy(zero_copy_only=False), column.value_lengths().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(lengths), width), flat.dtype)
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def nearest(values: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part of each vector, the first among equals, and its squared distance.

    ``codebooks`` is indexed by part, entry and position within the part.
    """
    parts, entries, width = codebooks.shape
    codes, errors = np.zeros((len(values), parts), np.int64), np.zeros((len(values), parts), np.int64)
    for part in range(parts):
        distance = np.zeros((len(values), entries), np.int64)
        for position in range(width):
            dictionary, code = np.unique(values[:, part * width + position], return_inverse=True)
            squares = (dictionary[:, None].astype(np.int64) - codebooks[part, :, position]) ** 2
            distance += squares[code]
        codes[:, part] = distance.argmin(axis=1)
        errors[:, part] = distance.min(axis=1)
    return codes, errors


def improved(kept: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the rounded-down means of the parts nearest to them."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            values = matrix(batch.column("values"), parts * width)
            codes, _ = nearest(values, codebooks)
            # Sums of a batch stay far below 2^53, so floating-point products add them up exactly.
            for part in range(parts):
                own = np.column_stack([values[:, part * width : (part + 1) * width], np.ones(len(values))])
                sums[part] += ((codes[:, part] == np.arange(entries)[:, None]).astype(float) @ own).astype(np.int64)
        places = np.flatnonzero(sums)
        yield pa.RecordBatch.from_pydict({"place": places, "total": sums.ravel()[places]})

    found = kept.select("values").mapInArrow(add_up, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    sums = np.zeros(parts * entries * (width + 1), np.int64)
    for row in found.collect():
        sums[row.place] = row.total
    sums = sums.reshape(parts, entries, width + 1)
    members = sums[:, :, width:]
    return np.where(members > 0, sums[:, :, :width] // np.maximum(members, 1), codebooks)


def with_label_error(coded: DataFrame) -> DataFrame:
    """Add ``label_error``, the error summed over all rows with the same label.

    Labels that hold more than a partition's worth of rows are fewer than the partitions, so their sums are
    broadcast; the others are joined by label.
    """
    coded, found = checkpoint(coded, rows=row_count())
    sums = coded.groupBy(F.col("label").alias("key")).agg(F.sum("error").alias("label_error"), row_count().alias("rows"))
    sums, _ = checkpoint(sums)
    common = F.col("rows") * partitions(coded.sparkSession) > found["rows"]
    same = F.col("label").eqNullSafe(F.col("key"))
    frequent = coded.join(F.broadcast(sums.where(common)), same)
    rare = coded.join(F.broadcast(sums.where(common)), same, "left_anti").join(sums.where(~common), same)
    return frequent.unionByName(rare).drop("key", "rows")


def vector_codes(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256`` of every vector with finite components.

    ``code`` has two hex digits for the entry of each part, ``error`` is the squared distance between the scaled vector
    and its entries, and ``label_error`` its sum over all vectors of the label, null labels together.
    The codebooks begin as the vectors with the smallest ids.  Rows that are null or hold null, NaN or infinite
    components are left out.  Vectors shorter than the longest one, or than a multiple of ``parts``, count as ending in
    zeros.  Repeated rows each count, rows without an id come last, and an empty table gives no rows.
    """
    if not 1 <= entries <= 256:
        raise ValueError("entries must be from 1 to 256, as codes have two hex digits")
    kept, found = checkpoint(whole_vectors(vectors), longest=F.max(F.size("values")))
    width = -(-(found["longest"] or 0) // parts)
    first = kept.orderBy(F.asc_nulls_last("vec_id"), "values").limit(entries).select("values").collect()
    start = np.zeros((len(first), parts * width), np.int64)
    for row, values in zip(start, first, strict=True):
        row[: len(values[0])] = values[0]
    codebooks = start.reshape(len(first), parts, width).transpose(1, 0, 2)
    for _ in range(rounds if len(first) else 0):
        codebooks = improved(kept, codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = nearest(matrix(batch.column("values"), parts * width), codebooks)
            text = [bytes(row).hex() for row in codes.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array(text, pa.string()), pa.array(errors.sum(axis=1))],
                ["vec_id", "label", "code", "error"],
            )

    own = [kept.schema["vec_id"], kept.schema["label"]]
    coded = kept.mapInArrow(encode, StructType([*own, StructField("code", StringType()), StructField("error", LongType())]))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    out = with_label_error(coded).withColumn("codebooks_sha256", F.lit(digest))
    return out.select("vec_id", "code", "error", "label_error", "codebooks_sha256")


def vector_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all vectors of the ``embeddings`` table."""
    return vector_codes(read_table(spark, data_dir, "embeddings"))
