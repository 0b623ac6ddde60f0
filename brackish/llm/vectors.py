"""Validation and deduplication of embeddings for the similarity operators."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, size, when

from brackish.sources.files import materialize

_IS_VALID_VECTOR_SQL = (
    "forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    " AND exists(vector, x -> x != 0)"
)
# Use a 128-bit digest as the join key to avoid shuffling the full vector.
_DIGEST_SQL = (
    "IF(vector IS NULL, NULL, array(xxhash64(vector), xxhash64(1, vector))) AS digest"
)
# This many vector components take 32 MB in double precision.
_COMPONENTS_AT_ONCE = 2**22


class Embeddings(NamedTuple):
    """An embeddings table, split into its rows and its distinct valid vectors.

    `rows` holds each row's `id` and vector `digest`, which is null for invalid vectors. `distinct`
    holds each `digest` with its `vector`, row count (`copies`) and smallest id (`first_id`).
    `sizes` maps each vector length to its number of distinct vectors, most common length first.
    """

    rows: DataFrame
    distinct: DataFrame
    sizes: dict[int, int]


def nullify_invalid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Select `id` and `vector`, replacing invalid vectors with null.

    A vector is valid if all its components are finite and at least one is non-zero.
    """
    rows = df.select(col(id_column).alias("id"), col(vector_column).alias("vector"))
    if rows.schema["vector"].dataType.simpleString() != "array<float>":
        rows = rows.withColumn("vector", col("vector").cast("array<double>"))
    return rows.withColumn("vector", when(expr(_IS_VALID_VECTOR_SQL), col("vector")))


def deduplicate_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> Embeddings:
    """Deduplicate identical vectors. The input may contain vectors of different lengths."""
    rows = nullify_invalid_vectors(df, id_column, vector_column)
    distinct = materialize(
        rows.where("vector IS NOT NULL")
        .groupBy("vector")
        .agg(count("*").alias("copies"), F.min("id").alias("first_id"))
        .selectExpr(_DIGEST_SQL, "*")
    )
    size_counts = distinct.groupBy(size("vector")).count().collect()
    size_counts = dict(sorted(size_counts, key=lambda row: (-row[1], row[0])))
    return Embeddings(rows.selectExpr("id", _DIGEST_SQL), distinct, size_counts)


def cap_to_task_memory(num_vectors: int, dimensions: int) -> int:
    """Cap `num_vectors` to what fits in task memory on each side of a comparison."""
    return max(min(num_vectors, _COMPONENTS_AT_ONCE // dimensions), 1)


def unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more valid vectors to a float64 matrix with L2-normalised rows."""
    matrix = np.array(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
