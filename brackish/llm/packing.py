"""Pack documents into training sequences using best-fit vector bin packing.

A sequence is a bin with three capacities: tokens, documents, and attention cost, which is the sum
of its pieces' squared lengths when attention is masked between documents.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    least,
    lit,
    posexplode_outer,
    sort_array,
    struct,
)

from brackish.llm.bpe import encode
from brackish.llm.rows import with_surrogate_key, repartition_groups, with_struct_fields
from brackish.llm.vocabulary import ID_BYTES, Vocabulary
from brackish.sources.files import materialize


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence limits, and the weights that penalize the unused fraction of each."""

    tokens: int = 2048
    documents: int = 256
    attention: int = 2048**2
    weights: tuple[float, float, float] = (1.0, 1e-5, 1e-5)

    def __post_init__(self):
        if min(self.tokens, self.documents, self.attention) < 1:
            raise ValueError("every capacity must be at least 1")

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.attention))


def chunk_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: SequenceCapacity = SequenceCapacity(),
    eos_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split it only if it exceeds the sequence capacity.

    Output rows have `doc_id`, `piece` (0-based), `start`, `length` and the piece's token `ids`. The
    first piece holds the remainder and all others are full. Null or empty text yields one
    single-token piece. Duplicate rows are chunked independently, and other columns are dropped.
    """
    texts = documents.select(
        col(id_column).alias("doc_id"), col(text_column).alias("text")
    )
    ids_with_eos = concat("ids", lit(eos_id.to_bytes(ID_BYTES, "little")))
    max_length = capacity.longest_piece
    n_tokens_sql = f"(octet_length(ids) div {ID_BYTES})"
    stops = expr(
        f"sequence(({n_tokens_sql} - 1) % {max_length} + 1, {n_tokens_sql}, {max_length})"
    )
    return (
        encode(texts, vocabulary)
        .select("doc_id", ids_with_eos.alias("ids"))
        .select("*", posexplode_outer(stops).alias("piece", "stop"))
        .withColumn("length", least("stop", lit(max_length)))
        .selectExpr(
            "doc_id",
            "piece",
            "stop - length AS start",
            "length",
            f"substring(ids, int(stop - length) * {ID_BYTES} + 1, int(length) * {ID_BYTES}) AS ids",
        )
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    pool_size: int = 8192,
) -> DataFrame:
    """Add each piece's `sequence_id` and `offset` in that sequence, replacing same-named columns.

    Requires `doc_id`, `piece` and `length`. Pieces are hash-partitioned into pools of about
    `pool_size`, so every pool has the corpus's length distribution regardless of source or document
    skew. Each pool is packed best-fit decreasing on lengths alone, leaving about one sequence
    partially filled. Ties go to the earlier sequence. Every row is assigned exactly once, including
    duplicates and rows with null ids. A piece that cannot fit in any sequence fails the job. Empty
    input gives empty output.
    """
    keyed = with_surrogate_key(materialize(pieces), "doc_id", "piece")
    n_pools = max(math.ceil(keyed.count() / pool_size), 1)

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("length", "descending"), ("key", "ascending")])
        local_ids, offsets = best_fit(
            pool["length"].to_numpy().astype(np.int64), capacity
        )
        sequence_ids = local_ids * n_pools + pool["pool"].to_numpy()
        return pa.table(
            {"key": pool["key"], "sequence_id": sequence_ids, "offset": offsets}
        )

    pooled = keyed.selectExpr(
        "key", "row.length", f"int(pmod(xxhash64(key), {n_pools})) AS pool"
    )
    assignments = (
        repartition_groups(pooled, "pool", n_pools)
        .groupBy("pool")
        .applyInArrow(pack_pool, "key bigint, sequence_id bigint, offset bigint")
    )
    return with_struct_fields(
        keyed.join(assignments, "key"), struct("sequence_id", "offset"), "row.*"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each `sequence_id` with its `ids` and its pieces' `doc_ids` and `lengths` in order."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in the given order and return their sequence ids and offsets.

    Among sequences with room in all three dimensions, each piece goes to the one that minimizes
    the weighted norm of the remaining capacity fractions. If none has room, a new one is opened.
    """
    if not ((lengths > 0) & (lengths <= capacity.longest_piece)).all():
        raise ValueError(f"a piece must have 1 to {capacity.longest_piece} tokens")
    limits = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    weights = capacity.weights / limits**2
    demands = np.column_stack([lengths, np.ones(len(lengths)), lengths**2])
    available = np.repeat(limits[:, None], len(lengths), axis=1)

    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    is_full_length = lengths == capacity.tokens
    n_open = 0
    for piece in np.flatnonzero(~is_full_length):
        # The candidates always include one empty sequence, which scores as the worst fit.
        residual = available[:, : n_open + 1] - demands[piece, :, None]
        best = np.where(
            residual.min(axis=0) >= 0, weights @ (residual * residual), np.inf
        ).argmin()
        sequence_ids[piece], offsets[piece] = best, capacity.tokens - available[0, best]
        available[:, best], n_open = residual[:, best], max(n_open, best + 1)
    sequence_ids[is_full_length] = n_open + np.arange(is_full_length.sum())
    return sequence_ids, offsets
