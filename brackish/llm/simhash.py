"""Near-duplicate document detection using SimHash fingerprints of word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from brackish.llm.groups import with_component_ids
from brackish.llm.rows import with_surrogate_key
from brackish.llm.texts import map_text_blocks, sanitize_text
from brackish.llm.vantage import SHARD_SIZE, find_spanning_pairs
from brackish.operators.joins import null_safe_join
from brackish.sources.files import materialize

HASH_SEED = 42
# The largest batch whose per-bit counts cannot overflow a uint16.
_SHINGLE_BATCH_SIZE = 2**16 - 1


def fingerprint(text_column: str = "text", shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of the full text as a bigint.

    The text is split on ASCII whitespace and only A-Z are lowercased. A bit is set if it is set in
    the XXH64 of more than half the shingles, including duplicates. A text with fewer than
    `shingle_words` words forms a single shingle. Null texts and texts with no words hash to zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return map_text_blocks(
        partial(_fingerprint_blocks, shingle_words),
        "bigint",
        sanitize_text(text_column),
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Group near-duplicates, returning only `doc_id`, `fingerprint` and `component_id` per row.

    Fingerprints within Hamming distance `max_distance` are connected, and each connected component
    is labelled with its smallest id. Fingerprints are deduplicated first, so exact copies add no
    search cost. Texts with no words all have fingerprint zero and are matched like any other.
    Duplicate rows are preserved, and a component's label is null only if all its ids are null.
    Empty input produces empty output.
    """
    fingerprint_col = fingerprint(text_column, shingle_words).alias("fingerprint")
    fingerprints = materialize(
        documents.select(col(id_column).alias("doc_id"), fingerprint_col)
    )
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = find_spanning_pairs(nodes, max_distance, shard_size)
    components = with_component_ids(
        nodes.withColumnRenamed("fingerprint", "node"), edges
    )
    return null_safe_join(
        fingerprints, components.drop("first_id"), {"fingerprint": "node"}
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each group found by `near_duplicate_groups`.

    All columns are preserved. Null ids sort last, and ties are broken by input order.
    """
    keyed = with_surrogate_key(documents, id_column)
    doc_id = col("row")[id_column]
    sort_key = struct(doc_id.isNull().alias("unnamed"), doc_id.alias("id"), "key")
    texts = keyed.select(
        sort_key.alias("doc_id"), col("row")[text_column].alias("text")
    )
    groups = near_duplicate_groups(texts, shingle_words, max_distance)
    duplicate_keys = groups.where("doc_id.key != component_id.key").select("doc_id.key")
    return keyed.join(materialize(duplicate_keys), "key", "anti").select("row.*")


def _fingerprint_blocks(
    shingle_words: int, blocks: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    for block in blocks:
        bits = [
            _majority_bits(text, shingle_words)
            for text in block.cast(pa.binary()).to_pylist()
        ]
        yield pa.array(np.packbits(bits).view(np.int64))


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shifted = [
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return 2 * bit_counts > num_shingles
