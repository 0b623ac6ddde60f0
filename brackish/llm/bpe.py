"""Batched byte-level BPE encoding and decoding.

Instead of encoding one word at a time, each task deduplicates the words in its partition, indexes
the positions of each token pair, and applies the merges in a single pass in rank order, as in
training. Documents are then reassembled from their encoded words. No shuffle is required.

Token IDs are stored as one binary value per document, with four little-endian bytes per ID.
Training data loaders read this layout, and Spark can slice, concatenate and hash it without
unpacking it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from brackish.llm.ragged import RaggedArray
from brackish.llm.rows import with_struct_fields
from brackish.llm.texts import map_text_blocks, sanitize_text
from brackish.llm.vocabulary import (
    ID_TYPE,
    NO_MERGE,
    Vocabulary,
    drop_overlapping_pairs,
)
from brackish.llm.words import split_words_batched

_WORD_END = -1
_PAIR_BATCH_SIZE = 2**19


def encode(
    documents_df: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Tokenize each document in full into an `ids` column, replacing any existing one.

    Null or empty text produces no IDs. All rows are preserved, including duplicates. When two
    identical pairs overlap, the left one is merged.
    """
    ids = map_text_blocks(
        partial(_encode_blocks, vocabulary), "binary", sanitize_text(text_column)
    )
    return documents_df.withColumn("ids", ids)


def decode(
    encoded_df: DataFrame, vocabulary: Vocabulary, ids_column: str = "ids"
) -> DataFrame:
    """Decode token IDs into a binary `decoded` column, replacing any existing one.

    The output is binary because a slice of token IDs may end inside a multibyte character. Null
    input is treated as empty, and an out-of-vocabulary ID fails the job.
    """
    ids = coalesce(ids_column, lit(b""))
    decoded = map_text_blocks(partial(_decode_blocks, vocabulary.tokens), "binary", ids)
    return encoded_df.withColumn("decoded", decoded)


def round_trip(
    documents_df: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Apply `encode` and then `decode` using one Python worker per task instead of two.

    Null or empty text produces empty `ids` and `decoded` values, and long text is never truncated.
    All rows are preserved, including duplicates. Existing `ids` or `decoded` columns are replaced,
    and empty input returns an empty DataFrame.
    """

    def encode_decode(blocks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in _encode_blocks(vocabulary, blocks):
            (decoded,) = _decode_blocks(vocabulary.tokens, [ids])
            yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    fields = map_text_blocks(
        encode_decode,
        "struct<ids: binary, decoded: binary>",
        sanitize_text(text_column),
    )
    return with_struct_fields(documents_df, fields)


class PairIndex:
    """An inverted index from each token pair's merge rank to its start positions.

    Uses lazy deletion: entries invalidated by a neighbouring merge are skipped when read.
    """

    def __init__(self, size: int):
        self._rank_at = np.full(size, NO_MERGE, np.int32)
        self._postings: dict[int, list[np.ndarray]] = {}
        self._due: list[int] = []

    def post(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        self._rank_at[positions] = ranks
        order = ranks.argsort()[: np.count_nonzero(ranks != NO_MERGE)]
        if not len(order):
            return
        positions, ranks = positions[order], ranks[order]
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self._postings:
                heapq.heappush(self._due, rank)
            self._postings.setdefault(rank, []).append(positions[start:end])

    def withdraw(self, positions: np.ndarray) -> None:
        self._rank_at[positions] = NO_MERGE

    def in_rank_order(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (rank, sorted positions) by rank, including entries added during iteration."""
        while self._due:
            rank = heapq.heappop(self._due)
            positions = np.concatenate(self._postings.pop(rank))
            if len(positions := positions[self._rank_at[positions] == rank]):
                yield rank, np.sort(positions)


def apply_merges(words: RaggedArray, vocabulary: Vocabulary) -> RaggedArray:
    """Apply merges in rank order to all words at once, updating only the affected pairs."""
    symbols = words.values.copy()
    size = len(words.values)
    is_active = np.ones(size, bool)
    next_pos = np.arange(1, size + 1, dtype="i4")
    prev_pos = np.arange(-1, size - 1, dtype="i4")
    next_pos[words.offsets[1:] - 1] = prev_pos[words.offsets[:-1]] = _WORD_END
    index = PairIndex(size)

    def index_pairs(positions: np.ndarray) -> None:
        index.post(
            positions,
            vocabulary.ranks(symbols[positions], symbols[next_pos[positions]]),
        )

    for start in range(0, size, _PAIR_BATCH_SIZE):
        successors = next_pos[start : start + _PAIR_BATCH_SIZE]
        index_pairs(successors[successors != _WORD_END] - 1)
    for rank, positions in index.in_rank_order():
        positions = drop_overlapping_pairs(positions, next_pos[positions])
        right_positions = next_pos[positions]
        symbols[positions], is_active[right_positions] = (
            vocabulary.merged_by_rank[rank],
            False,
        )
        index.withdraw(positions)
        index.withdraw(right_positions)

        # Skip left neighbours removed in this step; their merged tokens are reindexed instead.
        left_neighbours = prev_pos[positions]
        left_neighbours = left_neighbours[
            (left_neighbours != _WORD_END) & is_active[left_neighbours]
        ]
        next_pos[positions] = next_pos[right_positions]
        non_final_positions = positions[next_pos[positions] != _WORD_END]
        prev_pos[next_pos[non_final_positions]] = non_final_positions
        index_pairs(np.concatenate([left_neighbours, non_final_positions]))
    return RaggedArray(symbols, words.offsets).where(is_active)


def _encode_blocks(
    vocabulary: Vocabulary, blocks: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    for words, indexed_blocks in split_words_batched(blocks, vocabulary.special):
        ids = apply_merges(vocabulary.unmerged(words), vocabulary)
        for word_indices in indexed_blocks:
            yield word_indices.expand(ids).to_bytes().cast(pa.binary())


def _decode_blocks(
    tokens: RaggedArray, blocks: Iterable[pa.Array]
) -> Iterator[pa.Array]:
    for ids in blocks:
        yield RaggedArray.of_bytes(ids, ID_TYPE).expand(tokens).to_bytes().cast(
            pa.binary()
        )
