"""Byte-level BPE token counting using vectorised, rank-ordered merges over ragged arrays."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from brackish.llm.ragged import RaggedArray
from brackish.llm.texts import block_slices, map_text_blocks, sanitize_text
from brackish.llm.vocabulary import NO_MERGE, Vocabulary, drop_overlapping_pairs
from brackish.llm.words import split_words_batched

_LONG_WORD_THRESHOLD = 256


def count_tokens(
    documents: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Add or replace `n_tokens`, the token count of each full text. Requires no shuffle.

    Null and empty texts have zero tokens, and a special token counts as one. All rows are preserved,
    including duplicates, and empty input produces empty output. Very long words are first split at
    boundaries no token can span, which does not affect the count. A segment with no such boundary
    is scanned once per merge rank applied to it.
    """
    counts = map_text_blocks(
        partial(_count_blocks, vocabulary), "bigint", sanitize_text(text_column)
    )
    return documents.withColumn("n_tokens", counts)


def count_merged_symbols(words: RaggedArray, vocabulary: Vocabulary) -> np.ndarray:
    """Return the number of symbols in each word after applying all BPE merges.

    Each iteration merges all occurrences of each word's lowest-ranked pair. Fully merged words are
    removed from the arrays, and only pairs adjacent to a merge are looked up again.
    """
    counts = words.lengths()
    active_words = np.arange(len(counts))
    symbols = words.values.copy()
    # `ranks[i]` is the rank of the pair starting at symbol i. `stale[i]` is set if that pair changed.
    ranks = np.empty(len(symbols), np.int32)
    stale = np.ones(len(symbols), bool)
    while len(active_words):
        lengths = counts[active_words]
        ends = np.cumsum(lengths)
        changed = np.flatnonzero(stale[:-1])
        ranks[changed] = vocabulary.ranks(symbols[changed], symbols[changed + 1])
        ranks[ends - 1] = NO_MERGE

        min_ranks = np.minimum.reduceat(ranks, ends - lengths)
        target_ranks = np.repeat(min_ranks, lengths)
        keep_mask = target_ranks != NO_MERGE
        positions = np.flatnonzero(keep_mask & (ranks == target_ranks))
        positions = drop_overlapping_pairs(positions, positions + 1)
        symbols[positions], keep_mask[positions + 1] = (
            vocabulary.merged_by_rank[ranks[positions]],
            False,
        )
        counts[active_words] -= np.diff(positions.searchsorted(ends), prepend=0)

        stale = np.zeros(len(symbols), bool)
        stale[positions] = stale[positions - 1] = True
        active_words = active_words[min_ranks != NO_MERGE]
        symbols = symbols[keep_mask]
        ranks = ranks[keep_mask]
        stale = stale[keep_mask]
    return counts


def _mergeable_byte_pairs(vocabulary: Vocabulary) -> np.ndarray:
    """Return a 256x256 boolean matrix of the byte pairs that are adjacent in at least one token."""
    data = vocabulary.tokens.values
    token_ids = vocabulary.tokens.owners()
    pair_starts = np.flatnonzero(token_ids[1:] == token_ids[:-1])
    mergeable = np.zeros((256, 256), bool)
    mergeable[data[pair_starts], data[pair_starts + 1]] = True
    return mergeable


def _count_words(words: pa.Array, vocabulary: Vocabulary) -> np.ndarray:
    data, offsets = RaggedArray.of_bytes(words)
    symbols = vocabulary.unmerged(words)
    if symbols.lengths().max(initial=0) <= _LONG_WORD_THRESHOLD:
        return count_merged_symbols(symbols, vocabulary)
    split_points = (
        np.flatnonzero(~_mergeable_byte_pairs(vocabulary)[data[:-1], data[1:]]) + 1
    )
    # Convert byte offsets to symbol offsets, since a special token is one symbol for several bytes.
    split_points += (symbols.offsets - offsets)[
        offsets.searchsorted(split_points, "right") - 1
    ]
    segments = RaggedArray(symbols.values, np.union1d(symbols.offsets, split_points))
    counts = count_merged_symbols(segments, vocabulary)
    return RaggedArray(counts, segments.offsets.searchsorted(symbols.offsets)).sums(
        counts
    )


def _count_blocks(
    vocabulary: Vocabulary, blocks: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    for words, encoded_blocks in split_words_batched(blocks, vocabulary.special):
        counts = np.zeros(len(words), np.int64)
        for word_slice in block_slices(words):
            counts[word_slice] = _count_words(words[word_slice], vocabulary)
        for texts in encoded_blocks:
            yield pa.array(texts.sums(counts[texts.values]))
