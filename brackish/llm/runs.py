"""Detect and collapse runs (maximal repetitions) of consecutively repeated word sequences."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, struct, when

from brackish.llm.lyndon import maximal_repetitions
from brackish.llm.ragged import RaggedArray
from brackish.llm.rows import with_struct_fields
from brackish.llm.texts import map_text_blocks, sanitize_text

_RESULT_SCHEMA = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_IS_WORD_BYTE = ~np.isin(np.arange(256), [*b" \t\n\v\f\r"])


def find_runs(
    documents: DataFrame, min_words: int = 12, text_column: str = "text"
) -> DataFrame:
    """Add all `runs` in each text, and the text with those runs `collapsed`. Does not shuffle.

    Words are split on ASCII whitespace and compared exactly. A run is a span of at least
    `min_words` words that contains its smallest period at least twice and cannot be extended in
    either direction. Runs may overlap or nest. Each has a 0-based `start`, a `length` and a
    `period` in words, and they are sorted by start, then period. Collapsing drops every word that
    lies in a run beyond its first period, and joins the remaining words with single spaces.

    Null, empty or blank text has no runs and collapses to an empty string. Texts of any length are
    searched in full, in O(n log n) worst-case time. All rows are preserved, including duplicates,
    same-named columns are replaced, and empty input gives empty output.
    """
    if min_words < 2:
        raise ValueError("a run has at least two words")
    results = map_text_blocks(
        partial(_search_blocks, min_words), _RESULT_SCHEMA, sanitize_text(text_column)
    )
    return with_struct_fields(documents, results)


def cut_repeats(
    documents: DataFrame, min_words: int = 12, text_column: str = "text"
) -> DataFrame:
    """Add `shortened`: the text without the words that `find_runs` drops, preserving formatting.

    Each dropped word is removed with its preceding whitespace, and all other characters are kept.
    Text without runs is therefore unchanged, and line or paragraph breaks after a run are retained.

    Null, empty and blank texts are returned unchanged. Texts may have any length. All rows are
    preserved, including duplicates, an existing `shortened` column is replaced, and empty input
    gives empty output. Does not shuffle.
    """
    if min_words < 2:
        raise ValueError("a run has at least two words")
    shortened_bytes = map_text_blocks(
        partial(_prefilter_blocks, min_words), "binary", sanitize_text(text_column)
    )
    shortened = when(isnotnull(text_column), shortened_bytes.cast("string")).alias(
        "shortened"
    )
    return with_struct_fields(documents, struct(shortened))


def find_word_runs(word_ids: RaggedArray, min_words: int) -> np.ndarray:
    """Return a (start, period, length) row per run, where start indexes the flattened word ids.

    All but one period of a run recurs one period later, which covers at least half of the run. So
    every word of a run lies in a window of half `min_words` that occurs twice in its text. Each
    span of other words is replaced with a unique sentinel, which leaves the runs unchanged.
    """
    positions = np.flatnonzero(_in_repeated_window(word_ids, (min_words + 1) // 2))
    follows_gap = (np.diff(positions, prepend=-1) > 1) | np.isin(
        positions, word_ids.offsets
    )
    gaps = np.flatnonzero(follows_gap)
    symbols = np.insert(word_ids.values[positions], gaps, -1 - np.arange(len(gaps)))
    runs = maximal_repetitions(symbols, min_words)
    runs[:, 0] = np.insert(positions, gaps, -1)[runs[:, 0]]
    return runs


def _in_repeated_window(word_ids: RaggedArray, width: int) -> np.ndarray:
    """Flag words in any `width`-word window repeated within its text. May give false positives."""
    words = word_ids.values.astype(np.uint64)
    hashes = word_ids.owners().astype(np.uint64) << np.uint64(32)
    for shift in range(width):
        hashes += np.roll(words, -shift)
        hashes *= _HASH_MULTIPLIER
    # Pack each window's position into the low bits of its hash, so a plain sort finds duplicates.
    bits = np.uint64(len(words).bit_length())
    keys = np.sort(hashes >> bits << bits | np.arange(len(words), dtype=np.uint64))
    duplicates = np.flatnonzero(keys[1:] >> bits == keys[:-1] >> bits)
    starts = (
        keys[np.append(duplicates, duplicates + 1)] % (np.uint64(1) << bits)
    ).astype(np.int64)
    return _interval_mask(starts, np.minimum(starts + width, len(words)), len(words))


def _interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of the positions covered by any [start, end) interval."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:-1]) > 0


def _search_blocks(min_words: int, blocks: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in blocks:
        # Blank text splits into a single empty word, which cannot be part of a run.
        word_lists = pc.ascii_split_whitespace(
            pc.ascii_trim_whitespace(texts.cast(pa.string()))
        )
        words = word_lists.flatten()
        offsets = word_lists.offsets.to_numpy().astype(np.int64)
        word_ids = RaggedArray(words.dictionary_encode().indices.to_numpy(), offsets)
        starts, periods, lengths = find_word_runs(word_ids, min_words).T

        run_offsets = starts.searchsorted(offsets)
        fields = [
            starts - np.repeat(offsets[:-1], np.diff(run_offsets)),
            lengths,
            periods,
        ]
        runs = pa.StructArray.from_arrays(fields, ["start", "length", "period"])
        keep_mask = ~_interval_mask(starts + periods, starts + lengths, len(words))
        remaining_words = pa.ListArray.from_arrays(
            word_ids.where(keep_mask).offsets, words.filter(keep_mask)
        )
        yield pa.StructArray.from_arrays(
            [
                pa.ListArray.from_arrays(run_offsets, runs),
                pc.binary_join(remaining_words, " "),
            ],
            ["runs", "collapsed"],
        )


def _prefilter_blocks(min_words: int, blocks: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for block in blocks:
        texts = RaggedArray.of_bytes(block)
        in_word = _IS_WORD_BYTE[texts.values]
        # Mark the byte boundaries that fall inside a word. Words never span two texts.
        continues_word = np.append(False, in_word) & np.append(in_word, False)
        continues_word[texts.offsets] = False
        word_starts = np.flatnonzero(in_word & ~continues_word[:-1])
        word_ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

        words = RaggedArray.of_lengths(
            texts.values[in_word], word_ends - word_starts
        ).to_bytes()
        flat_ids = words.dictionary_encode().indices.to_numpy()
        word_ids = RaggedArray(flat_ids, word_starts.searchsorted(texts.offsets))
        starts, periods, lengths = find_word_runs(word_ids, min_words).T
        drop_mask = _interval_mask(
            word_ends[starts + periods - 1],
            word_ends[starts + lengths - 1],
            len(in_word),
        )
        yield texts.where(~drop_mask).to_bytes().cast(pa.binary())
