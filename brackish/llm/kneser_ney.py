"""Interpolated Kneser-Ney character models, trained with Spark and scored with NumPy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, expr, lit, sequence

from brackish.llm.ragged import RaggedArray
from brackish.llm.texts import block_slices
from brackish.operators.joins import null_safe_join
from brackish.schemas import to_ddl
from brackish.sources.files import materialize

# Alphabet size of the uniform distribution that the lowest order backs off to.
ALPHABET = 2**16
_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class HashTable(NamedTuple):
    """A lookup table of `hashes`, sorted in ascending order, and their `values`."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        indices = self.hashes.searchsorted(hashes).clip(max=len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


class CharacterModel(NamedTuple):
    """The discounted probability of each n-gram and the backoff weight of each context."""

    grams: HashTable
    contexts: HashTable


def extract_char_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, RaggedArray]:
    """Return the distinct n-grams as rows of code points, and each text as indices into them.

    Texts are lowercased, and each run of characters other than letters and marks becomes one space.
    Leading spaces are added as context for the first letter, and a trailing space marks the end.
    """
    context_len = order - 1
    padded = pc.binary_join_element_wise(
        " " * context_len, texts.cast(pa.string()), " ", ""
    )
    code_points = str(RaggedArray.of_bytes(padded).values, "utf-8").encode("utf-32-le")
    code_points = _normalize_code_points(np.frombuffer(code_points, "<u4"))
    normalized_texts = RaggedArray.of_lengths(
        code_points, pc.utf8_length(padded).to_numpy()
    )

    keep_mask = code_points != _SPACE
    keep_mask[1:] |= code_points[:-1] != _SPACE
    keep_mask[normalized_texts.offsets[:-1, None] + np.arange(context_len)] = True
    code_points, offsets = normalized_texts.where(keep_mask)

    # Exclude windows that start near the end of one text and cross into the next.
    in_bounds = np.ones(len(code_points), bool)
    in_bounds[offsets[1:, None] - 1 - np.arange(context_len)] = False
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(code_points, (0, context_len)), order
    )
    encoded = pa.array(hash_ngrams(windows)[in_bounds]).dictionary_encode()
    ngram_ids = encoded.indices.to_numpy()
    positions = np.empty(len(encoded.dictionary), np.intp)
    positions[ngram_ids] = np.flatnonzero(in_bounds)
    return windows[positions], RaggedArray.of_lengths(
        ngram_ids, np.diff(offsets) - context_len
    )


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Hash each row of code points. Leading zeros, which no text produces, have no effect."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for code_points in ngrams.T:
        hashes += code_points
        hashes *= _HASH_MULTIPLIER
    return hashes


def surprisals(
    models: Sequence[CharacterModel], ngrams: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, per model, the surprisal in bits of each n-gram's last character given its context."""
    hashes_by_order = [
        [
            np.unique(hash_ngrams(part), return_inverse=True)
            for part in (suffix, suffix[:, :-1])
        ]
        for suffix in (ngrams[:, -length:] for length in range(1, ngrams.shape[1] + 1))
    ]
    for model in models:
        probability = np.full(len(ngrams), 1 / ALPHABET)
        for (suffix_hashes, suffix_ids), (
            context_hashes,
            context_ids,
        ) in hashes_by_order:
            probability *= model.contexts.get(context_hashes, 1.0)[context_ids]
            probability += model.grams.get(suffix_hashes, 0.0)[suffix_ids]
        yield -np.log2(probability)


def count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Return partial counts `n` of each `gram` in `text`, grouped by all other columns."""
    key_types = dict(texts.drop("text").dtypes)
    schema = to_ddl({**key_types, "gram": "string", "n": "bigint"})
    return texts.mapInArrow(partial(_count_batches, [*key_types], order), schema)


def estimate_models(
    counts: DataFrame, keys: Sequence[str], order: int
) -> dict[tuple, CharacterModel]:
    """Estimate one model per `keys` group from partial counts of its highest-order n-grams.

    Lower orders use continuation counts (the number of distinct preceding characters), and each
    order has its own discount. No n-grams are pruned.
    """
    counts = materialize(counts.groupBy(*keys, "gram").agg(F.sum("n").alias("n")))
    continuation_counts = (
        counts.withColumn("length", explode(sequence(lit(2), lit(order))))
        .select(*keys, expr("right(gram, length) AS gram"))
        .distinct()
        .groupBy(*keys, expr("substring(gram, 2) AS gram"))
        .agg(count("*").alias("n"))
    )
    # A context has at most one row per character, so window partitions stay small.
    context_window = Window.partitionBy(*keys, expr("left(gram, length(gram) - 1)"))
    stat_cols = {"length": F.length("gram"), "total": F.sum("n").over(context_window)}
    ngrams = materialize(counts.unionByName(continuation_counts).withColumns(stat_cols))

    n1, n2 = (count_if(col("n") == n) + 1 for n in (1, 2))
    discounts = ngrams.groupBy(*keys, "length").agg(
        (n1 / (n1 + 2 * n2)).alias("discount")
    )
    probabilities = null_safe_join(ngrams, discounts, [*keys, "length"]).selectExpr(
        *keys, "gram", "(n - discount) / total AS probability"
    )
    return {
        key: _build_model(rows.gram, rows.probability.to_numpy(), order)
        for key, rows in probabilities.toArrow().to_pandas().groupby([*keys])
    }


def _build_model(
    ngrams: Iterable[str], probabilities: np.ndarray, order: int
) -> CharacterModel:
    code_points = "".join(ngram.rjust(order, "\0") for ngram in ngrams).encode(
        "utf-32-le"
    )
    code_points = np.frombuffer(code_points, "<u4").reshape(-1, order)
    hashes, indices = np.unique(hash_ngrams(code_points), return_index=True)
    contexts, context_ids = np.unique(
        hash_ngrams(code_points[indices, :-1]), return_inverse=True
    )
    backoff = np.maximum(
        1 - np.bincount(context_ids, probabilities[indices]), np.finfo(float).eps
    )
    return CharacterModel(
        HashTable(hashes, probabilities[indices]), HashTable(contexts, backoff)
    )


def _normalize_code_points(code_points: np.ndarray) -> np.ndarray:
    """Lowercase letters and marks, and replace every other code point with a space."""
    charset = np.union1d(np.arange(128), code_points[code_points >= 128])
    characters = pa.array(map(chr, charset.tolist()))
    is_letter = pc.or_(
        pc.utf8_is_alpha(characters), pc.match_substring_regex(characters, r"\pM")
    )
    lookup = np.zeros(charset[-1] + 1, np.uint32)
    lookup[charset] = [
        *map(ord, pc.if_else(is_letter, pc.utf8_lower(characters), " ").to_pylist())
    ]
    return lookup.take(code_points)


def _count_batches(
    keys: list[str], order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indexed = pa.table(
            batch.select(keys).append_column("row", pa.array(range(len(batch))))
        )
        groups = indexed.group_by(keys, use_threads=False).aggregate([("row", "list")])
        for group_index, row_indices in enumerate(groups["row_list"]):
            texts = batch["text"].take(row_indices.values)
            for block in block_slices(texts):
                ngrams, ngram_ids = extract_char_ngrams(texts[block], order)
                counts = groups.select(keys).take(np.full(len(ngrams), group_index))
                ngram_strings = pa.array(ngrams.ravel().view(f"<U{order}"), pa.string())
                counts = counts.append_column("gram", ngram_strings)
                yield from counts.append_column(
                    "n", [np.bincount(ngram_ids.values)]
                ).to_batches()
