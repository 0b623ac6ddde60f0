"""Score document quality with a factorization machine.

A document's features are its hashed words, structural statistics, and hashed metadata. Pairwise
interactions let the model learn, for example, that many symbols mean little in a very short text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    lit,
    log2,
    octet_length,
    pmod,
    rint,
    xxhash64,
)
from pyspark.sql.types import NumericType

from brackish.llm.factorization import FactorizationMachine, SparseRows
from brackish.llm.ragged import RaggedArray
from brackish.llm.texts import map_text_blocks, sanitize_text
from brackish.llm.words import NUMBER, SPACE, SYMBOL, byte_classes, split_words

# Words, metadata and structural statistics occupy separate feature index ranges, in this order.
_WORD_FEATURES = 2**16
_METADATA_FEATURES = 2**12
_N_STATISTICS = 9
_N_BINS = 16
N_FEATURES = _WORD_FEATURES + _METADATA_FEATURES + _N_STATISTICS * (_N_BINS + 1)

# Smoothing terms added to byte and word denominators, since ratios are noisy for short texts.
_DAMPING_BYTES, _DAMPING_WORDS = 40, 8


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorization machine and the names of its metadata columns."""

    machine: FactorizationMachine
    metadata: tuple[str, ...]


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_examples: int = 10_000,
    max_features: int = 10_000_000,
    rank: int = 8,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Train a quality model on documents labelled 0 (bad) or 1 (good).

    The model is fitted in memory on a sample selected by a seeded hash of the ids: at most
    `max_examples` documents, with at most `max_features` feature entries in total. Other labels and
    null ids are ignored, and multiple labels for one id are averaged. With no training data, the
    model scores everything 1 and so rejects nothing.
    """
    texts = documents.select(
        col(id_column).alias("id"),
        sanitize_text(text_column).alias("text"),
        _metadata_features(documents, metadata).alias("metadata"),
    )
    sampled_labels = (
        labels.select(id_column, col(label_column).try_cast("double"))
        .toDF("id", "label")
        .where("label IN (0, 1)")
        .groupBy("id")
        .agg(avg("label").alias("label"))
        .join(texts.select("id").distinct(), "id")
        .withColumn("lot", xxhash64(lit(seed), "id"))
        .orderBy("lot")
        .limit(max_examples)
    )
    feature_schema = "struct<features: binary, values: binary>"
    featurized = map_text_blocks(
        _featurize_blocks, feature_schema, col("text"), col("metadata")
    )
    # Reapply the limit after the join, because a sampled id may match many rows.
    sort_keys = ["lot", "example"]
    running_window = Window.orderBy(*sort_keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sample = (
        texts.join(broadcast(sampled_labels), "id")
        .select("lot", "label", featurized.alias("example"))
        .orderBy(*sort_keys)
        .limit(max_examples)
        .withColumn(
            "held", F.sum(octet_length("example.features") / 4).over(running_window)
        )
        .where(col("held") <= max_features)
        .select("example.*", "label")
        .toArrow()
    )
    features, values, targets = (column.combine_chunks() for column in sample.columns)
    rows = SparseRows(
        RaggedArray.of_bytes(features, "i4"), RaggedArray.of_bytes(values, "f4").values
    )
    machine = FactorizationMachine.fit(rows, targets.to_numpy(), N_FEATURES, rank, seed)
    return QualityModel(machine, tuple(metadata))


def score_quality(
    documents: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add a `score` from 0 (bad) to 1 (good) for each full text, replacing any existing `score`.

    Null text is scored as an empty string, and null metadata is treated as a distinct value. All
    rows are preserved, including duplicates, and empty input gives empty output. Does not shuffle.
    """
    inputs = sanitize_text(text_column), _metadata_features(documents, model.metadata)
    scores = map_text_blocks(partial(_score_blocks, model.machine), "double", *inputs)
    return documents.withColumn("score", scores)


def extract_features(texts: pa.Array, metadata: pa.ListArray) -> SparseRows:
    """Return each text's sparse features, weighting words by the square root of term frequency."""
    words, word_ids = split_words(texts)
    hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, np.asarray(words)), np.int64, len(words)
    )
    row_starts = np.arange(len(texts) + 1) * _WORD_FEATURES
    flat_indices = (
        np.repeat(row_starts[:-1], word_ids.lengths())
        + (hashes % _WORD_FEATURES)[word_ids.values]
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    word_features = RaggedArray(
        flat_indices % _WORD_FEATURES, flat_indices.searchsorted(row_starts)
    )
    term_freqs = counts / np.repeat(
        word_ids.lengths() + _DAMPING_WORDS, word_features.lengths()
    )

    # Encode each statistic as both a numeric feature and a one-hot bin.
    statistics = _text_statistics(
        texts, words, word_ids, RaggedArray(term_freqs, word_features.offsets)
    )
    numeric_features = (
        _WORD_FEATURES + _METADATA_FEATURES + np.arange(_N_STATISTICS) * (_N_BINS + 1)
    )
    bin_features = (
        numeric_features + 1 + np.minimum(statistics * _N_BINS, _N_BINS - 1).astype(int)
    )
    one_hot_features = np.hstack(
        [bin_features, metadata.flatten().to_numpy().reshape(len(texts), -1)]
    )
    fixed_features = np.hstack(
        [np.broadcast_to(numeric_features, bin_features.shape), one_hot_features]
    )
    fixed_values = np.hstack([statistics, np.ones(one_hot_features.shape)])

    insert_positions = np.repeat(word_features.offsets[:-1], fixed_features.shape[1])
    features = np.insert(
        word_features.values.astype("i4"), insert_positions, fixed_features.ravel()
    )
    values = np.insert(
        np.sqrt(term_freqs, dtype="f4"), insert_positions, fixed_values.ravel()
    )
    return SparseRows(
        RaggedArray.of_lengths(
            features, word_features.lengths() + fixed_features.shape[1]
        ),
        values,
    )


def _text_statistics(
    texts: pa.Array, words: pa.Array, word_ids: RaggedArray, term_freqs: RaggedArray
) -> np.ndarray:
    """Return a row of `_N_STATISTICS` values per text, each ranging from 0 to about 1."""
    word_bytes = RaggedArray.of_bytes(words)
    n_bytes = RaggedArray.of_bytes(texts).lengths()
    data = word_bytes.values
    classes = byte_classes(word_bytes.values)
    is_upper = (data >= ord("A")) & (data <= ord("Z"))
    masks = [
        classes == SYMBOL,
        classes == NUMBER,
        classes == SPACE,
        is_upper,
        data == ord("\n"),
    ]
    flat_ids = word_ids.values.astype(np.intp)
    byte_ratios = [
        word_ids.sums(word_bytes.sums(mask)[flat_ids]) / (n_bytes + _DAMPING_BYTES)
        for mask in masks
    ]

    repeats_previous = np.diff(flat_ids, prepend=-1, append=-1) == 0
    repeats_previous[word_ids.offsets] = False
    n_words = word_ids.lengths()
    repetition = [
        word_ids.sums(repeats_previous[:-1]) / (n_words + _DAMPING_WORDS),
        (n_words - term_freqs.lengths()) / (n_words + _DAMPING_WORDS),
        term_freqs.sums(term_freqs.values**2),
    ]
    return np.column_stack(
        [*np.sqrt([*byte_ratios, *repetition]), np.log2(1 + n_bytes) / _N_BINS]
    )


def _metadata_features(documents: DataFrame, metadata: Sequence[str]) -> Column:
    """Hash each column to one feature index, first bucketing numbers by order of magnitude."""
    features = []
    for i, name in enumerate(metadata):
        value = col(name)
        n_buckets = _METADATA_FEATURES // len(metadata)
        if isinstance(documents.select(value).schema[0].dataType, NumericType):
            value = rint(log2(1 + F.abs(value.cast("double"))))
        features.append(
            _WORD_FEATURES + i * n_buckets + pmod(xxhash64(value), lit(n_buckets))
        )
    return array(*features).cast("array<int>")


def _featurize_blocks(blocks: Iterator[tuple]) -> Iterator[pa.Array]:
    for block in blocks:
        features, values = extract_features(*block)
        fields = [features.to_bytes(), RaggedArray(values, features.offsets).to_bytes()]
        fields = [field.cast(pa.binary()) for field in fields]
        yield pa.StructArray.from_arrays(fields, ["features", "values"])


def _score_blocks(
    machine: FactorizationMachine, blocks: Iterator[tuple]
) -> Iterator[pa.Array]:
    for block in blocks:
        yield pa.array(machine.probabilities(extract_features(*block)))
