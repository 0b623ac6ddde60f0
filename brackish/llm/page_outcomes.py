"""Classify web pages as good or bad with a quality model trained on labelled documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    btrim,
    lit,
    regexp_replace,
    replace,
    xxhash64,
)

from brackish.llm.factorization import FactorizationMachine
from brackish.llm.quality import extract_features, fit_quality_model
from brackish.llm.ragged import RaggedArray
from brackish.llm.texts import block_slices, map_text_blocks, sanitize_text
from brackish.sources.files import materialize

_INVISIBLE_HTML = (
    r"(?is)<(?:script.*?(?:</script>|\z)|style.*?(?:</style>|\z)|!--.*?(?:-->|\z))"
)
_INLINE_TAG = r"(?i)</?(?:a|b|code|em|i|small|span|strong|sub|sup|u)\b[^<>]*+>"
_OTHER_TAGS = r"(?:<[^<>]*+>\s*+)++"
# Entities produced by HTML escaping. The ampersand comes last to avoid double unescaping.
_HTML_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#x27;": "'",
    "&nbsp;": " ",
    "&amp;": "&",
}


@dataclass(frozen=True)
class PageClassifier:
    """A quality model and the code points of the `letters` in its positive training examples."""

    machine: FactorizationMachine
    letters: np.ndarray


def extract_visible_text(html_column: str) -> Column:
    """Extract a page's visible text, one line per block element. Null becomes an empty string."""
    text = sanitize_text(html_column)
    for pattern, replacement in (
        (_INVISIBLE_HTML, ""),
        (_INLINE_TAG, ""),
        (_OTHER_TAGS, "\n"),
    ):
        text = regexp_replace(text, pattern, replacement)
    for entity, character in _HTML_ENTITIES.items():
        text = replace(text, lit(entity), lit(character))
    return btrim(text, lit("\n\r\t "))


def fit_page_classifier(
    documents: DataFrame, labels: DataFrame, max_examples: int = 5_000
) -> PageClassifier:
    """Train on the texts of at most `max_examples` ids that have a `quality` label of 0 or 1."""
    sampled_labels = (
        labels.where("quality IN (0, 1)")
        .join(documents, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts = documents.select("doc_id", sanitize_text("text").alias("text"))
    examples = materialize(texts.join(broadcast(sampled_labels), "doc_id"))
    letter_rows = (
        examples.where("quality = 1")
        .select("text")
        .mapInArrow(_extract_distinct_letters, "letter bigint")
    )
    letters = letter_rows.distinct().toArrow()["letter"].to_numpy()
    model = fit_quality_model(examples, examples, max_examples=max_examples)
    return PageClassifier(model.machine, letters)


def is_low_quality(
    judge: PageClassifier, min_quality: float, html_column: str = "html"
) -> Column:
    """Return whether a page's full visible text scores below `min_quality`.

    The result is null, and so no evidence about the host, for out-of-distribution pages: those with
    no visible text, and those where most letters never appeared in a positive training example.
    """
    classify = partial(_classify_blocks, judge, min_quality)
    return map_text_blocks(classify, "boolean", extract_visible_text(html_column))


def _code_points(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's code points, and the distinct letter code points across all texts."""
    code_points = np.frombuffer(
        str(RaggedArray.of_bytes(texts).values, "utf-8").encode("utf-32-le"), "<u4"
    )
    letters = [
        code for code in np.flatnonzero(np.bincount(code_points)) if chr(code).isalpha()
    ]
    return RaggedArray.of_lengths(
        code_points, pc.utf8_length(texts).to_numpy()
    ), np.array(letters, np.int64)


def _extract_distinct_letters(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_slice in block_slices(batch["text"]):
            yield pa.record_batch(
                [_code_points(batch["text"][block_slice])[1]], ["letter"]
            )


def _classify_blocks(
    judge: PageClassifier, min_quality: float, blocks: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    for texts in blocks:
        code_points, letters = _code_points(texts)
        n_letters, n_known = (
            code_points.sums(np.isin(code_points.values, s))
            for s in (letters, judge.letters)
        )
        empty_metadata = pa.repeat(pa.scalar([], pa.list_(pa.int32())), len(texts))
        scores = judge.machine.probabilities(extract_features(texts, empty_metadata))
        yield pa.array(
            scores < min_quality,
            mask=(2 * n_known < n_letters) | (code_points.lengths() == 0),
        )
