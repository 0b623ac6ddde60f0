"""Tests for jobs that rewrite document text. All texts and credentials are synthetic."""

import pyarrow.parquet as pq
import pytest

from brackish.llm import jobs
from tests.helpers import assert_rows, make_df

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
CONFLICTING_COLUMNS = ["document", "secrets", "shortened", "redacted"]
LOOPED = "Go\n" + "é " * 12 + "\nEnd"
LOGIN = "user=kim pwd=madeup"
TEXTS = [(1, LOOPED), (2, LOGIN), (2, LOGIN), (3, "plain"), (4, ""), (None, None)]


def documents(rewrites):
    """Build document rows. n_chars is deliberately wrong unless rewritten, to detect recounts."""
    lengths = {text: len(new_text) for text, new_text in rewrites.items()}
    return [
        (n, rewrites.get(t, t), "en", None, lengths.get(t, 99), *CONFLICTING_COLUMNS)
        for n, t in TEXTS
    ]


def write_corpus(spark, data_dir, rows):
    schema = ", ".join([COLUMNS, *(f"{name} string" for name in CONFLICTING_COLUMNS)])
    data_dir.mkdir()
    pq.write_table(
        make_df(spark, schema, rows).toArrow(), data_dir / "documents.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize(
    "job, mended",
    [
        (jobs.shortened_documents, {LOOPED: "Go\né \nEnd"}),
        (jobs.redacted_documents, {LOGIN: "user=[IDENTIFIER] pwd=[SECRET]"}),
    ],
    ids=["shortened", "redacted"],
)
def test_only_rewritten_texts_and_their_lengths_change(spark, tmp_path, job, mended):
    data_dir = write_corpus(spark, tmp_path / "full", documents({}))
    rewritten = job(spark, data_dir)
    assert rewritten.dtypes == jobs.read(spark, data_dir, "documents").dtypes
    assert_rows(rewritten, documents(mended))
    assert_rows(job(spark, write_corpus(spark, tmp_path / "empty", [])), [])


def test_manifest_diff_reports_removed_and_altered_documents(spark, tmp_path):
    original = write_corpus(spark, tmp_path / "original", documents({}))
    modified = write_corpus(spark, tmp_path / "copy", documents({LOGIN: "masked"})[1:])
    assert_rows(
        jobs.changed_documents(spark, original, modified),
        [(1, "removed"), (2, "altered")],
    )
