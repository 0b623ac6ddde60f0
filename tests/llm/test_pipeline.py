import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from brackish.llm import jobs
from brackish.operators.columns import MissingColumnsError
from brackish.sources.files import materialize
from tests.helpers import make_df, collect_rows
from tests.llm import helpers


def stage_results(spark, docs, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        yield (docs := materialize(stage(spark, docs, data_dir)))


def test_each_stage_is_applied_and_retains_clean_documents(spark, sample_data):
    documents = helpers.with_conflicting_columns(
        jobs.read(spark, sample_data, "documents")
    )
    *filtered, packed = stage_results(spark, documents, sample_data)
    assert all(result.dtypes == documents.dtypes for result in filtered)
    high_quality, known_lang, deduped = (
        dict(collect_rows(df.select("doc_id", "text"))) for df in filtered
    )

    labels = helpers.read_table_rows(sample_data, "labels", "doc_id", "quality")
    assert (
        np.mean([(doc_id in high_quality) == label for doc_id, label in labels]) >= 0.98
    )
    assert deduped.items() < known_lang.items() <= high_quality.items()
    assert len(known_lang) >= 0.99 * len(high_quality)
    assert deduped.keys() == {
        group for *_, group in helpers.reference_simhash_groups(known_lang.items())
    }
    lengths = dict(collect_rows(packed.groupBy("doc_id").sum("length")))
    assert lengths == {
        i: len(helpers.json_token_ids(text)) + 1 for i, text in deduped.items()
    }


@pytest.fixture(scope="module")
def empty_corpus(small_data, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    for table in ("documents", "labels", "embeddings", "pages"):
        schema = pq.read_schema(f"{small_data}/{table}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{table}.parquet")
    return str(data_dir)


def test_pipeline_handles_edge_case_rows_without_labels_or_languages(
    spark, empty_corpus
):
    null_columns = {
        "lang": lit(None).cast("string"),
        "n_chars": lit(None).cast("bigint"),
    }
    documents = helpers.make_edge_case_documents(spark).withColumns(null_columns)
    high_quality, known_lang, deduped, packed = stage_results(
        spark, documents, empty_corpus
    )
    assert [high_quality.count(), known_lang.count(), deduped.count()] == [15, 10, 8]
    assert packed.where("piece = 0").count() == 8


def test_quality_stage_reports_missing_column(spark, small_data):
    with pytest.raises(MissingColumnsError, match="n_chars"):
        corpus_pipeline.keep_good_quality(
            spark, helpers.make_edge_case_documents(spark), small_data
        )


def test_language_stage_drops_all_copies_of_unknown_language_text(spark, small_data):
    known_df = jobs.read(spark, small_data, "documents").select(
        "doc_id", "lang", "text"
    )
    # The Greek sentence is synthetic test data.
    greek_rows = [(-1, None, "η θάλασσα είναι ήρεμη σήμερα " * 20)] * 2
    documents = known_df.union(known_df).union(
        make_df(spark, "i bigint, l string, t string", greek_rows)
    )
    filtered = corpus_pipeline.keep_known_languages(spark, documents, small_data)
    counts = dict(collect_rows(filtered.groupBy("doc_id").count()))
    assert (
        -1 not in counts
        and set(counts.values()) == {2}
        and len(counts) >= 0.98 * known_df.count()
    )


@pytest.mark.parametrize(
    "job", [corpus_pipeline.run, *jobs.JOBS.values()], ids=lambda job: job.__name__
)
def test_empty_tables_produce_no_rows(spark, empty_corpus, job):
    assert collect_rows(job(spark, empty_corpus)) == []
