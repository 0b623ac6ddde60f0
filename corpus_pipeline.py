"""From raw documents to packed training sequences: filter, deduplicate, pack.

Each stage consumes the previous stage's full output. All but the last preserve the input columns,
including any extra ones. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from brackish import cli
from brackish.llm import jobs
from brackish.llm.language import identify_language
from brackish.llm.quality import score_quality
from brackish.llm.simhash import drop_near_duplicates
from brackish.operators.columns import require_columns
from brackish.sources.files import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality model on the `labels` table and drop documents that score below 0.7.

    Scoring uses `text` and `n_chars`; input missing either column or `doc_id` is rejected. Null text
    is scored as an empty string, and duplicate rows are kept or dropped together. If no document is
    labelled, all are kept.
    """
    require_columns(docs, ["doc_id", "text", *jobs.QUALITY_METADATA], "the documents")
    model = jobs.train_quality_model(docs, jobs.read(spark, sf_dir, "labels"))
    scored = score_quality(_with_row_struct(docs, "text", *model.metadata), model)
    return scored.where(col("score") >= jobs.MIN_QUALITY).select("row.*")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train on the `lang` column and drop documents that match no language or contain no letters.

    Documents without a `lang` are classified like any other. If none has a `lang`, all documents
    containing a letter are kept. Duplicate rows are kept or dropped together.
    """
    predictions = identify_language(
        _with_row_struct(docs, "text"), jobs.train_language_model(docs)
    )
    return predictions.where(~col("rejected")).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest ID per group.

    Null, empty and blank texts share a fingerprint, so they are deduplicated to one row.
    """
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_DIFFERING_BITS)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a sequence and offset. Null text is packed as an empty string."""
    return jobs.packing_manifest(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the `documents` table, materializing each result in the shared directory."""
    docs = jobs.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _with_row_struct(docs: DataFrame, *input_columns: str) -> DataFrame:
    """Nest each row in a struct so that model outputs cannot overwrite columns of the same name."""
    return docs.select(struct("*").alias("row"), *input_columns)


if __name__ == "__main__":
    cli.main(
        parser=cli.build_parser({"packed_corpus": run}, "corpus_pipeline", __doc__)
    )
