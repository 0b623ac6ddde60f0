"""Test that ranks, groups, models and placements are deterministic across stage retries."""

import pytest

import corpus_pipeline
from brackish.llm import jobs
from tests.faults import assert_recovers_from_shuffle_loss


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        jobs.mixture_shards,
        jobs.embedding_duplicates,
        jobs.nearest_embeddings,
        jobs.verified_manifest,
        jobs.secret_spans,
    ],
    ids=lambda job: job.__name__,
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, small_data, job):
    assert_recovers_from_shuffle_loss(spark, job, small_data)
