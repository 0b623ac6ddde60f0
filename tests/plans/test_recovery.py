"""Tests that iterative jobs return the same rows after losing shuffle output."""

import pytest

from brackish.jobs import JOBS
from tests.faults import assert_recovers_from_shuffle_loss


@pytest.mark.parametrize("name", ["colocated_station_groups", "greedy_marker_clusters"])
def test_results_are_unchanged_after_shuffle_loss(spark, sample_data, name):
    assert_recovers_from_shuffle_loss(spark, JOBS[name], sample_data)
