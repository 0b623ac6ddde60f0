"""Tests for the physical plan properties that let jobs scale to large inputs."""

import re

import pytest

from brackish.jobs import JOBS
from brackish.plans.curation import buzzards, chesapeake, ridoh, wqp
from brackish.session import session_settings


def get_physical_plan(spark, build, data_dir, broadcast=True):
    settings = {"spark.sql.maxMetadataStringLength": "2000"}
    if not broadcast:
        settings["spark.sql.autoBroadcastJoinThreshold"] = "-1"
    with session_settings(spark, settings):
        return build(spark, data_dir)._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "provider, shuffles", [(wqp, 1), (ridoh, 1), (buzzards, 0), (chesapeake, 0)]
)
def test_curation_shuffles_only_for_aggregation(spark, small_data, provider, shuffles):
    plan = get_physical_plan(spark, provider.read_observations, small_data)
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert not re.search("Python|Arrow|Sort", plan)


@pytest.mark.parametrize("provider", [wqp, ridoh, buzzards, chesapeake])
def test_station_lookup_respects_broadcast_threshold(spark, small_data, provider):
    plan = get_physical_plan(
        spark, provider.read_observations, small_data, broadcast=False
    )
    assert "Broadcast" not in plan


@pytest.mark.parametrize(
    "build, pushed, unread",
    [
        (wqp.read_observations, "In(characteristic_name", "result_comment"),
        (chesapeake.read_observations, "EqualTo(layer,S )", "row_id"),
        (JOBS["timeseries_points"], "GreaterThanOrEqual(obs_ts", "town"),
        (JOBS["facility_markers"], "StringContains(primary_name", "row_id"),
        (JOBS["available_gauges"], "In(huc", "stat_cd"),
        (
            JOBS["hand_listed_sites"],
            "StringStartsWith(file_name,hand_sites_",
            "body_bytes",
        ),
        (JOBS["marker_clusters"], "In(state_code", "temp_c"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, small_data, build, pushed, unread
):
    plan = get_physical_plan(spark, build, small_data)
    assert pushed in plan
    assert not any(
        unread in schema for schema in re.findall(r"ReadSchema: (\S+)", plan)
    )


@pytest.mark.parametrize(
    "name",
    [
        "station_summary",
        "station_row_numbers",
        "fill_results_updown",
        "distinct_results",
        "facility_changes",
        "area_mean_series",
        "sample_plot_points",
        "search_dictionary",
        "approx_busiest_stations",
        "facilities_near_stations",
        "nearest_gauge_readings",
        "greedy_marker_clusters",
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(spark, small_data, name):
    plan = get_physical_plan(spark, JOBS[name], small_data, broadcast=False)
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python", plan)


def test_row_numbering_avoids_per_station_sort(spark, small_data):
    plan = get_physical_plan(spark, JOBS["station_row_numbers"], small_data)
    assert "_block" in plan
    assert not re.search("Window|Sort", plan)


def test_gauge_pivot_resolves_revisions_without_extra_shuffle(spark, small_data):
    assert (
        get_physical_plan(spark, JOBS["gauge_daily_wide"], small_data).count(
            "Exchange hash"
        )
        == 1
    )


def test_duplicate_counting_excludes_comments_from_shuffle_keys(spark, small_data):
    plan = get_physical_plan(
        spark, JOBS["distinct_results"], small_data, broadcast=False
    )
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    assert len(shuffle_keys) == 4 and not any(
        "result_comment" in key for key in shuffle_keys
    )
