"""Test jobs whose exact results cannot be expressed in SQL against brute-force references."""

import itertools
import math
from datetime import date, timedelta

import numpy as np
import pytest

from brackish.plans.analysis.proximity import colocated_station_groups
from brackish.plans.analysis.robust import clipped_station_means
from brackish.plans.analysis.seasons import station_trend_models, fit_trend_models
from brackish.plans.report.markers import greedy_marker_clusters
from tests import brute_force
from tests.helpers import assert_rows, make_df, collect_rows, spec_rows

VALID_COORDINATES_FILTER = "abs(lat) <= 90 AND abs(long) <= 180"


def test_colocated_station_groups(spark, data_dir):
    query_suffix = f"stn_id, lat, long, {VALID_COORDINATES_FILTER} FROM spec WHERE stn_id IS NOT NULL"
    stations = spec_rows(data_dir, "typed_wqp_sites", f"SELECT 'WQP', {query_suffix}")
    stations += spec_rows(
        data_dir, "typed_provider_stations", f"SELECT coalition, {query_suffix}"
    )
    pairs = itertools.combinations([row for row in stations if row[4]], 2)
    edges = [
        (a[:2], b[:2])
        for a, b in pairs
        if brute_force.haversine_metres(a[2:4], b[2:4]) <= 100
    ]
    groups = brute_force.components({row[:2] for row in stations}, edges)
    expected = [
        (*station, *min(group), len(group)) for group in groups for station in group
    ]
    assert_rows(colocated_station_groups(spark, data_dir), expected)


def test_greedy_marker_clusters(spark, data_dir):
    def project_to_pixels(row_id, lat, long):
        lat_rad = math.radians(max(-85.0511287798, min(85.0511287798, lat)))
        y = 2**21 * (1 - math.asinh(math.tan(lat_rad)) / math.pi)
        return row_id, 2**22 * (long + 180) / 360, y

    valid_sites_query = (
        f"SELECT row_id, lat, long FROM spec WHERE {VALID_COORDINATES_FILTER}"
    )
    sites = spec_rows(data_dir, "typed_wqp_sites", valid_sites_query)
    expected = brute_force.leader_clusters(
        itertools.starmap(project_to_pixels, sites), 80
    )
    assert_rows(greedy_marker_clusters(spark, data_dir), expected)


def test_clipped_station_means(spark, data_dir):
    readings = spec_rows(
        data_dir, "archive_readings", "SELECT * EXCLUDE date FROM spec"
    )
    groups = brute_force.group_by_key(readings, 3)
    expected = [
        (*key, *brute_force.clipped_stats(values)) for key, values in groups.items()
    ]
    assert_rows(clipped_station_means(spark, data_dir), expected)


def test_station_trend_models(spark, data_dir):
    daily_means_query = """
        SELECT coalition, stn_id, measure, date, avg(value)
        FROM spec WHERE date NOTNULL GROUP BY ALL
    """
    daily_means = spec_rows(data_dir, "archive_readings", daily_means_query)
    expected = []
    for key, series in brute_force.group_by_key(daily_means, 3).items():
        days, values = zip(*series)
        if (
            len(days) < 24
            or len({d.year for d in days}) < 3
            or len({d.month for d in days}) < 4
        ):
            continue
        t = np.array([(day - date(2000, 1, 1)).days / 365.25 for day in days])
        design_matrix = np.stack(
            [t**0, t, np.cos(2 * np.pi * t), np.sin(2 * np.pi * t)], axis=1
        )
        coefficients = np.linalg.pinv(design_matrix) @ values
        rmse = math.sqrt(np.mean((design_matrix @ coefficients - values) ** 2))
        expected.append(
            (*key, len(days), coefficients[1], math.hypot(*coefficients[2:]), rmse)
        )
    assert_rows(station_trend_models(spark, data_dir), expected)


def test_trend_model_fits_noiseless_summer_series_exactly(spark):
    summer_starts = [date(year, 6, 1) for year in (2001, 2005, 2020)]
    days = [
        start + timedelta(15 * step) for start in summer_starts for step in range(8)
    ]
    elapsed_years = [(day - date(2000, 1, 1)).days / 365.25 for day in days]
    rows = [
        (
            "c",
            "s",
            day,
            9 + 0.05 * t + 3 * math.cos(math.tau * t) - 4 * math.sin(math.tau * t),
            7.1,
        )
        for day, t in zip(days, elapsed_years)
    ]
    schema = "coalition string, stn_id string, date date, TEMP double, PH double, DO double, SAL double"
    assert sorted(collect_rows(fit_trend_models(make_df(spark, schema, rows)))) == [
        ("c", "s", "ph", 24, 0.0, 0.0, 0.0),
        ("c", "s", "temp_c", 24, pytest.approx(0.05), pytest.approx(5.0), 0.0),
    ]
    assert fit_trend_models(make_df(spark, schema, rows[1:] * 2)).isEmpty()
