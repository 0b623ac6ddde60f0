"""Tests that compare models with simple baselines and check for holdout data leakage."""

from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest

from brackish import schemas
from brackish.plans.analysis.oxygen_model import predict_dissolved_oxygen
from brackish.plans.analysis.rejection_model import predict_qc_rejection
from brackish.plans.analysis.water_types import station_water_types
from brackish.sources.datasets import Dataset
from tests.helpers import (
    assert_rows,
    query_duckdb,
    collect_rows,
    spec_rows,
    write_table,
)

HOLDOUT_FILTER = "date >= DATE '2012-01-01'"


def area_under_roc(labels, scores):
    labels = np.array(labels)
    scores = np.array(scores)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_every_holdout_row_gets_an_oxygen_prediction(spark, data_dir):
    holdout_sql = (
        f'SELECT row_id, "DO" FROM spec WHERE "TEMP" NOTNULL AND {HOLDOUT_FILTER}'
    )
    actual = collect_rows(predict_dissolved_oxygen(spark, data_dir))
    assert_rows(
        [row[:2] for row in actual], spec_rows(data_dir, "typed_archive", holdout_sql)
    )
    assert all(0 <= prediction < np.inf for _, _, prediction in actual)


def test_oxygen_model_outperforms_linear_temperature_baseline(
    spark, sample_data, tmp_path
):
    complete_rows_sql = f'SELECT row_id, "TEMP", "DO", {HOLDOUT_FILTER} FROM spec WHERE "TEMP" + "DO" NOTNULL'
    rows = spec_rows(sample_data, "typed_archive", complete_rows_sql)
    baseline_fit = np.polyfit(*zip(*(row[1:3] for row in rows if row[3] is False)), 1)
    predictions_df = predict_dissolved_oxygen(spark, sample_data, str(tmp_path))
    predictions = {
        row_id: prediction for row_id, _, prediction in collect_rows(predictions_df)
    }
    errors = [
        (predictions[i] - do, np.polyval(baseline_fit, t) - do)
        for i, t, do, is_holdout in rows
        if is_holdout
    ]
    model_mae, baseline_mae = np.abs(errors).mean(axis=0)
    assert model_mae < baseline_mae
    metrics_df = Dataset(spark, str(tmp_path / "oxygen_model_error")).read()
    assert_rows(metrics_df, [(len(errors), model_mae, baseline_mae)])


def test_holdout_oxygen_values_do_not_affect_predictions(spark, sample_data, tmp_path):
    relabel_sql = f"SELECT * REPLACE (if(obs_{HOLDOUT_FILTER}, 1, do_mgl) AS do_mgl) FROM observation_archive"
    pq.write_table(
        query_duckdb(sample_data, relabel_sql), tmp_path / "observation_archive.parquet"
    )
    before_df, after_df = (
        predict_dissolved_oxygen(spark, str(path)) for path in (sample_data, tmp_path)
    )
    assert_rows(
        after_df.drop("observed_do"), collect_rows(before_df.drop("observed_do"))
    )


@pytest.mark.parametrize(
    "learnt, estimate", [([], None), ([8.0], 8.0), ([7.0, 9.0], 8.0)]
)
def test_oxygen_model_handles_empty_or_tiny_training_set(
    spark, tmp_path, learnt, estimate
):
    rows = [{"temp_c": 1e300, "obs_date": date(2012, 1, 1)}]
    rows += [
        {"temp_c": 10.0, "do_mgl": do, "obs_date": date(2011, 1, 1)} for do in learnt
    ]
    write_table(tmp_path, schemas.OBSERVATION_ARCHIVE, rows)
    assert_rows(predict_dissolved_oxygen(spark, str(tmp_path)), [(1, None, estimate)])


def test_every_holdout_sample_gets_a_rejection_score(spark, data_dir):
    holdout_sql = f"SELECT row_id, flagged FROM spec WHERE {HOLDOUT_FILTER}"
    actual = collect_rows(predict_qc_rejection(spark, data_dir))
    assert_rows(
        [row[:2] for row in actual],
        spec_rows(data_dir, "typed_buzzards_samples", holdout_sql),
    )
    assert all(0 <= score <= 1 for _, _, score in actual)


def test_rejection_model_auc_is_comparable_to_max_z_score_baseline(
    spark, sample_data, tmp_path
):
    training_window = f"FILTER (NOT {HOLDOUT_FILTER}) OVER ()"
    z_scores = ", ".join(
        f"abs({column} - avg({column}) {training_window}) / stddev({column}) {training_window}"
        for column in ("temp_c", "do_mgl", "ph", "sal_field")
    )
    baseline_sql = (
        f"SELECT flagged, greatest(0, {z_scores}) FROM spec QUALIFY {HOLDOUT_FILTER}"
    )
    baseline_auc = area_under_roc(
        *zip(*spec_rows(sample_data, "typed_buzzards_samples", baseline_sql))
    )
    scored_df = predict_qc_rejection(spark, sample_data, str(tmp_path)).drop("row_id")
    model_auc = area_under_roc(*zip(*collect_rows(scored_df)))
    assert model_auc >= baseline_auc - 0.02
    metrics = Dataset(spark, str(tmp_path / "ranking_quality")).read().first()
    assert metrics.area_under_roc == pytest.approx(model_auc, abs=1e-12)


def test_holdout_qc_codes_do_not_affect_scores(spark, sample_data, tmp_path):
    is_holdout = "regexp_matches(samp_date, '/20(1[2-9]|2)')"
    relabel_sql = (
        f"SELECT * REPLACE (if({is_holdout}, 9, ph_qc) AS ph_qc) FROM buzzards_samples"
    )
    pq.write_table(
        query_duckdb(sample_data, relabel_sql), tmp_path / "buzzards_samples.parquet"
    )
    before_df, after_df = (
        predict_qc_rejection(spark, str(path)) for path in (sample_data, tmp_path)
    )
    assert_rows(after_df.drop("rejected"), collect_rows(before_df.drop("rejected")))


def test_every_fully_measured_station_gets_a_water_type(spark, data_dir):
    means_sql = """
        SELECT coalition, stn_id, avg("TEMP") a, avg("DO") b, avg("PH") c, avg("SAL") d
        FROM spec WHERE stn_id NOTNULL GROUP BY ALL HAVING a + b + c + d NOTNULL
    """
    actual = collect_rows(station_water_types(spark, data_dir))
    assert_rows(
        [row[:-1] for row in actual], spec_rows(data_dir, "typed_archive", means_sql)
    )
    assert {row[-1] for row in actual} == ({0, 1, 2, 3} if actual else set())


def test_water_type_clusters_converge_and_are_tighter_than_salinity_quartiles(
    spark, sample_data
):
    actual = np.array(
        [row[2:] for row in collect_rows(station_water_types(spark, sample_data))]
    )
    means = actual[:, :4]
    clusters = actual[:, 4].astype(int)
    points = (means - means.mean(axis=0)) / means.std(axis=0)

    def squared_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(4)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    quartiles = means[:, 3].argsort().argsort() * 4 // len(means)
    idx = np.arange(len(points))
    assert (squared_distances(clusters).argmin(axis=1) == clusters).mean() >= 0.98
    assert (
        squared_distances(clusters)[idx, clusters].sum()
        <= squared_distances(quartiles)[idx, quartiles].sum()
    )
