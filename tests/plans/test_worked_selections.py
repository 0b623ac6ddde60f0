"""Test filtering, parsing and aggregation on synthetic inputs against hand-calculated results."""

from datetime import date

from brackish import schemas, study
from brackish.jobs import JOBS
from brackish.plans.analysis.contrast import compare_near_far_means
from tests.helpers import TABLES, assert_rows, make_df, write_table

JULY_FOURTH = date(2019, 7, 4)
RIDOH_COLUMNS = (
    "ww_id date_of_sample sample_time parameter_label concentration qualifier_code"
)
RIDOH_ROWS = [
    ("R1", "7/4/2019", "9:30:15", "pH - 00400", "7", None),
    ("R1", "07/04/2019", "9:30", "pH - 00400", "8", "Z"),
    ("R1", "7/4/2019", "", "pH - 00400", "<1", None),
    ("R1", "7/4/2019", None, "pH - 00400", "<1", "N"),
    ("R1", "7-4-19", "0:0:1", "Oxygen - 00300", "5", None),
    ("R2", "2/30/2019", None, "Wind", "NA", None),
]


def run(spark, folder, job_name, *inputs):
    """Run a job on the given (table, columns, rows) inputs, leaving all other tables empty."""
    for table in TABLES:
        write_table(folder, table, [])
    for table, columns, rows in inputs:
        write_table(folder, table, [dict(zip(columns.split(), row)) for row in rows])
    return JOBS[job_name](spark, str(folder))


def test_daily_means_count_unparseable_values_but_not_rejected_results(spark, tmp_path):
    results = schemas.RIDOH_RESULTS, RIDOH_COLUMNS, RIDOH_ROWS
    expected = [
        ("R1", JULY_FOURTH, "00400", 3, 2, 7.5),
        ("R1", None, "00300", 1, 1, 5.0),
    ]
    assert_rows(run(spark, tmp_path, "ridoh_daily_means", results), expected)


def test_unreadable_cell_counts_exclude_missing_values(spark, tmp_path):
    results = schemas.RIDOH_RESULTS, RIDOH_COLUMNS, RIDOH_ROWS
    samples = schemas.BUZZARDS_SAMPLES, "samp_time", [("9:30",), ("25:00",)]
    expected = [
        ("ridoh_results", "sample_time", "9:30", 1, 2),
        ("ridoh_results", "concentration", "<1", 2, 3),
        ("ridoh_results", "date_of_sample", "7-4-19", 1, 5),
        ("ridoh_results", "date_of_sample", "2/30/2019", 1, 6),
        ("buzzards_samples", "samp_time", "25:00", 1, 2),
    ]
    assert_rows(run(spark, tmp_path, "unreadable_cells", results, samples), expected)


def test_leniently_parsed_dates_are_flagged_as_recovered(spark, tmp_path):
    results = schemas.RIDOH_RESULTS, RIDOH_COLUMNS, RIDOH_ROWS
    expected = [
        (1, JULY_FOURTH, False, 34_215),
        (5, JULY_FOURTH, True, 1),
        (6, None, False, None),
    ]
    expected += [(row_id, JULY_FOURTH, False, None) for row_id in (2, 3, 4)]
    assert_rows(run(spark, tmp_path, "lenient_sample_times", results), expected)


def test_results_are_filtered_by_parameter_code_and_study_state(spark, tmp_path):
    site_rows = [("A", "US:44"), ("A", "US:25"), ("B", "US:06"), (None, "US:44")]
    sites = schemas.WQP_SITES, "monitoring_location_identifier statecode", site_rows
    rows = [
        ("A", "00300", "NA"),
        ("A", "00095", "1"),
        ("B", "00300", "1"),
        (None, "00300", "1"),
    ]
    columns = "monitoring_location_identifier parameter_cd result_measure_value"
    df = run(
        spark,
        tmp_path,
        "results_for_sites",
        sites,
        (schemas.WQP_RESULTS, columns, rows),
    )
    assert_rows(df.select("row_id", *columns.split()), [(1, "A", "00300", None)])


def test_series_are_filtered_by_daily_type_parameter_code_and_watershed(
    spark, tmp_path
):
    study_huc = study.WATERSHEDS[0]
    rows = [(study_huc, "dv", "00010")] * 2
    rows += [
        (study_huc, "uv", "00010"),
        (study_huc, "dv", "00060"),
        ("99999999", "dv", "00010"),
    ]
    catalog = schemas.NWIS_CATALOG, "huc data_type_cd parm_cd", rows
    assert_rows(
        run(spark, tmp_path, "series_by_watershed", catalog).select("row_id"),
        [(1,), (2,)],
    )


def test_near_far_comparison_uses_only_months_with_both_groups(spark):
    distances = [
        ("n1", "P", 100.0),
        ("n2", "P", 2000.0),
        ("n3", "P", 5.0),
        ("far", "P", 2000.1),
    ]
    stations_df = make_df(
        spark, "stn_id string, nearest_id string, distance_m double", distances
    )
    readings = [
        ("n1", JULY_FOURTH, 4.0, None),
        ("n1", date(2019, 7, 30), 6.0, None),
        ("n2", JULY_FOURTH, 8.0, 7.0),
        ("far", date(2019, 7, 1), 9.0, None),
        ("far", date(2020, 7, 1), 1.0, None),
        ("n3", date(2019, 8, 1), 1.0, None),
        ("n3", None, 1.0, None),
    ]
    readings_df = make_df(
        spark, "stn_id string, date date, DO double, PH double", readings
    )
    readings_df = readings_df.selectExpr(
        "*", "double(NULL) AS TEMP", "double(NULL) AS SAL"
    )
    expected = [("P", "do_mgl", 1, 2, 1, 6.5, 9.0), ("P", "ph", 0, 0, 0, None, None)]
    assert_rows(compare_near_far_means(readings_df, stations_df, 2000.0), expected)
