"""Test each provider's curation rules with hand-computed examples and provider-format files."""

from datetime import date, datetime

import duckdb
import pytest

from brackish import schemas
from brackish.operators.columns import MissingColumnsError
from brackish.plans.catalog.gauges import select_eligible_gauges
from brackish.plans.curation import buzzards, chesapeake, nwis, ridoh, wqp
from brackish.plans.curation.combined import combined_observations
from brackish.plans.facilities.wastewater import wastewater_facilities
from brackish.plans.report.summary import station_summary, summarize_stations
from brackish.sources.datasets import Output
from tests.helpers import assert_rows, make_df, spec_rows, make_table_df

JULY_4 = date(2019, 7, 4)
JULY_5 = date(2019, 7, 5)


@pytest.fixture
def stations(spark):
    rows = [("C1", "Mid Bay", 1.0), ("B2", "Inner", 41.0), ("B2", "Inner", 41.5)]
    return make_table_df(
        spark, schemas.RIDOH_STATIONS, "station_id site_name latitude", rows
    )


@pytest.fixture
def portal_results(spark):
    columns = " ".join(schemas.WQP_RESULTS.required)
    rows = [
        ("W1", "Temperature, water", "2019-07-04", "09:00:00", "20", "deg C"),
        ("W1", "Temperature, water", "2019-07-04", "09:00:00", "22", "deg C"),
        ("W1", "Temperature, water", "2019-07-04", "09:00:00", "70", "deg F"),
        ("W1", "Dissolved oxygen (DO)", "2019-07-04", "09:00:00", "7.5", "mg/l"),
        ("W1", "Salinity", "2019-07-04", "09:00:00", "<0.1", "ppt"),
        ("W1", "pH", "2019-07-04", "09:00:00", "7.9", None),
        ("W1", "pH", "2019-07-04", None, "8.1", "std units"),
        ("W2", "Oxygen", "2019-07-05", "10:00:00", "6", "mg/l"),
        ("W3", "Zinc", "2019-07-05", "10:00:00", "1", "ug/l"),
    ]
    return make_table_df(spark, schemas.WQP_RESULTS, columns, rows)


def test_wqp_averages_replicates_and_drops_invalid_units(portal_results):
    assert_rows(
        wqp.compute_visit_means(portal_results).drop("source_file"),
        [
            ("W1", JULY_4, datetime(2019, 7, 4, 9), 21.0, 7.5, None, None),
            ("W1", JULY_4, None, None, None, 8.1, None),
            ("W2", JULY_5, datetime(2019, 7, 5, 10), None, None, None, None),
        ],
    )


def test_wqp_accepts_custom_characteristic_mapping(portal_results):
    visits_df = wqp.compute_visit_means(portal_results, {"Oxygen": "DO"})
    assert_rows(
        visits_df.select("stn_id", "DO"), [("W1", None), ("W1", None), ("W2", 6.0)]
    )


def test_wqp_raises_on_missing_required_column(portal_results):
    with pytest.raises(MissingColumnsError, match="measure_unit_code"):
        wqp.compute_visit_means(portal_results.drop("measure_unit_code"))


def test_buzzards_drops_samples_with_any_excluded_qc_flag(spark, stations):
    samples_df = make_table_df(
        spark,
        schemas.BUZZARDS_SAMPLES,
        "stn_id samp_date samp_time temp_c do_qc time_qc",
        [
            ("B1", "7/4/2019", "6:05", 20.0, None, None),
            ("B1", "7/5/2019", "6:10", 21.0, 9, None),
            ("B2", "7/4/2019", None, 22.0, 12, None),
            ("B3", "7/4/2019", "7:00", 23.0, 5, 4),
            (None, "7/4/2019", "7:00", 24.0, None, None),
        ],
    )
    expected = [
        ("B1", datetime(2019, 7, 4, 6, 5), 20.0, None),
        ("B2", None, 22.0, 41.0),
        ("B2", None, 22.0, 41.5),
        ("B3", datetime(2019, 7, 4, 7), 23.0, None),
    ]
    columns = ("stn_id", "timestamp", "TEMP", "lat")
    assert_rows(buzzards.observations(samples_df, stations).select(*columns), expected)
    all_flags_df = buzzards.observations(samples_df, stations, buzzards.ALL_FLAGS)
    assert_rows(all_flags_df.select(*columns), expected[:3])


def test_chesapeake_keeps_surface_rows_separate_with_source_coordinates(
    spark, stations
):
    results_df = make_table_df(
        spark,
        schemas.CHESAPEAKE_RESULTS,
        "station layer parameter_name measure_value latitude",
        [
            ("C1", "S ", "WTEMP", 26.0, 38.3),
            ("C1", "S ", "DO", 8.0, None),
            ("C1", "B ", "DO", 1.0, 38.3),
            ("C1", "S", "PH", 8.0, 38.3),
        ],
    )
    assert_rows(
        chesapeake.observations(results_df, stations).select(
            "location", "TEMP", "DO", "lat"
        ),
        [("Mid Bay", 26.0, None, 38.3), ("Mid Bay", None, 8.0, None)],
    )


def test_ridoh_mean_timestamp_includes_rejected_results(spark, stations):
    results_df = make_table_df(
        spark,
        schemas.RIDOH_RESULTS,
        " ".join(schemas.RIDOH_RESULTS.required),
        [
            ("R1", "7/4/2019", "08:00:00", "Dissolved Oxygen - 00300", "6", None),
            ("R1", "7/4/2019", "10:00:00", "Dissolved Oxygen - 00300", "8", "Z"),
            ("R1", "7/4/2019", "15:00:00", "Dissolved Oxygen - 00300", "99", "U"),
            ("R1", "7/4/2019", None, "Temperature - probe - 00011", "20", None),
            ("R1", "7/5/2019", None, "pH - 00400", "7.5", None),
            ("R2", "7/4/2019", "09:00:00", "pH - 00400", "7", "N"),
        ],
    )
    assert_rows(
        ridoh.observations(results_df, stations).select(
            "date", "timestamp", "TEMP", "DO", "PH"
        ),
        [
            (JULY_4, datetime(2019, 7, 4, 11), 20.0, 7.0, None),
            (JULY_5, None, None, None, 7.5),
        ],
    )


def test_gauge_parameter_count_includes_inactive_parameters(spark):
    old, new = date(2001, 1, 1), date(2019, 1, 1)
    rows = [
        ("01", "00400", old),
        ("01", "00010", new),
        ("01", "00300", old),
        ("01", "00400", new),
    ]
    rows += [("02", "00010", new), ("02", "00010", new), ("02", "00300", new)]
    catalog_df = make_table_df(
        spark, schemas.NWIS_CATALOG, "site_no parm_cd end_date", rows
    )
    gauges_df = select_eligible_gauges(catalog_df)
    expected = [("01", "00010", "00400, 00010, 00300", 3)]
    assert_rows(gauges_df.select("site_no", "parm_cd", "params", "times"), expected)


def test_incomplete_gauges_are_reported(spark, sample_data, tmp_path):
    nwis.curate_nwis(spark, sample_data, str(tmp_path))
    incomplete_df = Output(spark, str(tmp_path)).dataset("incomplete_gauges").read()
    assert_rows(incomplete_df, spec_rows(sample_data, "incomplete_gauges"))


def test_summarize_stations_with_default_and_custom_options(spark):
    df = make_df(
        spark,
        "row_id int, stn_id string, location string, coalition string, date date, TEMP double,"
        "DO double, PH double, SAL double, lat double, long double",
        [
            (1, "A", "Inner", "WQP", date(2019, 7, 6), 20.0),
            (2, "A", "Outer", "buzzards", JULY_4, 20.25),
            (3, "A", "Outer", "buzzards", JULY_5, None),
            (4, "B", None, "ridoh", JULY_4, 10.0),
            (5, "B", "Pond", "ridoh", None, 12.0),
            (6, "C", "Cove", "ridoh", JULY_4, 15.0),
        ],
    )
    columns = ("stn_id", "location", "coalition", "avg_temp", "end_date", "n")
    assert_rows(
        summarize_stations(df).select(*columns),
        [
            ("A", "Inner", "WQP", 20.12, date(2019, 7, 6), 3),
            ("B", None, "ridoh", 11.0, None, 2),
        ],
    )
    assert_rows(
        summarize_stations(df, ["coalition", "stn_id"], skip_undated=True).select(
            *columns
        ),
        [
            ("A", "Outer", "buzzards", 20.25, JULY_5, 2),
            ("B", None, "ridoh", 11.0, JULY_4, 2),
        ],
    )


@pytest.fixture(scope="module")
def provider_files(sample_data, tmp_path_factory):
    """Export the sample tables to CSV/TSV with DuckDB, using each provider's original headers."""
    export_dir = tmp_path_factory.mktemp("text")

    def export(table, target, options="", source=None, where="true"):
        headers = ", ".join(
            f'{c} AS "{table.headers.get(c, c.upper())}"' for c in table.required
        )
        query = f"SELECT {headers} FROM '{sample_data}/{source or table.name}.parquet' WHERE {where}"
        duckdb.sql(
            f"COPY ({query}) TO '{export_dir / target}' (FORMAT csv, HEADER {options})"
        )

    (export_dir / "wqp_results.csv").mkdir()
    source_files = spec_rows(
        sample_data, "typed_wqp_results", "SELECT DISTINCT source_file FROM spec"
    )
    for (name,) in source_files:
        export(
            schemas.WQP_RESULTS,
            f"wqp_results.csv/{name}",
            where=f"source_file = '{name}'",
        )
    for table in (schemas.WQP_SITES, schemas.BUZZARDS_SAMPLES, schemas.RIDOH_RESULTS):
        export(table, f"{table.name}.csv")
    tsv_options = ", DELIMITER '\t', NULL 'NA'"
    export(
        schemas.CHESAPEAKE_RESULTS, "chesapeake_results.tsv", f"{tsv_options}, QUOTE ''"
    )
    export(schemas.OBSERVATION_ARCHIVE, "observation_archive.tsv", tsv_options)
    export(
        schemas.PROVIDER_STATIONS,
        "provider_stations.tsv",
        tsv_options,
        where="coalition != 'ridoh'",
    )
    ridoh_kwargs = {"source": "provider_stations", "where": "coalition = 'ridoh'"}
    export(schemas.RIDOH_STATIONS, "ridoh_stations.csv", **ridoh_kwargs)
    latest_snapshot_filter = "true QUALIFY snapshot_date = max(snapshot_date) OVER ()"
    export(
        schemas.FACILITY_SNAPSHOTS,
        "facility_snapshots.csv",
        where=latest_snapshot_filter,
    )
    return str(export_dir)


def test_single_permit_snapshot_does_not_require_date(
    spark, sample_data, provider_files
):
    expected = spec_rows(
        sample_data, "wastewater_facilities", "SELECT * EXCLUDE row_id FROM spec"
    )
    assert_rows(wastewater_facilities(spark, provider_files).drop("row_id"), expected)
