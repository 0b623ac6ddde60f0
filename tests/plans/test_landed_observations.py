"""Check that the end-to-end landed files job matches its individually tested stages."""

import shutil

import pyarrow.parquet as pq
import pytest

from brackish import schemas
from brackish.plans.ingest import workbook_files
from brackish.plans.ingest.observations import landed_files_to_observations
from brackish.sources.datasets import Output
from brackish.sources.formats import TSV
from brackish.sql_specs import load_sql_spec
from tests.helpers import (
    assert_rows,
    query_duckdb,
    collect_rows,
    spec_rows,
    write_table,
)
from tests.plans.test_resume import list_completed_datasets, stopped_while_writing


def copy_tables(source_dir, target_dir, *table_names):
    for name in table_names:
        shutil.copyfile(f"{source_dir}/{name}.parquet", target_dir / f"{name}.parquet")


@pytest.fixture(scope="module")
def expected(spark, small_data, tmp_path_factory):
    """Build expected rows by running the standard curation SQL on tables loaded from landed files."""
    staging_dir = tmp_path_factory.mktemp("loaded")
    copy_tables(small_data, staging_dir, "wqp_sites", "ridoh_results")
    projections = {
        "ingest_wqp_files": """file_name AS source_file, stn_id AS monitoring_location_identifier,
            characteristic AS characteristic_name, date::TEXT AS activity_start_date,
            to_seconds(epoch(timestamp - date::TIMESTAMP))::TEXT AS activity_start_time,
            value::TEXT AS result_measure_value, unit AS measure_unit_code""",
        "ingest_ragged_tsv": "*",
    }
    for table, name in zip(
        [schemas.WQP_RESULTS, schemas.CHESAPEAKE_RESULTS], projections
    ):
        ingested = query_duckdb(
            small_data, f"SELECT {projections[name]} FROM ({load_sql_spec(name)})"
        )
        write_table(staging_dir, table, ingested.to_pylist())

    workbook_rows = (
        workbook_files.ingest_site_workbooks(spark, small_data).toArrow().to_pylist()
    )
    workbook_ids = {row["station_id"] for row in workbook_rows}
    workbook_ids |= {"", "NA"} if None in workbook_ids else set()
    provider_rows = pq.read_table(f"{small_data}/provider_stations.parquet").to_pylist()
    stations = [
        s
        for s in provider_rows
        if s["coalition"] != "ridoh" or s["station_id"] not in workbook_ids
    ]
    stations += [{**row, "coalition": "ridoh"} for row in workbook_rows]
    write_table(staging_dir, schemas.PROVIDER_STATIONS, stations)

    rows = collect_rows(
        workbook_files.curate_buzzards_workbooks(spark, small_data).drop("file_name")
    )
    for name in ("curate_wqp", "curate_chesapeake", "curate_ridoh"):
        rows += spec_rows(str(staging_dir), name)
    return rows


def test_interrupted_run_resumes_and_publishes_table_and_tsv(
    spark, small_data, expected, tmp_path
):
    with stopped_while_writing("landed_ridoh"):
        landed_files_to_observations(spark, small_data, str(tmp_path))
    observations_df = landed_files_to_observations(spark, small_data, str(tmp_path))
    canonical_df = observations_df.drop("file_name")
    assert_rows(canonical_df, expected)
    assert (
        len(list_completed_datasets(tmp_path))
        == len(set(list_completed_datasets(tmp_path)))
        == 7
    )
    lineage_df = observations_df.selectExpr(
        "coalition", "regexp_extract(file_name, 'WQP|chesapeake|buzzards', 0)"
    )
    expected_lineage = {
        "WQP": "WQP",
        "eyesonthebay": "chesapeake",
        "buzzards": "buzzards",
        "ridoh": None,
    }
    assert_rows(lineage_df.distinct(), expected_lineage.items())
    tsv_dataset = Output(spark, str(tmp_path)).dataset("landed_observations_tsv", TSV)
    assert_rows(tsv_dataset.read(canonical_df.schema), expected)


def test_directory_input_matches_table_input_and_reports_every_file(
    spark, small_data, expected, tmp_path
):
    copy_tables(small_data, tmp_path, "wqp_sites", "ridoh_results", "provider_stations")
    landed_files = collect_rows(
        query_duckdb(
            small_data, "SELECT file_name, body_text, body_bytes FROM landed_files"
        )
    )
    # These extra files are synthetic, and one workbook is deliberately corrupt.
    extra_files = {
        "x_notes.txt": ("hello", "ignored"),
        "x_WQP_empty.csv": ("", "unusable"),
        "x_WQP_narrow.csv": ("CharacteristicName\npH\n", "used"),
        "buzzards_x.xlsx": ("not a workbook", "unusable"),
    }
    landed_files += [(name, text, None) for name, (text, _) in extra_files.items()]
    (tmp_path / "landed_files").mkdir()
    for name, body_text, body_bytes in landed_files:
        (tmp_path / "landed_files" / name).write_bytes(
            body_bytes or (body_text or "").encode()
        )

    observations_df = landed_files_to_observations(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    assert_rows(observations_df.drop("file_name"), expected)
    report = (
        Output(spark, str(tmp_path / "out"))
        .dataset("landed_file_report")
        .read()
        .collect()
    )
    assert sorted(row.file_name for row in report) == sorted(
        name for name, *_ in landed_files
    )
    report = {row.file_name: row for row in report}
    assert all(
        report[name].status == status for name, (_, status) in extra_files.items()
    )
    assert "ResultMeasureValue" in report["x_WQP_narrow.csv"].problem

    previously_completed = set(list_completed_datasets(tmp_path / "out"))
    (tmp_path / "landed_files" / "y_WQP_empty.csv").touch()
    observations_df = landed_files_to_observations(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    assert_rows(observations_df.drop("file_name"), expected)
    recomputed = {
        name
        for name in previously_completed
        if list_completed_datasets(tmp_path / "out").count(name) > 1
    }
    assert previously_completed - recomputed == {
        "landed_buzzards",
        "landed_eyesonthebay",
        "landed_ridoh",
    }
