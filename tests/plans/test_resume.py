"""Tests that jobs that persist tables resume without data loss, duplicates or recomputation."""

import shutil
from contextlib import contextmanager
from datetime import date

import pyarrow.parquet as pq
import pytest

from brackish import study
from brackish.operators.columns import MissingColumnsError
from brackish.plans.curation.archive import export_observations_tsv, merge_observations
from brackish.plans.curation.combined import combined_observations
from brackish.plans.facilities.register import facility_weekly_upsert
from brackish.plans.ingest.portal_files import ingest_wqp_files
from brackish.plans.quality.rejections import rejected_rows
from brackish.plans.report.publish import publish_report_datasets
from brackish.plans.report.summary import exports_to_station_summary, station_summary
from brackish.sources.datasets import Dataset, KeyedTable
from brackish.sources.formats import TSV
from tests.helpers import TABLES, assert_rows, query_duckdb, collect_rows, spec_rows


class SimulatedInterruption(Exception):
    pass


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def own_data(small_data, tmp_path):
    """Return a directory with a copy of the small tables that the test can modify."""
    for table in TABLES:
        shutil.copyfile(
            f"{small_data}/{table.name}.parquet", tmp_path / f"{table.name}.parquet"
        )
    return tmp_path


@contextmanager
def stopped_while_writing(dataset_name, after=0):
    """Interrupt a dataset write, leaving files but no _SUCCESS marker, and expect the job to fail."""
    original_write, calls = Dataset.write, []

    def write_and_interrupt(dataset, df, label=""):
        if dataset.path.endswith(f"/{dataset_name}"):
            calls.append(label)
            if len(calls) > after:
                no_marker_options = {
                    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
                }
                df.write.options(**no_marker_options).parquet(
                    f"{dataset.path}/v{len(calls):06d}-{label}"
                )
                raise SimulatedInterruption
        return original_write(dataset, df, label)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(Dataset, "write", write_and_interrupt)
        yield


def list_completed_datasets(out_dir):
    """Return sorted dataset names, with one entry per completed version."""
    return sorted(marker.parent.parent.name for marker in out_dir.glob("*/*/_SUCCESS"))


def test_combined_job_resumes_and_detects_changed_inputs(spark, own_data, out):
    def run():
        return combined_observations(spark, str(own_data), str(out))

    curated_names = ["curated_buzzards", "curated_eyesonthebay", "curated_ridoh"]
    with stopped_while_writing(curated_names[-1]):
        run()
    assert list_completed_datasets(out) == [study.WQP, *curated_names[:-1]]

    expected = spec_rows(str(own_data), "combined_observations")
    all_names = [*study.PROVIDERS, *curated_names, "observations", "observations_tsv"]
    for df in (run(), run()):
        assert_rows(df, expected)
    assert list_completed_datasets(out) == sorted(all_names)
    assert_rows(
        Dataset(spark, str(out / "observations_tsv"), TSV).read(df.schema), expected
    )
    assert len(list(out.glob("observations/*/coalition=*"))) == 4

    samples_path = own_data / "buzzards_samples.parquet"
    pq.write_table(pq.read_table(samples_path).slice(0, 50), samples_path)
    assert_rows(run(), spec_rows(str(own_data), "combined_observations"))
    assert list_completed_datasets(out) == sorted(
        [*all_names, study.BUZZARDS, curated_names[0], *all_names[-2:]]
    )


def test_combined_job_writes_nothing_if_an_input_column_is_missing(
    spark, own_data, out
):
    results_path = own_data / "ridoh_results.parquet"
    pq.write_table(
        pq.read_table(results_path).drop_columns("qualifier_code"), results_path
    )
    with pytest.raises(MissingColumnsError, match="qualifier_code"):
        combined_observations(spark, str(own_data), str(out))
    assert not out.exists()


def test_summary_job_resumes_from_combined_table(spark, small_data, out):
    with stopped_while_writing("station_summary"):
        exports_to_station_summary(spark, small_data, str(out))
    summary_df = exports_to_station_summary(spark, small_data, str(out))
    assert_rows(summary_df, spec_rows(small_data, "exports_to_station_summary"))
    assert list_completed_datasets(out) == ["observations", "station_summary"]


def test_merge_is_resumable_and_idempotent(spark, small_data, out):
    with stopped_while_writing("merged_observations", after=1):
        merge_observations(spark, small_data, str(out))
    for _ in range(2):
        merged_df = merge_observations(spark, small_data, str(out))
        assert_rows(merged_df, spec_rows(small_data, "merge_observations"))


def test_facility_upsert_resumes_from_first_unapplied_snapshot(spark, odd_data, out):
    with stopped_while_writing("facility_register", after=1):
        facility_weekly_upsert(spark, odd_data, str(out))
    dataset = Dataset(spark, str(out / "facility_register"))
    assert_rows(dataset.read().select("last_seen").distinct(), [(date(2022, 8, 1),)])

    for _ in range(2):
        register_df = facility_weekly_upsert(spark, odd_data, str(out))
        assert_rows(register_df, spec_rows(odd_data, "facility_weekly_upsert"))
    applied_snapshots = [version.label for version in dataset.versions()]
    assert applied_snapshots == ["2022-08-22", "2022-08-08", "2022-08-01"]
    quarantine_df = KeyedTable(
        spark, str(out / "permits_without_id"), ["snapshot_date"]
    ).read()
    missing_id_sql = "SELECT row_id FROM spec WHERE pgm_sys_id IS NULL"
    expected = spec_rows(odd_data, "typed_facility_snapshots", missing_id_sql)
    assert_rows(quarantine_df.select("row_id"), expected)


def test_second_export_replaces_the_first(spark, small_data, odd_data, out):
    export_observations_tsv(spark, small_data, str(out))
    exported_df = export_observations_tsv(spark, odd_data, str(out))
    assert_rows(exported_df, spec_rows(odd_data, "export_observations_tsv"))


def test_rejected_rows_are_quarantined_with_all_columns_and_counted(
    spark, small_data, out
):
    rejected_rows(spark, small_data, str(out))
    rejected_sql = (
        "SELECT *, 'layer' FROM chesapeake_results WHERE layer IS DISTINCT FROM 'S '"
    )
    rejected = collect_rows(query_duckdb(small_data, rejected_sql))
    quarantine_df = Dataset(spark, str(out / "rejected_eyesonthebay")).read()
    assert sorted(map(repr, collect_rows(quarantine_df))) == sorted(map(repr, rejected))

    input_count = len(query_duckdb(small_data, "FROM chesapeake_results"))
    counts = collect_rows(Dataset(spark, str(out / "rejection_counts")).read())
    assert len(counts) == 4
    assert (
        study.CHESAPEAKE,
        input_count,
        input_count - len(rejected),
        len(rejected),
    ) in counts


def test_files_with_missing_columns_are_reported(spark, sample_data, out, caplog):
    ingest_wqp_files(spark, sample_data, str(out))
    reported_df = (
        Dataset(spark, str(out / "files_lacking_columns"))
        .read()
        .groupBy("absent")
        .count()
    )
    missing_columns_sql = (
        "SELECT absent, sum(n_files)::INT FROM spec WHERE absent != '' GROUP BY absent"
    )
    assert_rows(
        reported_df, spec_rows(sample_data, "landed_header_audit", missing_columns_sql)
    )
    assert "files lacking columns" in caplog.text


def test_report_rerun_skips_completed_datasets_with_landing_folder(
    spark, own_data, out
):
    (own_data / "landed_files").mkdir()
    (own_data / "landed_files" / "hand_sites_1.txt").write_text("H1\tCove\n")
    publish_report_datasets(spark, str(own_data), str(out))
    first_run = list_completed_datasets(out)
    publish_report_datasets(spark, str(own_data), str(out))
    assert list_completed_datasets(out) == first_run


def test_report_falls_back_to_combined_output_without_archive(spark, small_data, out):
    combined_observations(spark, small_data, str(out))
    summary_columns = ("stn_id", "avg_temp", "avg_do", "begin_date", "n")
    summary_sql = f"SELECT {', '.join(summary_columns)} FROM spec"
    expected = spec_rows(small_data, "exports_to_station_summary", summary_sql)
    assert_rows(station_summary(spark, str(out)).select(*summary_columns), expected)
