"""Test that streaming results match batch results across input splits, restarts and replays."""

import shutil

import pyarrow.parquet as pq
import pytest

from brackish import schemas
from brackish.operators.columns import UnusableInputError
from brackish.plans.curation.wqp import curate_wqp
from brackish.sources.datasets import Output
from brackish.streaming import jobs, tables
from brackish.streaming.sinks import Sinks
from brackish.streaming.sources import stream_table
from tests.helpers import (
    arrow_table,
    assert_rows,
    collect_rows,
    spec_rows,
    write_files,
    write_table,
)

SOURCE_TABLE_BY_JOB = {
    jobs.stream_curate_wqp: "wqp_results",
    jobs.stream_curate_buzzards: "buzzards_samples",
    jobs.stream_ridoh_daily_means: "ridoh_results",
    jobs.stream_station_summary: "observation_archive",
    jobs.stream_distinct_results: "chesapeake_results",
    jobs.stream_gauge_revisions: "nwis_daily",
}


@pytest.fixture
def deliver(odd_data, tmp_path):
    """Copy the station tables and return a function that writes a third of an edge-case table."""
    for name in ("wqp_sites.parquet", "provider_stations.parquet"):
        shutil.copyfile(f"{odd_data}/{name}", tmp_path / name)

    def write_chunk(table_name, chunk_index):
        rows = pq.read_table(f"{odd_data}/{table_name}.parquet")
        (tmp_path / f"{table_name}.parquet").mkdir(exist_ok=True)
        chunk = rows.take(list(range(chunk_index, len(rows), 3)))
        pq.write_table(
            chunk, tmp_path / f"{table_name}.parquet" / f"{chunk_index}.parquet"
        )

    return write_chunk


def test_rejected_samples_are_quarantined(spark, tmp_path, deliver):
    for chunk_index in range(2):
        deliver("buzzards_samples", chunk_index)
        jobs.stream_curate_buzzards(spark, str(tmp_path), str(tmp_path / "out"))
    quarantine_df = spark.read.parquet(
        str(tmp_path / "out" / "live_volunteer_quarantine")
    )
    rejected_sql = """
        SELECT row_id, if(flagged, 'qc_code', 'no_station') FROM spec WHERE flagged OR stn_id ISNULL
    """
    expected = spec_rows(str(tmp_path), "typed_buzzards_samples", rejected_sql)
    assert_rows(quarantine_df.select("row_id", "reason"), expected)


def test_running_stream_ingests_new_files(spark, tmp_path):
    table = schemas.OBSERVATION_ARCHIVE
    sinks = Sinks(Output(spark, str(tmp_path / "out")), interval="100 milliseconds")
    live_table = tables.maintain_station_summary(
        stream_table(spark, str(tmp_path), table), sinks
    )
    source_dir = tmp_path / f"{table.name}.parquet"
    source_dir.mkdir()

    def ingest_row(row_id, location):
        row = {"row_id": row_id, "stn_id": "A", "location_name": location}
        pq.write_table(arrow_table(table.schema, [row]), source_dir / "_incoming")
        (source_dir / "_incoming").rename(source_dir / f"{row_id}.parquet")
        live_table.queries[0].processAllAvailable()
        return live_table.read().select("stn_id", "location", "n")

    try:
        assert live_table.read().isEmpty()
        assert_rows(ingest_row(9, "Later"), [])
        assert_rows(ingest_row(1, "Earlier"), [("A", "Earlier", 2)])
    finally:
        live_table.stop()


def test_wqp_stream_reads_csv_in_any_column_order(spark, tmp_path):
    site = {"monitoring_location_identifier": "W1", "lat": 41.0}
    write_table(tmp_path, schemas.WQP_SITES, [site])
    (tmp_path / "wqp_results.csv").mkdir()
    header = [
        schemas.WQP_RESULTS.headers[column] for column in schemas.WQP_RESULTS.required
    ]

    def ingest_csv(name, values, column_step):
        records = [
            ["W1", '"Temperature, water"', "2019-7-4", "", v, "deg C"] for v in values
        ]
        text = "\r\n".join(
            ",".join(fields[::column_step]) for fields in [header, *records]
        )
        (tmp_path / "wqp_results.csv" / name).write_text(text)
        curated_df = jobs.stream_curate_wqp(spark, str(tmp_path), str(tmp_path / "out"))
        return curated_df.select("source_file", "TEMP", "lat")

    assert_rows(ingest_csv("a 1.csv", ["20", "22"], 1), [("a 1.csv", 21.0, 41.0)])
    assert_rows(
        ingest_csv("b.csv", ["5", "NA"], -1),
        [("a 1.csv", 21.0, 41.0), ("b.csv", 5.0, 41.0)],
    )


def test_hidden_files_and_duplicate_names_in_subdirectories_are_ingested_once(
    spark, tmp_path
):
    write_table(tmp_path, schemas.WQP_SITES, [])
    header = ",".join(schemas.WQP_RESULTS.required)
    data_dir = str(tmp_path)
    output_dir = tmp_path / "out"
    write_files(
        tmp_path / "wqp_results.csv",
        {"_SUCCESS": "{}", "_temporary/0/part.csv": "half"},
    )
    ph_by_file = {}
    for batch in (
        {"2020/WQP.csv": 7.0, "_WQP_1.csv": 6.0},
        {"2021/WQP.csv": 9.0, "_x/a.csv": 5.0},
    ):
        ph_by_file |= batch
        contents = {
            name: f"{header}\nW1,pH,2019-7-4,,{ph},None\n" for name, ph in batch.items()
        }
        write_files(tmp_path / "wqp_results.csv", contents)
        curated_df = jobs.stream_curate_wqp(spark, data_dir, str(output_dir))
        assert_rows(curated_df.select("source_file", "PH"), ph_by_file.items())
    assert_rows(
        curate_wqp(spark, data_dir), collect_rows(curated_df.drop("source_file"))
    )
    jobs.stream_curate_wqp(spark, data_dir, str(output_dir))
    assert len(list(output_dir.glob("live_portal_observations/v*"))) == 4


def test_stream_accepts_same_header_variants_as_batch_job(spark, tmp_path):
    write_table(tmp_path, schemas.WQP_SITES, [])
    source_dir = tmp_path / "wqp_results.csv"
    table = schemas.WQP_RESULTS
    (source_dir / "2019").mkdir(parents=True)
    schema_header = ",".join(table.required)
    wqp_header = ",".join(map(table.headers.get, table.required))
    for name, header in {
        "a,[1].csv": schema_header,
        "b.csv": wqp_header,
        "2019/c.csv": wqp_header.upper(),
    }.items():
        (source_dir / name).write_text(f"{header}\nW1,pH,2019-7-4,,7,None\n")
    data_dir = str(tmp_path)
    output_dir = str(tmp_path / "out")
    expected = collect_rows(curate_wqp(spark, data_dir))
    assert len(expected) == 3
    assert_rows(
        jobs.stream_curate_wqp(spark, data_dir, output_dir).drop("source_file"),
        expected,
    )

    (source_dir / "d.csv").write_text("MonitoringLocationIdentifier\nW1\n")
    with pytest.raises(
        Exception, match="d.csv lacks the needed columns: CharacteristicName"
    ):
        jobs.stream_curate_wqp(spark, data_dir, output_dir)


@pytest.mark.parametrize(
    "job, column",
    list(
        zip(
            SOURCE_TABLE_BY_JOB,
            [
                "characteristic_name",
                "do_qc",
                "qualifier_code",
                "obs_date",
                "layer",
                "daily_value",
            ],
        )
    ),
)
def test_missing_required_column_fails_stream(spark, tmp_path, deliver, job, column):
    deliver(SOURCE_TABLE_BY_JOB[job], 0)
    source_dir = tmp_path / f"{SOURCE_TABLE_BY_JOB[job]}.parquet"
    pq.write_table(
        pq.read_table(source_dir / "0.parquet").drop_columns(column),
        source_dir / "1.parquet",
    )
    with pytest.raises(
        Exception, match=f"1.parquet lacks the needed columns: {column}"
    ):
        job(spark, str(tmp_path))


@pytest.mark.parametrize(
    "job", [*SOURCE_TABLE_BY_JOB][1:], ids=lambda job: job.__name__
)
def test_stream_rejects_unsupported_format(spark, tmp_path, job):
    (tmp_path / f"{SOURCE_TABLE_BY_JOB[job]}.csv").write_text("a\n1\n")
    with pytest.raises(UnusableInputError, match=".csv"):
        job(spark, str(tmp_path))
