import re
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, raise_error

from brackish.session import session_settings
from brackish.sources import files
from brackish.sources.datasets import Dataset, KeyedTable, Output
from brackish.sources.formats import (
    COUNTED_PARQUET,
    CSV,
    QUOTED_TSV,
    TSV,
    Parquet,
    read_metadata,
)
from tests.helpers import assert_rows, final_plan, make_df, measured, collect_rows

# This local time falls in a daylight saving gap in the session time zone.
DST_GAP_TIMESTAMP = datetime(2019, 3, 10, 2, 30)
TEXTS = st.none() | st.text(
    'a \t,"\n\r\\#é\ufeff\u2028\x00\x1f', min_size=1, max_size=6
)
ROWS = st.lists(
    st.tuples(
        TEXTS,
        st.none() | st.floats(allow_nan=False, allow_infinity=False),
        st.none() | st.dates(),
        st.none() | st.datetimes(),
        TEXTS,
    ),
    min_size=40,
    max_size=80,
)


@pytest.mark.parametrize(
    "text_format", [TSV, QUOTED_TSV, CSV], ids=["tsv", "quoted", "csv"]
)
@settings(max_examples=8, deadline=None, derandomize=True)
@given(rows=ROWS)
@example(
    rows=[(None,) * 5, ("null", 5e-324, date(1582, 10, 10), DST_GAP_TIMESTAMP, " NA")]
)
def test_text_formats_round_trip_exactly(spark, text_format, rows):
    input_df = make_df(
        spark, "a string, x double, day date, at timestamp_ntz, z string", rows
    )
    result_df = Output(spark).publish("rows", input_df.coalesce(1), text_format)
    assert collect_rows(result_df) == rows


def test_tsv_writes_header_and_na_for_nulls(spark, tmp_path):
    row = ("S ", datetime(2019, 7, 4), None)
    df = make_df(spark, "name string, at timestamp_ntz, x double", [row])
    TSV.write(df.coalesce(1), str(tmp_path / "out"))
    (part_file,) = (tmp_path / "out").glob("part-*")
    assert part_file.read_text() == "name\tat\tx\nS \t2019-07-04 00:00:00\tNA\n"


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path))
    dataset.write(spark.range(2))
    with pytest.raises(Exception, match="lost"):
        dataset.write(
            spark.range(1).select(raise_error("lost").cast("bigint").alias("id"))
        )
    assert_rows(dataset.read(), [(0,), (1,)])
    assert_rows(dataset.write(dataset.read().where("id = 1")), [(1,)])
    assert_rows(dataset.read(), [(1,)])


def test_publish_does_not_delete_existing_files(spark, tmp_path):
    (tmp_path / "rows").mkdir()
    (tmp_path / "rows" / "notes.txt").write_text("not ours")
    output = Output(spark, str(tmp_path))
    output.publish("rows", spark.range(1))
    paths_before = set(tmp_path.rglob("*"))
    output.publish("rows", spark.range(2))
    assert paths_before < set(tmp_path.rglob("*"))


def test_empty_partitioned_table_preserves_columns(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path), Parquet(partition_by=("key",)))
    assert dataset.write(make_df(spark, "key string, n int", [])).columns == [
        "key",
        "n",
    ]


@pytest.mark.parametrize("max_changes", [1, 2, 32])
def test_upsert_replaces_all_rows_with_matching_key(spark, tmp_path, max_changes):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_changes)
    batches = [
        [("a", 1), ("a", 1), ("b", 1), (None, 1), ("", 1)],
        [("a", 2), (None, 2), (None, 2)],
        [],
        [("a", 3), ("c", 3)],
        [("a", 3), ("c", 3)],
    ]
    for rows in batches:
        table.upsert(make_df(spark, "key string, n int", rows))
    assert_rows(
        table.read(), [("a", 3), ("b", 1), ("c", 3), (None, 2), (None, 2), ("", 1)]
    )
    assert len(table.live_versions()) <= max_changes


def test_fingerprint_changes_only_when_input_files_change(spark, tmp_path):
    def compute_fingerprint():
        return files.fingerprint(spark, [str(tmp_path)])

    (tmp_path / "a [1].txt").write_text("one")
    initial_fingerprint = compute_fingerprint()
    assert compute_fingerprint() == initial_fingerprint
    (tmp_path / "a [1].txt").write_text("two")
    assert compute_fingerprint() != initial_fingerprint


def make_stub_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={files.CHECKPOINT_SETTING: checkpoint_dir}, sparkContext=context
    )


def test_checkpoint_dir_is_required_outside_local_mode():
    assert (
        files.get_shared_folder(make_stub_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    assert Path(files.get_shared_folder(make_stub_session("local[2]", None))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        files.get_shared_folder(make_stub_session("yarn", None))


def test_keyed_table_instance_cleans_up_only_versions_it_wrote(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), ["id"]).upsert(spark.range(1))
    table = KeyedTable(spark, str(tmp_path), ["id"], max_changes=1)
    for key in range(1, 5):
        table.upsert(spark.range(key, key + 1))
    assert_rows(table.read(), [(key,) for key in range(5)])
    assert sorted(int(path.name[1:7]) for path in tmp_path.iterdir()) == [1, 7, 8, 9]


@pytest.mark.parametrize("note", ["plain", "two\nlines"])
def test_export_round_trips_across_input_splits(spark, tmp_path, note):
    input_df = spark.range(3000, numPartitions=1).withColumn("note", lit(note))
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, split_conf):
        result_df = Dataset(spark, str(tmp_path), TSV).write(input_df)
        assert result_df.rdd.getNumPartitions() > 1
    assert_rows(result_df, collect_rows(input_df))


@pytest.mark.parametrize("format", [TSV, COUNTED_PARQUET], ids=["tsv", "parquet"])
@pytest.mark.parametrize("size", [0, 500])
def test_write_and_count_trigger_single_spark_job(spark, tmp_path, format, size):
    dataset = Dataset(spark, str(tmp_path), format)
    with measured(spark) as metrics:
        dataset.write(
            spark.range(500).where(f"id < {size}").withColumn("note", lit('6" \t'))
        )
        assert dataset.count() == size
    assert metrics["jobs"] == 1


def test_multiline_and_blank_rows_are_counted_and_read_without_sort_or_shuffle(
    spark, tmp_path
):
    rows = [("a\nb", "x"), ("a", "\r"), (" ", " "), (" ", None), ("a", "b")]
    dataset = Dataset(spark, str(tmp_path), TSV)
    result_df = dataset.write(make_df(spark, "a string, b string", rows))
    assert read_metadata(spark, dataset.current().path) == {
        "n_rows": 5,
        "n_irregular": 3,
    }
    assert_rows(result_df, rows)
    assert not re.search("Sort|Exchange (hash|range)", final_plan(result_df))


def test_export_without_metadata_is_read_correctly(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("brackish.sources.formats.write_facts", lambda *_: None)
    dataset = Dataset(spark, str(tmp_path), TSV)
    assert_rows(dataset.write(make_df(spark, "a string", [("x\ny",)])), [("x\ny",)])
    assert dataset.count() == 1


def test_pointer_file_tracks_current_version(spark, tmp_path):
    for size in (1, 2):
        Output(spark, str(tmp_path)).publish("rows", spark.range(size))
        current_version = (tmp_path / "rows" / "_CURRENT").read_text().strip()
        assert (
            spark.read.parquet(str(tmp_path / "rows" / current_version)).count() == size
        )
