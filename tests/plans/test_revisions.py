"""Tests for change detection between runs of a refreshed table, using synthetic downloads."""

import pytest

from brackish import schemas
from brackish.plans.curation.revisions import get_changes_since, observation_changes
from brackish.sources.parts import PartitionedTable
from tests.helpers import TABLES, assert_rows, make_df, write_table


def test_changes_count_duplicates_and_read_only_changed_partitions(spark, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path), {"value": "int", "origin": "string"}, ["value"]
    )

    def publish(partitions, rows):
        table.publish(
            make_df(spark, "part string, value int, origin string", rows),
            partitions,
            {},
        )

    initial_rows = [
        ("still", 1, "x"),
        ("b", 2, "x"),
        ("b", 2, "x"),
        ("b", 3, "x"),
        ("c", None, "x"),
    ]
    publish(["still", "b", "c"], initial_rows)
    publish(["b", "c"], [("b", 2, "x"), ("b", 3, "y"), ("b", 4, "y")])
    changes_df = get_changes_since(table, 1)
    assert_rows(changes_df, [(2, -1), (4, 1), (None, -1)])
    assert not any("part=still" in path for path in changes_df.inputFiles())
    assert_rows(get_changes_since(table, 0), [(1, 1), (2, 1), (3, 1), (4, 1)])
    assert_rows(get_changes_since(table, 2), [])
    with pytest.raises(FileNotFoundError, match="no run 3"):
        get_changes_since(table, 3)


def test_corrected_reading_is_reported_as_delete_and_insert(spark, tmp_path):
    for table in TABLES:
        write_table(tmp_path, table, [])

    def write_and_get_changes(readings):
        common_fields = {
            "source_file": "a.csv",
            "characteristic_name": "pH",
            "measure_unit_code": "None",
        }
        rows = [
            {**common_fields, "activity_start_date": day, "result_measure_value": value}
            for day, value in readings.items()
        ]
        write_table(tmp_path, schemas.WQP_RESULTS, rows)
        changes_df = observation_changes(spark, str(tmp_path), str(tmp_path / "out"))
        return changes_df.select("PH", "n_gained")

    assert_rows(
        write_and_get_changes({"2019-7-4": "7", "2019-7-5": "80"}),
        [(7.0, 1), (80.0, 1)],
    )
    assert_rows(
        write_and_get_changes({"2019-7-4": "7", "2019-7-5": "8"}),
        [(80.0, -1), (8.0, 1)],
    )
