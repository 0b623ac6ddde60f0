"""Tests for faulty record and overlapping download audits, using synthetic files."""

import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from brackish import schemas
from brackish.plans.ingest.faults import landed_record_faults
from brackish.plans.ingest.overlaps import count_file_overlaps, overlapping_downloads
from brackish.sources.datasets import Output
from brackish.sources.landing import open_landing
from brackish.sources.listing import table_fingerprint
from tests.helpers import arrow_table, assert_rows, final_plan, make_df
from tests.plans.test_landing_manifest import (
    HEADER,
    make_portal_csv,
    write_landed_files,
)

PARAMETRIZE_FOLDER_AND_TABLE = pytest.mark.parametrize(
    "as_folder", [True, False], ids=["folder", "table"]
)


@PARAMETRIZE_FOLDER_AND_TABLE
def test_faults_are_reported_with_loader_record_numbers(spark, tmp_path, as_folder):
    portal_lines = [
        HEADER,
        '"W,\n1",pH,2019-7-4,,7,6" pipe',
        "W1,pH",
        "",
        "W1,pH,2019-7-4,,7,5,None",
        '\ufeff"MonitoringLocationIdentifier",CharacteristicName',
        ',NA,"",,,',
        "W1,Temperature,2019-7-4,,7,\ufffdC",
        'W1,"pH,2019-7-4,,7,None',
        "W2,pH,2019-7-4,,7,None",
    ]
    bodies = {
        "2019/_WQP.csv": "\r\n".join(portal_lines),
        "WQP_sound.csv": make_portal_csv(7, 8),
        "WQP_empty.csv": "",
        "chesapeake_1.txt": 'Station\n"CB1'
        + "\tx" * 8
        + "\nCB2\tx\nStation\tSampleDate\n",
        "hand_sites_1.txt": "H1\tCove\nH2" + "\t" * 12 + "\nH3" + "\t" * 13,
    }
    write_landed_files(tmp_path, bodies, as_folder)
    assert_rows(
        landed_record_faults(spark, str(tmp_path), str(tmp_path / "out")),
        [
            ("2019/_WQP.csv", 2, "short", 2, 6),
            ("2019/_WQP.csv", 3, "long", 7, 6),
            ("2019/_WQP.csv", 4, "header", 2, 6),
            ("2019/_WQP.csv", 5, "no_values", 6, 6),
            ("2019/_WQP.csv", 6, "bad_encoding", 6, 6),
            ("2019/_WQP.csv", 7, "open_quote", 2, 6),
            ("chesapeake_1.txt", 2, "short", 2, 9),
            ("chesapeake_1.txt", 3, "header", 2, 9),
            ("hand_sites_1.txt", 1, "short", 2, 13),
            ("hand_sites_1.txt", 3, "long", 14, 13),
        ],
    )
    stored_df = (
        Output(spark, str(tmp_path / "out")).dataset("landed_record_faults").read()
    )
    unclosed_quote_df = stored_df.where("fault = 'open_quote'").select("record")
    assert_rows(unclosed_quote_df, [("\r\n".join(portal_lines[-2:]),)])


def test_encoding_errors_are_reported_per_record(spark, tmp_path):
    body = f"{HEADER}\nW1,pH,,,7,None\nW1,Temperature,,,20,°C".encode("latin-1")
    write_landed_files(tmp_path, {"WQP.csv": body}, as_folder=True)
    assert_rows(
        landed_record_faults(spark, str(tmp_path)),
        [("WQP.csv", 2, "bad_encoding", 6, 6)],
    )


@PARAMETRIZE_FOLDER_AND_TABLE
def test_overlaps_are_detected_regardless_of_csv_layout(spark, tmp_path, as_folder):
    reversed_header = ",".join(reversed(HEADER.split(",")))
    bodies = {
        "2019/WQP.csv": make_portal_csv(6, 7, 7),
        "2020/WQP.csv": make_portal_csv(7, 8, 9),
        "WQP_again.csv": reversed_header + '\r\nNone,9.0,,2019-07-04,"pH","W\n1"',
        "_WQP_all.csv": make_portal_csv(6, 8, 9, 5),
        "WQP_bare.csv": make_portal_csv(),
    }
    write_landed_files(tmp_path, bodies, as_folder)
    assert_rows(
        overlapping_downloads(spark, str(tmp_path)),
        [
            ("2019/WQP.csv", 3, 2, 0, None, 0, False),
            ("2020/WQP.csv", 3, 3, 1, "2019/WQP.csv", 1, False),
            ("WQP_again.csv", 1, 1, 1, "2020/WQP.csv", 1, True),
            ("_WQP_all.csv", 4, 4, 3, "2020/WQP.csv", 2, False),
        ],
    )


def test_overlap_counts_match_sequential_reference(spark):
    rng = random.Random(5)
    values = [None] * 150 + [*range(300)]
    values_by_file = {
        f"f{n:03}": rng.choices(values, k=rng.randrange(1, 12)) for n in range(200)
    }
    first_file_by_value, expected = {}, []
    for name, records in values_by_file.items():
        overlap_counts = Counter(
            first_file_by_value[value]
            for value in set(records)
            if value in first_file_by_value
        )
        top_overlap = min(
            overlap_counts.items(),
            key=lambda pair: (-pair[1], pair[0]),
            default=(None, 0),
        )
        counts = len(records), len(set(records)), overlap_counts.total()
        expected.append(
            (name, *counts, *top_overlap, set(records) <= first_file_by_value.keys())
        )
        first_file_by_value = dict.fromkeys(records, name) | first_file_by_value

    rows = [
        (name, value) for name, records in values_by_file.items() for value in records
    ]
    overlaps_df = count_file_overlaps(
        make_df(spark, "file_name string, source int", rows)
    )
    assert_rows(overlaps_df, expected)
    assert {row[-1] for row in expected} == {True, False}
    assert not re.search("Cartesian|NestedLoop|Window", final_plan(overlaps_df))


def test_new_part_file_changes_only_affected_source_fingerprints(spark, tmp_path):
    table_dir = tmp_path / "landed_files.parquet"
    table_dir.mkdir()

    def write_and_fingerprint(part_name, file_name):
        rows = [{"file_name": file_name, "body_text": "x"}]
        pq.write_table(
            arrow_table(schemas.LANDED_FILES.schema, rows),
            table_dir / f"{part_name}.parquet",
        )
        sources = map(
            open_landing(spark, str(tmp_path)).source,
            ["*WQP*", "chesapeake_*.txt", "*"],
        )
        return [table_fingerprint(spark, [source]) for source in sources]

    def detect_changes(before, after):
        return [old != new for old, new in zip(before, after)]

    first = write_and_fingerprint("day 1", "WQP.csv")
    second = write_and_fingerprint("day [2]", "a/chesapeake_1.txt")
    assert detect_changes(first, second) == [False, True, True]
    assert detect_changes(second, write_and_fingerprint("day 1", "notes.txt")) == [
        True,
        False,
        True,
    ]
