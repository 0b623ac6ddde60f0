"""Tests for workbook ingestion jobs, using synthetic valid and corrupt workbooks."""

from datetime import date, datetime

import pytest

from brackish import schemas
from brackish.plans.ingest import workbook_files
from brackish.sources.datasets import Output
from tests.helpers import assert_rows, write_table
from tests.workbook_builder import build_workbook

SAMPLES = [
    ["TIME_QC", "STN_ID", "SAMP_DATE", "TIME", "TEMP_C", "DO_QC", "PH", "STN_ID"],
    [None, "B1", 43650, 0.25, 20.5, None, None, "second column of that name"],
    [None, "B2", 43650, "0.25", " 21 ", 5, "n/a"],
    [],
    [None, "B3", "43650", 0.25, None, None, 8],
    [4, "B1", 43650, 0.25, 1.0],
    [None, "B1", 43650, 0.25, 2.0, 9],
    [None, "NA", 43650, 0.25, 3.0],
]
STATIONS = [
    ["Station positions"],
    ["STN_ID", "WQI_Area", "Town", "LATITUDE", "LONGITUDE"],
    ["B1", " Inner <&> ", None, 41.5, -70.5],
    ["B2", "Outer", None, 41.0],
    ["B2", "Outer", None, 42.0],
]
SITES = [
    ["WW_Station", "Site_DESCR", "Town", "LAT_DD", "LON_DD"],
    ["R1", None, "Étang ", 41.5, "-71.5"],
    [],
    ["R1", "NA", "", "see notes"],
]
# Covers rows and cells without references, rich text runs, an error cell and a style-only cell.
SPARSE_SITES = """
    <row><c t="str"><v>WW_Station</v></c><c t="str"><v>Town</v></c>
         <c r="AB1" t="str"><v>LAT_DD</v></c></row>
    <row><c t="inlineStr"><is><r><t>R</t></r><r><t>9</t></r><rPh><t>x</t></rPh></is></c>
         <c t="e"><v>#N/A</v></c><c r="AB2"><f>40+1</f><v>41</v></c></row>
    <row r="7"><c r="A7" s="1"/></row>
"""
PARAMETERS = [
    ["Order", "ParameterName"],
    [1, "A - B - 00300"],
    [2, "Wind"],
    [3, "NA"],
    [4],
]


@pytest.fixture
def landed(tmp_path):
    valid_workbook = build_workbook({2: SAMPLES, 6: STATIONS}, 6)
    files = {
        "buzzards_1.xlsx": valid_workbook,
        "buzzards_2.xlsx": build_workbook({2: SAMPLES[:2]}, 7, inline=True),
        "buzzards_cut.xlsx": valid_workbook[: len(valid_workbook) // 2],
        "buzzards_short.xlsx": build_workbook({2: SAMPLES}, 5),
        "buzzards_torn.xlsx": build_workbook({2: SAMPLES, 6: "<row><c>"}, 6),
        "buzzards_none.xlsx": None,
        "ridoh_1.xlsx": build_workbook({2: PARAMETERS, 5: SITES}, 5, inline=True),
        "ridoh_2.xlsx": build_workbook({5: SPARSE_SITES}, 5),
        "ridoh_short.xlsx": build_workbook({2: [*PARAMETERS, [5, "wind -1"]]}, 2),
        "ridoh_torn.xlsx": build_workbook(
            {5: SPARSE_SITES + " " * 50_000 + "<row>"}, 5
        ),
    }
    rows = [
        {"file_name": name, "body_bytes": content} for name, content in files.items()
    ]
    write_table(tmp_path, schemas.LANDED_FILES, rows)
    labels = ["Wind", "Wind", "wind", None]
    write_table(
        tmp_path,
        schemas.RIDOH_RESULTS,
        [{"parameter_label": label} for label in labels],
    )
    return str(tmp_path)


def test_samples_are_filtered_and_joined_to_stations_from_same_workbook(spark, landed):
    curated_df = workbook_files.curate_buzzards_workbooks(
        spark, landed, f"{landed}/out"
    )
    sample_date = date(2019, 7, 4)
    sample_ts = datetime(2019, 7, 4, 6)
    assert curated_df.dtypes == [("file_name", "string"), *schemas.OBSERVATION.items()]
    assert_rows(
        curated_df.select(
            "file_name", "stn_id", "location", "TEMP", "PH", "lat", "date", "timestamp"
        ),
        [
            (
                "buzzards_1.xlsx",
                "B1",
                " Inner <&> ",
                20.5,
                None,
                41.5,
                sample_date,
                sample_ts,
            ),
            ("buzzards_1.xlsx", "B2", "Outer", 21.0, None, 41.0, sample_date, None),
            ("buzzards_1.xlsx", "B2", "Outer", 21.0, None, 42.0, sample_date, None),
            ("buzzards_1.xlsx", "B3", None, None, 8.0, None, None, None),
            ("buzzards_2.xlsx", "B1", None, 20.5, None, None, sample_date, sample_ts),
        ],
    )
    unusable_df = (
        Output(spark, f"{landed}/out").dataset("unusable_sample_workbooks").read()
    )
    expected = [(f"buzzards_{kind}.xlsx",) for kind in ("cut", "short", "torn", "none")]
    assert_rows(unusable_df.select("file_name"), expected)


def test_sparse_sheets_preserve_row_and_column_positions(spark, landed):
    assert_rows(
        workbook_files.ingest_site_workbooks(spark, landed),
        [
            ("ridoh_1.xlsx", 2, "R1", None, "Étang ", 41.5, -71.5),
            ("ridoh_1.xlsx", 4, "R1", None, None, None, None),
            ("ridoh_2.xlsx", 2, "R9", None, None, 41.0, None),
            ("ridoh_2.xlsx", 7, None, None, None, None, None),
        ],
    )


def test_parameter_names_are_split_and_counted(spark, landed):
    assert_rows(
        workbook_files.ridoh_parameter_labels(spark, landed),
        [
            ("A - B - 00300", "A", "00300", 0),
            ("Wind", "Wind", "Wind", 2),
            ("wind -1", "wind", "wind -1", 0),
        ],
    )
