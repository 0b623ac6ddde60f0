"""Test jobs on small synthetic inputs against hand-calculated results."""

import math
from datetime import date, datetime

import pytest

from brackish import schemas
from brackish.jobs import JOBS
from tests.helpers import TABLES, assert_rows, write_table

N = None
DO = "Dissolved oxygen (DO)"
PLANT = "A WASTEWATER TREATMENT FACILITY"
# Metres in a hundredth of a degree of latitude.
STEP_METRES = 6_371_000 * math.radians(0.01)


def july(day, year=2019):
    return date(year, 7, day)


def at(hour, day=4):
    return datetime(2019, 7, day, hour)


def make_wqp_row(
    source_file, station, characteristic, day, time, value, unit="mg/l", code=N
):
    return source_file, N, station, characteristic, day, time, value, unit, code


# Input rows per table, with values in schema order, excluding `row_id`.
INPUTS = {
    "observation_archive": [
        ("A", "Cove", N, 20, 4, 7, 30, N, 0, 0, "WQP", july(4), at(9)),
        ("A", "Later", N, N, 8, N, N, N, 0, 0, "WQP", july(12), datetime(2020, 1, 2)),
        (
            "A",
            N,
            N,
            N,
            9,
            N,
            N,
            N,
            N,
            N,
            "WQP",
            july(1, 2020),
            datetime(2020, 1, 2, 0, 0, 1),
        ),
        (
            "B",
            "Pier",
            N,
            N,
            2,
            N,
            N,
            N,
            0.01,
            0,
            "ridoh",
            july(11),
            datetime(1992, 1, 2),
        ),
        (
            "B",
            "Dock",
            N,
            N,
            3,
            N,
            N,
            N,
            N,
            N,
            "buzzards",
            N,
            datetime(1992, 1, 1, 23, 59),
        ),
    ],
    "landed_files": [
        ("hand_sites_1.txt", N, "H\tRock\t\t\t\t\t\t0.02\t0\tmanual\nA\tTwin\n")
    ],
    "facility_snapshots": [
        (july(1), "P1", PLANT, "NA", "RI", 0.01, 0, "u"),
        (july(1), "P2", PLANT, "Here", "RI", 91, 0, "u"),
    ],
    "wqp_sites": [
        ("A", "Cove", "Kent", 0, 0, "US:09"),
        ("Z", "NA", "Kent", 5, 5, "US:44"),
        ("Y", "Far, away", "Kent", 6, 6, "US:06"),
    ],
    "wqp_results": [
        make_wqp_row("f", "A", DO, "2019-7-4", "9:0:0", "4"),
        make_wqp_row("g", "A", DO, "2019-7-4", "9:0:0", "4"),
        make_wqp_row("g", "A", DO, "2019-7-4", "9:0:0", "10"),
        make_wqp_row(
            "g", "A", "Temperature, air", "2019-7-9", "9:0:0", "NA", code="00010"
        ),
        make_wqp_row(
            "g", "A", "Temperature, water", "2019-7-9", "", "68", "deg F", "00010"
        ),
        *(
            make_wqp_row("f", name, DO, "2019-7-4", "9:0:0", "7")
            for name in ("c", "b", "a", "Y")
        ),
    ],
    "provider_stations": [
        ("buzzards", "V1", "Bay Inner"),
        ("buzzards", "V2", "Bay Inner"),
        ("eyesonthebay", "C.1", "Mid", N, 38, -76),
        ("ridoh", "B", "Pier", N, 0.0005, 0),
    ],
    "buzzards_samples": [
        ("V1", "7/4/2019", "9:00", 20, 5),
        ("V2", "7/4/2019", "9:00", 21, 8, N, N, N, 3),
        ("V2", "7/5/2019", "9:00", 22, 99, N, N, N, N, N, 9, 5, 2),
    ],
    "chesapeake_results": [
        ("C.1", "7/4/2019", "9:0:0", "S ", "DO", 8, 5, 38.01, -76),
        ("C.1", "07/04/2019", "9:0:0", "S ", "DO", 9, 6, 38, -76),
        ("C.1", "7/4/2019", "9:5:0", "B ", "DO", 2, 7),
        ("C.2", "7/4/2019", "9:0:0", "S", "DO", 1),
    ],
    "nwis_catalog": [
        ("01", "Mill", code, "00003", "dv", "01080205", N, july(1), july(31), 0.02, 0)
        for code in ("00010", "00300", "00400", "00480")
    ],
    "nwis_daily": [
        ("01", july(3), "00300", "00003", 9, "A", at(1)),
        ("01", july(3), "00300", "00003", 2, "P", at(2)),
        ("01", july(4), "00300", "00003", 9, "P", at(2)),
        ("01", july(4), "00300", "00003", 3, "A", at(2)),
        ("01", july(4), "00300", "00003", 4, "A", at(2)),
        ("01", july(4), "00010", "00003", 20, "A", at(1)),
        ("01", july(4), "00010", "00003", N, "A", at(2)),
        ("01", july(13), "00300", "00003", 3, "A", at(2)),
        ("01", july(13), "00400", "00003", 7, "A", at(2)),
    ],
    "parameter_dictionary": [
        ("00010", "TEMPERATURE"),
        ("00300", "Oxygen"),
        ("300", "NA"),
    ],
}

COVE_POPUP = (
    "<br>Site Code:  A <br>Location:  Cove <br>Mean Temperature:  20 <br>Mean Salinity:  30 "
    "<br>Mean DO:  7 <br>Mean pH:  7 <br>Deployment:  2019-07-04 to 2020-07-01 <br>observations:  3"
)
ROCK_POPUP = (
    "<br>Site Code:  H <br>Location:  Rock <br>Mean Temperature:  NA <br>Mean Salinity:  NA "
    "<br>Mean DO:  NA <br>Mean pH:  NA <br>Deployment:  NA  to  NA <br>observations:  NA"
)
PLANT_POPUP = (
    f"<br>PGM System ID:  P1 <br>Primary Name:  {PLANT} <br>Address:  NA "
    "<br>More Information: <a href =  u > Link </a>"
)

# Job name -> (columns to select, filter condition, expected rows).
EXAMPLES = {
    "station_catalog": (
        "stn_id location avg_do n",
        "true",
        [
            ("A", "Cove", 7.0, 3),
            ("B", "Pier", 2.5, 2),
            ("H", "Rock", N, N),
            ("A", "Twin", N, N),
        ],
    ),
    "station_markers": (
        "layer popup",
        "layer != 'RI DOH'",
        [("WQP", COVE_POPUP), ("Hand-listed", ROCK_POPUP)],
    ),
    "facility_markers": ("lat popup visible", "true", [(0.01, PLANT_POPUP, False)]),
    "facility_preview": (
        "row_no total_rows pgm_sys_id",
        "true",
        [(1, 2, "P1"), (2, 2, "P2")],
    ),
    "marker_clusters": (
        "zoom cell_x cell_y n size_class",
        "layer = 'WQP' AND zoom IN (0, 18)",
        [(0, 1, 1, 1, "small"), (18, 419_430, 419_430, 1, "small")],
    ),
    "timeseries_points": (
        "row_id label",
        "true",
        [(1, "01/07/2019"), (2, "01/01/2020"), (4, "01/01/1992")],
    ),
    "top_station_series": (
        "stn_id station_rows value",
        "true",
        [("A", 2, 4.0), ("A", 2, 7.0), ("Y", 1, 7.0), ("a", 1, 7.0), ("b", 1, 7.0)],
    ),
    "county_station_series": (
        "statecode stn_id station_rank station_days value",
        "stn_id IN ('A', 'Y', 'c')",
        [("US:09", "A", 1, 1, 6.0), ("US:06", "Y", 1, 1, 7.0), (N, "c", 3, 1, 7.0)],
    ),
    "area_mean_series": (
        "area ts value n n_stations",
        "true",
        [("Bay Inner", at(9), 6.5, 2, 2), ("Mid", at(9), 8.5, 2, 1)],
    ),
    "named_site_series": (
        "requested value",
        "true",
        [("Bay Inner", 5.0), ("Bay Inner", 8.0), ("C.1", 8.0), ("C.1", 9.0)],
    ),
    "curate_nwis": (
        "location TEMP DO PH timestamp",
        "date > '2019-07-03'",
        [("Mill", N, 4.0, N, at(0)), ("Mill", N, 3.0, 7.0, at(0, 13))],
    ),
    "gauge_daily_wide": (
        "value_date x_00010_00003 x_00300_00003",
        "true",
        [(july(3), N, 2.0), (july(4), N, 4.0), (july(13), N, 3.0)],
    ),
    "curate_wqp_filled": (
        "stn_id TEMP DO timestamp",
        "true",
        [("A", 68.0, N, at(0, 9))],
    ),
    "chesapeake_visits": (
        "stn_id date DO depth n_rows",
        "true",
        [("C.1", july(4), 8.5, 6.0, 2)],
    ),
    "export_site_metadata": (
        "monitoring_location_name",
        "true",
        [("Cove",), ("Far, away",)],
    ),
    "sites_by_state": (
        "state site_name n_results",
        "true",
        [("09", "Cove", 2), ("44", N, 0)],
    ),
    "site_last_seen": ("end_date", "site = 'A'", [(at(9),)]),
    "parameter_lookup": (
        "parameter_cd n_gauge_rows n_portal_rows",
        "true",
        [("00010", 2, 2), ("00300", 6, 0)],
    ),
    "search_dictionary": (
        "pattern n_sites",
        "parameter_cd != '00300'",
        [("temperature|salinity", 1), ("", 1)],
    ),
    "qc_code_tally": (
        "code action n",
        "flag_column = 'ph_qc' AND (n > 0 OR code = '9')",
        [(N, "unflagged", 2), ("5", "unlisted", 1), ("9", "exclude", 0)],
    ),
    "mask_flagged_readings": (
        "timestamp TEMP DO n_flagged",
        "row_id = 3",
        [(N, 22.0, N, 1)],
    ),
    "distinct_results": (
        "row_id source_file n_copies n_files",
        "row_id <= 3",
        [(1, "f", 2, 2), (3, "g", 1, 1)],
    ),
    "wqp_unit_audit": (
        "unit accepted n_rows n_stations max_value",
        "true",
        [("mg/l", True, 7, 5, 10.0), ("deg F", False, 1, 1, 68.0)],
    ),
    "converted_unit_readings": ("row_id value", "true", [(5, 20.0)]),
    "characteristic_audit": (
        "characteristic n_rows",
        "true",
        [(DO, 7), ("Temperature, air", 1), ("Temperature, water", 1)],
    ),
    "station_match_audit": (
        "stn_id n_rows n_listed status",
        "coalition IN ('eyesonthebay', 'ridoh')",
        [("C.1", 3, 1, "ok"), ("C.2", 1, 0, "unlisted"), ("B", 0, 1, "unused")],
    ),
    "coordinate_conflicts": (
        "latitude_x n_rows distance_m",
        "true",
        [(38.01, 1, STEP_METRES)],
    ),
    "shared_station_ids": (
        "stn_id coalition location shown",
        "true",
        [("B", "ridoh", "Pier", True), ("B", "buzzards", "Dock", False)],
    ),
    "gauge_delivery_audit": (
        "parm_cd status n_days last_day",
        "parm_cd != '00400'",
        [
            ("00010", "ok", 0, N),
            ("00300", "ok", 3, july(13)),
            ("00480", "undelivered", 0, N),
        ],
    ),
    "provider_coverage": (
        "level year n_rows n_stations n_complete",
        "level = 'all' OR year = 2020 OR (level = 'year' AND year IS NULL)",
        [("all", N, 5, 3, 1), ("year", 2020, 1, 1, 0), ("year", N, 1, 1, 0)],
    ),
    "station_deployments": (
        "deployment_no end_date n_days gap_days",
        "stn_id = 'A'",
        [(1, july(12), 2, N), (2, july(1, 2020), 1, 355)],
    ),
    "seasonal_climatology": (
        "month n n_years mean_value sd_value",
        "measure = 'do_mgl'",
        [(7, 3, 2, 7.0, math.sqrt(7)), (7, 1, 1, 2.0, N)],
    ),
    "monthly_anomalies": (
        "month_start norm anomaly",
        "measure = 'do_mgl' AND stn_id = 'A'",
        [(july(1), 7.5, -1.5), (july(1, 2020), 7.5, 1.5)],
    ),
    "rolling_gauge_means": (
        "mean_7 n_7 mean_30 n_30",
        "parm_cd = '00300'",
        [(2.0, 1, 2.0, 1), (3.0, 2, 3.0, 2), (3.0, 1, 3.0, 3)],
    ),
    "low_oxygen_episodes": (
        "begin_date n_days min_do mean_do",
        "true",
        [(july(3), 2, 2.0, 3.0), (july(13), 1, 3.0, 3.0)],
    ),
    "low_oxygen_low_ph_days": (
        "stn_id year n_days n_both",
        "true",
        [("A", 2019, 1, 1)],
    ),
    "surface_bottom_differences": ("station difference", "true", [("C.1", 6.5)]),
    # The 4 July gauge reading matches observations on 4 and 11 July, but not on 12 July.
    "nearest_gauge_readings": (
        "row_id distance_m gauge_date gauge_do",
        "true",
        [(1, 2 * STEP_METRES, july(4), 4.0), (4, STEP_METRES, july(4), 4.0)],
    ),
    # Inverse-square weighting: station B is half as far away as A, so it has 4x the weight.
    "hand_site_conditions": (
        "stn_id n_stations distance_m est_temp est_do",
        "true",
        [("H", 2, STEP_METRES, 20.0, (4 * 2.5 + 7) / 5)],
    ),
    "provider_agreement": (
        "*",
        "true",
        [
            ("WQP", "ridoh", "do_mgl", *group, 1, 1, 4.0, 4.0)
            for group in [("WQP", "A"), (N, N)]
        ],
    ),
}


def write_inputs(folder, inputs):
    for table in TABLES:
        columns = [name for name in table.schema if name != "row_id"]
        write_table(
            folder,
            table,
            [dict(zip(columns, row)) for row in inputs.get(table.name, [])],
        )
    return str(folder)


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("worked"), INPUTS)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_output_matches_hand_calculated_rows(spark, data, name):
    columns, condition, expected = EXAMPLES[name]
    assert_rows(
        JOBS[name](spark, data).where(condition).select(*columns.split()), expected
    )


def test_named_site_series_accepts_custom_stations(spark, data):
    series = JOBS["named_site_series"](
        spark, data, areas=[], stations=["C.1", "c.1", "C.1"]
    )
    assert_rows(series.select("series", "value"), [("Mid", 8.0), ("Mid", 9.0)])


def test_overall_provider_agreement_weights_matches_equally(spark, tmp_path):
    # (station, month, salinity from provider x, salinity from provider y)
    monthly_salinity = [
        ("1", 1, 31, 30),
        ("1", 2, 30, 33),
        ("2", 1, 35, 30),
        ("2", 2, 30, N),
    ]
    inputs = {
        schemas.PROVIDER_STATIONS.name: [
            (c, s, N, N, int(s), 0) for c in "xy" for s in "12"
        ],
        schemas.OBSERVATION_ARCHIVE.name: [
            (station, N, N, N, N, N, salinity, N, N, N, coalition, date(2019, month, 1))
            for station, month, *readings in monthly_salinity
            for coalition, salinity in zip("xy", readings)
        ],
    }
    result_df = JOBS["provider_agreement"](spark, write_inputs(tmp_path, inputs))
    assert_rows(
        result_df.select(
            "group_stn_id", "n_matches", "n_places", "bias", "rms_difference"
        ),
        [
            ("1", 2, 1, -1.0, 5**0.5),
            ("2", 1, 1, 5.0, 5.0),
            (N, 3, 2, 1.0, (35 / 3) ** 0.5),
        ],
    )
