"""Small test tables in which nearly every value is an edge case.

All values are synthetic, and many are deliberately malformed. Rows are sampled from small value
pools to produce key collisions, duplicate rows and every combination of missing-value types.
"""

from __future__ import annotations

import csv
import io
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from brackish import schemas, study
from tests.helpers import write_table

MISSING = [None, "", "NA"]
NOT_FINITE = [None, math.nan, math.inf, -math.inf]

IDS = [
    "A1",
    "A1",
    "A1",
    "A1",
    "a1",
    "A1 ",
    "B2",
    "C3",
    "D4",
    "É5",
    "𝒳6",
    "～7",
    *MISSING,
]
NAMES = [
    *("Cove", " Cove ", "Tab\tInlet", 'Buoy "C"', '"'),
    *("Two\nlines", "Two\r\nlines", "Lone\rreturn"),
    *("Étang, north", "back\\slash\\", "#first", "null", " ", *MISSING),
]
NUMBER_TEXTS = [
    *(
        "7",
        "7.",
        ".5",
        " 7.5 ",
        "+3.25",
        "-0",
        "1e2",
        "2E-3",
        "20.125",
        "1e999",
        "<0.1",
        "68F",
    ),
    *("7,5", "NaN", "Inf", "7d", "0x10", "7\n", "\t7", "٧", ".", "1e", "1_0", *MISSING),
]
YMD_TEXTS = [
    *(
        "2019-07-04",
        "2019-07-04",
        "2019-7-4",
        " 2019-07-04T09:00",
        "2019-03-10",
        "1992-01-01",
    ),
    *(
        "2020-02-29",
        "2019-02-29",
        "2019-07-041",
        "19-07-04",
        "7/4/2019",
        "2019-13-01",
        *MISSING,
    ),
]
MDY_TEXTS = [
    *(
        "7/4/2019",
        "7/4/2019",
        "07/04/2019",
        " 7/4/2019 0:00",
        "3/10/2019",
        "12/30/2011\nx",
    ),
    *(
        "2/30/2019",
        "7/4/19",
        "7-4-69",
        "7.4.68",
        "7 – 4 – 2019",
        "7/4/201",
        "7/4/20190",
        "unknown",
    ),
    *("10/10/1582", *MISSING),
]
TIME_TEXTS = [
    *(
        "09:00:00",
        "09:00:00",
        "9:0:1",
        "02:30:00",
        " 23:59:59 EST",
        "24:00:00",
        "24:00",
        "6:05",
    ),
    *(
        "24:00:01",
        "24:01",
        "25:00:00",
        "9:60:00",
        "9:00:60",
        "9:00:001",
        "noon",
        *MISSING,
    ),
]
READINGS = [
    0.0,
    -0.0,
    -1.125,
    4.99,
    5.0,
    7.5,
    7.49,
    20.0,
    20.25,
    0.00001,
    12345678.9,
    *NOT_FINITE,
]
LATITUDES = [41.0, 41.0, 41.0004, 41.03, 0.0, 90.0, -89.99, 90.5, *NOT_FINITE]
LONGITUDES = [-71.0, -71.0, -71.0007, -71.02, 180.0, -179.9995, 181.0, *NOT_FINITE]
QC = [None] * 12 + [*range(0, 14)]
DAYS = [date(2019, 12, 24) + timedelta(days) for days in range(11)]
TIMESTAMPS = [
    *(
        datetime(1992, 1, 2),
        datetime(1992, 1, 1, 23, 59, 59, 999999),
        datetime(2020, 1, 2),
    ),
    *(
        datetime(2020, 1, 2, 0, 0, 1),
        datetime(2019, 3, 10, 2, 30),
        datetime(2019, 7, 1),
    ),
    *(datetime(2019, 6, 30, 23, 59, 59, 120000), datetime(1500, 3, 1, 12), None),
]
GAUGES = ["01", "01", "02", "03", "04", "05"]
CODES = [*study.DICTIONARY_PARAMETERS, "300"]

_CHOICES = {
    schemas.WQP_RESULTS.name: {
        "source_file": ["WQP_1.csv", "WQP_2.csv"],
        "received_at": [datetime(2022, 1, 1), datetime(2022, 2, 1)],
        "monitoring_location_identifier": IDS,
        "characteristic_name": [
            *study.WQP_CHARACTERISTICS * 2,
            "Temperature, air",
            "PH",
            *MISSING,
        ],
        "activity_start_date": YMD_TEXTS,
        "activity_start_time": TIME_TEXTS,
        "result_measure_value": NUMBER_TEXTS,
        "measure_unit_code": [*["mg/l"] * 8, "Deg F", *study.REJECTED_UNITS, *MISSING],
        "parameter_cd": [*CODES, *MISSING],
        "result_comment": ["see\tnotes", *MISSING],
    },
    schemas.WQP_SITES.name: {
        "monitoring_location_identifier": [*IDS[3:], "unused"],
        "monitoring_location_name": NAMES,
        "county_name": NAMES,
        "lat": LATITUDES,
        "lon": LONGITUDES,
        "statecode": ["US:44", "US:09", "US:09", "US:9", "US:51", None],
    },
    schemas.BUZZARDS_SAMPLES.name: {
        "stn_id": IDS,
        "samp_date": MDY_TEXTS,
        "samp_time": TIME_TEXTS,
        **dict.fromkeys(["temp_c", "do_mgl", "ph", "sal_field", "totdep_m"], READINGS),
        **dict.fromkeys(["temp_qc", "sal_qc", "do_qc", "ph_qc", "time_qc"], QC),
    },
    schemas.CHESAPEAKE_RESULTS.name: {
        "station": IDS,
        "sample_date": MDY_TEXTS,
        "sample_time": TIME_TEXTS,
        "layer": ["S ", "S ", "S ", "B ", "B ", "S", "s ", *MISSING],
        "parameter_name": [*study.CHESAPEAKE_MEASURES, "DO", "do", "SECCHI", *MISSING],
        "measure_value": READINGS,
        "total_depth": READINGS,
        "latitude": LATITUDES,
        "longitude": LONGITUDES,
    },
    schemas.RIDOH_RESULTS.name: {
        "ww_id": IDS,
        "date_of_sample": MDY_TEXTS,
        "sample_time": TIME_TEXTS,
        "parameter_label": [
            *("Temperature - probe - 00011", "Oxygen - 00300", "00300", "pH - - 00400"),
            *("Salinity\n - 00480", "pH - 00400 ", "pH -00400", "Wind - ", *MISSING),
        ],
        "concentration": NUMBER_TEXTS,
        "qualifier_code": [*"NUIVZJu", "U ", *MISSING * 3],
        "sample_comment": ["pH pen broken", "boat broken", "calm", *MISSING],
    },
    schemas.PROVIDER_STATIONS.name: {
        "coalition": [*study.PROVIDERS, "other"],
        "station_id": [*IDS[3:], "unused"],
        "site_name": NAMES,
        "town": NAMES,
        "latitude": LATITUDES,
        "longitude": LONGITUDES,
    },
    schemas.OBSERVATION_ARCHIVE.name: {
        "stn_id": [*IDS * 20, *(f"S{number}" for number in range(200))],
        "location_name": NAMES,
        "town": NAMES,
        **dict.fromkeys(["temp_c", "do_mgl", "ph", "sal", "depth_m"], READINGS),
        "lat": LATITUDES,
        "lon": LONGITUDES,
        "coalition": [*study.PROVIDERS, "other"],
        "obs_date": [
            *DAYS,
            date(2019, 7, 4),
            date(2019, 10, 2),
            date(2011, 12, 30),
            None,
        ],
        "obs_ts": TIMESTAMPS,
    },
    schemas.NWIS_CATALOG.name: {
        "site_no": [*GAUGES[:-1], "06"],
        "station_nm": NAMES,
        "parm_cd": [*study.GAUGE_PARAMETERS * 2, "00060", *MISSING],
        "stat_cd": ["00003", *MISSING],
        "data_type_cd": ["dv", "dv", "dv", "uv"],
        "huc": [*study.WATERSHEDS[:4], "1080205", None],
        "loc_web_ds": NAMES,
        "begin_date": [date(1990, 1, 1), date(2000, 1, 1), None],
        "end_date": [date(2018, 12, 31), date(2019, 1, 1), date(2022, 1, 1), None],
        "dec_lat_va": LATITUDES,
        "dec_long_va": LONGITUDES,
    },
    schemas.NWIS_DAILY.name: {
        "site_no": GAUGES,
        "value_date": [*DAYS, date(1991, 12, 31), date(1992, 1, 1), date(2019, 11, 28)],
        "parm_cd": [*CODES, "00300", "00300"],
        "stat_cd": ["00001", "00002", "00003", "00003", "00003", "00008"],
        "daily_value": READINGS,
        "approval_cd": ["A", "P", *MISSING],
        "retrieved_at": [datetime(2020, 3, 8, 2, 30), datetime(2020, 3, 8, 3, 15)],
    },
    schemas.FACILITY_SNAPSHOTS.name: {
        "snapshot_date": [date(2022, 8, 1), date(2022, 8, 8), date(2022, 8, 22)],
        "pgm_sys_id": [*IDS * 5, *(f"P{number}" for number in range(100))],
        "primary_name": [
            *[f"X\t{study.FACILITY_PHRASE}"] * 6,
            study.FACILITY_PHRASE.lower(),
            None,
        ],
        "location_address": NAMES,
        "state_code": ["MA", "MA", "PA", "RI", "ma", None],
        "latitude": LATITUDES,
        "longitude": LONGITUDES,
        "facility_url": ["https://permits.example/1?a=b&c", *MISSING],
    },
}
_SIZES = {
    schemas.WQP_SITES.name: 24,
    schemas.PROVIDER_STATIONS.name: 60,
    "nwis_catalog": 80,
}


def write_edge_case_tables(
    output_dir: Path, tables: tuple[schemas.Table, ...], seed: int = 1
) -> None:
    rng = random.Random(seed)
    prebuilt_rows = {
        "parameter_dictionary": _make_parameter_dictionary(),
        "landed_files": _make_landed_files(rng),
    }
    for table in tables:
        rows = prebuilt_rows.get(table.name)
        if rows is None:
            choices, num_rows = _CHOICES[table.name], _SIZES.get(table.name, 1200)
            rows = [
                {c: rng.choice(pool) for c, pool in choices.items()}
                for _ in range(num_rows)
            ]
            rows += rng.choices(rows, k=num_rows // 10)
        write_table(output_dir, table, rows)


def _make_parameter_dictionary() -> list[dict]:
    names = [
        "OXYGEN, dissolved",
        "Oxygène",
        "Salinity and temperature",
        "ſalinity",
        *MISSING,
    ]
    return [
        {"parameter_cd": code, "parameter_nm": name}
        for code, name in zip(CODES[::-1], names)
    ]


def _make_landed_files(rng: random.Random) -> list[dict]:
    contents = {
        "WQP_none.csv": None,
        "WQP_empty.csv": "",
        "WQP_blank.csv": "\ufeff\r\n\n",
    }
    contents |= {"wqp_stray.csv": "a,b\n1,2\n", "chesapeakeX1.txt": "a\nb\n"}
    contents["hand_sites_0.txt"] = None
    for index in range(1, 9):
        line_ending = rng.choice(["\n", "\r\n"])
        contents[f"a b+{index}_WQP[%].csv"] = _make_portal_file(rng, line_ending)
        chesapeake_pools = [
            IDS,
            MDY_TEXTS,
            TIME_TEXTS,
            ["S ", '"B'],
            ["DO", ""],
            *[NUMBER_TEXTS] * 6,
        ]
        contents[f"chesapeake_{index}.txt"] = _make_tab_delimited_file(
            rng, chesapeake_pools, line_ending
        )
        site_pools = [
            IDS,
            NAMES,
            *[NUMBER_TEXTS] * 7,
            ["manual", "WQP", "x"],
            YMD_TEXTS,
            YMD_TEXTS,
        ]
        counts = ["4", "007", "4.0", "-1", " 4", "9" * 30]
        contents[f"hand_sites_{index}.txt"] = _make_tab_delimited_file(
            rng, [*site_pools, counts, NAMES], line_ending
        )
    # File names that Spark's readers skip or cannot open, and duplicate names across subdirectories.
    for name in (
        "_WQP_1.csv",
        ".WQP",
        "2020/WQP.csv",
        "2021/WQP.csv",
        "_old/a=1/WQP 10:30%41.csv",
    ):
        contents[name] = _make_portal_file(rng, "\n")
    contents["WQP/notes.csv"] = contents["_WQP_1.csv"]
    for name in ("chesapeake_1.txt", "hand_sites_1.txt"):
        contents[f".b c/{name}"] = contents[name]
    landed_at = datetime(2022, 1, 1)
    return [
        {"file_name": name, "landed_at": landed_at, "body_text": text}
        for name, text in contents.items()
    ]


def _make_portal_file(rng: random.Random, line_ending: str) -> str:
    choices = _CHOICES[schemas.WQP_RESULTS.name]
    columns = [
        (schemas.WQP_RESULTS.headers[c], choices[c])
        for c in schemas.WQP_RESULTS.required
    ]
    columns += [
        ("Note, (free)", NAMES),
        ("CharacteristicName", NAMES),
        ("resultmeasurevalue", IDS),
    ]
    columns = rng.sample(columns, rng.randint(7, 9))
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
    writer = csv.writer(buffer, lineterminator=line_ending, quoting=quoting)
    writer.writerow(name.replace("/", rng.choice("/. ")) for name, _ in columns)
    for _ in range(40):
        record = [rng.choice(pool) for _, pool in columns] + ["extra"]
        writer.writerow(record[: rng.choice([0, 3, -1, -1, -1, -1, None])])
    return rng.choice(["", "\ufeff"]) + buffer.getvalue().removesuffix(
        rng.choice(["", line_ending])
    )


def _make_tab_delimited_file(
    rng: random.Random, pools: list[list], line_ending: str
) -> str:
    lines = []
    for _ in range(40):
        fields = [(rng.choice(pool) or "").replace("\n", "") for pool in pools]
        lines.append("\t".join(fields[: rng.choice([0, 1, 5, -2, -1, -1, None])]))
    return line_ending.join(lines)
