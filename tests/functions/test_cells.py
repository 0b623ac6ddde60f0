"""Cell parsing tests with hand-computed expected values. Malformed inputs are synthetic."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from brackish.functions import cells, dates, text
from brackish.session import session_settings
from tests.helpers import make_df, collect_rows


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, request):
    """Assert that a function maps each key of `cases` to its value, with ANSI mode on and off."""

    def assert_cases(column_fn, cases, data_type="string"):
        input_df = make_df(spark, f"cell {data_type}", [(cell,) for cell in cases])
        results = [row[0] for row in collect_rows(input_df.select(column_fn("cell")))]
        assert dict(zip(cases, results)) == cases

    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_cases


def test_to_text_converts_only_empty_string_and_na_to_null(check):
    check(
        cells.to_text,
        {"": None, "NA": None, None: None, "na": "na", " ": " ", "NA ": "NA "},
    )


def test_to_text_casts_integers_to_strings(check):
    check(cells.to_text, {7: "7", None: None}, "int")


def test_non_finite_numbers_become_null(check):
    check(
        cells.finite,
        {1.5: 1.5, math.nan: None, math.inf: None, -math.inf: None},
        "double",
    )


def test_to_number_parses_strictly(check):
    valid_cases = {" 7.5 ": 7.5, "1e2": 100.0, "7.": 7.0, "-.5": -0.5, "+1E-2": 0.01}
    invalid_inputs = [
        "<0.1",
        "68F",
        "7d",
        "NaN",
        "Infinity",
        "7,5",
        "1e999",
        "7\n",
        "٧",
        ".",
        "",
    ]
    check(cells.to_number, valid_cases | dict.fromkeys(invalid_inputs))


def test_to_count_accepts_only_digits(check):
    check(
        cells.to_count, {"007": 7, "4.0": None, "-4": None, " 4": None, "9" * 20: None}
    )


def test_parse_date_ignores_suffix_unless_it_starts_with_a_digit(check):
    day = date(2019, 7, 4)
    check(
        lambda cell: dates.parse_date(cell, dates.MDY),
        {"7/4/2019 0:00": day, " 07/04/2019": day, "7/4/2019\nx": day}
        | dict.fromkeys(
            ["2/30/2019", "7/4/20190", "7/4/19", "x7/4/2019", "1/1/0000", "--", None]
        ),
    )
    check(
        lambda cell: dates.parse_date(cell, dates.YMD),
        {"2019-7-4T09": day, "2019-07-041": None, "2019-07": None, "2019-02-29": None},
    )


def test_parse_date_lenient_accepts_other_separators_and_two_digit_years(check):
    check(
        dates.parse_date_lenient,
        {
            "7-4-68": date(2068, 7, 4),
            "7.4.69": date(1969, 7, 4),
            "2 – 29 – 00 noon": date(2000, 2, 29),
            "7/4/0069": date(69, 7, 4),
            "7/4/201": None,
            "7x4x2019": None,
            "2019-07-04": None,
        },
    )


def test_parse_time_of_day_validates_format_fields(check):
    check(
        lambda cell: dates.parse_time_of_day(cell, dates.HM),
        {
            "6:05": 21_900,
            "6:05:59": 21_900,
            "24:00": 86_400,
            "24:01": None,
            "6:050": None,
        },
    )
    check(
        lambda cell: dates.parse_time_of_day(cell, dates.HMS),
        {
            " 1:2:3 EST": 3723,
            "24:00:00": 86_400,
            "6:05": None,
            "1:60:00": None,
            "25:00:00": None,
        },
    )


def test_timestamps_are_timezone_naive(check):
    check(
        lambda cell: dates.sample_time(lit("2019-03-10"), dates.YMD, cell, dates.HM)[1],
        {
            "2:30": datetime(2019, 3, 10, 2, 30),
            "24:00": datetime(2019, 3, 11),
            None: None,
        },
    )


def test_parse_date_rejects_unsupported_formats(spark):
    with pytest.raises(ValueError, match="d/m/y"):
        dates.parse_date("cell", "d/m/y")


def test_parses_spreadsheet_serial_dates_and_times(check):
    check(
        lambda cell: dates.parse_spreadsheet_time(col(cell), lit(0.0))[0],
        {43650.0: date(2019, 7, 4), 43650.9: date(2019, 7, 4), 1e300: None, -1e7: None},
        "double",
    )
    check(
        lambda cell: dates.parse_spreadsheet_time(lit(43650.0), col(cell))[1],
        {
            0.3055555555: datetime(2019, 7, 4, 7, 20),
            1.0: datetime(2019, 7, 5),
            1e30: None,
        }
        | {40000.25: datetime(2019, 7, 4, 6), -0.25: None},
        "double",
    )


def test_extracts_label_components(check):
    check(
        text.first_word,
        {"Dissolved oxygen (DO)": "Dissolved", "1,2-Dichloro x": "1,2-Dichloro"},
    )
    check(text.before_comma, {"Temperature, water, top": "Temperature", "pH": "pH"})
    check(
        text.label_prefix,
        {"A - B - 00300": "A", "Count -77030": "Count", "Wind": "Wind"},
    )
    check(
        text.code_suffix,
        {"A - B - 00300": "00300", "A - - 1": "1", "Count -7": "Count -7"},
    )
    check(lambda cell: text.strip_token(cell, "US:"), {"US:09": "09", "09": "09"})


def test_formats_numbers_without_padding_or_exponent(check):
    cases = {
        20.0: "20",
        100.0: "100",
        7.5: "7.5",
        -0.0: "0",
        1e-5: "0.00001",
        None: None,
    }
    check(
        text.plain_decimal,
        cases | {-1.25e7: "-12500000", 1e30: "1" + "0" * 30},
        "double",
    )


def test_concat_with_spaces_formats_null_as_na(check):
    check(
        lambda cell: text.concat_with_spaces("n: ", col(cell)),
        {3: "n:  3", None: "n:  NA"},
        "int",
    )
