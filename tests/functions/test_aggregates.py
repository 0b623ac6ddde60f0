from datetime import date, datetime
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by, struct

from brackish.functions.aggregates import (
    ExactMean,
    mean_timestamp,
    nulls_last_sort_fields,
    ordered_concat,
)
from tests.helpers import make_df, collect_rows

MEAN = ExactMean("value")
# Include multiples of 0.005 because their means often produce rounding ties.
MILLIONTHS = st.integers(-(10**10), 10**10) | st.integers(-9000, 9000).map(
    lambda n: n * 5000
)


def rounded_means(spark, groups):
    rows = [(key, value) for key, values in enumerate(groups) for value in values]
    sum_exprs = [F.sum(term).alias(name) for name, term in MEAN.terms().items()]
    totals_df = (
        make_df(spark, "key int, value double", rows).groupBy("key").agg(*sum_exprs)
    )
    return [
        mean
        for _, mean in sorted(collect_rows(totals_df.select("key", MEAN.rounded(2))))
    ]


@settings(max_examples=10, deadline=None, derandomize=True)
@given(st.lists(st.lists(MILLIONTHS, min_size=1, max_size=4), min_size=30, max_size=60))
@example(
    [
        [20_000_000, 20_250_000],
        [20_135_000],
        [-20_125_000],
        [-15_000],
        [2_675_000],
        [-1],
    ]
)
def test_means_round_half_to_even_exactly(spark, groups):
    expected = [
        float(round(Fraction(sum(group), len(group) * 10**6), 2)) for group in groups
    ]
    assert (
        rounded_means(spark, [[n / 1e6 for n in group] for group in groups]) == expected
    )


def test_means_handle_nulls_and_extreme_values(spark):
    means = rounded_means(spark, [[None], [1e300, 3e300], [1e17, None], [0.0050004]])
    assert means == [None, pytest.approx(2e300), 1e17, 0.0]


def test_mean_rounding_stays_exact_for_a_trillion_rows(spark):
    row_count = 10**12
    sums = [
        (row_count, 20.0 * row_count, 125_000 * row_count + extra) for extra in (0, 1)
    ]
    totals_df = make_df(
        spark, "value_count bigint, value_units double, value_millionths bigint", sums
    )
    assert collect_rows(totals_df.select(MEAN.rounded(2))) == [(20.12,), (20.13,)]


def test_mean_timestamp_rounds_down_and_skips_nulls(spark):
    times_df = make_df(
        spark, "day date, s bigint", [(date(2019, 7, 4), s) for s in (1, 2, None)]
    )
    mean_df = times_df.groupBy("day").agg(mean_timestamp("day", "s")).drop("day")
    assert collect_rows(mean_df) == [(datetime(2019, 7, 4, 0, 0, 1),)]


def test_order_dependent_aggregates_respect_sort_keys(spark):
    rows = [(3, 2, "a"), (1, None, "c"), (2, 5, "b")]
    input_df = make_df(spark, "place int, rank int, code string", rows)
    result_df = input_df.repartition(3).agg(
        ordered_concat("code", "place"),
        min_by("code", struct(*nulls_last_sort_fields("rank"))),
    )
    assert collect_rows(result_df) == [("c, b, a", "a")]
