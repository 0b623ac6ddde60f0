"""Test the column, screening, join, pivot and ranking operators."""

import math

import pytest
from pyspark.sql.functions import lit

from brackish.operators import columns, screening
from brackish.operators.joins import null_safe_join
from brackish.operators.ranking import most_frequent_keys, first_per_key, top_n_per_key
from brackish.operators.reshape import pivot, pivot_first, pivot_sparse
from brackish.session import session_settings
from tests.helpers import assert_rows, final_plan, make_df, collect_rows


def test_require_columns_reports_all_missing_columns(spark):
    with pytest.raises(columns.MissingColumnsError, match="the input lacks .*: b, c"):
        columns.require_columns(
            make_df(spark, "A int", []), ["a", "b", "c"], "the input"
        )


def test_missing_values_become_null_regardless_of_column_name(spark):
    df = make_df(
        spark, "a.b string, x double, n int", [("NA", math.nan, 0), (" ", 1.0, None)]
    )
    assert collect_rows(columns.blank_to_null(df)) == [
        (None, None, 0),
        (" ", 1.0, None),
    ]
    assert columns.normalize_headers(df).columns == ["a_b", "x", "n"]


def test_conform_schema_orders_casts_and_fills_columns(spark):
    df = make_df(spark, "extra int, b int", [(0, 1)])
    schema = {"a": "date", "b": "double", "c": "string"}
    conformed_df = columns.conform_schema(df, schema, c=lit("tag"))
    assert conformed_df.dtypes == list(schema.items())
    assert collect_rows(conformed_df) == [(None, 1.0, "tag")]


def test_stack_unions_by_name_and_keeps_duplicates(spark):
    left_df = make_df(spark, "a int, b int", [(1, 2)])
    right_df = make_df(spark, "b int, a int", [(2, 1)])
    assert_rows(columns.stack([left_df, None, right_df]), [(1, 2), (1, 2)])
    assert_rows(
        columns.stack([left_df, right_df.drop("a")], fill_absent=True),
        [(1, 2), (None, 2)],
    )


def test_rows_are_accepted_or_rejected_with_first_failed_rule(spark):
    df = make_df(
        spark, "flag int, unit string", [(None, "mg"), (9, "%"), (1, None), (5, "%")]
    )
    rules = {
        "flag": screening.has_no_excluded_flags(["flag"], [9]),
        "unit": screening.is_valid_unit("unit", ["%"]),
    }
    assert_rows(screening.filter_accepted(df, rules), [(None, "mg")])
    expected = [(9, "%", "flag"), (1, None, "unit"), (5, "%", "unit")]
    assert_rows(screening.filter_rejected(df, rules), expected)


def test_null_safe_join_matches_nulls_fans_out_and_suffixes_columns(spark):
    df = make_df(spark, "id string, lat int", [(None, 1), ("", 2), ("twice", 3)])
    lookup_df = make_df(
        spark, "station string, lat int", [(None, 10), ("twice", 30), ("twice", 31)]
    )
    joined_df = null_safe_join(df, lookup_df, {"id": "station"})
    assert joined_df.columns == ["id", "lat_x", "lat_y"]
    assert_rows(
        joined_df, [(None, 1, 10), ("", 2, None), ("twice", 3, 30), ("twice", 3, 31)]
    )
    assert_rows(null_safe_join(df, lookup_df, {"id": "station"}, "anti"), [("", 2)])


def test_null_safe_join_uses_skew_join_against_own_aggregate(spark):
    skew_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, NULL, id % 997) key", "hash(id)"
    )
    with session_settings(spark, skew_settings):
        assert "skew=true" in final_plan(
            null_safe_join(df, df.groupBy("key").count(), "key")
        )


def test_pivots(spark):
    df = make_df(
        spark,
        "key int, place int, name string, value double",
        [(1, 3, "t", 20.0), (1, 2, "t", 22.0), (1, 1, "t", None), (2, 4, "zinc", 1.0)],
    )
    column_map = {"t": "TEMP", "never": "SAL"}
    assert_rows(
        pivot(df, ["key"], "name", "value", column_map),
        [(1, 21.0, None), (2, None, None)],
    )
    first_values_df = pivot_first(
        df.where("place > 1"), ["key"], "name", "value", column_map, "place"
    )
    assert_rows(first_values_df, [(1, 22.0, None), (2, None, None)])
    sparse_df = df.select(*pivot_sparse("name", "value", column_map))
    assert_rows(sparse_df, [(20.0, None), (22.0, None), (None, None), (None, None)])


def test_most_frequent_keys_breaks_ties_by_key_and_skips_nulls(spark):
    df = make_df(spark, "key string", [(key,) for key in [*"BBBAAACCCCC", *[None] * 9]])
    assert collect_rows(most_frequent_keys(df, "key", 2)) == [("C", 5), ("A", 3)]


def test_first_per_key_applies_partial_limit_before_shuffle(spark):
    df = spark.range(0, 100, 1, 4).selectExpr("id % 2 AS key", "100 - id AS row_id")
    first_rows_df = first_per_key(df, ["key"])
    assert_rows(first_rows_df, [(0, 2), (1, 1)])
    assert "row_number(), 1, Partial" in final_plan(first_rows_df)


def test_top_n_per_key_handles_large_n_in_two_stages(spark):
    df = spark.range(5000).selectExpr("0 AS key", "id")
    top_n_df = top_n_per_key(df, ["key"], ["id"], 1500)
    assert_rows(top_n_df, [(0, i, i + 1) for i in range(1500)])
