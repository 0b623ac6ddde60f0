"""Test clustered tables for data skipping and bucketed tables for shuffle-free merges."""

import random
import re
from datetime import date, timedelta

import pytest

from brackish import schemas
from brackish.operators import skew
from brackish.plans.catalog import extracts
from brackish.plans.catalog.extracts import gauge_period_values, station_period_extracts
from brackish.plans.curation.archive import merge_observations, read_archive
from brackish.session import session_settings
from brackish.sources import clustered
from brackish.sources.bucketed import Bucketed, BucketedTable
from brackish.sources.datasets import Output
from brackish.sources.listing import FileSet
from brackish.sql_specs import load_sql_spec
from tests import helpers
from tests.helpers import (
    assert_rows,
    final_plan,
    make_df,
    measured,
    query_duckdb,
    collect_rows,
    write_table,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
REQUEST = "stn_id string, first_day date, last_day date"


@pytest.fixture(scope="module")
def large_store(spark, tmp_path_factory):
    """Build a skewed, clustered table of 600,000 rows spanning thirty years.

    One hot station has a third of the rows, while most stations have only one or two.
    """
    folder = tmp_path_factory.mktemp("store")
    df = spark.range(600_000).selectExpr(
        "id",
        "array('hot', string(id % 100), sha(string(id)))[int(id % 3)] AS stn_id",
        "DATE '1990-01-01' + int(pmod(xxhash64(id), 10950)) AS date",
    )
    store = clustered.ClusteredTable(
        spark, str(folder), "stn_id", "date", rows_per_file=100_000
    )
    store.write(df)
    return store, df, folder


@pytest.mark.parametrize("station", ["hot", "42", "absent"])
def test_station_year_extract_scans_small_fraction_of_rows(spark, large_store, station):
    store, df, _ = large_store
    request_df = make_df(
        spark, REQUEST, [(station, date(2005, 1, 1), date(2005, 12, 31))]
    )
    extract_df = store.extract(request_df)
    with measured(spark) as metrics:
        actual = collect_rows(extract_df.select(*df.columns))
    assert_rows(
        actual, collect_rows(df.where(f"stn_id = '{station}' AND year(date) = 2005"))
    )
    assert metrics["rows_read"] < 0.02 * 600_000


def test_row_groups_without_dictionary_encoding_have_bloom_filter(large_store):
    *_, folder = large_store
    metadata_query = f"""SELECT bloom_filter_offset IS NOT NULL, encodings LIKE '%DICTIONARY%'
        FROM parquet_metadata('{folder}/rows/*/*.parquet') WHERE path_in_schema = 'stn_id'"""
    filter_flags = collect_rows(query_duckdb(str(folder), metadata_query))
    assert all(map(any, filter_flags)) and any(
        has_bloom for has_bloom, _ in filter_flags
    )


@pytest.mark.parametrize("named_keys", [0, 500])
def test_station_extracts_match_sql_spec(
    spark, data_dir, tmp_path, monkeypatch, named_keys
):
    monkeypatch.setattr(clustered, "_NAMED_KEYS", named_keys)
    archive = query_duckdb(data_dir, "FROM observation_archive").to_pylist()
    rng, requests = random.Random(6), [
        ("NA", date.min, date.max),
        (None, date.min, date.max),
    ]
    for row in rng.sample(archive, min(len(archive), 60)):
        day = row["obs_date"]
        span = timedelta(rng.choice([-1, 0, 40, 4000]))
        requests += [
            (row["stn_id"], day, day and min(day, date(9000, 1, 1)) + span)
        ] * 2
    requests.append((requests[-1][0], date.min, date.max))
    write_table(tmp_path, schemas.OBSERVATION_ARCHIVE, archive)
    table = schemas.STATION_REQUESTS
    write_table(
        tmp_path, table, [dict(zip(table.schema, request)) for request in requests]
    )
    actual = station_period_extracts(spark, str(tmp_path))
    helpers.assert_matches_sql(
        actual, str(tmp_path), load_sql_spec("requested_observations")
    )


def test_store_is_written_once_and_queryable_without_source_data(
    spark, small_data, tmp_path
):
    (gauge, day), *_ = helpers.spec_rows(
        small_data, "gauge_daily_wide", "SELECT #1, #2 FROM spec"
    )
    expected_query = f"FROM spec WHERE site_no = '{gauge}' AND value_date = '{day}'"
    for data_dir in (small_data, small_data, str(tmp_path / "nothing")):
        values_df = gauge_period_values(
            spark, data_dir, str(tmp_path), [gauge], day, day
        )
        assert_rows(
            values_df, helpers.spec_rows(small_data, "gauge_daily_wide", expected_query)
        )
    assert len(list(tmp_path.glob("values_by_gauge/rows/v*"))) == 1


def test_sync_compacts_segments_and_handles_updates_and_deletes(
    spark, tmp_path, monkeypatch
):
    store = clustered.ClusteredTable(spark, str(tmp_path / "store"), "stn_id", "date")
    reads = []
    requests_df = make_df(
        spark, REQUEST, [(station, date.min, date.max) for station in "ABC"]
    )

    def write_and_sync(file_contents):
        helpers.write_files(tmp_path / "in", file_contents)
        input_files = FileSet.at(spark, str(tmp_path / "in"))

        def read_files(names):
            reads.append("".join(sorted(names)))
            lines_df = input_files.where(lambda entry: entry.name in names).scan("text")
            return lines_df.selectExpr("value AS stn_id", "DATE '2020-01-01' AS date")

        store.sync(input_files, read_files)

    def get_station_ids():
        return "".join(
            sorted(row.stn_id for row in store.extract(requests_df).collect())
        )

    for file_contents in (
        {"0": "A\n" * 9},
        {"1": "B\n"},
        {},
        {"2": "B\n"},
        {"3": "B\n"},
    ):
        write_and_sync(file_contents)
    assert reads == ["0", "1", "12", "3"] and get_station_ids() == "A" * 9 + "BBB"

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(store, "_publish", lambda segments: 1 / 0)
        write_and_sync({"1": "C\nC\n"})
    assert get_station_ids() == "A" * 9 + "BBB"
    write_and_sync({})
    assert reads[-1] == "123" and len(store.segments()) == 2

    (tmp_path / "in/0").unlink()
    write_and_sync({})
    assert len(reads) == 6 and get_station_ids() == "BBCC"


def test_new_archive_file_is_ingested_incrementally(spark, small_data, tmp_path):
    archive = spark.read.parquet(f"{small_data}/observation_archive.parquet")
    requests = archive.selectExpr(
        "stn_id", "obs_date - 9 AS first_day", "obs_date AS last_day"
    )
    requests.write.parquet(str(tmp_path / "station_requests.parquet"))
    for batch_filter in ("row_id % 20 != 0", "row_id % 20 = 0"):
        batch_df = archive.where(batch_filter).coalesce(1)
        batch_df.write.parquet(str(tmp_path / "observation_archive.parquet"), "append")
        actual = station_period_extracts(spark, str(tmp_path), str(tmp_path / "out"))
        helpers.assert_matches_sql(
            actual, str(tmp_path), load_sql_spec("requested_observations")
        )
        latest_segment = Output(spark, str(tmp_path / "out")).dataset(
            "archive_by_station/rows"
        )
        assert latest_segment.count() == batch_df.count()


def test_text_archive_is_fully_reloaded_when_row_ids_shift(spark, tmp_path):
    header = "\t".join(schemas.OBSERVATION)
    for name, body in {"b.tsv": "\nB" * 500, "a.tsv": "\nA"}.items():
        helpers.write_files(tmp_path / "observation_archive.tsv", {name: header + body})
        store = extracts.load_archive_store(
            Output(spark, str(tmp_path / "out")), str(tmp_path)
        )
    assert_rows(store.read(), collect_rows(read_archive(spark, str(tmp_path))))


def get_downstream_operators(plan, marker):
    """Return the plan lines of all operators downstream of the first one containing `marker`."""
    lines = plan[: plan.index(marker)].splitlines()
    depth, operators = len(lines[-1]), []
    for line in reversed(lines):
        if (indent := re.match(r"[ :+-]*", line).end()) < depth:
            depth = indent
            operators.append(line)
    return "\n".join(operators)


def test_merge_does_not_shuffle_bucketed_archive(spark, small_data):
    with session_settings(spark, NO_BROADCAST):
        plan = final_plan(merge_observations(spark, small_data))
    downstream = get_downstream_operators(plan, "Bucketed: true")
    assert "LeftAnti" in downstream and "Exchange" not in downstream
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


@pytest.mark.parametrize("max_changes", [2, 32])
def test_upsert_handles_null_and_skewed_keys(spark, tmp_path, max_changes):
    skewed = [(key, None, n) for key in ("hot", "stays") for n in range(1500)]
    edge_cases = [
        (None, "a", 1),
        ("a", None, 1),
        ("-", "a", 1),
        ("", "a", 1),
        (None, None, 1),
    ]
    batches = [
        skewed + edge_cases,
        [(None, "a", 2), ("hot", None, 2)],
        [],
        [(None, None, 3)] * 2,
    ]
    table = BucketedTable(
        spark, str(tmp_path / "it's"), Bucketed(("a", "b"), 3, 1000), max_changes
    )
    with session_settings(spark, NO_BROADCAST):
        for rows in batches:
            table.upsert(make_df(spark, "a string, b string, n int", rows))
        assert_rows(
            table.read(), [*skewed[1500:], *edge_cases[1:4], *batches[1], *batches[3]]
        )
        assert "Exchange" not in get_downstream_operators(
            final_plan(table.read()), "Bucketed: true"
        )
    assert len(list(tmp_path.glob("*/v000001*/crowded_key=true/*.parquet"))) == 3


def test_store_with_single_key_and_date_is_sorted_in_bounded_chunks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "_MOST_SORTED", 1000)
    store = clustered.ClusteredTable(spark, str(tmp_path), "stn_id", "date")
    day = date(2020, 1, 1)
    store.write(
        spark.range(6000).selectExpr("id", "'A' AS stn_id", f"DATE '{day}' AS date")
    )
    query = f"SELECT max(num_rows) FROM parquet_file_metadata('{tmp_path}/rows/*/*.parquet')"
    assert collect_rows(query_duckdb(str(tmp_path), query))[0][0] < 1500
    extract_df = store.extract(make_df(spark, REQUEST, [("A", day, day)] * 2))
    assert_rows(extract_df.select("id"), zip(range(6000)))


def test_requests_spanning_many_months_are_not_broadcast(spark, large_store):
    store, df, _ = large_store
    periods = [(date(1990, 1, day), date.max) for day in range(1, 5)]
    requests = make_df(
        spark, REQUEST, [(str(n), *period) for n in range(100) for period in periods]
    )
    result_df = store.extract(requests).groupBy("stn_id", "first_day").sum("id")
    assert "Broadcast" not in final_plan(result_df)
    expected_df = df.join(requests, "stn_id").where("date >= first_day")
    assert_rows(
        result_df, collect_rows(expected_df.groupBy("stn_id", "first_day").sum("id"))
    )
