"""Test that files and string columns parse into the same records. All test data is synthetic."""

import gzip
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, length, posexplode

from brackish.functions.records import CSV_RECORDS, LINES, strip_byte_order_mark
from brackish.operators.columns import UnusableInputError
from brackish.session import session_settings
from brackish.sources import text_files
from brackish.sources.landing import LandedTable, LandingFolder
from brackish.sources.listing import FileSet
from tests.helpers import assert_rows, make_df, measured, collect_rows, write_files

CSV_FRAGMENTS = ['"', '"', '""', ",", ",", "a", " ", "\n", "\n", "\r\n", "\r", "﻿", "é"]
BODIES = {
    "noise.csv": "".join(random.Random(8).choices(CSV_FRAGMENTS, k=20_000)) + "end",
    "long.csv": 'id,note\n1,"' + "a line\r\n\n" * 2000 + '"\n2,6" pipe\n\n3,x\n',
    # Ambiguous quote state: no line on its own shows whether it starts inside a quoted field.
    "undecided.csv": "id,note,n\n" + '1,"ends in a break\n",2\n' * 700,
    "late.csv": "\n" * 5000 + '"id\n",note\n1,2',
}


def read(spark, folder):
    return text_files.read_records(FileSet.at(spark, str(folder)), separator=",")


@pytest.fixture(scope="module")
def expected(spark):
    df = make_df(spark, "name string, body string", BODIES.items())
    records = posexplode(CSV_RECORDS.split(strip_byte_order_mark("body")))
    return [
        (name, pos + 1, text)
        for name, pos, text in collect_rows(df.select("name", records))
    ]


def test_quoted_newlines_and_unescaped_quotes_are_preserved_across_input_splits(
    spark, tmp_path, monkeypatch, expected
):
    write_files(tmp_path, BODIES)
    dfs, materialize = [], text_files.materialize
    monkeypatch.setattr(
        text_files, "materialize", lambda df: dfs.append(df) or materialize(df)
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        records_df, headers_df = read(spark, tmp_path)
        assert dfs[0].rdd.getNumPartitions() > 15
    assert_rows(records_df, expected)
    counts = {name: pos for name, pos, _ in sorted(expected)}
    assert_rows(
        headers_df,
        [(name, text, counts[name]) for name, pos, text in expected if pos == 1],
    )


def test_unsplittable_file_is_read_in_chunks(spark, tmp_path, monkeypatch, expected):
    write_files(
        tmp_path,
        {f"{n}.gz": gzip.compress(body.encode()) for n, body in BODIES.items()},
    )
    monkeypatch.setattr(text_files, "STRETCH_BYTES", 10_000)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        records_df, _ = read(spark, tmp_path)
    assert_rows(records_df, [(f"{name}.gz", *record) for name, *record in expected])


def test_shuffle_size_scales_with_split_count_not_line_count(spark, tmp_path):
    def measure_shuffle_bytes(n_records):
        rng = random.Random(3)
        folder = tmp_path / str(n_records)
        body = "".join(
            f'{n},"{rng.random()}\n{rng.random()}"\n' for n in range(1, n_records + 1)
        )
        write_files(folder, {"a.csv": body})
        eight_splits_conf = {
            "spark.sql.files.maxPartitionBytes": str(len(body) // 8 + 1)
        }
        with measured(spark) as metrics:
            with session_settings(spark, eight_splits_conf):
                records_df, _ = read(spark, folder)
            assert (
                records_df.where("startswith(record, record_no || ',')").count()
                == n_records
            )
        return metrics["bytes_shuffled"]

    assert measure_shuffle_bytes(100_000) < min(2 * measure_shuffle_bytes(2000), 50_000)


def test_oversized_record_from_unclosed_quote_raises_with_file_name(
    spark, tmp_path, monkeypatch
):
    write_files(tmp_path, {"open.csv": 'id,note\n1,"' + "never closed\n" * 500})
    monkeypatch.setattr(text_files, "MAX_RECORD_BYTES", 5000)
    with pytest.raises(UnusableInputError, match="record 2 of open.csv"):
        read(spark, tmp_path)


@pytest.mark.parametrize("layout", [LINES, CSV_RECORDS], ids=["lines", "csv"])
@pytest.mark.parametrize("slice_bytes", [61, 1000])
def test_slices_preserve_record_boundaries_and_offsets(spark, layout, slice_bytes):
    text_df = make_df(spark, "name string, body string", BODIES.items())
    binary_df = text_df.withColumn("content", col("body").cast("binary"))
    slices_df = binary_df.select("name", inline(layout.slices("content", slice_bytes)))
    records_df = slices_df.select("*", posexplode(layout.split("text")))
    expected_df = text_df.select("name", posexplode(layout.split("body")))
    assert_rows(
        records_df.selectExpr("name", "earlier + pos", "col"), collect_rows(expected_df)
    )
    uniform_slices_df = slices_df.where("name = 'undecided.csv'")
    assert uniform_slices_df.agg(F.max(length("text"))).first()[0] < slice_bytes + 25


def test_keeps_whitespace_only_records_and_strips_only_trailing_cr(spark, tmp_path):
    body = '﻿Id,Unit\r\nA,x\r\n  \r\n\r\n"B\r","y\r"\r\n'
    (tmp_path / "a.csv").write_bytes(body.encode())
    table = LandedTable(
        make_df(spark, "file_name string, body_text string", [("a.csv", body)])
    )
    expected = [
        ("a.csv", 1, "A", "x"),
        ("a.csv", 2, "  ", None),
        ("a.csv", 3, "B\r", "y\r"),
    ]
    for landing in (table, LandingFolder(spark, str(tmp_path))):
        assert_rows(landing.csv_records("*", {"id": "Id", "unit": "Unit"}), expected)
