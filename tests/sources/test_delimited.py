"""Test reading providers' delimited text files. All file contents are synthetic."""

import gzip

import pytest

from brackish import schemas
from brackish.operators.columns import MissingColumnsError
from brackish.session import session_settings
from brackish.sources.delimited import read_delimited
from brackish.sources.tables import read_table
from tests.helpers import assert_rows, make_df

READINGS = schemas.Table(
    "readings",
    {
        "row_id": "bigint",
        "source_file": "string",
        "code": "string",
        "value": "double",
        "note": "string",
    },
    headers={"code": "Parameter #"},
    optional=("row_id", "source_file", "note"),
    quoted=False,
)


def test_columns_are_resolved_by_name_per_file(spark, tmp_path):
    csv_with_bom = '\ufeff"Parameter #",VALUE\r\n00300,7\r\n\r\nNA,68F\r\n'
    (tmp_path / "a 1.csv").write_bytes(csv_with_bom.encode())
    (tmp_path / "b[2].csv").write_bytes(
        b'note,value,other,code\n"x,""y""\nz",1,,004\n short \n'
    )
    (tmp_path / "c.csv.gz").write_bytes(
        gzip.compress(b"Parameter..,value\n5,5,extra\n")
    )
    (tmp_path / "empty.csv").touch()
    assert_rows(
        read_delimited(spark, str(tmp_path), READINGS),
        [
            (1, "a 1.csv", "00300", 7.0, None),
            (2, "a 1.csv", None, None, None),
            (3, "b[2].csv", "004", 1.0, 'x,"y"\nz'),
            (4, "b[2].csv", None, None, " short "),
            (5, "c.csv.gz", "5", 5.0, None),
        ],
    )


def test_missing_column_error_includes_file_name(spark, tmp_path):
    (tmp_path / "good_WQP.csv").write_text("code,value\n1,2\n")
    (tmp_path / "bad.csv").write_text("value\n2\n")
    with pytest.raises(MissingColumnsError, match="bad.csv lacks .*Parameter #"):
        read_delimited(spark, str(tmp_path), READINGS)
    assert read_delimited(spark, str(tmp_path), READINGS, pattern="*WQP*").count() == 1


def test_quotes_are_literal_in_unquoted_tsv(spark, tmp_path):
    (tmp_path / "readings.tsv").write_text('code\tvalue\n"S \t1\nB"\n')
    result_df = read_table(spark, str(tmp_path), READINGS, numbered=False)
    assert_rows(result_df, [("readings.tsv", '"S ', 1.0), ("readings.tsv", 'B"', None)])


def test_row_order_is_preserved_across_input_splits(spark, tmp_path):
    for name, values in {"a.csv": range(1, 3001), "b.csv": range(3001, 4001)}.items():
        (tmp_path / name).write_text(
            "code,value\n" + "".join(f"x,{value}\n" for value in values)
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        unnumbered_df = read_delimited(spark, str(tmp_path), READINGS, numbered=False)
        assert unnumbered_df.rdd.getNumPartitions() > 9
        result_df = read_delimited(spark, str(tmp_path), READINGS)
    assert_rows(
        result_df.select("row_id", "value"), [(n, float(n)) for n in range(1, 4001)]
    )


def test_missing_table_or_parquet_column_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="readings.parquet"):
        read_table(spark, str(tmp_path), READINGS)
    make_df(spark, "code string", [("1",)]).write.parquet(
        str(tmp_path / "readings.parquet")
    )
    with pytest.raises(MissingColumnsError, match="value"):
        read_table(spark, str(tmp_path), READINGS)


def test_provider_headers_in_parquet_map_to_schema_columns(spark, tmp_path):
    df = make_df(spark, "a int, b double, c string", [(0, 7.0, "00300")])
    df.toDF("Other.x", "VALUE", "Parameter #").write.parquet(
        str(tmp_path / "readings.parquet")
    )
    assert read_table(spark, str(tmp_path), READINGS).columns == ["code", "value"]
