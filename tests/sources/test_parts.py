"""Test that per-task memory stays bounded as a partitioned table grows."""

import pyarrow.parquet as pq

from brackish.operators import skew
from brackish.sources.formats import Delimited
from brackish.sources.parts import PartitionedTable
from tests.helpers import assert_rows, measured


def published(spark, folder):
    table = PartitionedTable(spark, str(folder), {"value": "bigint"}, ["value"])
    df = spark.range(6000).selectExpr(
        "id AS value", "IF(id < 5900, 'large', 'small') AS part"
    )
    table.publish(df, ["large", "small"], {})
    return table


def test_large_partition_is_sorted_in_bounded_chunks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "_MOST_SORTED", 1000)
    assert_rows(
        published(spark, tmp_path).read(), [(value, 1) for value in range(6000)]
    )
    assert (
        max(pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet"))
        <= 1000
    )


def test_export_is_written_without_buffering_rows(spark, tmp_path, monkeypatch):
    buffered_bytes = []
    original_write = Delimited.write

    def write_with_metrics(*args):
        with measured(spark) as metrics:
            original_write(*args)
        buffered_bytes.append(metrics["bytes_held"])

    monkeypatch.setattr(Delimited, "write", write_with_metrics)
    parts = published(spark, tmp_path).edition().parts
    assert buffered_bytes == [0]
    for name, values in {"large": range(5900), "small": range(5900, 6000)}.items():
        texts = [
            path.read_text().split()
            for path in tmp_path.glob(f"{parts[name]['export']}/p*")
        ]
        assert {lines[0] for lines in texts} == {"value"}
        assert sorted(int(line) for lines in texts for line in lines[1:]) == [*values]
