"""Shard a corpus by proportional stratified interleaving, preserving its source distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, struct, xxhash64

from brackish.llm.rows import with_surrogate_key, with_struct_fields
from brackish.operators.ordered import number_rows

_PHASES = 2**30


def assign_shards(
    documents: DataFrame,
    n_shards: int,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Add each row's `shard` and `slot` within it, both 0-based, replacing same-named columns.

    Each source's rows are ordered by a seeded hash of their ids and spaced evenly between 0 and 1
    by rank. All rows are then sorted by that fractional rank and split into shards whose sizes
    differ by at most one. Every shard and slot range thus has the corpus's source distribution.

    Both rankings range-partition narrow rows, so a large source is spread over many tasks. Null is
    treated as a separate source. Rows with duplicate or null ids are ranked in input order, and
    each gets its own slot. With fewer rows than shards, or empty input, some shards stay empty.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed = with_surrogate_key(documents, id_column)
    row = col("row")
    hashed = keyed.select(
        "key",
        row[source_column].alias("source"),
        xxhash64(lit(seed), row[id_column]).alias("lot"),
    )
    # Offset each source by its own phase, or the smallest sources would all cluster in the middle.
    phase = pmod(xxhash64(lit(seed), "source"), lit(_PHASES)) / _PHASES
    fractional_ranks = number_rows(hashed, ["source"], ["lot", "key"]).select(
        "key", ((col("row_no") - phase) / col("group_rows")).alias("fraction")
    )
    assignments = (
        number_rows(fractional_ranks, [], ["fraction", "key"])
        .withColumn("shard", expr(f"int((row_no - 1) * {n_shards} div group_rows)"))
        .withColumn(
            "earlier", expr(f"(shard * group_rows + {n_shards - 1}) div {n_shards}")
        )
        .selectExpr("key", "shard", "row_no - 1 - earlier AS slot")
    )
    return with_struct_fields(
        keyed.join(assignments, "key"), struct("shard", "slot"), "row.*"
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by `shard`, with file names following slot order."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
