"""Approximate nearest neighbour search by cosine similarity, with one HNSW graph per shard.

Distinct vectors of each dimension are hash-partitioned into shards, and each shard builds its own
graph. A search streams queries through every shard of matching dimension and merges the results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, desc, lit, size, zeroifnull

from brackish.llm.hnsw import NO_NODE, INSERT_BATCH_SIZE, Graph
from brackish.llm.ragged import RaggedArray
from brackish.llm.rows import repartition_groups
from brackish.llm.vectors import (
    nullify_invalid_vectors,
    cap_to_task_memory,
    deduplicate_vectors,
    unit_vectors,
)
from brackish.operators.joins import null_safe_join
from brackish.operators.ranking import top_n_per_key
from brackish.schemas import to_ddl
from brackish.sources.files import materialize
from brackish.sources.tables import create_lookup_table


@dataclass(frozen=True)
class NeighbourIndex:
    """Materialized per-shard graphs, along with the indexed `rows` (`id`, `digest`).

    `nodes` has one row per distinct vector: its `shard`, its index in that shard (`node`), its
    `digest`, `first_id` and `vector`, and its neighbours on all layers flattened into `links`.
    `ranges` maps each vector `length` to its shard range (`first_shard`, `n_shards`).
    """

    nodes: DataFrame
    rows: DataFrame
    ranges: DataFrame
    shards: int
    degree: int


def build_index(
    embeddings: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    degree: int = 16,
    beam: int = 64,
    shard_size: int = 25_000,
    min_shards: int = 8,
) -> NeighbourIndex:
    """Index every row with an id and a valid vector, in shards of up to about `shard_size`.

    Vectors that are null, zero or have a null or non-finite component are skipped. Duplicate
    vectors share a node, so they neither bloat a graph nor skew a task. Each new node links to
    `degree` of the `beam` nearest candidates found for it. Each vector dimension has its own
    shards, and high-dimensional shards are made smaller to fit in task memory.
    """
    if not 2 <= degree <= beam:
        raise ValueError("the degree must be at least 2 and at most the beam")
    with_ids = embeddings.where(col(id_column).isNotNull())
    rows, distinct, counts_by_dim = deduplicate_vectors(
        with_ids, id_column, vector_column
    )
    range_rows = [*_shard_ranges(counts_by_dim, shard_size, min_shards)]
    schema = dict.fromkeys(["length", "first_shard", "n_shards"], "int")
    ranges = create_lookup_table(with_ids.sparkSession, range_rows, schema)
    n_shards = sum(n for *_, n in range_rows)
    sharded = distinct.join(ranges, size("vector") == col("length")).selectExpr(
        "first_shard + int(pmod(digest[0], n_shards)) AS shard",
        "digest",
        "first_id",
        "vector",
    )

    def build_graph(shard: pa.Table) -> pa.Table:
        shuffled = shard.take(pc.sort_indices(pc.list_element(shard["digest"], 1)))
        links, offsets = Graph.build(
            unit_vectors(shuffled["vector"]), degree, beam
        ).links
        numbered = shuffled.append_column(
            "node", pa.array(range(len(shard)), pa.int32())
        )
        return numbered.append_column("links", pa.ListArray.from_arrays(offsets, links))

    schema = to_ddl({**dict(sharded.dtypes), "node": "int", "links": "array<int>"})
    nodes = (
        repartition_groups(sharded, "shard", n_shards)
        .groupBy("shard")
        .applyInArrow(build_graph, schema)
    )
    return NeighbourIndex(materialize(nodes), rows, ranges, n_shards, degree)


def search_index(
    index: NeighbourIndex,
    queries: DataFrame,
    k: int = 5,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    beam: int | None = 256,
    block_size: int = INSERT_BATCH_SIZE,
) -> DataFrame:
    """Return the `k` nearest rows found per query: `query_id`, 1-based `rank`, `vec_id`, `score`.

    The score is the double-precision cosine similarity of the original vectors, and ties go to the
    smaller id. Each shard of matching dimension is searched with width `beam`, `block_size` queries
    at a time; `beam=None` runs a brute-force search instead, for measuring recall. A query never
    matches its own id, and one with no id, no valid vector or no candidates returns no rows.
    Duplicate ids count once, with their best score. Other columns are dropped.
    """
    query_rows = (
        nullify_invalid_vectors(queries, id_column, vector_column).dropna().distinct()
    )
    query_rows = query_rows.join(
        index.ranges, size("vector") == col("length")
    ).selectExpr(
        "explode(sequence(first_shard, first_shard + n_shards - 1)) AS shard",
        "id AS query_id",
        "vector",
    )
    # Shuffle each graph once. Nodes sort first, so a task can load them and stream the queries.
    combined = index.nodes.unionByName(query_rows, allowMissingColumns=True)
    combined = repartition_groups(combined, "shard", index.shards)
    combined = combined.sortWithinPartitions("shard", col("node").asc_nulls_last())

    # Keep `k + 1` candidates until the final ranking, since a query may match itself.
    searcher = _ShardSearcher(
        index.degree, beam and max(beam, k + 1), k + 1, block_size
    )
    column_types = dict(combined.select("query_id", "digest", "first_id").dtypes)
    shard_hits = combined.mapInArrow(
        searcher.over_shards, to_ddl({**column_types, "score": "double"})
    )

    top_vectors = top_n_per_key(
        shard_hits, ["query_id"], [desc("score"), "first_id"], k + 1
    )
    ids_by_digest = top_n_per_key(
        index.rows.dropna().distinct(), ["digest"], ["id"], k + 1
    )
    candidates = (
        null_safe_join(
            top_vectors.drop("row_no"), ids_by_digest.drop("row_no"), "digest", "inner"
        )
        .where("id != query_id")
        .groupBy("query_id", "id")
        .agg(F.max("score").alias("score"))
    )
    nearest = top_n_per_key(candidates, ["query_id"], [desc("score"), "id"], k)
    return nearest.selectExpr("query_id", "row_no AS rank", "id AS vec_id", "score")


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if `exact` is empty."""
    join_keys = ["query_id", "vec_id"]
    hits = exact.join(approximate.selectExpr(*join_keys, "1 AS hit"), join_keys, "left")
    return hits.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]


def _shard_ranges(
    counts_by_dim: Mapping[int, int], shard_size: int, min_shards: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (dimension, first shard, shard count), allocating `min_shards` by vector count."""
    first_shard = 0
    total = sum(counts_by_dim.values())
    for dim, n_vectors in counts_by_dim.items():
        required_shards = math.ceil(n_vectors / cap_to_task_memory(shard_size, dim))
        n_shards = max(required_shards, round(min_shards * n_vectors / total))
        yield dim, first_shard, n_shards
        first_shard += n_shards


@dataclass(frozen=True)
class _ShardSearcher:
    degree: int
    beam: int | None
    k: int
    block_size: int

    def over_shards(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Search each shard in a partition. Its nodes must be sorted and precede its queries."""
        shard, loaded_shard_id = None, None
        for (shard_id, is_query), runs in groupby(
            _split_batches_by_shard(batches), lambda run: run[0]
        ):
            group_batches = (batch for _, batch in runs)
            if not is_query:
                shard = pa.Table.from_batches(group_batches)
                loaded_shard_id = shard_id
            elif shard_id == loaded_shard_id:
                yield from self._over_shard(shard, group_batches)

    def _over_shard(
        self, shard: pa.Table, queries: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        node_vectors = unit_vectors(shard["vector"])
        links = shard["links"].combine_chunks()
        links = RaggedArray.of_lengths(
            links.flatten().to_numpy(), links.value_lengths().to_numpy()
        )
        graph = Graph(node_vectors.astype(np.float32), links, self.degree)
        id_ranks = pc.rank(shard["first_id"]).to_numpy()
        step = self.block_size

        for block in (
            batch[i : i + step] for batch in queries for i in range(0, len(batch), step)
        ):
            query_vectors = unit_vectors(block["vector"])
            hits = []
            all_nodes = [np.arange(len(node_vectors))] * len(query_vectors)
            candidates = (
                graph.search(query_vectors, self.beam) if self.beam else all_nodes
            )
            for query_index, (query, nodes) in enumerate(
                zip(query_vectors, candidates)
            ):
                nodes = nodes[nodes != NO_NODE]
                scores = (node_vectors[nodes] * query).sum(axis=1)
                top_k = np.lexsort((id_ranks[nodes], -scores))[: self.k]
                hits.append(
                    (np.full(len(top_k), query_index), nodes[top_k], scores[top_k])
                )

            query_indices, nodes, scores = map(np.concatenate, zip(*hits))
            result = {name: shard[name].take(nodes) for name in ("digest", "first_id")}
            result = pa.table(
                {
                    "query_id": block["query_id"].take(query_indices),
                    **result,
                    "score": scores,
                }
            )
            yield from result.to_batches()


def _split_batches_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, bool], pa.RecordBatch]]:
    """Split batches into slices that hold only the nodes or only the queries of a single shard."""
    for batch in filter(len, batches):
        shard_ids = batch["shard"].to_numpy()
        is_query = np.asarray(batch["node"].is_null())
        boundaries = np.flatnonzero(np.diff(shard_ids) | np.diff(is_query)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            yield (shard_ids[start], is_query[start]), batch[start:end]
