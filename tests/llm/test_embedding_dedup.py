import math

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from brackish.llm import jobs
from brackish.llm.embedding_dedup import (
    Grid,
    candidate_block_pairs,
    group_similar_embeddings,
    assign_grid_order,
    max_block_size,
    principal_axes,
)
from brackish.llm.groups import spanning_links
from brackish.llm.vectors import deduplicate_vectors
from brackish.sql_specs import load_sql_spec
from tests.helpers import assert_rows, collect_rows
from tests.llm.helpers import make_embedding_df, reference_component_ids


def make_low_rank_vectors(count):
    """Generate 12-dimensional vectors near a 3-dimensional subspace that is not axis-aligned."""
    rng = np.random.default_rng(2)
    basis = np.linalg.qr(rng.normal(size=(12, 3))).Q.T
    return rng.normal(size=(count, 3)) @ basis + rng.normal(0, 0.01, (count, 12))


def test_links_and_groups_match_brute_force(spark):
    vectors = make_low_rank_vectors(3000)
    vectors[:400], vectors[400:900] = vectors[0], vectors[400] + vectors[400:900] / 50
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.998
    component_ids = reference_component_ids(
        range(3000), np.argwhere(np.triu(adjacency)).tolist()
    )
    result_df = group_similar_embeddings(
        make_embedding_df(spark, enumerate(vectors)), 0.998, block_size=1100
    )
    assert_rows(
        result_df,
        [
            (i, adjacency[i].sum() - 1, min_id, min_id == i)
            for i, min_id in component_ids.items()
        ],
    )


def test_groups_vectors_separately_by_dimension(spark, monkeypatch):
    monkeypatch.setattr("brackish.llm.embedding_dedup._RARE_VECTORS", 100)
    rng = np.random.default_rng(7)
    rows = []
    expected = []
    for dimensions, count in {4: 300, 3: 200, 2: 60, 1: 5, 40: 3, 9: 1}.items():
        vectors = rng.normal(size=(count, dimensions))
        id_offset = len(rows)
        vectors[-1] = vectors[0]
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        adjacency = unit_vectors @ unit_vectors.T >= 0.99
        component_ids = reference_component_ids(
            range(count), np.argwhere(adjacency).tolist()
        )
        rows += enumerate(vectors, id_offset)
        for i, min_id in component_ids.items():
            expected.append(
                (id_offset + i, adjacency[i].sum() - 1, id_offset + min_id, min_id == i)
            )
    assert_rows(
        group_similar_embeddings(make_embedding_df(spark, rows), 0.99), expected
    )


def test_prunes_distant_block_pairs_without_false_negatives(spark):
    embeddings_df = make_embedding_df(spark, enumerate(make_low_rank_vectors(1000)))
    _, distinct_df, (dimensions,) = deduplicate_vectors(
        embeddings_df, "vec_id", "embedding"
    )
    grid = Grid(principal_axes(distinct_df, dimensions)[:, :3], 0.98)
    nodes_df = assign_grid_order(distinct_df, grid, block_size=10)
    pairs = set(collect_rows(candidate_block_pairs(nodes_df, grid)))
    assert len(pairs) < 0.3 * math.comb(100, 2)

    blocks, vectors = map(
        np.array, zip(*sorted(collect_rows(nodes_df.select("block", "vector"))))
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert {
        *map(tuple, blocks[np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.98))])
    } <= pairs


def test_max_block_size_is_bounded_by_memory_and_parallelism():
    assert max_block_size(10**9, dimensions=64, cores=4000) == 65_536
    assert max_block_size(10**9, dimensions=4096, cores=4000) == 1024
    assert max_block_size(100_000, dimensions=64, cores=55) == 10_000
    assert max_block_size(900, dimensions=64, cores=1) == 300
    assert max_block_size(0, dimensions=1, cores=8) == 1


def test_cosine_threshold_uses_double_precision(spark):
    # With only half the dimensions populated, the bound equals the cosine up to rounding error.
    rng, vectors = np.random.default_rng(5), []
    for pair_index in range(200):
        base, orthogonal = np.linalg.qr(rng.normal(size=(48, 2))).Q.T
        cosine = 0.9 + (1e-11 if pair_index % 2 else -1e-11)
        vectors += [base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal]
    embeddings_df = make_embedding_df(
        spark, enumerate(np.pad(vectors, [(0, 0), (0, 48)]))
    )
    result_df = group_similar_embeddings(embeddings_df).select("vec_id", "n_links")
    assert_rows(result_df, [(i, i // 2 % 2) for i in range(400)])


@pytest.mark.parametrize("density", [0.01, 0.03, 0.1, 0.9, 1.0])
def test_spanning_links_preserve_connected_components(density):
    adjacency = np.random.default_rng(6).random((60, 40)) < density
    spanning_edges = spanning_links(
        adjacency, np.arange(60), np.arange(60, 100)
    ).T.tolist()
    all_edges = (np.argwhere(adjacency) + [0, 60]).tolist()
    assert reference_component_ids(
        range(100), spanning_edges
    ) == reference_component_ids(range(100), all_edges)
    assert density < 1 or len(spanning_edges) == 100


def test_handles_edge_case_vectors(spark):
    unmatchable_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [math.inf, 0],
        [1, 0, 0],
        [0, 0],
    ]
    valid_rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [1e300, 4e299]),
        (3, [1e-300, 9e-301]),
        (4, [-1, 0]),
    ]
    rows = [*valid_rows, (None, [-2, 0]), *enumerate(unmatchable_vectors, 10)]
    expected = [(1, 2, 1, True), (1, 2, 1, True), (2, 3, 1, False), (3, 1, 1, False)]
    expected += [
        (4, 1, 4, True),
        (None, 1, 4, False),
        *((i, 0, i, True) for i in range(10, 18)),
    ]
    assert_rows(group_similar_embeddings(make_embedding_df(spark, rows)), expected)


def test_job_matches_sql_spec(spark, sample_data, tmp_path):
    # Add synthetic near-duplicates because the sample data contains none.
    sample = np.stack(
        pq.read_table(f"{sample_data}/embeddings.parquet")["embedding"].to_numpy()
    )
    near_duplicates = np.tile(sample[:60], (3, 1)) + np.random.default_rng(3).normal(
        0, 0.05, (180, 64)
    )
    vectors = [*np.vstack([sample, near_duplicates]).astype(np.float32), None]
    table = pa.table({"vec_id": range(len(vectors)), "embedding": vectors})
    pq.write_table(table, tmp_path / "embeddings.parquet")

    with duckdb.connect() as conn:
        conn.register("embeddings", table)
        expected = conn.sql(load_sql_spec("embedding_duplicates")).to_arrow_table()
    actual = jobs.embedding_duplicates(spark, str(tmp_path)).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows(collect_rows(actual), collect_rows(expected))
