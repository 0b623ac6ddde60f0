import math

import numpy as np
import pytest

from brackish.llm import jobs
from brackish.llm.hnsw import NO_NODE, Graph
from brackish.llm.neighbours import build_index, recall, search_index
from brackish.session import session_settings
from tests.helpers import assert_rows, collect_rows
from tests.llm.helpers import make_embedding_df, read_table_rows


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def reference_neighbours(vectors, queries, k):
    for query in queries:
        scores = (l2_normalize(vectors) * l2_normalize(vectors)[query]).sum(axis=1)
        nearest = [i for i in np.argsort(-scores, kind="stable") if i != query][:k]
        yield from (
            (query, rank, i, float(scores[i])) for rank, i in enumerate(nearest, 1)
        )


@pytest.fixture(scope="module")
def crowded():
    """Random vectors where every third one is a near-duplicate of the first."""
    vectors = np.random.default_rng(4).normal(size=(3000, 32))
    vectors[::3] = vectors[0] + vectors[::3] / 20
    return vectors


def test_graph_has_valid_layers_and_high_recall_with_narrow_beam(crowded):
    unit_vectors = l2_normalize(crowded)
    graph = Graph.build(unit_vectors, degree=12, beam=48)
    layers = graph.links.lengths() // 12 - 1
    assert [np.count_nonzero(layers > level) for level in range(5)] == [
        3000,
        250,
        20,
        1,
        0,
    ]
    for node, links in enumerate(
        np.split(graph.links.values, graph.links.offsets[1:-1])
    ):
        for layer, slots in enumerate(np.split(links, range(24, len(links), 12))):
            linked = slots[slots != NO_NODE]
            assert (
                len({node, *linked}) == len(linked) + 1
                and (layers[linked] > layer).all()
            )

    exact = np.argsort(-unit_vectors[:200] @ unit_vectors.T)[:, :5]
    actual = graph.search(unit_vectors[:200], beam=100)
    assert np.mean([np.isin(*pair) for pair in zip(exact, actual)]) >= 0.9


@pytest.mark.parametrize("size", [1, 2, 17, 300])
def test_full_width_beam_returns_every_node_once(size):
    unit_vectors = l2_normalize(np.random.default_rng(size).normal(size=(size, 8)))
    actual = Graph.build(unit_vectors, degree=16, beam=64).search(
        unit_vectors[:20], beam=size + 1
    )
    assert (np.sort(actual) == [NO_NODE, *range(size)]).all()
    assert actual[:, 0].tolist() == list(range(len(actual)))


def test_search_merges_results_across_shards_and_query_blocks(spark, crowded):
    embeddings = make_embedding_df(spark, enumerate(crowded))
    index = build_index(embeddings, shard_size=1000, min_shards=1)
    assert (index.shards, index.nodes.count()) == (3, 3000)
    queries = embeddings.where("vec_id % 20 = 0")
    exact = search_index(index, queries, beam=None, block_size=40)
    assert_rows(exact, reference_neighbours(crowded, range(0, 3000, 20), 5))
    assert 0.9 <= recall(search_index(index, queries, beam=64), exact) <= 1


def test_queries_match_only_vectors_of_same_dimension(spark):
    rng = np.random.default_rng(7)
    rows = []
    expected = []
    for dimension, count in {6: 300, 3: 120, 2: 3, 9: 1}.items():
        vectors, offset = rng.normal(size=(count, dimension)), len(rows)
        rows += enumerate(vectors, offset)
        nearest = reference_neighbours(vectors, range(count), 5)
        expected += [
            (offset + query, rank, offset + i, score)
            for query, rank, i, score in nearest
        ]
    embeddings = make_embedding_df(spark, rows)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "23"}
    ):
        assert_rows(search_index(build_index(embeddings), embeddings), expected)


def test_default_beam_widths_meet_recall_target_on_large_shards(spark):
    vectors = np.random.default_rng(8).normal(size=(16_000, 64))
    embeddings = make_embedding_df(spark, enumerate(vectors))
    index = build_index(embeddings, min_shards=2)
    result = search_index(index, embeddings.where("vec_id < 100")).select(
        "query_id", "vec_id"
    )
    exact = {
        (query, i) for query, _, i, _ in reference_neighbours(vectors, range(100), 5)
    }
    assert index.shards == 2 and len(exact & set(collect_rows(result))) >= 0.9 * len(
        exact
    )


def test_high_dimensional_vectors_reduce_shard_size(spark, crowded, monkeypatch):
    monkeypatch.setattr("brackish.llm.vectors._COMPONENTS_AT_ONCE", 50 * 32)
    index = build_index(
        make_embedding_df(spark, enumerate(crowded[:200])), min_shards=1
    )
    assert (index.shards, index.nodes.count()) == (4, 200)


def test_search_handles_duplicates_ties_and_invalid_vectors(spark):
    duplicates = [(i, [1, 0]) for i in (9, 8, 7, 6, 5, 5, 4)]
    invalid = enumerate([None, [0, 0], [1, None], [math.nan, 0], [1, 0, 0]], 20)
    rows = [*duplicates, (3, [2, 0]), (10, [3, 4]), (None, [3, 4]), *invalid]
    embeddings = make_embedding_df(spark, rows)
    index = build_index(embeddings)
    queries = embeddings.where("vec_id IN (4, 10) OR vec_id >= 20")
    expected = [(4, 1, 3, 1.0), (4, 2, 5, 1.0), (10, 1, 3, 0.6), (10, 2, 4, 0.6)]
    assert_rows(search_index(index, queries, k=2), expected)
    assert search_index(index, queries, k=50).count() == 2 * 7


def test_job_meets_recall_target_on_sample_data(spark, sample_data):
    rows = sorted(read_table_rows(sample_data, "embeddings", "vec_id", "embedding"))
    vectors = np.array([vector for _, vector in rows])
    exact = {
        (q, i)
        for q, _, i, _ in reference_neighbours(vectors, range(0, len(rows), 50), 5)
    }
    result = jobs.nearest_embeddings(spark, sample_data)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert len(
        exact & set(collect_rows(result.select("query_id", "vec_id")))
    ) >= 0.9 * len(exact)
