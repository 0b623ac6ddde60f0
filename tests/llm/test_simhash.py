import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from brackish.llm import jobs, simhash, vantage
from brackish.llm.groups import find_local_roots
from tests.brute_force import components, group_by_key
from tests.helpers import assert_rows, make_df, collect_rows
from tests.llm import helpers
from tests.llm.helpers import reference_fingerprint


def reference_pairs(points, max_distance):
    points = np.array(sorted(points))
    is_close = (
        np.bitwise_count((points[:, None] ^ points).view(np.uint64)) <= max_distance
    )
    return points[np.argwhere(np.triu(is_close, 1))].tolist()


@pytest.fixture(scope="module")
def points():
    """Fingerprint chains near the distance limit, a dense cluster, and many with equal odd bits."""
    rng, fingerprints = random.Random(1), set()
    for _ in range(500):
        point = rng.getrandbits(64)
        for _ in range(4):
            point ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
            fingerprints.add(point)
    fingerprints |= {point ^ 1 << a ^ 1 << b for a, b in combinations(range(20), 2)}
    fingerprints |= {rng.getrandbits(64) & 0x5555_5555_5555_5555 for _ in range(700)}
    return np.array([*fingerprints], np.uint64).view(np.int64).tolist()


@pytest.fixture(scope="module")
def table(spark, points):
    return make_df(spark, "fingerprint bigint", [(point,) for point in points])


@pytest.mark.parametrize(
    "max_distance, shard_size", [(3, 40), (3, 10_000), (0, 500), (4, 700)]
)
def test_close_pairs_match_brute_force(points, table, max_distance, shard_size):
    result = vantage.find_close_pairs(table, max_distance, shard_size)
    assert_rows(result, reference_pairs(points, max_distance))


def test_spanning_pairs_preserve_connected_components_with_fewer_edges(points, table):
    edges = collect_rows(vantage.find_spanning_pairs(table, 3, 600))
    pairs = reference_pairs(points, 3)
    assert components(points, edges) == components(points, pairs)
    assert len(set(edges)) < len(pairs) / 2


def test_shard_size_is_bounded_for_dense_clusters(table):
    members = collect_rows(
        vantage.assign_overlapping_shards(table, 3, 40).select("shard", "fingerprint")
    )
    shards = group_by_key([(tuple(shard), point) for shard, point in members], 1)
    assert max(map(len, shards.values())) <= 2 * 40


def test_find_local_roots_merges_edges_across_batches():
    edge_batches = np.random.default_rng(0).integers(0, 100, (30, 2, 10)) * 2
    expected = helpers.reference_component_ids(
        range(200), np.hstack(edge_batches).T.tolist()
    )
    assert dict(enumerate(find_local_roots(edge_batches, 200))) == expected


def test_edge_case_rows_are_fingerprinted_and_grouped(spark):
    groups = collect_rows(
        simhash.near_duplicate_groups(helpers.make_edge_case_documents(spark))
    )
    expected = [
        (doc_id, reference_fingerprint(text))
        for doc_id, text in helpers.EDGE_CASE_DOCUMENTS
    ]
    ids = group_by_key(
        [(bits, doc_id) for doc_id, bits in expected if doc_id is not None], 1
    )
    assert_rows(
        [(doc_id, bits % 2**64, component) for doc_id, bits, component in groups],
        [(doc_id, bits, min(ids[bits,])) for doc_id, bits in expected],
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    documents = helpers.make_edge_case_documents(spark)
    deduped = simhash.drop_near_duplicates(documents)
    assert deduped.columns == documents.columns
    expected = [
        row for row in enumerate(helpers.EDGE_CASE_TEXTS) if row[0] not in (1, 2)
    ]
    assert_rows(deduped.select("doc_id", "text"), [*expected, (3, "other")])


def test_job_matches_brute_force(spark, sample_data, tmp_path):
    documents = helpers.read_table_rows(sample_data, "documents", "doc_id", "text")
    # Add synthetic near-duplicate chains by progressively truncating texts.
    copies = [text[start:] for _, text in documents[:40] for start in range(10, 60, 10)]
    documents += enumerate(copies, -len(copies))
    table = pa.table([*zip(*documents)], ["doc_id", "text"])
    pq.write_table(table, tmp_path / "documents.parquet")

    expected = helpers.reference_simhash_groups(documents)
    assert len({group for *_, group in expected}) < len(
        {bits for _, bits, _ in expected}
    )
    assert_rows(jobs.simhash_groups(spark, str(tmp_path)), expected)
