import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from brackish.llm import jobs
from brackish.llm.sharding import assign_shards, write_shards
from brackish.session import session_settings
from tests.brute_force import group_by_key
from tests.helpers import assert_rows, final_plan, collect_rows
from tests.llm import helpers

SOURCE = "CASE WHEN id < 2000 THEN 'hot' WHEN id < 4400 THEN string(id % 3) WHEN id > 4600 THEN "


@pytest.fixture(scope="module")
def corpus(spark):
    """A skewed corpus with one large, three medium, one null and hundreds of single-row sources."""
    return spark.range(5003).selectExpr(
        "id AS doc_id", f"{SOURCE} string(id) END AS source"
    )


@pytest.fixture(scope="module")
def assigned(spark, corpus):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        return assign_shards(corpus, 7)


def assert_balanced_and_contiguous(assignments, num_shards):
    slots_by_shard = group_by_key(assignments, 1)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    sizes = [len(slots_by_shard.pop((shard,), [])) for shard in range(num_shards)]
    assert not slots_by_shard and max(sizes) - min(sizes) <= 1


def test_each_shard_preserves_source_distribution(assigned):
    rows = collect_rows(assigned)
    assert_balanced_and_contiguous([row[2:] for row in rows], 7)
    counts = Counter((source, shard) for _, source, shard, _ in rows)
    for source, size in Counter(row[1] for row in rows).items():
        assert all(
            abs(counts[source, shard] - size / 7) <= 1 + 0.03 * size / 7
            for shard in range(7)
        )
    singleton_counts = Counter(shard for doc_id, _, shard, _ in rows if doc_id > 4600)
    assert max(singleton_counts.values()) < 1.5 * singleton_counts.total() / 7


def test_shards_and_slots_match_reference_implementation(corpus, assigned):
    hashes = "xxhash64(0, source)", "xxhash64(0, doc_id)", "xxhash64(doc_id)"
    sources = group_by_key(
        collect_rows(corpus.selectExpr("source", *hashes, "doc_id")), 2
    )
    ordered = sorted(
        ((rank - phase % 2**30 / 2**30) / len(docs), key, doc_id)
        for (_, phase), docs in sources.items()
        for rank, (_, key, doc_id) in enumerate(sorted(docs), 1)
    )
    shards = group_by_key(
        ((pos * 7 // len(ordered), row[2]) for pos, row in enumerate(ordered)), 1
    )
    expected = [
        (i, shard, slot)
        for (shard,), ids in shards.items()
        for slot, i in enumerate(ids)
    ]
    assert_rows(assigned.drop("source"), expected)


def test_text_column_is_not_shuffled(spark, small_data):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = final_plan(jobs.mixture_shards(spark, small_data))
    # Plans print from the output down, and the text column is dropped before the first shuffle.
    assert plan.index("Exchange") < re.search(r"\btext#", plan).start()


def test_order_depends_on_seed_but_not_partitioning(corpus, assigned):
    assert_rows(assign_shards(corpus.repartition(3), 7), collect_rows(assigned))
    reseeded = assign_shards(corpus, 7, seed=1)
    assert len(set(collect_rows(reseeded)) & set(collect_rows(assigned))) < 50


def test_shards_are_written_in_slot_order(assigned, tmp_path):
    write_shards(assigned, str(tmp_path / "shards"))
    parts = sorted((tmp_path / "shards" / "shard=0").glob("*.parquet"))
    slots = [
        slot
        for part in parts
        for slot in pq.ParquetFile(part).read()["slot"].to_pylist()
    ]
    assert slots == list(range(715))


def test_every_edge_case_row_is_assigned_a_slot(spark):
    sharded = assign_shards(
        helpers.make_edge_case_documents(spark), 24, source_column="key"
    )
    rows = collect_rows(sharded.select("doc_id", "text", "row", "shard", "slot"))
    assert_rows(
        [row[:3] for row in rows],
        [(*row, "mine") for row in helpers.EDGE_CASE_DOCUMENTS],
    )
    assert_balanced_and_contiguous([row[3:] for row in rows], 24)


def test_sample_corpus_is_sharded_without_python_udfs(spark, sample_data):
    sharded = jobs.mixture_shards(spark, sample_data)
    rows = collect_rows(sharded)
    texts = helpers.read_table_rows(sample_data, "documents", "doc_id", "text")
    expected = [
        (i, len(t.encode()) + 8, zlib.crc32(t.encode()), "rows") for i, t in texts
    ]
    assert_rows([row[:4] for row in rows], expected)
    assert_balanced_and_contiguous([row[4:6] for row in rows], 24)
    assert "Python" not in final_plan(sharded)
