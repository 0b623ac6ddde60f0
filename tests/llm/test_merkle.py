"""Test manifests and proofs against a reference Merkle tree, using synthetic rows and changes."""

import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import isnull

from brackish.llm import jobs, merkle
from brackish.llm.octopus import TOP_TREE, MultiproofPaths
from tests.helpers import assert_rows, make_df, collect_rows
from tests.llm import helpers

COLUMNS = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def digest(texts):
    return sha256("".join(texts).encode()).hexdigest()


def plain_leaf(row):
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)


def reference_merkle_tree(nodes, fanout):
    """Return the root hash and each leaf's proof: its left and right siblings at every level."""
    positions, proofs = range(len(nodes)), [[] for _ in nodes]
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for proof, position in zip(proofs, positions):
            siblings = groups[position // fanout]
            offset = position % fanout
            proof.append(("".join(siblings[:offset]), "".join(siblings[offset + 1 :])))
        nodes, positions = [*map(digest, groups)], [
            position // fanout for position in positions
        ]
    return nodes[0], proofs


def reference_manifest(rows, fanout=3):
    """Yield (row, subroot, root, proof) for each row."""
    sources = sorted(
        {row[1] for row in rows}, key=lambda s: (s is not None, (s or "").encode())
    )
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0], plain_leaf(row)))
    source_groups = [[row for row in rows if row[1] == source] for source in sources]
    subtrees = [
        reference_merkle_tree([*map(plain_leaf, group)], fanout)
        for group in source_groups
    ]
    root, top_proofs = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    for group, (subroot, proofs), top_proof in zip(source_groups, subtrees, top_proofs):
        yield from (
            (row, subroot, root, proof + top_proof) for row, proof in zip(group, proofs)
        )


def reference_report(rows, transform=lambda row: row):
    for row, subroot, root, proof in reference_manifest(rows):
        node = plain_leaf(transform(row))
        for left, right in proof:
            node = digest([left, node, right])
        yield row[0], plain_leaf(row), subroot, root, digest(
            sum(proof, ())
        ), node, node == root


def collect_proofs(proofs_df):
    rows = collect_rows(proofs_df.select("doc_id", "leaf", "subroot", "proof"))
    return [(*row[:3], tuple(tuple(step.values()) for step in row[3])) for row in rows]


@pytest.fixture(scope="module")
def rows():
    sizes = {
        "hot": 400,
        None: 10,
        "": 9,
        "Z": 1,
        "é": 2,
        "\uffff": 3,
        "🙂": 4,
        "b": 28,
        "c": 27,
    }
    sources = [source for source, size in sizes.items() for _ in range(size)]
    sources += [f"lone{i}" for i in range(30)]
    random.Random(12).shuffle(sources)
    rows = [
        (7 * i - 50, source, "en", i, f"Text\n{i} ü")
        for i, source in enumerate(sources)
    ]
    rows_with_nulls = [(None, "b", None, None, None), (9, None, None, None, None)]
    return [*rows, rows[0], (*rows[1][:4], "other"), *rows_with_nulls]


@pytest.fixture(scope="module")
def manifest(spark, rows):
    return merkle.build_manifest(
        helpers.with_conflicting_columns(make_df(spark, COLUMNS, rows))
    )


@pytest.mark.parametrize("fanout", [2, 3])
def test_proofs_match_reference_tree(spark, rows, fanout, monkeypatch):
    monkeypatch.setattr(merkle, "_NODES_PER_GROUP", 30)
    manifest = merkle.build_manifest(make_df(spark, COLUMNS, rows), fanout=fanout)
    expected = list(reference_manifest(rows, fanout))
    assert manifest.root == expected[0][2]
    assert_rows(
        collect_proofs(
            merkle.build_proofs(manifest, manifest.leaves, partition_size=50)
        ),
        [
            (row[0], plain_leaf(row), subroot, tuple(proof))
            for row, subroot, _, proof in expected
        ],
    )


def test_reloaded_manifest_builds_proofs_for_sparse_leaves(
    spark, rows, manifest, tmp_path
):
    manifest.save(str(tmp_path / "manifest"))
    loaded = merkle.Manifest.load(spark, str(tmp_path / "manifest"))
    assert loaded.root == manifest.root
    expected = [
        (row[0], plain_leaf(row), subroot, tuple(proof))
        for row, subroot, _, proof in reference_manifest(rows)
        if row[0] is not None and row[0] % 11 == 0
    ]
    assert_rows(
        collect_proofs(
            merkle.build_proofs(loaded, loaded.leaves.where("doc_id % 11 = 0"))
        ),
        expected,
    )


def test_multiproof_fetches_only_nodes_it_cannot_compute():
    def get_missing_nodes(positions, leaf_count):
        return MultiproofPaths(
            [(0, 0, position) for position in positions],
            {0: leaf_count, TOP_TREE: 2},
            3,
        ).missing()

    assert sorted(get_missing_nodes([0, 1, 4], 9)) == [
        (-1, 0, 1),
        (0, 0, 2),
        (0, 0, 3),
        (0, 0, 5),
        (0, 1, 2),
    ]
    assert get_missing_nodes(range(100), 100) == [(-1, 0, 1)]
    assert len(get_missing_nodes(range(123_457, 127_553), 3**20)) <= 2 * 2 * 20


def test_detects_altered_missing_and_added_rows(spark, rows, manifest):
    altered = (*rows[5][:4], rows[5][4] + " ")
    missing = rows[6]
    added = (1, "b", "en", 0, "")
    copy_df = make_df(spark, COLUMNS, [*rows[:5], altered, *rows[7:], added])
    verification_df = merkle.verify(manifest, helpers.with_conflicting_columns(copy_df))
    results = collect_rows(
        verification_df.select("doc_id", "found", isnull("folded_root"), "verified")
    )
    assert len(results) == len(rows)
    expected_failures = [
        (altered[0], plain_leaf(altered), False, False),
        (missing[0], None, True, False),
    ]
    assert_rows([result for result in results if not result[3]], expected_failures)
    expected_unmatched = [(row[0], plain_leaf(row)) for row in (altered, added)]
    assert_rows(merkle.find_unmatched_rows(manifest, copy_df), expected_unmatched)


def test_verifies_subset_using_only_its_excerpt(spark, rows, manifest, tmp_path):
    subset = [row for row in rows if row[1] in ("hot", "Z")]
    leaves_df = manifest.leaves.where("source IN ('hot', 'Z')")
    merkle.excerpt(manifest, leaves_df.union(leaves_df)).save(str(tmp_path / "excerpt"))
    loaded = merkle.Manifest.load(spark, str(tmp_path / "excerpt"))
    # Two subroots, each with at most two siblings on each of the top tree's four levels.
    assert loaded.root == manifest.root and loaded.nodes.count() <= 2 + 2 * 2 * 4

    copy_df = make_df(spark, COLUMNS, [*subset[:-1], (*subset[-1][:4], "forged")])
    verification_df = merkle.verify(loaded, copy_df).select("leaf", "verified")
    assert_rows(
        verification_df, [(plain_leaf(row), row in subset[:-1]) for row in subset]
    )


def test_excerpt_preserves_full_proofs_for_sparse_leaves(manifest):
    leaves_df = manifest.leaves.where("doc_id % 11 = 0 OR doc_id IS NULL")
    excerpt = merkle.excerpt(manifest, helpers.with_conflicting_columns(leaves_df))
    expected = collect_proofs(merkle.build_proofs(manifest, leaves_df))
    assert_rows(collect_proofs(merkle.build_proofs(excerpt, excerpt.leaves)), expected)
    assert merkle.excerpt(manifest, leaves_df.limit(0)).nodes.isEmpty()


def test_diff_manifests_reports_changed_ids(spark, rows, manifest):
    altered = (*rows[5][:4], "")
    moved = (rows[6][0], None, *rows[6][2:])
    added_rows = [(1, "d", None, None, None), (None, "b", "en", 0, "")]
    updated_rows = [*rows[:5], altered, moved, *rows[8:], rows[9], *added_rows]
    diff_df = merkle.diff_manifests(
        manifest, merkle.build_manifest(make_df(spark, COLUMNS, updated_rows))
    )
    expected = [(altered[0], "altered"), (moved[0], "altered"), (rows[7][0], "removed")]
    assert_rows(
        diff_df, [*expected, (rows[9][0], "added"), (1, "added"), (None, "added")]
    )
    assert collect_rows(merkle.diff_manifests(manifest, manifest)) == []
    all_removed_df = merkle.diff_manifests(
        manifest, merkle.build_manifest(make_df(spark, COLUMNS, []))
    )
    assert_rows(all_removed_df, {(row[0], "removed") for row in rows})


@pytest.mark.parametrize("count", [1, len(helpers.EDGE_CASE_DOCUMENTS)])
def test_handles_edge_cases_and_single_leaf(spark, count):
    rows = [
        (doc_id, None, None, None, text)
        for doc_id, text in helpers.EDGE_CASE_DOCUMENTS[:count]
    ]
    documents_df = make_df(spark, COLUMNS, rows)
    assert_rows(
        jobs.verification_report(documents_df, documents_df), reference_report(rows)
    )


def test_empty_table_has_no_root_or_proofs(spark):
    documents_df = make_df(spark, COLUMNS, [])
    manifest = merkle.build_manifest(documents_df)
    assert (
        manifest.root is None
        and collect_rows(merkle.verify(manifest, documents_df)) == []
    )


def test_job_matches_reference_report(spark, small_data):
    rows = helpers.read_table_rows(small_data, "documents", *merkle.DOCUMENT_FIELDS)
    assert_rows(jobs.verified_manifest(spark, small_data), reference_report(rows))
