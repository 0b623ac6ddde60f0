"""Merkle manifests: one root digest for a whole corpus, and a short inclusion proof for each row.

Every row is a leaf. Each source's leaves are sorted by id and hashed level by level into a subroot.
The subroots are sorted by source and hashed into the root. A node is the SHA-256 of its children's
concatenated hex digests. Text is hashed at scan time and never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    octet_length,
    posexplode,
    sha2,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from brackish.llm.octopus import TOP_TREE, MultiproofPaths
from brackish.llm.rows import repartition_groups
from brackish.operators.columns import stack
from brackish.operators.joins import null_safe_join
from brackish.operators.ordered import number_rows
from brackish.sources.files import materialize

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PARTITION_SIZE = 4096

_NODE_KEYS = ["tree", "level", "place"]
_PROOF_SCHEMA = "proof array<struct<left: string, right: string>>"
# Approximate input nodes per group, which determines how many tree levels one shuffle builds.
_NODES_PER_GROUP = 2500


@dataclass(frozen=True)
class Manifest:
    """The materialized Merkle trees of a corpus. `root` is None for an empty corpus.

    `leaves` holds each row's `doc_id`, `source`, `leaf` digest and global `position`, plus its
    source's `tree`, that tree's `width` and its index in the tree (`place`). `nodes` holds each
    `digest` keyed by `tree`, `level` and `place`, including the leaves and the top tree.
    """

    leaves: DataFrame
    nodes: DataFrame
    root: str | None
    n_leaves: int
    n_sources: int
    fanout: int
    fields: Sequence[str]
    id_column: str

    def save(self, path: str) -> None:
        """Write the manifest to a new directory, writing `summary` last as a completion marker."""
        attrs = dict(vars(self))
        for table in ("leaves", "nodes"):
            attrs.pop(table).write.parquet(f"{path}/{table}")
        summary = (
            self.leaves.sparkSession.range(1)
            .select(*map(lit, attrs.values()))
            .toDF(*attrs)
        )
        summary.withColumn("root", col("root").cast("string")).write.parquet(
            f"{path}/summary"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Manifest:
        tables = (
            spark.read.parquet(f"{path}/{table}") for table in ("leaves", "nodes")
        )
        return cls(*tables, **spark.read.parquet(f"{path}/summary").first().asDict())


def leaf_digest(fields: Sequence[str] = DOCUMENT_FIELDS) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as '<n_bytes>:<text>', or '-' if null."""
    texts = (col(field).cast("string") for field in fields)
    prefixed = (
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in prefixed)), 256)


def build_manifest(
    documents: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    fanout: int = 3,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> Manifest:
    """Hash the full contents of each row's `fields` and build the Merkle trees over the digests.

    Each group of `fanout` consecutive nodes gets a parent, as does a trailing partial group, even
    of one node. A single-node level is the root, so a source's only leaf is also its subroot.

    Null sources and ids sort first, and null is treated as a separate source. Leaves with the same
    id are ordered by digest, and duplicate rows each get a leaf. Null and empty fields hash
    differently. Other columns are ignored. Leaves are numbered by a range sort and hashed in groups
    of bounded size, so a large source is spread over many tasks.
    """
    if not 2 <= fanout <= _NODES_PER_GROUP:
        raise ValueError(f"the fanout must be from 2 to {_NODES_PER_GROUP}")
    projected = documents.select(source_column, id_column, leaf_digest(fields))
    hashed = materialize(projected.toDF("source", "doc_id", "leaf"))
    ranked = number_rows(hashed, [], hashed.columns).selectExpr(
        "*", "row_no - 1 AS position"
    )
    ranges = ranked.groupBy("source").agg(
        F.min("position").alias("first"), F.count("*").alias("n")
    )
    sources = materialize(number_rows(ranges, [], ["first"]).drop("group_rows"))
    leaves = materialize(
        null_safe_join(ranked.drop("row_no"), sources, "source").selectExpr(
            "doc_id",
            "source",
            "leaf",
            "position",
            "row_no - 1 AS tree",
            "n AS width",
            "position - first AS place",
        )
    )

    subtrees = _with_ancestors(
        leaves.selectExpr("tree", "width", "place", "leaf AS digest"), fanout
    )
    n_sources, n_leaves = sources.agg(F.count("*"), zeroifnull(F.sum("n"))).first()
    subroots = subtrees.where("width = 1").selectExpr(
        f"{TOP_TREE}L AS tree", f"{n_sources}L AS width", "tree AS place", "digest"
    )
    top_tree = _with_ancestors(materialize(subroots), fanout)
    root = top_tree.where("width = 1").agg(F.max("digest")).first()[0]
    nodes = subtrees.unionByName(top_tree).select(*_NODE_KEYS, "digest")
    return Manifest(
        leaves, nodes, root, n_leaves, n_sources, fanout, [*fields], id_column
    )


def build_proofs(
    manifest: Manifest, leaves: DataFrame, partition_size: int = PARTITION_SIZE
) -> DataFrame:
    """Add `subroot` and `proof` columns to any subset of `manifest.leaves`.

    A proof lists the `left` and `right` sibling digests at each level of the path to the root.
    Leaves are partitioned by position. Each partition finds the minimal set of nodes its proofs
    need, fetches them in one join, and derives the rest. Consecutive leaves only need the siblings
    of their two outermost paths, and the much larger proofs are never shuffled.

    Duplicate rows each get a proof. Existing `subroot` and `proof` columns are replaced, and all
    other columns are preserved.
    """
    n_trees = manifest.n_sources
    fanout = manifest.fanout
    rows = null_safe_join(
        leaves.drop("subroot", "proof"), _subroots(manifest), "tree"
    ).select(
        _part(partition_size),
        "tree",
        "width",
        "place",
        "leaf",
        struct("*").alias("row"),
    )

    def expand_multiproof(partition: pa.Table, nodes: pa.Table) -> pa.Table:
        node_keys = zip(*(nodes[key_col].to_pylist() for key_col in _NODE_KEYS))
        digests = dict(zip(node_keys, nodes["digest"].to_pylist()))
        proofs = MultiproofPaths.of_rows(partition, n_trees, fanout).proofs(
            partition["leaf"].to_pylist(), digests
        )
        return pa.table({"row": partition["row"], "proof": proofs})

    inputs = rows, _multiproofs(manifest, rows, partition_size)
    leaf_groups, node_groups = (
        _group_by_partition(manifest, df, partition_size) for df in inputs
    )
    schema = StructType([rows.schema["row"], *StructType.fromDDL(_PROOF_SCHEMA)])
    return (
        leaf_groups.cogroup(node_groups)
        .applyInArrow(expand_multiproof, schema)
        .select("row.*", "proof")
    )


def excerpt(manifest: Manifest, leaves: DataFrame) -> Manifest:
    """Build a partial manifest for a subset of `manifest.leaves`, to distribute with those rows.

    It keeps the same root but only the subset's subroots and multiproof nodes. That is enough to
    `verify` the subset, or to call `build_proofs` on all its leaves at once. Leaves are
    deduplicated and extra columns are dropped. An empty subset has no nodes.
    """
    leaves = materialize(leaves.select(*manifest.leaves.columns).distinct())
    proof_nodes = _multiproofs(
        manifest, leaves.select("*", _part(PARTITION_SIZE)), PARTITION_SIZE
    )
    subroots = manifest.nodes.where(f"tree = {TOP_TREE} AND level = 0")
    subroots = null_safe_join(
        subroots, leaves.select("tree").distinct(), {"place": "tree"}, "semi"
    )
    nodes = materialize(subroots.unionByName(proof_nodes.drop("part")).distinct())
    return replace(manifest, leaves=leaves, nodes=nodes)


def root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf digest and its proof."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["left"], node, step["right"]), 256),
    )


def verify(manifest: Manifest, copy_df: DataFrame) -> DataFrame:
    """Verify a copy of the corpus by checking each leaf's inclusion proof against the root.

    Each leaf gets its `subroot` and `proof`, the expected `root`, the digest `found` in the copy,
    the `folded_root` recomputed from that digest, and a `verified` flag set if the roots match.
    `found` is the leaf's own digest if the copy contains it, otherwise the smallest digest for its
    id. If the id is missing from the copy, `found` and `folded_root` are null. Use
    `find_unmatched_rows` to list rows in the copy that are not in the manifest.
    """
    hashed = copy_df.select(manifest.id_column, leaf_digest(manifest.fields)).toDF(
        "doc_id", "leaf"
    )
    hashed = materialize(hashed)
    by_digest = hashed.select("leaf").distinct().withColumn("intact", lit(True))
    by_id = hashed.groupBy("doc_id").agg(F.min("leaf").alias("found"))
    matched = null_safe_join(
        null_safe_join(manifest.leaves, by_digest, "leaf"), by_id, "doc_id"
    )
    matched = matched.withColumn("found", expr("IF(intact, leaf, found)")).drop(
        "intact"
    )
    return (
        build_proofs(manifest, materialize(matched))
        .withColumn("root", lit(manifest.root).cast("string"))
        .withColumn("folded_root", root_from_proof(col("found"), col("proof")))
        .withColumn("verified", expr("folded_root <=> root"))
    )


def find_unmatched_rows(manifest: Manifest, copy_df: DataFrame) -> DataFrame:
    """Return the `doc_id` and `leaf` digest of each new or altered row in a copy of the corpus."""
    hashed = copy_df.select(manifest.id_column, leaf_digest(manifest.fields)).toDF(
        "doc_id", "leaf"
    )
    return null_safe_join(hashed, manifest.leaves, "leaf", "anti")


def diff_manifests(old: Manifest, new: Manifest) -> DataFrame:
    """Return each `doc_id` that differs between two full manifests, without reading either corpus.

    `change` is 'added' if the id only gained rows (including duplicates), 'removed' if it only lost
    rows, and 'altered' otherwise. Null ids are grouped together. Leaves are compared only for
    sources whose subroots differ.
    """
    if (old.fields, old.id_column) != (new.fields, new.id_column):
        raise ValueError("the manifests hash different fields")

    def diff_counts(before: DataFrame, after: DataFrame) -> DataFrame:
        signed = stack(
            [before.withColumn("sign", lit(-1)), after.withColumn("sign", lit(1))]
        )
        return (
            signed.groupBy(*before.columns)
            .agg(F.sum("sign").alias("n"))
            .where("n != 0")
        )

    def get_subroots(manifest: Manifest) -> DataFrame:
        first_leaves = manifest.leaves.where("place = 0")
        return null_safe_join(first_leaves, _subroots(manifest), "tree").select(
            "source", "subroot"
        )

    changed_sources = materialize(
        diff_counts(get_subroots(old), get_subroots(new)).select("source").distinct()
    )
    leaves = (
        manifest.leaves.select("source", "doc_id", "leaf") for manifest in (old, new)
    )
    deltas = diff_counts(
        *(null_safe_join(df, changed_sources, "source", "semi") for df in leaves)
    )
    change = (
        when(F.min("n") > 0, "added")
        .when(F.max("n") < 0, "removed")
        .otherwise("altered")
    )
    return deltas.groupBy("doc_id").agg(change.alias("change"))


def _subroots(manifest: Manifest) -> DataFrame:
    subroots = manifest.nodes.where(f"tree = {TOP_TREE} AND level = 0")
    return subroots.selectExpr("place AS tree", "digest AS subroot")


def _part(partition_size: int) -> Column:
    return expr(f"int(position div {partition_size}) AS part")


def _group_by_partition(
    manifest: Manifest, df: DataFrame, partition_size: int
) -> GroupedData:
    n_partitions = math.ceil(manifest.n_leaves / partition_size)
    return repartition_groups(df, "part", n_partitions).groupBy("part")


def _multiproofs(
    manifest: Manifest, leaves: DataFrame, partition_size: int
) -> DataFrame:
    """Return the minimal set of additional nodes needed to prove the leaves in each `part`."""
    n_trees = manifest.n_sources
    fanout = manifest.fanout

    def find_missing_nodes(partition: pa.Table) -> pa.Table:
        nodes = MultiproofPaths.of_rows(partition, n_trees, fanout).missing()
        columns = [pa.array([node[i] for node in nodes], pa.int64()) for i in range(3)]
        return pa.table(
            [pa.repeat(partition["part"][0], len(nodes)), *columns],
            ["part", *_NODE_KEYS],
        )

    leaf_groups = _group_by_partition(
        manifest, leaves.select("part", "tree", "width", "place"), partition_size
    )
    node_keys = leaf_groups.applyInArrow(
        find_missing_nodes, "part int, tree bigint, level bigint, place bigint"
    )
    return null_safe_join(node_keys, manifest.nodes, _NODE_KEYS, "inner")


def _with_ancestors(leaves: DataFrame, fanout: int) -> DataFrame:
    """Return the leaves (`tree`, `width`, `place`, `digest`) and their ancestors, with `level`."""
    levels_per_shuffle = int(math.log(_NODES_PER_GROUP, fanout))
    layers = [leaves.withColumn("level", lit(0))]
    level = 0
    max_width = leaves.agg(F.max("width")).first()[0] or 0
    while fanout**level < max_width:
        frontier = layers[-1].where(f"level = {level} AND width > 1")
        layers.append(
            materialize(
                _build_parent_levels(frontier, fanout, level, levels_per_shuffle)
            )
        )
        level += levels_per_shuffle
    return stack(layers)


def _build_parent_levels(
    nodes: DataFrame, fanout: int, level: int, count: int
) -> DataFrame:
    """Build up to `count` levels above `level` by hashing within aligned blocks of its nodes."""
    sorted_digests = sort_array(collect_list(struct("place", "digest")))["digest"]
    block = expr(f"place div {fanout**count}").alias("block")
    groups = nodes.groupBy("tree", "width", block).agg(sorted_digests.alias("up_0"))
    for height in range(count):
        children = f"slice(up_{height}, first, {fanout})"
        starts = f"sequence(1, size(up_{height}), {fanout})"
        parents = f"transform({starts}, first -> sha2(concat_ws('', {children}), 256))"
        groups = groups.withColumn(f"up_{height + 1}", expr(parents))
    levels = (
        f"({fanout**n}L span, {level + n} level, up_{n} row)"
        for n in range(1, count + 1)
    )
    return (
        groups.selectExpr(
            "tree", "width", "block", f"inline(array({', '.join(levels)}))"
        )
        .where(f"width * {fanout} > span")
        .select("*", posexplode("row").alias("slot", "digest"))
        .selectExpr(
            "tree",
            "(width + span - 1) div span AS width",
            f"block * ({fanout**count} div span) + slot AS place",
            "digest",
            "level",
        )
    )
