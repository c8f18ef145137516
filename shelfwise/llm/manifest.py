"""A Merkle manifest of a dataset: one root digest for all rows, and a proof for each.

Each row is a leaf. The leaves of a group, in key order, are hashed in runs of ``ARITY`` consecutive
digests until one is left, the group's subroot; the subroots, in group order, likewise give the root.
A row's proof holds the digests beside its path, so that whoever knows the root can check the row alone.

Leaves are cut into superblocks of ``ARITY ** DEPTH`` neighbours. Reducing each superblock to one node, and
those nodes again by superblocks, climbs to the root. On the way down, the nodes of each superblock are cogrouped
with the outer node above it, which carries the path from there to the root. One task call thereby finishes
the local tree, joins inner and outer proof and folds the rows to be checked. No call sees more than one
superblock, so a group that holds most rows is spread like any other.

Groups ascend with null first, keys likewise. Rows with equal keys are ordered by their leaf. A null value counts as
different from an empty text. An empty table has no leaves and gives no rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.numbering import number_rows
from shelfwise.session import ship_package, written

ARITY, DEPTH = 3, 6

#: A node: the first row of its tree, its superblock and place among the nodes of its level, their number, its digest.
_NODE = "tree bigint, block bigint, place bigint, size bigint, node string"
_OUTER = f"{_NODE}, before array<string>, after array<string>, subroot string, root string"
_PROOF = ("key", "leaf", "subroot", "root", "proof_sha256", "folded_root")


def leaf_digest(values: Sequence[Column]) -> Column:
    """The digest of a row: each value as its UTF-8 length, a colon and its text, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def height(size: int) -> int:
    """Levels above ``size`` nodes until one is left."""
    levels = 0
    while size > 1:
        size, levels = -(-size // ARITY), levels + 1
    return levels


def reduce_block(nodes: list[str], levels: int) -> list[list[str]]:
    """The nodes of a superblock on each level, from the given ones up to its top."""
    tree = [nodes]
    for _ in range(levels):
        nodes = [digest("".join(nodes[i : i + ARITY])) for i in range(0, len(nodes), ARITY)]
        tree.append(nodes)
    return tree


def siblings(tree: list[list[str]], at: int) -> tuple[list[str], list[str]]:
    """The digests left and right of node ``at``'s path to the top, joined per level."""
    before, after = [], []
    for nodes in tree[:-1]:
        run = at - at % ARITY
        before.append("".join(nodes[run:at]))
        after.append("".join(nodes[at + 1 : run + ARITY]))
        at //= ARITY
    return before, after


def fold(node: str, before: Sequence[str], after: Sequence[str]) -> str:
    """The root that a leaf and the digests beside its path lead to."""
    for left, right in zip(before, after):
        node = digest(left + node + right)
    return node


def _tops(block: pd.DataFrame, depth: int) -> pd.DataFrame:
    """A superblock's top node, placed among the tops of its tree."""
    block = block.sort_values("place")
    size, at, width = int(block["size"].iat[0]), int(block["block"].iat[0]), ARITY**depth
    top = reduce_block(block["node"].tolist(), min(depth, height(size)))[-1]
    return pd.DataFrame({"tree": block["tree"].iloc[:1].tolist(), "block": at // width, "place": at, "size": -(-size // width), "node": top})


def _paths(block: pd.DataFrame, outer: pd.DataFrame, depth: int) -> pd.DataFrame:
    """Each node of a superblock with its path to the root."""
    block, above = block.sort_values("place"), outer.iloc[0]
    tree = reduce_block(block["node"].tolist(), min(depth, height(int(block["size"].iat[0]))))
    found = [siblings(tree, at) for at in range(len(block))]
    return block.assign(
        before=[[*b, *above["before"]] for b, _ in found], after=[[*a, *above["after"]] for _, a in found],
        subroot=above["subroot"], root=above["root"],
    )


def _proofs(block: pd.DataFrame, outer: pd.DataFrame, depth: int) -> pd.DataFrame:
    """Each leaf's proof digest, and the root its candidate folds to."""
    paths = _paths(block, outer, depth)
    proofs = [digest("".join(b + a for b, a in zip(*both))) for both in zip(paths["before"], paths["after"])]
    folded = [fold(*path) for path in zip(paths["candidate"].fillna(paths["node"]), paths["before"], paths["after"])]
    return paths.rename(columns={"node": "leaf"}).assign(proof_sha256=proofs, folded_root=folded)[list(_PROOF)]


def _climb(nodes: DataFrame, largest: int, depth: int) -> list[DataFrame]:
    """The given nodes, the tops of their superblocks, the tops of those, until each tree has one node."""
    spark, layers = nodes.sparkSession, [nodes]
    while len(layers) == 1 or largest > 1:
        tops = layers[-1].select("tree", "block", "place", "size", "node").groupBy("tree", "block").applyInPandas(
            lambda block: _tops(block, depth), _NODE
        )
        layers.append(written(tops, "manifest-nodes"))
        largest = -(-largest // ARITY**depth)
    return layers


def _descend(layers: list[DataFrame], outer: DataFrame, depth: int) -> DataFrame:
    """The lowest layer's nodes with their paths to the root, given those of the highest layer."""
    for nodes in reversed(layers[:-1]):
        outer = nodes.groupBy("tree", "block").cogroup(outer.groupBy("tree", "place")).applyInPandas(
            lambda block, above: _paths(block, above, depth), _OUTER
        )
    return outer


def prove(leaves: DataFrame, depth: int = DEPTH) -> DataFrame:
    """``group, key, leaf, candidate`` to ``key, leaf, subroot, root, proof_sha256, folded_root, verified``.

    ``candidate`` is the leaf of the row as someone else holds it; null stands for the row's own leaf. The row is
    verified if its candidate and the proof lead to the root.
    """
    ship_package(leaves.sparkSession)
    width = ARITY**depth
    numbered = number_rows(written(leaves, "manifest-leaves"), "group", "key", "leaf")
    groups = numbered.groupBy("group").agg(F.min("position").alias("tree"), F.count("*").alias("size"))
    groups = written(number_rows(groups, "group", name="nth"), "manifest-groups")
    n_groups, largest = groups.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()

    place = F.col("position") - F.col("tree")
    own = groups.select(F.col("group").alias("of"), "tree", "size")
    nodes = numbered.join(own, F.col("group").eqNullSafe(F.col("of"))).select(
        "tree", F.floor(place / width).alias("block"), place.alias("place"), "size", F.col("leaf").alias("node"),
        F.col("key").cast("string").alias("key"), "candidate",
    )
    layers = _climb(nodes, largest, depth)

    # The subroots are the leaves of one more tree, whose top is the root.
    subroots = layers[-1].join(groups.select("tree", "nth"), "tree").select(
        F.lit(0).cast("long").alias("tree"), F.floor(F.col("nth") / width).alias("block"), F.col("nth").alias("place"),
        F.lit(n_groups).cast("long").alias("size"), "node",
    )
    upper = _climb(subroots, n_groups, depth)
    none = F.array().cast("array<string>")
    top = upper[-1].select("*", none.alias("before"), none.alias("after"), F.lit("").alias("subroot"), F.col("node").alias("root"))
    outer = _descend(upper, top, depth).withColumnRenamed("place", "nth").drop("tree").join(groups.select("tree", "nth"), "nth")
    outer = outer.select("tree", F.lit(0).cast("long").alias("place"), "before", "after", F.col("node").alias("subroot"), "root")

    outer = _descend(layers[1:], outer, depth)
    proofs = nodes.groupBy("tree", "block").cogroup(outer.groupBy("tree", "place")).applyInPandas(
        lambda block, above: _proofs(block, above, depth), ", ".join(f"{c} string" for c in _PROOF)
    )
    return proofs.withColumn("key", F.col("key").cast(leaves.schema["key"].dataType)).withColumn("verified", F.col("folded_root") == F.col("root"))
