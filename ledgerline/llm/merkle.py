"""A Merkle manifest: one hash for a whole dataset, and for each row the proof that it belongs to it.

The rows of a group (such as a language) are the leaves of the group's tree, in
the order of a key. Every ``FANOUT`` neighbours are hashed into one node, level by
level, until one is left; the groups' last nodes form a tree of their own, in
bytewise order of the groups, with a missing group first. A row's proof
are the hashes that stood beside it at each level, up to the root.

Trees are cut into superblocks of ``BLOCK`` neighbouring leaves. On the way up, each
superblock becomes one row, so each round leaves 1 / BLOCK of the rows. On the
way down, leaves and what their superblock needs of the outer tree are cogrouped,
and one task finishes the inner nodes, joins the proofs and folds them. No task
holds more than one superblock, however many rows a group has.

Rows with equal keys are ordered by their hash; a null key comes first. No rows
give no rows.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import materialize

FANOUT = 8

#: Leaves of a superblock: FANOUT to the power of LEVELS.
LEVELS = 3
BLOCK = FANOUT**LEVELS

_OUTER = "tree string, pos bigint, left array<string>, right array<string>, subroot string, root string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(*columns: str | Column) -> Column:
    """Hash of a row's values, each as its length in bytes, a colon and its text, or ``-`` for a null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def climb(nodes: list[str], total: int) -> list[list[str]]:
    """The levels of a superblock above and including nodes, in a tree of so many nodes."""
    levels = [nodes]
    while total > 1 and len(levels) <= LEVELS:
        below = levels[-1]
        levels.append([digest("".join(below[k : k + FANOUT])) for k in range(0, len(below), FANOUT)])
        total = -(-total // FANOUT)
    return levels


def beside(levels: list[list[str]], at: int) -> tuple[list[str], list[str]]:
    """For each level, the hashes to the left and to the right of a node in its run, as texts."""
    left, right = [], []
    for level in levels[:-1]:
        run = at - at % FANOUT
        left.append("".join(level[run:at]))
        right.append("".join(level[at + 1 : run + FANOUT]))
        at //= FANOUT
    return left, right


def fold(leaf: str, left: list[str], right: list[str]) -> str:
    """The root that follows from a leaf and its proof."""
    return reduce(lambda node, sides: digest(sides[0] + node + sides[1]), zip(left, right, strict=True), leaf)


def _number(rows: DataFrame, order: list[str]) -> DataFrame:
    """rows with pos, their place within their tree from 0, and total, the size of the tree; no task sees a whole tree."""
    dealt = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    dealt = materialize(dealt.withColumn("part", F.spark_partition_id()).withColumn("line", F.monotonically_increasing_id()))
    sizes = dealt.groupBy("tree", "part").agg(F.count("line").alias("n"), F.min("line").alias("first"))  # a row for each tree and partition
    sizes = sizes.selectExpr("tree", "part", "first", "sum(n) over (partition by tree order by part) - n as before", "sum(n) over (partition by tree) as total")
    return dealt.join(sizes, ["tree", "part"]).withColumn("pos", F.col("before") + F.col("line") - F.col("first")).drop("part", "line", "first", "before")


def _reduce(nodes: DataFrame) -> DataFrame:
    """(tree, pos, total, hash) of the superblocks of nodes with the same columns."""

    def top(rows: pd.DataFrame) -> pd.DataFrame:
        total, block = int(rows["total"].iloc[0]), int(rows["pos"].min()) // BLOCK
        node = climb(rows.sort_values("pos")["hash"].tolist(), total)[-1][0]
        return pd.DataFrame({"tree": rows["tree"].iloc[:1], "pos": block, "total": -(-total // BLOCK), "hash": node})

    nodes = nodes.select("tree", "pos", "total", "hash")
    return materialize(nodes.groupBy("tree", F.expr(f"pos div {BLOCK}")).applyInPandas(top, "tree string, pos bigint, total bigint, hash string"))


def _levels_up(nodes: DataFrame) -> list[DataFrame]:
    """nodes, their superblocks, the superblocks of these and so on, until each tree is one node."""
    levels = [nodes]
    while not levels[-1].where("total > 1").isEmpty():
        levels.append(_reduce(levels[-1]))
    return levels


def _prove(nodes: DataFrame, outer: DataFrame) -> DataFrame:
    """Proofs of nodes, given those of their superblocks."""

    def join(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows, above = rows.sort_values("pos"), above.iloc[0]
        levels = climb(rows["hash"].tolist(), int(rows["total"].iloc[0]))
        sides = [beside(levels, k) for k in range(len(rows))]
        return pd.DataFrame({
            "tree": rows["tree"],
            "pos": rows["pos"],
            "left": [left + list(above["left"]) for left, _ in sides],
            "right": [right + list(above["right"]) for _, right in sides],
            "subroot": above["subroot"],
            "root": above["root"],
        })

    own = nodes.select("tree", "pos", "total", "hash").groupBy("tree", F.expr(f"pos div {BLOCK}"))
    return own.cogroup(outer.groupBy("tree", "pos")).applyInPandas(join, _OUTER)


def _finish(leaves: DataFrame, outer: DataFrame, id_type: str) -> DataFrame:
    """Proofs of the leaves, and the root that each claimed hash leads to."""

    def join(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows, above = rows.sort_values("pos"), above.iloc[0]
        levels = climb(rows["hash"].tolist(), int(rows["total"].iloc[0]))
        proofs, roots = [], []
        for k, claimed in enumerate(rows["claimed"]):
            left, right = beside(levels, k)
            left, right = left + list(above["left"]), right + list(above["right"])
            proofs.append([x + y for x, y in zip(left, right, strict=True)])
            roots.append(fold(claimed, left, right))
        return pd.DataFrame({"id": rows["id"], "leaf": rows["hash"], "subroot": above["subroot"], "root": above["root"], "proof": proofs, "folded_root": roots})

    own = leaves.groupBy("tree", F.expr(f"pos div {BLOCK}"))
    return own.cogroup(outer.groupBy("tree", "pos")).applyInPandas(join, f"id {id_type}, leaf string, subroot string, root string, proof array<string>, folded_root string")


def manifest(rows: DataFrame, key: str, group: str, leaf: Column, claimed: Column | None = None) -> DataFrame:
    """(key, leaf, subroot, root, proof, folded_root) of each row.

    leaf is the hash of a row as it was when the manifest was made, claimed as
    it is now (by default the same). proof holds a text for each level: the
    hashes beside the row's own, from left to right. A row is unchanged if
    folded_root equals root.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))  # a null sorts before all texts
    id_type = rows.schema[key].dataType.simpleString()
    leaves = materialize(rows.select(F.col(key).alias("id"), tree.alias("tree"), leaf.alias("hash"), (leaf if claimed is None else claimed).alias("claimed")))
    leaves = materialize(_number(leaves, ["id", "hash"]))

    inner = _levels_up(leaves)
    subroots = inner[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "hash")
    subroots = materialize(_number(subroots, ["name"]))
    upper = _levels_up(subroots)

    proofs = upper[-1].select("tree", "pos", F.array().cast("array<string>").alias("left"), F.array().cast("array<string>").alias("right"), F.lit(None).cast("string").alias("subroot"), F.col("hash").alias("root"))
    for nodes in reversed(upper[:-1]):
        proofs = materialize(_prove(nodes, proofs))
    proofs = proofs.drop("subroot").join(subroots.select("pos", "name", F.col("hash").alias("subroot")), "pos")
    proofs = proofs.select(F.col("name").alias("tree"), F.lit(0).cast("bigint").alias("pos"), "left", "right", "subroot", "root")
    for nodes in reversed(inner[1:-1]):
        proofs = materialize(_prove(nodes, proofs))
    return _finish(leaves, proofs, id_type).withColumnRenamed("id", key)
