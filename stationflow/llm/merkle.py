"""A Merkle tree over a table's rows, and versions of it with single changed rows.

Rows form one tree per group, and the groups' roots one more tree on top.  Trees
are built in aligned blocks of ``2 ** height`` nodes: each block is one small
group of rows, its top node a node of the next layer, so any number of rows takes
a few layers.  On the way back every block hands its nodes' siblings down.

A changed row is a version of its own that shares all untouched nodes with the
tree (path copying): only the row's ancestors are made anew, in its block and
then, from the siblings that the block was handed, in the blocks above.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationflow.llm.tables import stored

# Levels of a block; 4096 nodes each.
HEIGHT = 12


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the values in turn: ``-`` for null, else the UTF-8 byte count, a colon and the value."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def levels(nodes: list[str], height: int) -> list[list[str]]:
    """The nodes and ``height`` levels of parents above them, each the digest of two nodes or of a last single one."""
    found = [nodes]
    for _ in range(height):
        below = found[-1]
        found.append([hashlib.sha256("".join(below[k:k + 2]).encode()).hexdigest() for k in range(0, len(below), 2)])
    return found


def siblings(tree: list[list[str]], at: int) -> list[str]:
    """From node ``at`` up to the top, the node beside each: L or R for its side and its digest, or '' if there is none."""
    steps = []
    for level in tree[:-1]:
        other = at ^ 1
        steps.append(("L" if other < at else "R") + level[other] if other < len(level) else "")
        at >>= 1
    return steps


def numbered(rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """Add ``at``, each row's place in its tree from 0, and ``size``, the tree's rows.

    Rows are dealt by ranges of tree and order, so a tree of any size is spread
    over many tasks; each range's places start behind those of the ranges before it.
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Stored, as ranges come from a sample and both uses below must see the same ones.
    ranged = stored(rows.repartitionByRange(n, tree, *order).withColumn("_range", F.spark_partition_id()), "tree-ranges")
    earlier = Window.partitionBy(tree).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    firsts = ranged.groupBy(tree, "_range").agg(F.count("*").alias("_n")).select(
        tree, "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_first"),
        F.sum("_n").over(Window.partitionBy(tree)).alias("size"))
    row = F.row_number().over(Window.partitionBy(tree, "_range").orderBy(*order)) - 1
    return ranged.withColumn("_row", row).join(firsts, [tree, "_range"]).withColumn("at", F.col("_first") + F.col("_row")).drop("_range", "_first", "_row")


def _block_tree(block: pa.Table, height: int) -> tuple[list[int], list[list[str]]]:
    """The places of a block's rows within it, and its levels up to the top node."""
    at = [x % (1 << height) for x in block.column("at").to_pylist()]
    nodes = [""] * len(at)
    for place, node in zip(at, block.column("node").to_pylist(), strict=True):
        nodes[place] = node
    return at, levels(nodes, min(height, (block.column("size")[0].as_py() - 1).bit_length()))


def _tops(nodes: DataFrame, height: int) -> DataFrame:
    """Each block's top node as a node of the next layer."""
    def top(block: pa.Table) -> pa.Table:
        _, tree = _block_tree(block, height)
        at, size = block.column("at")[0].as_py() >> height, -(-block.column("size")[0].as_py() >> height)
        return pa.table({"tree": block.column("tree").slice(0, 1), "at": [at], "size": [size], "node": [tree[-1][0]]})

    return nodes.select("tree", "at", "size", "node").groupBy("tree", F.shiftright("at", height)).applyInArrow(
        top, "tree string, at long, size long, node string")


def _layers(nodes: DataFrame, height: int) -> list[DataFrame]:
    """The nodes (tree, at, size, node) and all layers above, up to one node for each tree."""
    layers = [nodes]
    size = nodes.agg(F.max("size")).first()[0] or 0
    while size > 1:
        layers.append(stored(_tops(layers[-1], height), "tree-layer"))
        size = -(-size >> height)
    return layers


def _handed_down(nodes: DataFrame, above: DataFrame, height: int) -> DataFrame:
    """Nodes with ``steps``, their siblings up to the root, and what else ``above`` says of their blocks.

    ``above``: tree and at of the blocks' top nodes, their steps, subroot and root.
    """
    shape = StructType([*nodes.schema, *StructType.fromDDL("steps array<string>, subroot string, root string")])

    def hand(block: pa.Table, top: pa.Table) -> pa.Table:
        at, tree = _block_tree(block, height)
        steps = top.column("steps")[0].as_py()
        block = block.append_column("steps", pa.array([siblings(tree, place) + steps for place in at], pa.list_(pa.string())))
        for name in ("subroot", "root"):
            block = block.append_column(name, pa.array([top.column(name)[0].as_py()] * len(at), pa.string()))
        return block

    return nodes.groupBy("tree", F.shiftright("at", height)).cogroup(above.groupBy("tree", "at")).applyInArrow(hand, shape)


def _with_steps(layers: list[DataFrame], tops: DataFrame, height: int) -> DataFrame:
    """The lowest layer's nodes with their steps, handed down from the ``tops`` of all trees."""
    for layer in reversed(layers[1:-1]):
        tops = stored(_handed_down(layer, tops, height), "tree-steps").select("tree", "at", "steps", "subroot", "root")
    return _handed_down(layers[0], tops, height)


def build_manifest(rows: DataFrame, height: int = HEIGHT) -> DataFrame:
    """Place every row in a tree of its group, and these trees under one root.

    ``rows``: group_name (string), row_id (long), leaf (hex digest) and any other columns but
    tree, at, size, node, steps, subroot and root.  In each group rows ascend by row_id (null
    first, ties by leaf); groups ascend by name (null first, by bytes).  Two neighbours at a time
    make the next level's node; a group of one row is its own root.

    Adds at, size, steps (the siblings from the row up to the root, see ``siblings``), subroot
    (the group's root) and root.  An empty table gives no rows.
    """
    # Names get a letter in front, so null, as the empty text, comes first.
    leaves = rows.withColumns({"tree": F.coalesce(F.concat(F.lit("="), "group_name"), F.lit("")), "node": F.col("leaf")})
    layers = _layers(stored(numbered(leaves, "tree", "row_id", "leaf"), "tree-leaves"), height)
    subroots = layers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node")
    upper = _layers(stored(numbered(subroots, "tree", "name"), "tree-leaves"), height)
    none = F.array().cast("array<string>")
    root = upper[-1].select("tree", F.lit(0).cast("long").alias("at"), none.alias("steps"), F.col("node").alias("subroot"), F.col("node").alias("root"))
    named = _with_steps(upper, root, height).select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("at"), "steps", F.col("node").alias("subroot"), "root")
    return _with_steps(layers, stored(named, "tree-steps"), height).drop("tree", "node")


def copied_nodes(leaf: Column, steps: Column) -> Column:
    """A version with another ``leaf``: the leaf and its new ancestors up to the new root; all other nodes are shared."""
    def up(made: Column, step: Column) -> Column:
        below, other = F.element_at(made, -1), F.substring(step, 2, 64)
        return F.concat(made, F.array(F.sha2(F.when(step.startswith("L"), F.concat(other, below)).otherwise(F.concat(below, other)), 256)))

    return F.aggregate(steps, F.array(leaf), up)


def proof(steps: Column) -> Column:
    """The siblings' digests in turn, as one text."""
    return F.array_join(F.transform(steps, lambda step: F.substring(step, 2, 64)), "")
