"""A Merkle manifest of a table: one digest for all rows, and for every row the proof that it belongs to it.

Rows are leaves of one tree per group (such as a source), and the groups' roots are leaves of a tree
above them.  Sixteen consecutive nodes become one node, the SHA-256 of their digests after each other.

A leaf's rank, written in base 16, names its way down the tree.  Blocks of 4,096 leaves are gathered by
grouping the digits away one by one, each step nesting the nodes below in structs.  Block digests are
ranked nodes again, so trees of any size take the same steps with a 4,096th of the rows.  On the way back
every block is unfolded: its rows get the siblings of each level from the arrays they stand in.  Only
whole blocks are joined to the proof above them.

Leaves are ordered by id, equal ids by digest.  A null group is a group of its own, before all others.
An empty table has no root and gives no rows.  Other columns play no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lextide.session import checkpointed

FANOUT_BITS = 4
LEVELS = 3
BLOCK_BITS = FANOUT_BITS * LEVELS
#: The siblings of a node at one level: the digests before and after it.
STEPS = "array<struct<before string, after string>>"


def row_digest(*values: str | Column) -> Column:
    """SHA-256 of all values with their lengths in bytes; a null value is a dash."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(digest: Column, steps: Column) -> Column:
    """The root that follows from a digest and its siblings, level by level."""
    return F.aggregate(steps, digest, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


def _ranked(nodes: DataFrame, *order: str) -> DataFrame:
    """Add the rank of every node in its tree and the tree's size; no task needs a whole tree."""
    placed = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = checkpointed(placed.withColumn("place", F.monotonically_increasing_id())).withColumn("part", F.shiftright("place", 33))
    parts = placed.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size"))
    return placed.join(parts, ["tree", "part"]).withColumn("rank", F.col("place") + F.col("shift")).drop("place", "part", "shift")


def _blocks(nodes: DataFrame) -> DataFrame:
    """(tree, block, size, node): the nodes of 4,096 ranks as one nested struct of digests and children."""
    digits = [F.shiftright("rank", FANOUT_BITS * i).bitwiseAND((1 << FANOUT_BITS) - 1).alias(f"digit{i}") for i in range(LEVELS)]
    nodes = nodes.select("tree", F.shiftright("rank", BLOCK_BITS).alias("block"), "size", *digits, "node").repartition("tree", "block")
    for level in range(LEVELS):
        above = [f"digit{i}" for i in range(level + 1, LEVELS)]
        nodes = nodes.groupBy("tree", "block", *above).agg(F.max("size").alias("size"), F.sort_array(F.collect_list(F.struct(f"digit{level}", "node"))).alias("below"))
        # A tree that is down to one node grows no further.
        digest = F.when(F.col("size") > 1 << FANOUT_BITS * level, F.sha2(F.array_join("below.node.digest", ""), 256)).otherwise(F.col("below")[0]["node"]["digest"])
        nodes = nodes.select("tree", "block", *above, "size", F.struct(digest.alias("digest"), F.col("below.node").alias("children")).alias("node"))
    return nodes


def _grown(nodes: DataFrame) -> list[DataFrame]:
    """The blocks of all trees, then the blocks of those blocks, until every tree is one block."""
    levels = []
    while not levels or not levels[-1].where(F.col("size") > 1 << BLOCK_BITS).isEmpty():
        levels.append(checkpointed(_blocks(nodes)))
        size = F.ceil(F.col("size") / (1 << BLOCK_BITS))
        nodes = levels[-1].select("tree", F.col("block").alias("rank"), size.alias("size"), F.struct("node.digest").alias("node"))
    return levels


def _unfolded(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """(node, steps, roots) of every leaf, from (tree, block, steps, roots) of every tree's top block."""
    for blocks in reversed(levels):
        tops = blocks.join(tops, ["tree", "block"]).withColumnRenamed("block", "rank")
        for level in reversed(range(LEVELS)):
            kept = ["tree", "rank", "size", "steps", "roots"]
            rows = tops.select(*kept, F.col("node.children.digest").alias("digests"), F.posexplode("node.children").alias("digit", "node"))
            siblings = F.struct(F.array_join(F.slice("digests", F.lit(1), F.col("digit")), "").alias("before"), F.array_join(F.slice("digests", F.col("digit") + 2, F.lit(1 << FANOUT_BITS)), "").alias("after"))
            steps = F.when(F.col("size") > 1 << FANOUT_BITS * level, F.concat(F.array(siblings), "steps")).otherwise(F.col("steps"))
            tops = rows.select("tree", (F.shiftleft("rank", FANOUT_BITS) + F.col("digit")).alias("rank"), "size", steps.alias("steps"), "roots", "node")
        tops = tops.withColumnRenamed("rank", "block").drop("size") if blocks is levels[0] else tops.select("tree", F.col("rank").alias("block"), "steps", "roots")
    return tops


def merkle_proofs(docs: DataFrame, digest: Column, id_column: str = "doc_id", group_column: str = "source", received: Column | None = None) -> DataFrame:
    """For every row its id, leaf, subroot, root, and the `steps` of its proof from the leaf to the root.

    `digest` is the digest of a row (see :func:`row_digest`).  With `received`, the digest of the row as
    somebody else holds it, follow `folded_root`, the root that this one leads to, and `verified`.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_column).cast("string")), F.lit(""))
    other = digest if received is None else received
    leaves = docs.select(tree.alias("tree"), F.col(id_column).alias("id"), digest.alias("digest"), other.alias("received"))
    leaves = checkpointed(leaves.withColumn("received", F.nullif("received", "digest")))  # texts are read once
    leaves = _ranked(leaves, "id", "digest").select("tree", "rank", "size", F.struct("digest", "id", "received").alias("node"))
    levels = _grown(leaves)

    groups = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "node.digest")
    above = _grown(_ranked(groups, "group").select("tree", "rank", "size", F.struct("digest", "group").alias("node")))
    top = above[-1].select("tree", "block", F.array().cast(STEPS).alias("steps"), F.struct(F.col("node.digest").alias("root")).alias("roots"))
    tops = _unfolded(above, top).select(F.col("node.group").alias("tree"), F.lit(0).cast("long").alias("block"), "steps", F.struct("roots.root", F.col("node.digest").alias("subroot")).alias("roots"))

    proofs = _unfolded(levels, tops).select(F.col("node.id").alias(id_column), F.col("node.digest").alias("leaf"), "roots.subroot", "roots.root", "steps", F.coalesce("node.received", "node.digest").alias("received"))
    if received is None:
        return proofs.drop("received")
    proofs = proofs.withColumn("folded_root", folded(F.col("received"), F.col("steps"))).drop("received")
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))
