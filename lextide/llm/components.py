"""Connected components of a graph whose edges are pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lextide.session import checkpointed


def _are_stars(edges: DataFrame) -> bool:
    """Whether every upper end has one edge only and is no lower end."""
    ends = edges.select(F.col("a").alias("id"), F.lit(1).alias("upper")).union(edges.select("b", F.lit(0)))
    ends = ends.groupBy("id").agg(F.sum("upper").alias("uppers"), F.min("upper").alias("lower"))
    return ends.where("uppers > 1 OR uppers = 1 AND lower = 0").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id in the edges (a, b); a component is named by its smallest id.

    An id's parent is its smallest neighbour below it.  In every round the edge to the parent moves on to
    the parent's parent, and every other edge links the parents of its ends instead, until all edges lead
    straight to the smallest id of their component.  Edges never become more.  Parents are found by
    partial aggregation and joined back, so an id with very many neighbours is no single task's work.
    Each round is written to the checkpoint folder.
    """
    edges = checkpointed(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _are_stars(edges):
        parents = edges.groupBy("a").agg(F.min("b").alias("parent"))
        known = edges.join(parents, "a").join(parents.select(F.col("a").alias("b"), F.col("parent").alias("next")), "b", "left")
        to_parent, below = F.col("b") == F.col("parent"), F.coalesce("next", "b")
        ends = [F.when(to_parent, F.col("a")).otherwise(F.greatest("parent", below)), F.when(to_parent, below).otherwise(F.least("parent", below))]
        edges = checkpointed(known.select(ends[0].alias("a"), ends[1].alias("b")).where("a <> b").distinct())
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
