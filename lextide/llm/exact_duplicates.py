"""Exact duplicates by a distributed sort of whole texts.

Sampled splitters deal the texts to ranges, and every range is sorted, so equal texts stand next to
each other and a run ends where neighbours differ in any character.  Rows of equal texts are ordered by
a piece number drawn from their id, so that the splitters can also fall inside a very large group of
copies: no task gets all of it.  The runs of such a group are put together by their digests.

A null text counts as an empty one, and empty texts are equal to each other.  Rows that repeat both id
and text are copies too: one of them stays.  A row without an id stays only if no equal text has one.
Other columns play no part.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lextide.session import checkpointed


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep: str = "least", normalise: Callable[[Column], Column] | None = None) -> DataFrame:
    """For every row its id, keep_id, group_size, kept and text_sha256.

    `keep` says which id of equal texts stays: the "least" or the "greatest".  `normalise` changes texts
    before they are compared; as they are written otherwise.
    """
    if keep not in ("least", "greatest"):
        raise ValueError(f"keep is 'least' or 'greatest', not {keep!r}")
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    pieces = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def piece_of(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(pieces))

    rows = docs.select(F.col(id_column).alias("id"), (normalise(text) if normalise else text).alias("text"))
    # Splitters are short: the text's first characters, a hash of all of it, and the piece.
    rows = rows.select("*", F.substring("text", 1, 32).alias("start"), F.xxhash64("text").alias("hash"), piece_of("id").alias("piece"))
    rows = rows.repartitionByRange("start", "hash", "piece")

    order, best = (F.asc_nulls_last("id"), F.min) if keep == "least" else (F.desc_nulls_last("id"), F.max)
    run = Window.partitionBy("start", "hash", "piece", "text").orderBy(order)
    whole = run.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = checkpointed(rows.select("id", "piece", F.sha2("text", 256).alias("text_sha256"), F.row_number().over(run).alias("place"), F.count(F.lit(1)).over(whole).alias("size"), F.first("id").over(whole).alias("of_run")))

    group = Window.partitionBy("text_sha256")  # one row per piece of a text
    runs = rows.where("place = 1").select("text_sha256", "piece", best("of_run").over(group).alias("keep_id"), F.sum("size").over(group).alias("group_size"))
    kept = (F.col("place") == 1) & (F.col("piece") == piece_of("keep_id"))
    return rows.join(runs, ["text_sha256", "piece"]).select(F.col("id").alias(id_column), "keep_id", "group_size", kept.alias("kept"), "text_sha256")
