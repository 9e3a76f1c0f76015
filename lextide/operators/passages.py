"""A full-text index of lines, saved as tables, and searches that rank the lines by BM25."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lextide.functions.words import words

SATURATION, LENGTH_WEIGHT = 1.2, 0.75
DECIMALS = 6
#: Parts that the lines of each word are dealt to before they are ranked.
SHARES = 256
#: Words that a task sorts for the index, about; at some 160 bytes each they fit in memory.
WORDS_IN_TASK = 1 << 19
LINE = ["path", "line_no"]


def save_index(lines: DataFrame, folder: str) -> None:
    """Write the index of distinct ``lines`` (``path, line_no, line``) to a new folder.

    ``postings`` has a row per word and line, sorted by word, so that a search
    reads only the row groups of its words, and a frequent word fills several
    files.  ``sizes`` has the number of lines with words and their mean length.

    A word rarely comes twice in a line, so hash tables of words and lines would
    hold nearly every word of a task.  Words are sorted instead, which the index
    needs anyway, and the repeats of a word in a line are counted as they follow
    each other.
    """
    split = lines.select(*LINE, words("line").alias("words")).withColumn("length", F.size("words"))
    split.where(F.col("length") > 0).agg(F.count(F.lit(1)).alias("lines"), F.avg("length").alias("mean_length")) \
        .write.parquet(f"{folder}/sizes")
    count, mean = lines.sparkSession.read.parquet(f"{folder}/sizes").first()
    tasks = max(1, math.ceil(count * (mean or 0) / WORDS_IN_TASK))
    repeats = Window.partitionBy("word", *LINE, "length").orderBy("length")
    split.select(*LINE, "length", F.explode_outer("words").alias("word")).where(F.col("word").isNotNull()) \
        .repartitionByRange(tasks, "word", *LINE) \
        .select("word", *LINE, "length", F.row_number().over(repeats).cast("bigint").alias("occurrences"), F.lead("word").over(repeats).alias("next")) \
        .where(F.col("next").isNull()).drop("next").sortWithinPartitions("word", *LINE) \
        .write.parquet(f"{folder}/postings")


def search(spark: SparkSession, folder: str, searches: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` best lines for every ``surface``: ``surface, position, path, line_no, score``.

    The ``top``-th best line of a single word is a floor for the whole search.
    Words that together can't lift a line to that floor, such as "of" in a long
    name, bring no lines of their own; they only add to the scores of lines
    that other words found.  The results are those of scoring every line.
    """
    terms = searches.select("surface").distinct() \
        .select("surface", F.explode_outer(F.array_distinct(words("surface"))).alias("word")).where(F.col("word").isNotNull())
    postings = spark.read.parquet(f"{folder}/postings").join(terms.select("word").distinct(), "word", "left_semi")
    total, mean = spark.read.parquet(f"{folder}/sizes").first()
    held = postings.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    weight = F.ln(1 + (total - F.col("n") + 0.5) / (F.col("n") + 0.5)) * (SATURATION + 1)
    damping = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(mean or 1.0))
    scored = postings.join(held, "word").select("word", *LINE, (weight * F.col("occurrences") / (F.col("occurrences") + damping)).alias("part"))

    # The best lines of a share of each word's lines come first, so that no task ranks all lines of a frequent word.
    shares = scored.select("word", "part", F.pmod(F.xxhash64(*LINE), F.lit(SHARES)).alias("share")).repartition("word", "share")
    of_share, best = (Window.partitionBy(*keys).orderBy(F.desc("part")) for keys in (["word", "share"], ["word"]))
    limits = shares.withColumn("place", F.row_number().over(of_share)).where(F.col("place") <= top) \
        .withColumn("place", F.row_number().over(best)).where(F.col("place") <= top) \
        .groupBy("word").agg(F.max("part").alias("most"), F.max(F.when(F.col("place") == top, F.col("part"))).alias("floor"))
    whole = Window.partitionBy("surface")
    weakest_first = whole.orderBy("most", "word").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slack = 2 * 10.0**-DECIMALS  # scores that are equal once rounded
    ranked = terms.join(limits, "word").select(
        "surface", "word", (F.sum("most").over(weakest_first) >= F.coalesce(F.max("floor").over(whole), F.lit(0.0)) - slack).alias("leads"))

    found = ranked.where("leads").join(scored, "word").groupBy("surface", *LINE).agg(F.sum("part").alias("part"))
    added = found.select("surface", *LINE).join(ranked.where(~F.col("leads")).select("surface", "word"), "surface") \
        .join(scored, ["word", *LINE]).select("surface", *LINE, "part")
    scores = found.unionByName(added).groupBy("surface", *LINE).agg(F.round(F.sum("part"), DECIMALS).alias("score"))
    order = Window.partitionBy("surface").orderBy(F.desc("score"), *LINE)
    return scores.withColumn("position", F.row_number().over(order)).where(F.col("position") <= top) \
        .select("surface", "position", *LINE, "score")
