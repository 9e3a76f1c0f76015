"""Licences in texts, by word bigrams in common with licence texts and the usual ways to name a licence.

Texts are normalised to lower-case words.  Windows as long as a notice slide over a text, an eighth of
their length at a time; a window carries the licence if the Dice coefficient of its word bigrams and the
notice's is `MIN_DICE` or more.  As both are equally long, that is the share of bigrams they have in
common.  Numbers in a notice are versions, so a window must have all of them.  Where windows of several
notices overlap, the one with most bigrams in common beyond those it lacks stands for the place: a notice of the
LGPL is none of the GPL.

The comparison is a join of the texts' bigrams with those of the notices, a table of fixed size, followed by
counting.  Texts without a word that every such window must have take no part, nor do notices longer than
a text allows or with too few bigrams anywhere in it.  Equal texts are compared once, and all counts of a text are
made where it lies.  Everything runs on DataFrame functions.

A null or empty text carries no licence.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lextide.llm import license_texts

MIN_DICE = 0.8

#: Words that most English texts have, so that looking for them spares no comparison.
COMMON = {"a", "and", "any", "by", "for", "in", "is", "of", "or", "that", "the", "this", "to", "under", "with", "without", "you"}

#: Overlapping windows meet in cells of so many words.
CELL = 4


def _bigrams(text: str) -> list[str]:
    words = re.findall("[a-z0-9]+", text.lower())
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def needed_words(notices: list[list[str]], min_dice: float) -> list[str]:
    """Words of which a window must have one to reach the coefficient with any of the notices.

    It may lack a share of 1 - `min_dice` of a notice's bigrams, so words that stand in more than
    these cannot all be missing.
    """
    chosen: list[str] = []
    words = {w for n in notices for b in n for w in b.split()}
    holders = Counter(w for n in notices for w in {w for b in n for w in b.split()})
    ranked = sorted(words, key=lambda w: (w in COMMON, w.isdigit(), -holders[w] * len(w), w))
    for notice in notices:
        spare = math.floor(len(notice) * (1 - min_dice) + 1e-9)
        for word in ranked:
            if sum(any(w in chosen for w in b.split()) for b in notice) > spare:
                break
            if word not in chosen and any(word in b.split() for b in notice):
                chosen.append(word)
    return chosen


def _windows(texts: DataFrame, known: list[tuple[str, list[str]]], min_dice: float) -> DataFrame:
    """The windows of `texts` (`_key, _words`) that reach the coefficient: `_key, license, first, last, dice, lead`."""
    spark = texts.sparkSession
    bigrams = [(i, len(own), max(1, (len(own) + 1) // 8), b, n, any(w.isdigit() for w in b.split()))
               for i, (_, own) in enumerate(known) for b, n in Counter(own).items()]
    table = spark.createDataFrame(bigrams, "notice int, size int, step int, bigram string, times int, number boolean")
    notices = spark.createDataFrame([(i, name, len(own), max(1, (len(own) + 1) // 8), sum(any(w.isdigit() for w in b.split()) for b in own))
                                     for i, (name, own) in enumerate(known)], "notice int, license string, size int, step int, numbers int")

    pairs = F.zip_with(F.slice("_words", 1, F.size("_words") - 1), F.slice("_words", 2, F.size("_words")), lambda a, b: F.concat_ws(" ", a, b))
    places = texts.where(F.size("_words") > 1).select("_key", F.size("_words").alias("_length"), F.posexplode(pairs).alias("place", "bigram"))
    hits = places.join(F.broadcast(table), "bigram").where(F.col("_length") - 1 >= F.col("size") * min_dice)
    earliest = F.floor((F.col("place") - F.col("size") + F.col("step")) / F.col("step"))
    enough = F.sum(F.least(F.size("places"), "times")).over(Window.partitionBy("_key", "notice")) >= F.col("size") * min_dice
    hits = hits.groupBy("_key", *table.columns).agg(F.collect_list("place").alias("places")) \
        .withColumn("enough", enough).where("enough").withColumn("place", F.explode("places"))
    shared = hits.withColumn("window", F.explode(F.sequence(earliest, F.floor(F.col("place") / F.col("step"))))) \
        .groupBy("_key", "notice", "window", "bigram", "times", "number").agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("n", F.least("n", "times")) \
        .groupBy("_key", "notice", "window").agg(F.sum("n").alias("shared"), F.sum(F.when(F.col("number"), F.col("n")).otherwise(0)).alias("versions"))
    alike = shared.join(F.broadcast(notices), "notice").where((F.col("shared") >= F.col("size") * min_dice) & (F.col("versions") == F.col("numbers")))
    first = F.col("window") * F.col("step")
    return alike.select("_key", "license", first.alias("first"), (first + F.col("size")).alias("last"),
                        (F.col("shared") / F.col("size")).alias("dice"), (2 * F.col("shared") - F.col("size")).alias("lead"))


def find_licenses(docs: DataFrame, text_column: str = "text", notices: list[tuple[str, str]] | None = None, min_dice: float = MIN_DICE) -> DataFrame:
    """Add `licenses`: array<struct<license, dice>>, each licence once with its highest coefficient, by name.

    A column of that name is replaced, as is one called `_key`; all others stay.  `notices` are pairs of a licence and a text.
    """
    known = [(name, _bigrams(text)) for name, text in (license_texts.notices() if notices is None else notices)]
    known = [(name, bigrams) for name, bigrams in known if bigrams]
    empty = F.array().cast("array<struct<license:string,dice:double>>")
    if not known:
        return docs.withColumn("licenses", empty)
    text = F.col(text_column)
    needed = rf"(?i)(?<![a-z0-9])(?:{'|'.join(needed_words([b for _, b in known], min_dice))})(?![a-z0-9])"
    texts = docs.where(text.rlike(needed)).select(F.sha2(text, 256).alias("_key"), text.alias("_text")).distinct().repartition("_key") \
        .select("_key", F.regexp_extract_all(F.lower("_text"), F.lit("[a-z0-9]+"), F.lit(0)).alias("_words"))

    windows = _windows(texts, known, min_dice)
    cells = windows.withColumn("cell", F.explode(F.sequence(F.floor(F.col("first") / CELL), F.floor(F.col("last") / CELL))))
    best = F.max("lead").over(Window.partitionBy("_key", "cell"))
    middle = F.floor((F.col("first") + F.col("last")) / 2 / CELL)
    standing = cells.withColumn("best", best).where((F.col("cell") == middle) & (F.col("lead") == F.col("best")))
    found = standing.groupBy("_key", "license").agg(F.max("dice").alias("dice")) \
        .groupBy("_key").agg(F.sort_array(F.collect_list(F.struct("license", "dice"))).alias("licenses"))
    keyed = docs.drop("licenses").withColumn("_key", F.sha2(text, 256))
    return keyed.join(found, "_key", "left").withColumn("licenses", F.coalesce("licenses", empty)).drop("_key")
