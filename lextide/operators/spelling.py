"""Known names that misspelt and variant words probably stand for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lextide.functions.words import ascii_lower

WORD = r"[\p{L}\p{N}_]+"
CAPITALISED_WORD = r"(?<![\p{L}\p{N}_])\p{Lu}[\p{L}\p{N}_]*"
#: Edits between a word and its suggestion at most; a word also needs four characters for each.
MAX_EDITS = 2


def _part(text: Column, length: Column, edits: Column, part: Column, shift: Column) -> Column:
    """A key for the given one of ``edits + 1`` parts of a known word of ``length``, read from ``text`` with a shift."""
    start = F.floor(part * length / (edits + 1)).cast("int")
    end = F.floor((part + 1) * length / (edits + 1)).cast("int")
    return F.when(start + shift >= 0, F.xxhash64(edits, length, part, F.substring(text, start + shift + 1, end - start)))


def suggestions(lines: DataFrame, names: DataFrame) -> DataFrame:
    """``word, suggestion, distance, frequency`` for capitalised words of ``lines`` that no name (``surface``) has.

    A word's suggestions are the nearest words of the names, by inserted,
    deleted or replaced characters; the case of ASCII letters doesn't matter.
    With ``d`` edits between two words, one of ``d + 1`` parts of the known
    word is unchanged in the other, moved by ``d`` places at most.  Words that
    share such a part meet in an equi-join, and only they are compared, so no
    word is held against the whole list.
    """
    known = names.select(F.explode_outer(F.regexp_extract_all("surface", F.lit(WORD), 0)).alias("suggestion")) \
        .where(F.col("suggestion").isNotNull()).distinct()
    found = lines.select("path", "line_no", F.regexp_extract_all("line", F.lit(CAPITALISED_WORD), 0).alias("words")).distinct() \
        .select(F.explode_outer("words").alias("word")).where(F.col("word").isNotNull()) \
        .groupBy("word").agg(F.count(F.lit(1)).alias("frequency"))
    unknown = found.join(known, F.col("word") == F.col("suggestion"), "left_anti") \
        .withColumn("edits", F.least(F.lit(MAX_EDITS), F.floor(F.length("word") / 4).cast("int")))

    def parts(text: Column, length: Column, edits: Column, shifts: Column) -> Column:
        return F.flatten(F.transform(F.sequence(F.lit(0), edits), lambda part: F.transform(shifts, lambda shift: _part(text, length, edits, part, shift))))

    spelt, edits = ascii_lower("word"), F.col("edits")
    lengths = F.sequence(F.length("word") - edits, F.length("word") + edits)
    word_keys = F.flatten(F.transform(lengths, lambda length: parts(spelt, length, edits, F.sequence(-edits, edits))))
    name, none = ascii_lower("suggestion"), F.array(F.lit(0))
    name_keys = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(MAX_EDITS)), lambda most: parts(name, F.length("suggestion"), most, none)))

    left = unknown.select("word", "frequency", "edits", F.explode_outer(F.array_distinct(word_keys)).alias("part"))
    right = known.select("suggestion", F.explode_outer(F.array_distinct(name_keys)).alias("part"))
    distance = F.levenshtein(spelt, name, MAX_EDITS)
    near = left.join(right, "part").withColumn("distance", distance).where((F.col("distance") >= 0) & (F.col("distance") <= edits)) \
        .select("word", "suggestion", "distance", "frequency").distinct()
    nearest = F.min("distance").over(Window.partitionBy("word"))
    return near.withColumn("nearest", nearest).where(F.col("distance") == F.col("nearest")).drop("nearest")
