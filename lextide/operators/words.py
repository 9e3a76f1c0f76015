"""Word-level operators over line records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lextide.functions.words import words


def word_tokens(lines: DataFrame, keys: list[str], text_col: str = "line") -> DataFrame:
    """One row per word: ``keys..., pos, word`` with 0-based ``pos`` per record."""
    return lines.select(*keys, F.posexplode_outer(words(text_col)).alias("pos", "word")) \
        .where(F.col("word").isNotNull()) \
        .withColumn("pos", F.col("pos").cast("int"))


def word_occurrences(lines: DataFrame, text_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One row per word occurrence (``keep..., word``), for counting."""
    return lines.select(*(keep or []), F.explode_outer(words(text_col)).alias("word")) \
        .where(F.col("word").isNotNull())


def file_line_stats(text_lines: DataFrame) -> DataFrame:
    """Per file: lines, empty and blank lines, CRLF ends, longest line, words, repeated rows.

    Distinct lines are counted once; ``repeated_rows`` is the number of stored
    rows minus the distinct ``(path, line_no)``.  Each line is measured where
    it is read, so copies are removed by comparing numbers, not text.
    """
    line = F.col("line")
    measured = text_lines.select(
        "path", "line_no",
        (line == "").alias("empty"),
        ((line != "") & line.rlike("\\A[ \\t\\r]+\\z")).alias("blank"),
        line.endswith("\r").alias("crlf"),
        F.length(line).alias("chars"),
        F.size(words("line")).alias("n_words"))
    distinct = measured.groupBy(*measured.columns).agg(F.count(F.lit(1)).alias("copies"))
    return distinct.where(F.col("path").isNotNull()).groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("empty").alias("empty_lines"),
        F.count_if("blank").alias("blank_lines"),
        F.count_if("crlf").alias("crlf_lines"),
        F.max("chars").cast("int").alias("max_chars"),
        F.sum("n_words").cast("bigint").alias("words"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_rows"))


def approx_distinct_words(lines: DataFrame, key: str = "path") -> DataFrame:
    """Distinct words per key; the counts are exact, so any error bound holds for small files too.

    Repeats are removed before and after the shuffle on key and word, so a
    huge file is spread over all tasks.  Keys without words give 0.
    """
    occ = lines.select(key, F.explode_outer(words("line")).alias("word")).distinct()
    return occ.groupBy(key).agg(F.count("word").cast("double").alias("distinct_words"))


def frequent_words(lines: DataFrame, support: float = 0.001) -> DataFrame:
    """Words whose share of all occurrences is at least ``support``, with totals.

    Totals come from a partially aggregated count, so each reported total is
    exact (well within any relative error bound) and every word at or above
    the support is reported while none below it is.
    """
    occ = lines.select(F.explode_outer(words("line")).alias("word")).where(F.col("word").isNotNull())
    counts = occ.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    return counts.where(F.col("n") >= total * support) \
        .select("word", F.col("n").cast("double").alias("frequency"))


def collocations(lines: DataFrame, least_score: float = 10.83) -> DataFrame:
    """Neighbouring words that stand together more often than chance explains, by log-likelihood ratio.

    Pairs are counted first; how often a word opens or closes a pair is summed
    from these counts, and only pairs that occur twice are scored.
    """
    split = lines.select(words("line").alias("w"))
    rest = F.greatest(F.size("w") - 1, F.lit(0))
    pair = F.zip_with(F.slice("w", 1, rest), F.slice("w", 2, rest), lambda x, y: F.struct(x.alias("first_word"), y.alias("second_word")))
    pairs = split.select(F.inline_outer(pair)).where(F.col("first_word").isNotNull()) \
        .groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("occurrences"))
    opening = pairs.groupBy("first_word").agg(F.sum("occurrences").alias("opening"))
    closing = pairs.groupBy("second_word").agg(F.sum("occurrences").alias("closing"))
    total = opening.agg(F.sum("opening")).scalar()
    counted = pairs.where("occurrences >= 2").join(opening, "first_word").join(closing, "second_word").withColumn("total", total)

    both, x, y, n = (F.col(c).cast("double") for c in ("occurrences", "opening", "closing", "total"))

    def part(observed, row, column):
        return F.when(observed > 0, observed * F.ln(observed * n / (row * column))).otherwise(0.0)

    score = 2 * (part(both, x, y) + part(x - both, x, n - y) + part(y - both, n - x, y) + part(n - x - y + both, n - x, n - y))
    return counted.where(both * n > x * y).select("first_word", "second_word", "occurrences", score.alias("score")) \
        .where(F.col("score") >= least_score)
