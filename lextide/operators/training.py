"""Labelled training sentences for the statistical name tagger.

A sentence is all token rows of one ``sent_id`` ordered by ``tok_no``.  These
operators validate sentences, turn token labels into name spans, and build the
per-token context features the tagger learns from.  Sentences are short, so
windows partitioned by sentence stay small whatever the corpus size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lextide.operators.gazetteer import LABELS

TOKEN_LABELS = (*LABELS, "O")


def sentence_check(tokens: DataFrame) -> DataFrame:
    """One row per sentence: ``sent_id, subset, tokens, reason, valid, duplicate_of``.

    ``reason`` is the first of ``bad_label`` (a null label or one that is not
    exactly PERSON, ORGANIZATION, LOCATION or O), ``gap`` (token numbers are
    not exactly ``0..tokens-1``), ``mixed_subset`` and ``empty_token``.
    ``duplicate_of`` is the smallest other sentence with the same token
    sequence when it is smaller than this one.
    """
    bad_label = F.col("label").isNull() | ~F.col("label").isin(*TOKEN_LABELS)
    per = tokens.groupBy("sent_id").agg(
        F.min_by("subset", "tok_no").alias("subset"),
        F.count(F.lit(1)).alias("tokens"),
        F.max(bad_label.cast("int")).alias("_bad"),
        F.min("tok_no").alias("_min"), F.max("tok_no").alias("_max"),
        (F.min("subset") != F.max("subset")).alias("_mixed"),
        F.max((F.col("token") == "").cast("int")).alias("_empty"),
        F.sort_array(F.collect_list(F.struct("tok_no", "token"))).alias("_seq"),
    )
    distinct = F.size(F.array_distinct("_seq.tok_no"))
    gap = ~((F.col("_min") == 0) & (F.col("_max") == F.col("tokens") - 1) & (distinct == F.col("tokens")))
    reason = (F.when(F.col("_bad") == 1, F.lit("bad_label"))
              .when(gap, F.lit("gap"))
              .when(F.col("_mixed"), F.lit("mixed_subset"))
              .when(F.col("_empty") == 1, F.lit("empty_token")))
    checked = per.select("sent_id", "subset", "tokens", reason.alias("reason"),
                         F.col("_seq.token").alias("_words"))
    first = checked.groupBy("_words").agg(F.min("sent_id").alias("_first"))
    out = checked.join(first, "_words")
    return out.select(
        "sent_id", "subset", "tokens", "reason", F.col("reason").isNull().alias("valid"),
        F.when(F.col("_first") < F.col("sent_id"), F.col("_first")).alias("duplicate_of"))


def valid_tokens(tokens: DataFrame, check: DataFrame | None = None) -> DataFrame:
    """Token rows of valid sentences only."""
    check = check if check is not None else sentence_check(tokens)
    return tokens.join(check.where("valid").select("sent_id"), "sent_id", "left_semi")


def gold_spans(tokens: DataFrame) -> DataFrame:
    """Maximal runs of adjacent tokens with one name label, as spans.

    Columns: ``sent_id, subset, begin_tok, end_tok, label, surface``.  O,
    null and other labels end a run; a missing token number does not.
    """
    return label_runs(tokens, "label")


def label_runs(tokens: DataFrame, label_col: str) -> DataFrame:
    """Spans from per-token labels in ``label_col`` (runs of one name label)."""
    w = Window.partitionBy("sent_id").orderBy("tok_no")
    is_name = F.col(label_col).isin(*LABELS)
    prev = F.lag(F.when(is_name, F.col(label_col)), 1).over(w)
    marked = tokens.select(
        "sent_id", "subset", "tok_no", "token", F.col(label_col).alias("_label"),
        is_name.alias("_name"),
        (is_name & (prev.isNull() | (prev != F.col(label_col)))).cast("int").alias("_start"),
    )
    runs = marked.withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    names = runs.where("_name")
    spans = names.groupBy("sent_id", "_run").agg(
        F.min_by("subset", "tok_no").alias("subset"),
        F.min("tok_no").alias("begin_tok"),
        (F.max("tok_no") + 1).alias("end_tok"),
        F.first("_label").alias("label"),
        F.array_join(F.sort_array(F.collect_list(F.struct("tok_no", "token")))["token"], " ").alias("surface"),
    )
    return spans.select("sent_id", "subset", F.col("begin_tok").cast("int"), F.col("end_tok").cast("int"),
                        "label", "surface")


def word_shape(token) -> F.Column:
    """Character-class shape: upper ``X``, lower ``x``, digit ``d``, other ``-``.

    Runs of one class longer than two are cut to two, so ``Mcdonald`` and
    ``Mcd`` share a shape with every token of the same class sequence.
    """
    t = F.col(token) if isinstance(token, str) else token
    s = F.regexp_replace(t, "[^\\p{Lu}\\p{Ll}\\p{Nd}]", "-")
    s = F.regexp_replace(s, "\\p{Lu}", "X")
    s = F.regexp_replace(s, "\\p{Ll}", "x")
    s = F.regexp_replace(s, "\\p{Nd}", "d")
    return F.regexp_replace(s, "(.)\\1{2,}", "$1$1")


def affixes(token, longest: int = 6):
    """(prefixes, suffixes) of 1..min(longest, length) code points, shortest first."""
    t = F.col(token) if isinstance(token, str) else token
    n = F.least(F.length(t), F.lit(longest))
    lengths = F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
    prefixes = F.transform(lengths, lambda k: t.substr(F.lit(1), k))
    suffixes = F.transform(lengths, lambda k: t.substr(F.length(t) - k + 1, k))
    return prefixes, suffixes


def token_features(tokens: DataFrame) -> DataFrame:
    """Context features per token row (neighbours skip missing token numbers)."""
    w = Window.partitionBy("sent_id").orderBy("tok_no")
    left = F.reverse(F.collect_list("token").over(w.rowsBetween(-5, -1)))
    right = F.collect_list("token").over(w.rowsBetween(1, 5))
    prefixes, suffixes = affixes("token")
    return tokens.select(
        "sent_id", "tok_no", "token", "label",
        F.lag("token", 1).over(w).alias("prev_token"),
        F.lead("token", 1).over(w).alias("next_token"),
        prefixes.alias("prefixes"), suffixes.alias("suffixes"),
        left.alias("left_words"), right.alias("right_words"),
        word_shape("token").alias("shape"),
    )


def token_clusters(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Each token with its word-cluster number (exact, case-sensitive), or null.

    The lexicon is a fixed-size table; the join is left, so tokens are never
    dropped, and the lexicon's unique tokens mean none is repeated.
    """
    return tokens.join(lexicon.select("token", "cluster"), "token", "left") \
        .select("sent_id", "tok_no", "token", "cluster")


def cluster_coverage(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per subset: tokens, tokens found in the lexicon, and their share."""
    marked = tokens.join(lexicon.select("token", F.lit(1).alias("_in")), "token", "left")
    per = marked.groupBy("subset").agg(
        F.count(F.lit(1)).alias("tokens"),
        F.count("_in").alias("covered"))
    return per.select("subset", "tokens", "covered", (F.col("covered") / F.col("tokens")).alias("share"))
