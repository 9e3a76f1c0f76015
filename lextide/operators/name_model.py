"""Statistical name tagger: learn to find names from labelled sentences.

A dictionary cannot find names it does not list.  This tagger learns from
sentences whose tokens are labelled PERSON, ORGANIZATION, LOCATION or O, with
word clusters from a lexicon as a further hint, and tags records of free text
with the :class:`~lextide.operators.sequence_tagger.SequenceTagger` it fits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lextide.functions.arrays import running_sums
from lextide.operators.gazetteer import LABELS
from lextide.operators.sequence_tagger import ROUNDS, SequenceTagger
from lextide.operators.training import label_runs, sentence_check
from lextide.session import checkpointed


def sentence_records(tokens: DataFrame) -> DataFrame:
    """``sent_id, line, tokens, mentions``: sentences as text, with the places of their tokens and names."""
    rows = tokens.groupBy("sent_id").agg(F.sort_array(F.collect_list(F.struct("tok_no", "token", "label", "subset"))).alias("rows"))
    rows = rows.withColumn("_sizes", F.transform("rows", lambda t: F.length(t["token"]) + 1)).withColumn("_ends", running_sums(F.col("_sizes")))
    placed = F.zip_with("rows", "_ends", lambda t, end: F.struct(
        (end - 1 - F.length(t["token"])).alias("begin_pos"), (end - 1).alias("end_pos"), t["label"].alias("label"),
        t["tok_no"].alias("tok_no"), t["token"].alias("token"), t["subset"].alias("subset")))
    return rows.select("sent_id", F.array_join("rows.token", " ").alias("line"), placed.alias("tokens")) \
        .withColumn("mentions", F.filter("tokens", lambda t: t["label"].isin(*LABELS)))


def _capitalised_openings(tokens: DataFrame) -> DataFrame:
    """Copies of sentences that open with a lower-case outside word, capitalised.

    In running text most lines and sentences open with a capitalised common
    word (``And``, ``She``); these copies teach the model that such a word is
    no name.  Copies get negative sentence ids so they never meet originals.
    """
    openers = tokens.where((F.col("tok_no") == 0) & (F.col("label") == "O")
                           & F.col("token").rlike("\\A\\p{Ll}")).select("sent_id")
    copies = tokens.join(openers, "sent_id", "left_semi")
    return copies.select(
        (-F.col("sent_id") - 1).alias("sent_id"), "tok_no",
        F.when(F.col("tok_no") == 0, F.concat(F.upper(F.substring("token", 1, 1)),
                                              F.expr("substring(token, 2)"))).otherwise(F.col("token")).alias("token"),
        "label", "subset")


def _valid(tokens: DataFrame, subset: str) -> DataFrame:
    valid = sentence_check(tokens).where("valid").select("sent_id")
    return tokens.join(valid, "sent_id", "left_semi").where(F.col("subset") == subset)


def fit_tagger(tokens: DataFrame, lexicon: DataFrame, rounds: int = ROUNDS) -> SequenceTagger:
    """Fit on the valid ``train`` sentences of a labelled token table."""
    train = _valid(tokens, "train")
    sentences = sentence_records(train.unionByName(_capitalised_openings(train).select(train.columns)))
    return SequenceTagger.fit(checkpointed(sentences.select("line", "mentions")), rounds=rounds, lexicon=lexicon)


def save_model(model: SequenceTagger, path: str) -> None:
    """Save a fitted tagger; an existing path is an error, never replaced."""
    model.save(SparkSession.active(), path)


def load_model(path: str) -> SequenceTagger:
    return SequenceTagger.load(SparkSession.active(), path)


def _predicted_tokens(model: SequenceTagger, tokens: DataFrame) -> DataFrame:
    """The tokens with ``predicted``, the label of the span that they begin in."""
    sentences = sentence_records(tokens)
    spans = model.tag(sentences, ["sent_id"]).groupBy("sent_id").agg(F.collect_list(F.struct("begin_pos", "end_pos", "label")).alias("spans"))
    rows = sentences.join(spans, "sent_id", "left").select("sent_id", "spans", F.explode_outer("tokens").alias("t"))
    around = F.filter("spans", lambda s: (s["begin_pos"] <= F.col("t.begin_pos")) & (F.col("t.begin_pos") < s["end_pos"]))
    return rows.select("sent_id", "t.subset", "t.tok_no", "t.token", F.coalesce(F.try_element_at(around, F.lit(1))["label"], F.lit("O")).alias("predicted"))


def evaluate(model: SequenceTagger, tokens: DataFrame) -> DataFrame:
    """Span precision, recall and F1 per label on the valid ``test`` sentences.

    A predicted span is correct when sentence, first token, end token and
    label all equal those of a gold span.
    """
    test = _valid(tokens, "test")
    gold = label_runs(test, "label").select("sent_id", "begin_tok", "end_tok", "label")
    predicted_tokens = _predicted_tokens(model, test)
    predicted = label_runs(predicted_tokens, "predicted").select("sent_id", "begin_tok", "end_tok", "label")
    correct = predicted.join(gold, ["sent_id", "begin_tok", "end_tok", "label"], "left_semi")
    labels = tokens.sparkSession.createDataFrame([(x,) for x in LABELS], "label STRING")

    def count(df, name):
        return df.groupBy("label").agg(F.count(F.lit(1)).alias(name))

    m = labels.join(count(gold, "gold"), "label", "left") \
        .join(count(predicted, "predicted"), "label", "left") \
        .join(count(correct, "correct"), "label", "left") \
        .fillna(0, ["gold", "predicted", "correct"])
    precision = F.when(F.col("predicted") > 0, F.col("correct") / F.col("predicted")).otherwise(0.0)
    recall = F.when(F.col("gold") > 0, F.col("correct") / F.col("gold")).otherwise(0.0)
    m = m.select("label", F.col("gold").cast("bigint"), F.col("predicted").cast("bigint"),
                 F.col("correct").cast("bigint"), precision.alias("precision"), recall.alias("recall"))
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    return m.withColumn("f1", f1)


def tag_records(model: SequenceTagger, records: DataFrame, keys: list[str], text_col: str = "line") -> DataFrame:
    """Spans ``keys..., begin_pos, end_pos, label, surface`` found by the model, without a shuffle."""
    return model.tag(records, keys, text_col)
