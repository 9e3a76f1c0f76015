"""Statistical tagger: laws of its spans and held-out accuracy."""

import itertools
import os

import numpy as np
from pyspark.sql import functions as F

from lextide.operators import name_model
from lextide.sources.tables import read_table
from tests.conftest import data_root


def test_spans_keep_their_laws(spark, sf_mid, scratch):
    tokens = read_table(spark, sf_mid, "tagged_tokens")
    lexicon = read_table(spark, sf_mid, "word_clusters")
    model = name_model.fit_tagger(tokens, lexicon)
    name_model.save_model(model, f"{scratch}/model")
    model = name_model.load_model(f"{scratch}/model")
    # Made-up lines, including empty, blank and emoji-led ones.
    lines = spark.createDataFrame([
        ("f", 0, "Praestsheth travelled to Gynmosgex with Saetru ."), ("f", 1, ""), ("f", 2, "   "),
        ("f", 3, "😀 Nobody at Braendzuth Bank had heard of Garnerk Casthaes."), ("f", 4, None),
        ("f", 5, "They walked from Pustkaethy to Flurdomlaem in two days.")],
        "path string, line_no int, line string")
    spans = name_model.tag_records(model, lines, ["path", "line_no"])
    rows = spans.join(lines, ["path", "line_no"]).collect()
    assert rows, "the tagger finds names in template sentences"
    for r in rows:
        assert r.line[r.begin_pos:r.end_pos] == r.surface
        assert r.label in ("PERSON", "ORGANIZATION", "LOCATION")
    assert not [r for r in rows if r.line_no in (1, 2, 4)]
    by_line = {}
    for r in sorted(rows, key=lambda r: (r.line_no, r.begin_pos)):
        prev = by_line.get(r.line_no)
        assert prev is None or prev <= r.begin_pos
        by_line[r.line_no] = r.end_pos
    again = name_model.tag_records(model, lines.repartition(3), ["path", "line_no"])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, spans.collect()))


def test_held_out_f1_on_the_large_training_set(spark, scratch):
    base = os.path.join(data_root(), "sf0.1")
    tokens = read_table(spark, base, "tagged_tokens")
    lexicon = read_table(spark, base, "word_clusters")
    train = tokens.where(F.col("subset") == "train").select("sent_id").distinct().count()
    assert train >= 1000
    model = name_model.fit_tagger(tokens, lexicon)
    metrics = name_model.evaluate(model, tokens).collect()
    correct = sum(r.correct for r in metrics)
    predicted = sum(r.predicted for r in metrics)
    gold = sum(r.gold for r in metrics)
    precision, recall = correct / predicted, correct / gold
    assert 2 * precision * recall / (precision + recall) >= 0.5
