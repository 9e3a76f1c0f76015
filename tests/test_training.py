"""Labelled sentences: validation, gold spans, features and cluster lookups."""

from lextide.operators import training

SCHEMA = "sent_id long, tok_no int, token string, label string, subset string"


def _tokens(spark):
    rows = [
        (1, 0, "Ada", "PERSON", "train"), (1, 1, "Lind", "PERSON", "train"), (1, 2, "went", "O", "train"),
        (1, 3, "to", "O", "train"), (1, 4, "Rome", "LOCATION", "train"), (1, 5, ".", "O", "train"),
        (2, 0, "Ada", "PERSON", "train"), (2, 1, "Lind", "PERSON", "train"), (2, 2, "went", "O", "train"),
        (2, 3, "to", "O", "train"), (2, 4, "Rome", "LOCATION", "train"), (2, 5, ".", "O", "train"),
        (3, 0, "Bank", "ORGANIZATION", "test"), (3, 2, "of", "ORGANIZATION", "test"),
        (4, 0, "x", "person", "test"), (5, 0, "y", None, "test"),
        (6, 0, "a", "O", "train"), (6, 1, "b", "O", "test"),
        (7, 0, "", "O", "test"),
        (8, 0, "Ada", "PERSON", "test"), (8, 1, "Rome", "LOCATION", "test"), (8, 2, "Rome", "LOCATION", "test"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_sentence_check(spark):
    got = {r.sent_id: (r.subset, r.tokens, r.reason, r.valid, r.duplicate_of)
           for r in training.sentence_check(_tokens(spark)).collect()}
    assert got[1] == ("train", 6, None, True, None)
    assert got[2] == ("train", 6, None, True, 1)
    assert got[3] == ("test", 2, "gap", False, None)
    assert got[4][2] == "bad_label" and got[5][2] == "bad_label"
    assert got[6][2] == "mixed_subset" and got[6][0] == "train"
    assert got[7][2] == "empty_token"


def test_gold_spans(spark):
    got = sorted(tuple(r) for r in training.gold_spans(_tokens(spark)).collect())
    assert (1, "train", 0, 2, "PERSON", "Ada Lind") in got
    assert (1, "train", 4, 5, "LOCATION", "Rome") in got
    assert (3, "test", 0, 3, "ORGANIZATION", "Bank of") in got
    assert (8, "test", 1, 3, "LOCATION", "Rome Rome") in got
    assert not [g for g in got if g[0] in (4, 5)]


def test_token_features(spark):
    rows = {(r.sent_id, r.tok_no): r for r in training.token_features(_tokens(spark)).collect()}
    r = rows[(1, 0)]
    assert r.prev_token is None and r.next_token == "Lind"
    assert r.prefixes == ["A", "Ad", "Ada"] and r.suffixes == ["a", "da", "Ada"]
    assert r.left_words == [] and r.right_words == ["Lind", "went", "to", "Rome", "."]
    assert rows[(1, 5)].left_words == ["Rome", "to", "went", "Lind", "Ada"]
    assert rows[(3, 2)].prev_token == "Bank"
    long = spark.createDataFrame([(9, 0, "Abcdefghi", "O", "x"), (9, 1, "Xyzabcdef", "O", "x"),
                                  (9, 2, "42", "O", "x")], SCHEMA)
    rows = {r.tok_no: r for r in training.token_features(long).collect()}
    assert rows[0].prefixes[-1] == "Abcdef" and rows[0].suffixes[-1] == "defghi"
    assert rows[0].shape == rows[1].shape and rows[0].shape != rows[2].shape


def test_clusters_and_coverage(spark):
    lexicon = spark.createDataFrame([("Ada", 3), ("went", 7), ("rome", 9)], "token string, cluster int")
    tokens = _tokens(spark)
    got = {(r.sent_id, r.tok_no): r.cluster for r in training.token_clusters(tokens, lexicon).collect()}
    assert len(got) == tokens.count()
    assert got[(1, 0)] == 3 and got[(1, 4)] is None and got[(1, 2)] == 7
    cov = {r.subset: (r.tokens, r.covered) for r in training.cluster_coverage(tokens, lexicon).collect()}
    assert cov["train"] == (13, 4)
