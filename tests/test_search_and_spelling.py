"""Spelling suggestions and full-text search, against plain Python over all words and lines."""

import math
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from lextide.operators import passages, spelling
from lextide.plans import queries as q

LINES = "path string, line_no int, line string"


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def folded(word):
    return re.sub("[A-Z]", lambda m: m[0].lower(), word)


def expected_suggestions(lines, names):
    known = {w for name in names for w in re.findall(r"\w+", name)}
    counts = Counter(w for line in lines for w in re.findall(r"\w+", line) if w[0].isupper() and w not in known)
    out = []
    for word, n in counts.items():
        near = {k: edits(folded(word), folded(k)) for k in known if abs(len(k) - len(word)) <= 2}
        least = min(near.values(), default=9)
        if least <= min(2, len(word) // 4):
            out += [(word, k, least, n) for k, d in near.items() if d == least]
    return sorted(out)


def test_suggestions_equal_comparing_all_words(spark):
    rng = random.Random(5)  # made-up names, and words that differ from them by up to three edits
    names = ["London", "LONDON Bridge", "Élan", "Al", "Zürich", "𝒳avier"] + ["".join(rng.choices("abc", k=rng.randint(1, 12))).title() for _ in range(60)]
    texts = ["LonDon Londoné Lodnon lond", "AL Elan ZURICH Zürrich", "", "X" * 3000, "𝒳avierr Xavier"]
    for name in names * 4:
        word = list(name)
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(word))
            word[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "b", "é"])
        texts.append("".join(word).capitalize() + " x")
    lines = spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)] * 2, LINES)
    got = spelling.suggestions(lines, spark.createDataFrame([(n,) for n in names], "surface string"))
    expected = expected_suggestions(texts, names)
    assert len(expected) > 50
    assert sorted(map(tuple, got.collect())) == expected


def expected_lines(lines, names, top):
    split = {key: re.findall("[a-z0-9_]+", folded(line)) for key, line in lines.items()}
    split = {key: w for key, w in split.items() if w}
    mean = sum(map(len, split.values())) / len(split)
    holding = defaultdict(dict)
    for key, found in split.items():
        for word, n in Counter(found).items():
            holding[word][key] = n
    out = {}
    for name in names:
        scores = defaultdict(float)
        for word in set(re.findall("[a-z0-9_]+", folded(name))):
            n = len(holding[word])
            for key, f in holding[word].items():
                scores[key] += math.log(1 + (len(split) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(split[key]) / mean))
        best = sorted((-round(score, 6), key) for key, score in scores.items())[:top]
        out |= {(name, i): (*key, -score) for i, (score, key) in enumerate(best, 1)}
    return out


def assert_same_lines(got, expected):
    rows = {(r.surface, r.position): (r.path, r.line_no, r.score) for r in got.collect()}
    assert rows.keys() == expected.keys()
    for key, (path, line_no, score) in expected.items():
        assert rows[key][:2] == (path, line_no) and abs(rows[key][2] - score) < 2e-6


def test_search_equals_scoring_every_line(spark, scratch):
    rng = random.Random(6)  # made-up lines with frequent and rare words
    vocabulary = ["of", "the", *(f"w{i}" for i in range(40))]
    weights = [60, 60, *(40 / (i + 1) for i in range(40))]
    lines = {(f"f{i % 3}", i): " ".join(rng.choices(vocabulary, weights, k=rng.randint(0, 12))) for i in range(900)}
    names = ["W3 of the W9", "w30", "of", "the of", "W1 W2 W3", "w39 of w39", "nowhere", "", "w38 w37 the"]
    passages.save_index(spark.createDataFrame([(*key, line) for key, line in lines.items()], LINES), f"{scratch}/index")
    for top in (1, 10):
        got = passages.search(spark, f"{scratch}/index", spark.createDataFrame([(n,) for n in names], "surface string"), top)
        assert_same_lines(got, expected_lines(lines, names, top))


def test_the_index_is_sorted_in_small_parts(spark, scratch, monkeypatch):
    monkeypatch.setattr(passages, "WORDS_IN_TASK", 500)
    # made-up lines: all hold "the", some have no number or path, and some numbers come with several texts
    lines = [("f", i, f"the W{i % 7} the x{i}") for i in range(1000)] + [("f", 3, "The the w9 the"), ("f", None, "a b a"), ("f", None, "a a a"), (None, 1, "a b"), ("g", 1, None), ("g", 2, "-")]
    passages.save_index(spark.createDataFrame(lines, LINES), f"{scratch}/index")
    expected = Counter((w, path, n, len(found)) for path, n, line in lines if line for found in [re.findall("[a-z0-9_]+", folded(line))] for w in found)
    postings = spark.read.parquet(f"{scratch}/index/postings")
    assert postings.columns == ["word", "path", "line_no", "length", "occurrences"]
    assert Counter({tuple(r)[:4]: r.occurrences for r in postings.collect()}) == expected and postings.count() == len(expected)
    parts = defaultdict(list)
    for r in postings.select("word", "path", "line_no", F.input_file_name().alias("file")).collect():
        parts[r.file].append((r.word, r.path or "", -1 if r.line_no is None else r.line_no))
    assert len(parts) >= 6 and max(map(len, parts.values())) < 1000
    assert all(part == sorted(part) for part in parts.values())
    assert sum(any(word == "the" for word, *_ in part) for part in parts.values()) > 1


def test_an_index_without_lines_finds_nothing(spark, scratch):
    passages.save_index(spark.createDataFrame([], LINES), f"{scratch}/index")
    assert passages.search(spark, f"{scratch}/index", spark.createDataFrame([("Ann",)], "surface string")).count() == 0


def test_both_over_the_text_files(spark, sf_small):
    lines = {(r.path, r.line_no): r.line for r in q.distinct_lines(q._text_lines(spark, sf_small)).collect()}
    names = [r.surface for r in q.effective_gazetteer_query(spark, sf_small).collect()]
    assert_same_lines(q.gazetteer_passage_search(spark, sf_small), expected_lines(lines, names, 10))
    assert sorted(map(tuple, q.name_spelling_suggestions(spark, sf_small).collect())) == expected_suggestions(lines.values(), names)
