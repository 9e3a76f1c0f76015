"""Reports on words and names, against plain Python on small inputs made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from lextide.operators import analysis
from lextide.operators.entities import cooccurrence
from lextide.operators.tagging import GazetteerTagger
from lextide.plans import queries as q
from lextide.sources.text import import_text_folder

T0 = datetime(2026, 5, 4, 0, 59, tzinfo=timezone.utc)


def test_keywords_rank_by_rounded_score_then_word(spark):
    texts = {"a": "the cat cat sat", "b": "the dog sat", "c": "the", "d": "", "e": "the b a"}
    words = spark.createDataFrame([(p, w) for p, t in texts.items() for w in t.split()], "path string, word string")
    files = spark.createDataFrame([(p,) for p in [*texts, "a"]], "path string")
    got = [(r.path, r.position, r.word, r.occurrences, r.files, r.score) for r in analysis.keywords(words, files, top=2).collect()]
    one, two, four = (round(math.log(5 / n), 6) for n in (1, 2, 4))
    assert sorted(got) == [
        ("a", 1, "cat", 2, 1, round(2 * math.log(5), 6)), ("a", 2, "sat", 1, 2, two), ("b", 1, "dog", 1, 1, one),
        ("b", 2, "sat", 1, 2, two), ("c", 1, "the", 1, 4, four), ("e", 1, "a", 1, 1, one), ("e", 2, "b", 1, 1, one)]


def test_file_keywords_count_and_shuffle_words_once(spark, scratch):
    # Made-up lines: some are stored twice, some have no path, number, text or words.
    rng = random.Random(7)
    lines = {(rng.choice([None, "a", "b", "c"]), rng.choice([None, *range(40)]), rng.choice([None, "", "-", *(" ".join(rng.choices("THE of x y z w0 w1 w2".split(), k=6)) for _ in range(9))])) for _ in range(300)} | {("d", 0, "")}
    spark.createDataFrame([*lines, *list(lines)[::3]], "path string, line_no int, line string").write.parquet(f"{scratch}/text_lines.parquet")
    got = q.file_keywords(spark, scratch)
    rows = {(r.path, r.position): (r.word, r.occurrences, r.files, r.score) for r in got.collect()}

    counts = Counter((path, word) for path, _, line in lines for word in (line or "").lower().replace("-", "").split())
    files = Counter(word for _, word in counts)
    scored = {path: sorted((-round(n * math.log(5 / files[w]), 6), w, n) for (p, w), n in counts.items() if p == path)[:10] for path, _ in counts}
    assert rows == {(path, i): (w, n, files[w], -score) for path, best in scored.items() for i, (score, w, n) in enumerate(best, 1)}
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"ReusedExchange .*hashpartitioning\(path#\d+, word#\d+", plan) and "SortMergeJoin" not in plan


def test_rising_places_compare_neighbouring_minutes(spark):
    mentions = [("Rome", 0)] * 3 + [("Rome", 61)] * 2 + [("Oslo", 119)] * 2 + [("Bonn", 60)] * 2 + [("Rome", 180)]
    df = spark.createDataFrame([(p, T0 + timedelta(seconds=s)) for p, s in mentions], "place string, ts timestamp")
    got = [((r.minute_start.replace(tzinfo=timezone.utc) - T0).seconds // 60, r.position, r.place, r.frequency, r.previous, r.rise)
           for r in analysis.rising_places(df).collect()]
    assert sorted(got) == [(0, 1, "Rome", 3, 0, 3), (1, 1, "Bonn", 2, 0, 2), (1, 2, "Oslo", 2, 0, 2), (3, 1, "Rome", 1, 0, 1)]


def test_sessions_equal_a_plain_scan(spark):
    rng = random.Random(5)
    rows = [(rng.choice([None, "x", "y"]), 10 * rng.randrange(1500), [rng.choice("AB") for _ in range(rng.randrange(3))]) for _ in range(900)]
    expected = Counter()
    for feed in (None, "x", "y"):
        start, found, last = None, Counter(), None
        for _, t, places in sorted((r for r in rows if r[0] == feed), key=lambda r: r[1]) + [(feed, 10**9, [])]:
            if last is None or t - last >= 30:
                expected.update({(feed, start, (last or 0) + 30, p): n for p, n in found.items()})
                start, found = t, Counter()
            found.update(places)
            last = t
    df = spark.createDataFrame([(f, T0 + timedelta(seconds=t), p) for f, t, p in rows], "feed string, ts timestamp, places array<string>")
    zero = int(T0.timestamp())
    got = {(r.feed, r.s - zero, r.e - zero, r.place): r.frequency for r in analysis.place_sessions(df).select(
        "feed", F.unix_seconds("session_start").alias("s"), F.unix_seconds("session_end").alias("e"), "place", "frequency").collect()}
    assert got == dict(expected) and len(got) > 100


def test_network_ranks_solve_their_equation(spark):
    rng = random.Random(3)
    groups = [rng.sample("ABCDEFGH", rng.choice([1, 2, 2, 3])) for _ in range(25)] + [["Y", "Z"], ["W"], []]
    weight = defaultdict(Counter)
    for names in groups:
        for a in names:
            weight[a].update(b for b in names if b != a)
    weight = {a: w for a, w in weight.items() if w}
    ranks = dict.fromkeys(weight, 1 / len(weight))
    for _ in range(300):
        ranks = {a: 0.15 / len(weight) + 0.85 * sum(ranks[b] * n / sum(weight[b].values()) for b, n in weight[a].items()) for a in weight}
    got = {r.person: r for r in analysis.network_ranks(spark.createDataFrame([(g,) for g in groups], "names array<string>")).collect()}
    assert set(got) == set(weight)
    for a, row in got.items():
        assert (row.partners, row.strength) == (len(weight[a]), sum(weight[a].values()))
        assert abs(row["rank"] / ranks[a] - 1) < 1e-3
    assert analysis.network_ranks(spark.createDataFrame([(["A"],)], "names array<string>")).count() == 0


def test_cooccurrence_by_file_counts_lines_of_each_file(spark):
    lines = spark.createDataFrame([("f", 0, "Ann and Bob in Rome, Rome"), ("f", 1, "Ann in Rome"), ("f", 1, "Ann in Rome"), ("g", 0, "Ann left Rome"), ("g", 1, "Bob")],
                                  "path string, line_no int, line string")
    tagger = GazetteerTagger([("Ann", "PERSON"), ("Bob", "PERSON"), ("Rome", "LOCATION")])
    got = cooccurrence(lines, tagger, ["path", "line_no"], by=("path",)).collect()
    assert sorted(map(tuple, got)) == [("f", "Ann", "Rome", 2), ("f", "Bob", "Rome", 1), ("g", "Ann", "Rome", 1)]


def test_streamed_reports_add_up_to_the_batch_totals(spark, sf_small):
    sessions = q.place_session_windows(spark, sf_small).groupBy("feed", "place").agg(F.sum("frequency").alias("frequency"))
    assert sorted(map(str, sessions.collect())) == sorted(map(str, q.feed_place_totals(spark, sf_small).select("feed", "place", "frequency").collect()))


def test_published_counts_are_audited_against_their_source(spark, sf_small):
    mentions = {r.place: r.frequency for r in q.message_place_totals(spark, sf_small).collect()}
    published = {r.place: r.frequency for r in q.published_place_totals(spark, sf_small).collect()}
    got = {r.place: (r.mentions, r.published, r.difference) for r in q.published_count_audit(spark, sf_small).collect()}
    assert got == {p: (m := mentions.get(p, 0), n := published.get(p, 0), n - 5 * m) for p in mentions.keys() | published.keys()}


def test_text_import_adds_only_new_files(spark, scratch):
    import os
    folder = f"{scratch}/texts"
    os.makedirs(folder)

    def load():
        rows = import_text_folder(spark, folder, f"{scratch}/table", f"{scratch}/checkpoint").collect()
        return sorted((r.path.rsplit("/", 1)[1], r.line_no, r.line) for r in rows)

    def write(name, content):
        with open(f"{folder}/{name}", "wb") as out:
            out.write(content)

    many = [f"line {i}" for i in range(3000)]
    write("long.txt", "\n".join(many).encode())
    write("short.txt", b"a\r\n\n\r\r\nb\rc\x0cd\na\n")
    write("empty.txt", b"")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")  # several splits for the long file
    try:
        first = [("long.txt", i, x) for i, x in enumerate(many)] + [("short.txt", i, x) for i, x in enumerate(["a", "", "\r", "b\rc\x0cd", "a"])]
        assert load() == sorted(first)
        write("new.txt", b"more")
        assert load() == sorted([*first, ("new.txt", 0, "more")])
        assert len(load()) == len(first) + 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
