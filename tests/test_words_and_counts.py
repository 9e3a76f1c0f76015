"""Word splitting, line records and the four counting modes on small built rows."""

from collections import Counter
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from lextide.functions.words import words
from lextide.operators import counting
from lextide.operators.words import file_line_stats, word_occurrences, word_tokens
from lextide.plans import queries as q
from lextide.sources.text import document_lines, line_records


def test_word_split_rules(spark):
    rows = [("Don't stop-me_now 221B",), ("café Straße",), ("  ...",), ("",), (None,), ("İstanbul",),
            ("KelvinK sign",), ("end\r",)]
    got = [r[0] for r in spark.createDataFrame(rows, "line string").select(words("line")).collect()]
    assert got[0] == ["don", "t", "stop", "me_now", "221b"]
    assert got[1] == ["caf", "stra", "e"]
    assert got[2] == [] and got[3] == [] and got[4] is None
    assert got[5] == ["stanbul"]
    assert got[6] == ["kelvin", "sign"]
    assert got[7] == ["end"]


def test_word_tokens_positions_and_empty_lines(spark):
    df = spark.createDataFrame([("f", 0, "A b, C"), ("f", 1, ""), ("f", 2, " \t"), ("f", 3, None)],
                               "path string, line_no int, line string")
    got = sorted(tuple(r) for r in word_tokens(df, ["path", "line_no"]).collect())
    assert got == [("f", 0, 0, "a"), ("f", 0, 1, "b"), ("f", 0, 2, "c")]


def test_line_records_strip_one_carriage_return_and_dedupe(spark):
    df = spark.createDataFrame(
        [("f", 0, "a\r"), ("f", 0, "a\r"), ("f", 1, "b\r\r"), ("f", 2, "  "), ("f", 3, "")],
        "path string, line_no int, line string")
    got = sorted(tuple(r) for r in line_records(df).collect())
    assert got == [("f", 0, "a"), ("f", 1, "b\r"), ("f", 2, "  "), ("f", 3, "")]


def test_document_lines_split_at_newline(spark):
    df = spark.createDataFrame([(1, "a\nb\n"), (2, None)], "doc_id long, text string")
    got = sorted(tuple(r) for r in document_lines(df).collect())
    assert got == [(1, 0, "a"), (1, 1, "b"), (1, 2, "")]


def test_file_line_stats(spark):
    rows = [("f", 0, "one two"), ("f", 0, "one two"), ("f", 1, ""), ("f", 2, " \t\r"), ("f", 3, "x\r"),
            ("g", 0, "😀 ab")]
    got = {r.path: r.asDict() for r in file_line_stats(
        spark.createDataFrame(rows, "path string, line_no int, line string")).collect()}
    assert got["f"] == dict(path="f", lines=4, empty_lines=1, blank_lines=1, crlf_lines=2, max_chars=7,
                            words=3, repeated_rows=1)
    assert got["g"]["max_chars"] == 4 and got["g"]["words"] == 1


def _fog(spark):
    df = spark.createDataFrame([("The fog, the lamp.",), ("THE fog",)], "line string")
    return word_occurrences(df)


def test_totals_and_running_counts(spark):
    occ = _fog(spark)
    totals = {r.word: r.frequency for r in counting.totals(occ, "word").collect()}
    assert totals == {"the": 3, "fog": 2, "lamp": 1}
    running = sorted(r.record for r in counting.running_counts(occ, "word").collect())
    assert running == sorted(["(the,1)", "(the,2)", "(the,3)", "(fog,1)", "(fog,2)", "(lamp,1)"])


def test_running_counts_split_hot_keys_into_chunks(spark):
    df = spark.createDataFrame([("hot",)] * 2500 + [("cold",)] * 3, "word string")
    t = counting.totals(df, "word")
    rows = counting.expand_upto(t, "frequency", "n", chunk=100).collect()
    by_key = {}
    for r in rows:
        by_key.setdefault(r.word, []).append(r.n)
    assert sorted(by_key["hot"]) == list(range(1, 2501))
    assert sorted(by_key["cold"]) == [1, 2, 3]


def test_count_windows_and_pending(spark):
    keys = ["London"] * 45 + ["Paris"] * 20 + ["Rome"] * 19
    df = spark.createDataFrame([(k,) for k in keys], "place string")
    windows = sorted(tuple(r) for r in counting.count_windows(df, "place", 20).collect())
    assert windows == [("London", 1, 20, "(London,20)"), ("London", 2, 20, "(London,20)"),
                       ("Paris", 1, 20, "(Paris,20)")]
    pending = sorted(tuple(r) for r in counting.pending_counts(df, "place", 20).collect())
    assert pending == [("London", 5), ("Rome", 19)]


def test_sliding_windows_every_second(spark):
    base = datetime(2024, 1, 1, tzinfo=timezone.utc)
    rows = [("a", base + timedelta(seconds=s)) for s in (10.2, 10.9, 12, 13)] + [("b", base + timedelta(seconds=11))]
    df = spark.createDataFrame(rows, "key string, ts timestamp")
    got = counting.sliding_windows(df, ["key"], "ts", [F.count(F.lit(1)).alias("n")]).collect()
    table = {(r.key, int((r.window_start - base.replace(tzinfo=None)).total_seconds())
              if r.window_start.tzinfo is None else int((r.window_start - base).total_seconds())): r.n for r in got}
    assert {s: table.get(("a", s)) for s in range(6, 14)} == {6: 2, 7: 2, 8: 3, 9: 4, 10: 4, 11: 2, 12: 2, 13: 1}
    assert {s: table.get(("b", s)) for s in range(6, 14)} == {6: None, 7: 1, 8: 1, 9: 1, 10: 1, 11: 1,
                                                               12: None, 13: None}
    assert sum(r.n for r in got) == 5 * 5


def test_sliding_counts_copy_no_row_into_its_windows(spark):
    # Made-up times around full hours, with gaps shorter and longer than a window, and one before 1970.
    seconds = [3595.0, 3595.5, 3597.0, 3599.9, 3600.0, 3603.0, 3604.0, 3610.0, 7199.0, 7206.0, -2.5, 0.0]
    rows = [(key, word, second) for key, word in (("a", "x"), ("a", None), (None, "x")) for second in seconds[len(word or ""):]] + [("b", "x", None)]
    df = spark.createDataFrame(rows, "key string, word string, s double").select("key", "word", F.timestamp_micros((F.col("s") * 1e6).cast("long")).alias("ts"))
    found = counting.sliding_counts(df, ["key", "word"], "ts")
    wanted = counting.sliding_windows(df, ["key", "word"], "ts", [F.count(F.lit(1)).alias("frequency")])
    assert found.columns == wanted.columns
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, wanted.collect()))
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()


def test_sliding_counts_add_up_shares_in_one_shuffle(spark, sf_small):
    # Made-up rows: every second comes in several shares, also around a full hour; some have no word or time.
    rows = [(word, second, i % 3) for i, second in enumerate([3594, 3595, 3595, 3595, 3599, 3600, 3600, 3603, 3609, None, -1] * 3) for word in ("x", "x", None)]
    df = spark.createDataFrame(rows, "word string, s long, share int").select("word", F.timestamp_seconds("s").alias("ts"), "share")
    found = counting.sliding_counts(df, ["word"], "ts", share="share")
    wanted = counting.sliding_windows(df, ["word"], "ts", [F.count(F.lit(1)).alias("frequency")])
    assert found.columns == wanted.columns
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, wanted.collect()))
    plan = q.message_word_sliding_counts(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(word") == 1


def test_ordered_running_totals_and_windows_match_a_plain_scan(spark):
    # Made-up weighted records over three seconds; one key is hot.
    rows = []
    for i in range(300):
        key = "hot" if i % 3 else f"k{i % 7}"
        rows.append((key, 1000 + (i * 7) % 3, i, (i * 37) % 11 - 3))
    df = spark.createDataFrame(rows, "key string, sec long, seq long, w long")
    out = counting.ordered_running_totals(df, "key", ["sec", "seq"], "w", F.col("sec"))
    got = {(r.key, r.seq): r.running_total for r in out.collect()}
    expected, acc = {}, Counter()
    for key, sec, seq, w in sorted(rows, key=lambda r: (r[1], r[2])):
        acc[key] += w
        expected[(key, seq)] = acc[key]
    assert got == expected
    windows = counting.ordered_count_windows(df, "key", ["sec", "seq"], "w", F.col("sec"), 20).collect()
    ordered = {}
    for key, sec, seq, w in sorted(rows, key=lambda r: (r[1], r[2])):
        ordered.setdefault(key, []).append(w)
    want = sorted((k, i // 20 + 1, sum(v[i:i + 20])) for k, v in ordered.items()
                  for i in range(0, len(v) - len(v) % 20, 20))
    assert sorted((r.key, r.window_no, r.frequency) for r in windows) == want


def test_running_sums_over_blocks(spark):
    from lextide.functions.arrays import running_sums
    rows = [([],), ([5],), (list(range(1, 8)),), ([1] * 300,)]
    df = spark.createDataFrame(rows, "v array<int>")
    got = [r[0] for r in df.select(running_sums(F.col("v"), block=4)).collect()]
    assert got[0] == [] and got[1] == [5]
    assert got[2] == [1, 3, 6, 10, 15, 21, 28]
    assert got[3] == list(range(1, 301))
