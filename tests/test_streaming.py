"""Streams equal batch results however the input is split, including across a restart."""

import glob
import os
import shutil
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from lextide.operators.gazetteer import gazetteer_frame
from lextide.operators.words import word_occurrences
from lextide.plans import queries as q
from lextide.sources.tables import read_table
from lextide.streaming import jobs, sources

T0 = datetime(2026, 5, 4, tzinfo=timezone.utc)


def _split_into_files(df, folder, parts, key_cols):
    staged = []
    with_part = df.withColumn("_part", F.abs(F.hash(*key_cols)) % parts)
    for p in range(parts):
        out = f"{folder}/part-src-{p}"
        with_part.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(out)
        staged.append(glob.glob(f"{out}/*.parquet")[0])
    return staged


def _run_in_two_steps(staged, stream_dir, start):
    os.makedirs(stream_dir, exist_ok=True)
    half = len(staged) // 2
    for i, f in enumerate(staged[:half]):
        shutil.copy(f, f"{stream_dir}/{i}.parquet")
    start().awaitTermination()
    for i, f in enumerate(staged[half:], half):
        shutil.copy(f, f"{stream_dir}/{i}.parquet")
    start().awaitTermination()


def test_running_word_counts_stream_equals_batch(spark, sf_small, scratch):
    lines = read_table(spark, sf_small, "text_lines")
    staged = _split_into_files(lines, scratch, 4, ["path", "line_no"])
    stream_dir = f"{scratch}/stream"
    _run_in_two_steps(staged, stream_dir, lambda: jobs.word_running_counts_job(
        spark, stream_dir, f"{scratch}/out", f"{scratch}/cp"))
    got = sorted(r.value for r in spark.read.text(f"{scratch}/out").collect())
    assert got == sorted(r.record for r in q.word_running_counts(spark, sf_small).collect())


def test_count_windows_stream_keeps_partial_windows(spark, scratch):
    rows = [("f", i, "Rome and London " * (1 + i % 3)) for i in range(30)]
    lines = spark.createDataFrame(rows, "path string, line_no int, line string")
    staged = _split_into_files(lines, scratch, 6, ["path", "line_no"])
    gaz = gazetteer_frame(spark, [("Rome", "LOCATION"), ("London", "LOCATION")])
    stream_dir = f"{scratch}/stream"
    _run_in_two_steps(staged, stream_dir, lambda: jobs.place_count_windows_job(
        spark, stream_dir, gaz, f"{scratch}/out", f"{scratch}/cp", size=20))
    got = sorted(r.value for r in spark.read.text(f"{scratch}/out").collect())
    n = sum(1 + i % 3 for i in range(30))
    assert got == sorted(["(London,20)"] * (n // 20) + ["(Rome,20)"] * (n // 20))


def test_topic_archive_writes_each_message_once(spark, scratch):
    # Made-up messages for the test; the last one holds deliberately invalid UTF-8.
    rows = [("stories", 0, i, None, f"m{i}\nline".encode(), T0 + timedelta(seconds=i)) for i in range(6)]
    rows += [("stories", 0, 2, None, b"m2\nline", T0), ("stories", 0, 9, None, None, T0),
             ("notes", 0, 0, None, b"other", T0), ("stories", 1, 0, None, b"bad\xff", T0)]
    topic = spark.createDataFrame(rows, sources.TOPIC_SCHEMA)
    staged = _split_into_files(topic, scratch, 3, ["msg_offset"])
    stream_dir = f"{scratch}/stream"
    _run_in_two_steps(staged, stream_dir, lambda: jobs.topic_archive_job(
        sources.topic_file_stream(spark, stream_dir), "stories", ">> ", f"{scratch}/out", f"{scratch}/cp"))
    got = sorted(r.value for r in spark.read.option("wholetext", "false").text(f"{scratch}/out").collect())
    expected = sorted([f">> m{i}" for i in range(6)] + ["line"] * 6 + [">> bad�"])
    assert got == expected


def test_sliding_window_streams_equal_batch(spark, sf_small, scratch):
    gaz = read_table(spark, sf_small, "gazetteer")
    jobs_and_queries = {
        "places": (["place"], q.topic_place_sliding_counts,
                   lambda t, at: jobs.topic_place_sliding_counts_job(t, gaz, f"{at}/cp", "parquet", f"{at}/out")),
        "entities": (["label", "surface"], q.entity_sliding_counts,
                     lambda t, at: jobs.entity_sliding_counts_job(t, gaz, f"{at}/out", f"{at}/cp")),
    }
    for name, (keys, query, start) in jobs_and_queries.items():
        at = f"{scratch}/{name}"  # late messages arrive in both halves of the input
        _topic_in_steps(spark, sf_small, at, lambda t: start(t, at))
        columns = [*keys, "window_start", "frequency"]
        got = jobs.latest_windows(spark, f"{at}/out", keys).select(columns)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, query(spark, sf_small).select(columns).collect()))


def test_word_occurrences_ignore_empty(spark):
    df = spark.createDataFrame([("",), (None,), ("a A",)], "line string")
    assert sorted(r.word for r in word_occurrences(df).collect()) == ["a", "a"]


def _topic_in_steps(spark, base, scratch, start_job, parts=3):
    topic = read_table(spark, base, "topic_messages")
    staged = _split_into_files(topic, scratch, parts, ["topic", "part_no", "msg_offset"])
    stream_dir = f"{scratch}/stream"
    _run_in_two_steps(staged, stream_dir, lambda: start_job(sources.topic_file_stream(spark, stream_dir)))


def test_message_mentions_and_totals_streams_equal_batch(spark, sf_small, scratch):
    gaz = read_table(spark, sf_small, "gazetteer")
    _topic_in_steps(spark, sf_small, f"{scratch}/a", lambda t: jobs.message_mentions_job(
        t, gaz, f"{scratch}/mentions", f"{scratch}/cp-m"))
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/mentions").collect())
    assert got == sorted(tuple(r) for r in q.message_entity_mentions(spark, sf_small).collect())
    _topic_in_steps(spark, sf_small, f"{scratch}/b", lambda t: jobs.message_place_totals_job(
        t, gaz, f"{scratch}/totals", f"{scratch}/cp-t"))
    got = sorted(tuple(r) for r in jobs.latest_totals(spark, f"{scratch}/totals").collect())
    assert got == sorted(tuple(r) for r in q.message_place_totals(spark, sf_small).collect())


def test_message_place_running_counts_stream_equals_batch(spark, sf_small, scratch):
    gaz = read_table(spark, sf_small, "gazetteer")
    _topic_in_steps(spark, sf_small, scratch, lambda t: jobs.message_place_running_counts_job(
        t, gaz, f"{scratch}/out", f"{scratch}/cp"))
    got = sorted(r.value for r in spark.read.text(f"{scratch}/out").collect())
    assert got == sorted(r.record for r in q.message_place_running_counts(spark, sf_small).collect())


def test_tag_messages_stream_appends_spans_once(spark, sf_small, sf_mid, scratch):
    from lextide.operators import name_model
    model = name_model.fit_tagger(read_table(spark, sf_mid, "tagged_tokens"),
                                  read_table(spark, sf_mid, "word_clusters"), rounds=2)
    name_model.save_model(model, f"{scratch}/model")
    _topic_in_steps(spark, sf_small, scratch, lambda t: jobs.tag_messages_job(
        t, f"{scratch}/model", f"{scratch}/spans", f"{scratch}/cp"))
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/spans").drop("batch_id").collect())
    records = q.topic_message_records(spark, sf_small).select("topic", "part_no", "msg_offset", "text")
    want = name_model.tag_records(name_model.load_model(f"{scratch}/model"), records,
                                  ["topic", "part_no", "msg_offset"], text_col="text")
    assert got == sorted(tuple(r) for r in want.collect())


def test_stream_running_counts_spread_chunks_of_a_hot_key(spark, scratch):
    from lextide.streaming.stateful import stream_running_counts
    rows = [("hot",)] * 250 + [("cold",)] * 3
    spark.createDataFrame(rows, "word string").repartition(3).write.parquet(f"{scratch}/in")
    stream = spark.readStream.schema("word string").parquet(f"{scratch}/in")
    query = stream_running_counts(stream, "word", chunk=16).writeStream.format("parquet") \
        .option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/cp") \
        .trigger(availableNow=True).start()
    query.awaitTermination()
    got = spark.read.parquet(f"{scratch}/out").collect()
    assert sorted(r.frequency for r in got if r.word == "hot") == list(range(1, 251))
    assert sorted(r.frequency for r in got if r.word == "cold") == [1, 2, 3]
