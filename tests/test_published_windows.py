"""Window counts that readers of a topic add up, topics stored as folders, and large dictionaries on streams."""

import glob
import os
import shutil
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from lextide import cli
from lextide.functions.records import decode_place
from lextide.operators.gazetteer import gazetteer_frame
from lextide.operators.tagging import GazetteerTagger, HashedGazetteerTagger
from lextide.plans import queries as q
from lextide.sources.tables import read_table
from lextide.streaming import jobs, sources

T0 = datetime(2026, 5, 4, tzinfo=timezone.utc)
PLACES = [("Rome", "LOCATION"), ("London", "LOCATION")]


def _topic(spark, messages):
    """Made-up messages: (offset, seconds after the start, text)."""
    rows = [("stories", 0, i, None, text.encode(), T0 + timedelta(seconds=at)) for i, at, text in messages]
    return spark.createDataFrame(rows, sources.TOPIC_SCHEMA)


def _add_file(df, folder, name):
    df.coalesce(1).write.parquet(f"{folder}-{name}")
    os.makedirs(folder, exist_ok=True)
    shutil.copy(glob.glob(f"{folder}-{name}/*.parquet")[0], f"{folder}/{name}.parquet")


def test_published_counts_add_up_with_late_messages(spark, scratch):
    batches = [
        [(0, 0, "Rome"), (1, 1.5, "Rome London Rome"), (2, 3, "nowhere")],
        [(3, 30, "Rome"), (4, 2, "London and Rome, late"), (1, 1.5, "Rome London Rome")],
        [(5, 4, "Rome, very late"), (6, 31, "London"), (7, 100, "nowhere")],
        [(8, 200, "nowhere")],
    ]
    for number, batch in enumerate(batches):
        _add_file(_topic(spark, batch), f"{scratch}/in", str(number))
        jobs.topic_place_sliding_counts_job(sources.topic_file_stream(spark, f"{scratch}/in"), gazetteer_frame(spark, PLACES), f"{scratch}/cp",
                                            "messages", f"{scratch}/out").awaitTermination()
    mentions = {}
    for offset, at, text in {m for batch in batches for m in batch}:
        for place, _ in PLACES:
            for start in range(int(at) - 4, int(at) + 1):
                if text.count(place):
                    mentions[place, start] = mentions.get((place, start), 0) + text.count(place)
    messages = spark.read.parquet(f"{scratch}/out").withColumn("told", decode_place(F.col("value").cast("binary"))).collect()
    assert all((r.told.place, r.told.frequency) == (r.place, r.frequency) for r in messages)
    published, times = {}, {}
    for r in messages:
        key = r.place, round((r.window_start.astimezone(timezone.utc) - T0).total_seconds())
        published[key], times[key] = published.get(key, 0) + r.frequency, times.get(key, 0) + 1
        assert r.window_end - r.window_start == timedelta(seconds=5)
    assert published == mentions and sum(published.values()) == 5 * 9
    assert {n for (_, start), n in times.items() if start > 10} == {1}  # nothing came late there


def test_published_counts_of_a_topic_equal_its_windows(spark, sf_small, scratch):
    topic = read_table(spark, sf_small, "topic_messages")
    last = topic.agg(F.max("ts") + F.expr("INTERVAL 1 HOUR")).first()[0]
    for part in range(3):
        _add_file(topic.where(F.abs(F.hash("part_no", "msg_offset")) % 3 == part), f"{scratch}/in", str(part))
    closing = spark.createDataFrame([("stories", 99, 0, None, b"", last)], sources.TOPIC_SCHEMA)
    for extra in (None, closing):
        if extra:
            _add_file(extra, f"{scratch}/in", "last")
        jobs.topic_place_sliding_counts_job(sources.topic_file_stream(spark, f"{scratch}/in", max_files_per_trigger=1), read_table(spark, sf_small, "gazetteer"),
                                            f"{scratch}/cp", "messages", f"{scratch}/out").awaitTermination()
    columns = ["place", "window_start", "window_end"]
    got = spark.read.parquet(f"{scratch}/out").groupBy(columns).agg(F.sum("frequency"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, q.topic_place_sliding_counts(spark, sf_small).select(*columns, "frequency").collect()))


def test_topic_tables_may_be_folders(spark, sf_small, scratch):
    read_table(spark, sf_small, "topic_messages").repartition(3).write.parquet(f"{scratch}/topic_messages.parquet")
    read_table(spark, sf_small, "gazetteer").write.parquet(f"{scratch}/gazetteer.parquet")
    for query in (q.trending_places, q.place_session_windows):
        rows = sorted(map(str, query(spark, scratch).collect()))
        assert rows and rows == sorted(map(str, query(spark, sf_small).collect()))
    assert q.topic_place_sliding_processing_time(spark, scratch).agg(F.sum("frequency")).first()[0] == 5 * q.message_place_totals(spark, sf_small).agg(F.sum("frequency")).first()[0]


def test_an_empty_topic_has_no_windows(spark, sf_small, scratch):
    read_table(spark, sf_small, "topic_messages").limit(0).write.parquet(f"{scratch}/topic_messages.parquet")
    read_table(spark, sf_small, "gazetteer").write.parquet(f"{scratch}/gazetteer.parquet")
    assert q.topic_place_sliding_processing_time(spark, scratch).count() == q.trending_places(spark, scratch).count() == 0


def test_streams_take_dictionaries_too_large_for_a_pattern(spark, sf_small, scratch):
    real = read_table(spark, sf_small, "gazetteer").select("entry_id", "surface", "label")
    made = spark.range(60_000).select((F.col("id") + 10_000_000).alias("entry_id"), F.concat(F.lit("Made Up "), F.col("id")).alias("surface"), F.lit("LOCATION").alias("label"))
    topic = read_table(spark, sf_small, "topic_messages")
    _add_file(topic.unionByName(_topic(spark, [(10**9, 0, "From Made Up 7 to Made Up 77, not Made Up 777777 or xMade Up 8")])), f"{scratch}/in", "all")
    jobs.message_mentions_job(sources.topic_file_stream(spark, f"{scratch}/in"), real.union(made), f"{scratch}/out", f"{scratch}/cp").awaitTermination()
    got = sorted(tuple(r)[2:] for r in spark.read.parquet(f"{scratch}/out").collect())
    assert [r[4] for r in got if r[0] == 10**9] == ["Made Up 7", "Made Up 77"]
    assert [r for r in got if r[0] != 10**9] == sorted(tuple(r)[2:] for r in q.message_entity_mentions(spark, sf_small).collect())


def test_hashed_dictionary_gives_the_mentions_of_the_pattern(spark):
    entries = [("Ada", "PERSON"), ("Bo Lind", "PERSON"), ("New York", "LOCATION"), ("York", "LOCATION"), ("York Mint & Co.", "ORGANIZATION"), (".net", "ORGANIZATION"), ("São X", "LOCATION")]
    texts = ["Bo Lind met Ada", "New York Mint & Co. York Mint & Co.", "York Mint & Co.x a.net .net", "😀 Ada 𝐀Ada Ada_ São X\nSão  X", "", None, "AdaAda Ada", "New New York"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    hashed = HashedGazetteerTagger(gazetteer_frame(spark, entries))
    for row in df.select("id", hashed.mentions("text").alias("a"), GazetteerTagger(entries).mentions("text").alias("b")).collect():
        assert row.a == row.b, texts[row.id]


def test_a_named_kafka_topic_is_archived(spark, scratch, monkeypatch):
    _add_file(_topic(spark, [(0, 0, "first"), (1, 1, "second")]).withColumn("topic", F.lit("letters")), f"{scratch}/in", "all")
    monkeypatch.setattr(sources, "kafka_topic_stream", lambda session, topic, options: sources.topic_file_stream(session, f"{scratch}/in"))
    cli.main(["topic-archive", "--input-topic", "letters", "--prefix", "> ", "--output", f"{scratch}/out", "--checkpoint", f"{scratch}/cp"], spark)
    assert sorted(r.value for r in spark.read.text(f"{scratch}/out").collect()) == ["> first", "> second"]
