"""Names, publications and producer keys followed through files and topics, against plain Python."""

from datetime import datetime, timedelta, timezone

from lextide.operators import entities
from lextide.plans import queries as q
from lextide.plans.jobs import publish_text_files_job
from lextide.sources.text import paragraphs
from lextide.streaming import jobs, keyed_tables, sources, stateful
from tests.test_streaming import _run_in_two_steps, _split_into_files

T0 = datetime(2026, 5, 4, tzinfo=timezone.utc)


def test_short_names_stand_for_the_full_name_before_them(spark):
    names = ["Ann", "Ann Lee", "Ann", "Ann Poe", "Ann", "Bo", "Lee", "Poe"]
    rows = [("f", i, 0, name) for i, name in enumerate(names)] + [("g", 0, 0, "Lee"), ("g", 0, 9, "Ann Lee"), ("g", 5, 0, "Lee")]
    persons = spark.createDataFrame(rows, "path string, line_no int, begin_pos int, surface string")
    expected = [("f", "Ann", 1, 0), ("f", "Ann Lee", 1, 2), ("f", "Ann Poe", 1, 2), ("f", "Bo", 1, 0), ("g", "Ann Lee", 1, 1), ("g", "Lee", 1, 0)]
    for lines_per_slice in (1, 3, 1 << 16):  # slices hand the names on
        assert sorted(map(tuple, entities.person_references(persons, lines_per_slice).collect())) == expected


def test_references_add_up_to_the_mentions(spark, sf_mid):
    mentions = q.person_markers(spark, sf_mid).groupBy("path").count()
    references = q.person_reference_totals(spark, sf_mid).groupBy("path").agg({"full_mentions": "sum", "short_mentions": "sum"})
    assert {r[0]: r[1] + r[2] for r in references.collect()} == {r.path: r["count"] for r in mentions.collect()}


def test_paragraphs_across_slices(spark):
    lines = [("f", 0, "a"), ("f", 1, " b "), ("f", 2, " \t"), ("f", 3, ""), ("f", 5, "c"), ("f", 7, "d"), ("g", 0, " ")]
    df = spark.createDataFrame(lines, "path string, line_no int, line string")
    for lines_per_slice in (1, 2, 1 << 16):
        got = sorted(map(tuple, paragraphs(df, lines_per_slice).collect()))
        assert got == [("f", 0, 0, "a\n b "), ("f", 1, 5, "c\nd")]


def test_published_text_files_keep_their_order(spark, sf_small, scratch):
    publish_text_files_job(spark, sf_small, "books", f"{scratch}/topic", partitions=3)
    got = {}
    rows = spark.read.parquet(f"{scratch}/topic").orderBy("part_no", "msg_offset").collect()
    assert len({(r.part_no, r.msg_offset) for r in rows}) == len(rows)
    for r in rows:
        got.setdefault(bytes(r.msg_key).decode(), []).append(bytes(r.value).decode())
    expected = {}
    for r in q.text_file_feed(spark, sf_small).orderBy("path", "message_no").collect():
        expected.setdefault(r.path, []).append(r.text)
    assert got == expected


def test_publish_delays_equal_a_search_of_all_mentions(spark, sf_small):
    mentions = {}
    for r in q._message_places(spark, sf_small).collect():
        mentions.setdefault(r.place, []).append(r.ts)
    got = q.publish_delays(spark, sf_small).collect()
    assert len(got) == q._published(spark, sf_small).count()
    assert any(r.mentioned_at for r in got)
    for r in got:
        last = max((t for t in mentions.get(r.place, []) if t <= r.published_at), default=None)
        assert r.mentioned_at == last
        assert r.delay_us == (None if last is None else (r.published_at - last) // timedelta(microseconds=1))


def test_newest_message_per_key_whatever_the_batches(spark, scratch):
    # Made-up messages: (partition, offset, key, value); None as a value is a tombstone.
    rows = [(0, 1, b"a", b"old"), (0, 5, b"a", b"new"), (0, 2, b"b", b"x"), (0, 7, b"b", None), (1, 1, b"a", b""), (0, 9, None, b"no key"),
            (0, 3, b"", b"bad\xff"), (0, 5, b"a", b"new")]
    topic = spark.createDataFrame([("t", p, o, k, v, T0 + timedelta(seconds=-o)) for p, o, k, v in rows], sources.TOPIC_SCHEMA)
    expected = [("t", 0, b"", 3, "bad�"), ("t", 0, b"a", 5, "new"), ("t", 1, b"a", 1, "")]
    staged = _split_into_files(topic, scratch, 4, ["msg_offset"])
    for name, files in (("forward", staged), ("backward", staged[::-1])):
        at = f"{scratch}/{name}"
        _run_in_two_steps(files, f"{at}/in", lambda: jobs.feed_latest_messages_job(
            sources.topic_file_stream(spark, f"{at}/in", max_files_per_trigger=1), f"{at}/table", f"{at}/cp"))
        got = jobs.latest_feed_messages(spark, f"{at}/table").drop("ts").collect()
        assert sorted((r[0], r[1], bytes(r[2]), r[3], r[4]) for r in got) == expected


def test_first_copies_across_batches_and_slices(spark, scratch):
    rows = [("f", n, f"line {n}", T0 + timedelta(microseconds=n)) for n in [0, 1, 2, 3, 9, 10, 11, 40]] + [("g", 3, None, T0)]
    lines = spark.createDataFrame(rows, "path string, line_no int, line string, ts timestamp")
    staged = _split_into_files(lines.union(lines), scratch, 2, ["line_no"])

    def start():
        stream = sources.file_stream(spark, f"{scratch}/in", "path STRING, line_no INT, line STRING, ts TIMESTAMP", 1)
        return stateful.first_copies(stream, ["path"], "line_no", size=4).writeStream.format("parquet").option("path", f"{scratch}/out") \
            .option("checkpointLocation", f"{scratch}/cp").trigger(availableNow=True).start()

    _run_in_two_steps([*staged, *staged], f"{scratch}/in", start)
    got = spark.read.parquet(f"{scratch}/out")
    assert got.count() == len(rows) and got.exceptAll(lines).isEmpty()


def test_changes_after_the_last_whole_table_count(spark, scratch):
    schema, read = "k STRING, n BIGINT", lambda: sorted(map(tuple, keyed_tables.newest_rows(spark, scratch, ["k"], "batch_id", schema).collect()))
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 1)], [("b", 0)], [("a", 3)]]
    state = {}
    for i, rows in enumerate(batches):
        for _ in range(2):  # a batch that runs again changes nothing
            keyed_tables.add_changes(spark.createDataFrame(rows, schema), i, scratch, ["k"], "batch_id", whole_every=2)
        state |= dict(rows)
        assert read() == sorted(state.items())
