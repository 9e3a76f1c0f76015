"""Topic messages: decoding, redelivery, lateness and the strict place-record codec."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from lextide.functions.records import decode_place, encode_place, render_record
from lextide.operators import messages

T0 = datetime(2026, 5, 4, tzinfo=timezone.utc)


def _place_values(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value binary")
    return [tuple(r.d) for r in df.select(decode_place("value").alias("d")).collect()]


def test_place_decoder_accepts_only_strict_objects(spark):
    # Made-up messages for the test, many of them deliberately malformed.
    values = [b'{"place":"X","frequency":2}', b'{"place":"X"}', b"{bad", b'{"place":"X","frequency":"2"}',
              b'{"place":"X","frequency":2,"z":1}', b"", None, b'{"place":"X","frequency":2.0}',
              b' { "frequency" : 3 , "place" : "Y" } ', b'{"place":null,"frequency":null}',
              b'[{"place":"X"}]', b'{"place":"\\u00e9","frequency":9223372036854775807}',
              b'{"place":"X","frequency":9223372036854775808}', b'{"place":"X","place":"Y"}',
              b'{"place":"X","frequency":2}\n', b'{"place":"X","frequency":02}', b'{"place":"a\xff"}',
              b'{"place":"X","frequency":-5}']
    got = _place_values(spark, values)
    assert got[0] == ("X", 2, True)
    assert got[1] == ("X", None, True)
    for bad in (2, 3, 4, 5, 6, 7, 10, 12, 13, 15, 16):
        assert got[bad] == (None, None, False), values[bad]
    assert got[8] == ("Y", 3, True)
    assert got[9] == (None, None, True)
    assert got[11] == ("é", 9223372036854775807, True)
    assert got[14] == ("X", 2, True)
    assert got[17] == ("X", -5, True)


def test_place_records_round_trip(spark):
    df = spark.createDataFrame([("Zürich \"Old\"", 7), ("a/b\n", 2 ** 40)], "place string, frequency long")
    encoded = df.select(encode_place().alias("value"))
    assert [r.value for r in encoded.collect()][0] == '{"place":"Zürich \\"Old\\"","frequency":7}'
    back = encoded.select(decode_place(F.col("value").cast("binary")).alias("d")).select("d.*").collect()
    assert [(r.place, r.frequency, r.valid) for r in back] == [("Zürich \"Old\"", 7, True), ("a/b\n", 2 ** 40, True)]


def test_render_record(spark):
    df = spark.createDataFrame([("the", 3), (None, 1)], "k string, n long")
    assert [r[0] for r in df.select(render_record("k", "n")).collect()] == ["(the,3)", "(null,1)"]


def _topic(spark, rows):
    return spark.createDataFrame(rows, "topic string, part_no int, msg_offset long, msg_key binary, "
                                       "value binary, ts timestamp")


def test_message_records_decode_and_dedupe(spark):
    # Made-up messages for the test; one value holds deliberately invalid UTF-8.
    rows = [("t", 0, 0, b"feed-1", b"caf\xc3\xa9", T0), ("t", 0, 0, b"feed-1", b"caf\xc3\xa9", T0),
            ("t", 0, 1, None, None, T0), ("t", 0, 2, None, b"a\xffb\xe2\x82", T0), ("t", 1, 0, b"k", b"", T0)]
    got = sorted((r.part_no, r.msg_offset, r.feed, r.text, r.valid_utf8)
                 for r in messages.message_records(_topic(spark, rows)).collect())
    assert got == [(0, 0, "feed-1", "café", True), (0, 2, None, "a�b�", False), (1, 0, "k", "", True)]
    report = messages.message_report(_topic(spark, rows)).collect()[0]
    assert (report.rows, report.messages, report.redelivered, report.tombstones, report.invalid_utf8) == (5, 4, 1, 1, 1)


def test_late_messages_match_a_plain_scan(spark):
    # Made-up partition with two chunks of offsets and a few late messages.
    secs = [0, 1, 2, 30, 3, 31, 32, 10, 33, 25, 40, 41, 34, 42, 20]
    rows = [("t", 0, i, None, b"x", T0 + timedelta(seconds=s)) for i, s in enumerate(secs)]
    rows += [("t", 0, 3, None, b"x", T0 + timedelta(seconds=30))]
    got = messages.late_messages(_topic(spark, rows), 5.0, offsets_per_chunk=4).collect()
    expected, best = {}, None
    for i, s in enumerate(secs):
        if best is not None and best - s > 5:
            expected[i] = (best - s) * 1_000_000
        best = s if best is None else max(best, s)
    assert {r.msg_offset: r.delay_us for r in got} == expected


def test_redelivered_counts_copies_per_table(spark):
    a = _topic(spark, [("t", 0, 0, None, None, T0)] * 3 + [("t", 0, 1, None, b"x", T0)])
    b = _topic(spark, [("p", 1, 5, None, b"{}", T0)] * 2)
    got = sorted(tuple(r) for r in messages.redelivered({"topic_messages": a, "place_messages": b}).collect())
    assert got == [("place_messages", "p", 1, 5, 2), ("topic_messages", "t", 0, 0, 3)]


def test_strict_mode_fails_on_invalid(spark):
    # Made-up messages for the test; the second is deliberately cut off.
    rows = [("p", 0, 0, None, b'{"place":"X","frequency":1}', T0), ("p", 0, 1, None, b"{bad", T0)]
    df = _topic(spark, rows).drop("msg_key")
    assert messages.valid_place_records(df).count() == 1
    assert [r.msg_offset for r in messages.invalid_place_messages(df).collect()] == [1]
    with pytest.raises(Exception):
        messages.strict_place_records(df).collect()
