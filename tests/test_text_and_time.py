"""Text files in splits, long JSON strings, sums near the 64-bit limit, time zones and small files."""

from datetime import datetime

from pyspark.sql import functions as F

from lextide.functions.records import decode_place
from lextide.operators import counting, words
from lextide.sources.tables import read_events
from lextide.sources.text import read_text_files


def test_lines_are_numbered_across_splits(spark, scratch):
    texts = {"a.txt": "".join(f"line {i}\r\n" for i in range(500)), "b.txt": "", "c.txt": "\n\nend", "d.txt": "x\n"}
    for name, text in texts.items():
        with open(f"{scratch}/{name}", "w", newline="") as out:
            out.write(text)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        rows = read_text_files(spark, scratch).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = sorted((r.path.rsplit("/", 1)[1], r.line_no, r.line) for r in rows)
    expected = [(n, i, x) for n, t in texts.items() for i, x in enumerate(t.removesuffix("\n").split("\n") if t else [])]
    assert got == sorted(expected)


def test_long_place_names_decode(spark):
    long = "x" * 1_000_000
    values = [f'{{"place":"{long}","frequency":3}}', f'{{"place":"{long}', '{"place":"' + "\\n" * 50_000 + '"}']
    rows = spark.createDataFrame([(i, v.encode()) for i, v in enumerate(values)], "i int, value binary") \
        .select("i", decode_place("value").alias("d")).orderBy("i").collect()
    assert [r.d.valid for r in rows] == [True, False, True]
    assert rows[0].d.place == long and rows[0].d.frequency == 3


def test_running_totals_near_the_limit(spark):
    top = 2**63 - 1
    df = spark.createDataFrame([("k", 1, top), ("k", 2, -top), ("k", 3, top)], "key string, at long, n long")
    rows = counting.ordered_running_totals(df, "key", ["at"], "n", F.lit(0)).orderBy("at").collect()
    assert [r.running_total for r in rows] == [top, 0, top]


def test_events_are_read_as_utc_in_any_session(spark, scratch):
    spark.sql("SELECT TIMESTAMP_NTZ'2026-03-08 02:30:00' AS ts").write.parquet(f"{scratch}/events.parquet")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # that hour does not exist there
    try:
        seconds = read_events(spark, scratch).select(F.unix_seconds("ts")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert seconds == (datetime(2026, 3, 8, 2, 30) - datetime(1970, 1, 1)).total_seconds()


def test_distinct_words_of_many_small_files(spark):
    lines = spark.range(5000).selectExpr("cast(id as string) as path", "array_join(transform(sequence(1, 19), x -> concat('w', translate(cast(id * 19 + x as string), '0123456789', 'abcdefghij'))), ' ') as line")
    assert words.approx_distinct_words(lines).where("distinct_words <> 19").count() == 0
