"""End-to-end streaming jobs.

Every job takes its input and output locations and a checkpoint folder as
parameters and returns the started :class:`StreamingQuery`.  File inputs
default to ``availableNow``: the job processes everything present and stops,
and a later run with the same checkpoint continues where it ended without
losing or repeating rows.  The file sinks are exactly-once; the Kafka sink
is at-least-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lextide.functions.records import decode_place, encode_place
from lextide.functions.words import words
from lextide.operators import messages
from lextide.operators.counting import sliding_windows
from lextide.operators.tagging import GazetteerTagger, HashedGazetteerTagger, names
from lextide.streaming import sources
from lextide.streaming.keyed_tables import add_changes, newest_rows
from lextide.streaming.stateful import first_copies, stream_count_windows, stream_published_windows, stream_running_counts

MSG_KEY = messages.MESSAGE_KEY


def _stream_tagger(gazetteer: DataFrame) -> GazetteerTagger | HashedGazetteerTagger:
    """A tagger that tags each record where it is read, for a dictionary of any size."""
    tagger = GazetteerTagger.from_gazetteer(gazetteer)
    return tagger if isinstance(tagger, GazetteerTagger) else HashedGazetteerTagger(tagger.dictionary)


def _trigger(writer, available_now: bool, interval: str | None = None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 second")


def _text_sink(df: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    writer = df.select("record").writeStream.format("text").outputMode("append") \
        .option("path", output).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def _parquet_sink(df: DataFrame, output: str, checkpoint: str, available_now: bool = True,
                  mode: str = "append"):
    writer = df.writeStream.format("parquet").outputMode(mode) \
        .option("path", output).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


# ------------------------------------------------------------ text files

def _distinct_line_words(lines: DataFrame) -> DataFrame:
    distinct = lines.dropDuplicates(["path", "line_no"])
    return distinct.select(F.explode_outer(words("line")).alias("word")).where(F.col("word").isNotNull())


def _distinct_line_places(lines: DataFrame, tagger: GazetteerTagger) -> DataFrame:
    distinct = lines.dropDuplicates(["path", "line_no"]).where(F.length("line") > 0)
    m = distinct.select(F.inline_outer(tagger.mentions("line")))
    return m.where(F.col("label") == "LOCATION").select(F.col("surface").alias("place"))


def word_running_counts_job(spark: SparkSession, input_dir: str, output_dir: str, checkpoint: str,
                            available_now: bool = True):
    """Append ``(word,n)`` for every word occurrence of a line stream to a text folder."""
    lines = sources.line_stream(spark, input_dir)
    return _text_sink(stream_running_counts(_distinct_line_words(lines), "word"), output_dir, checkpoint,
                      available_now)


def word_count_windows_job(spark: SparkSession, input_dir: str, output_dir: str, checkpoint: str,
                           size: int = 20, available_now: bool = True):
    """Append ``(word,20)`` each time 20 more occurrences of a word have arrived."""
    lines = sources.line_stream(spark, input_dir)
    return _text_sink(stream_count_windows(_distinct_line_words(lines), "word", size), output_dir, checkpoint,
                      available_now)


def place_running_counts_job(spark: SparkSession, input_dir: str, gazetteer: DataFrame, output_dir: str,
                             checkpoint: str, available_now: bool = True):
    """Append ``(place,n)`` for every place mention of a line stream."""
    tagger = _stream_tagger(gazetteer)
    places = _distinct_line_places(sources.line_stream(spark, input_dir), tagger)
    return _text_sink(stream_running_counts(places, "place"), output_dir, checkpoint, available_now)


def place_count_windows_job(spark: SparkSession, input_dir: str, gazetteer: DataFrame, output_dir: str,
                            checkpoint: str, size: int = 20, available_now: bool = True):
    """Append ``(place,20)`` each time 20 more mentions of a place have arrived."""
    tagger = _stream_tagger(gazetteer)
    places = _distinct_line_places(sources.line_stream(spark, input_dir), tagger)
    return _text_sink(stream_count_windows(places, "place", size), output_dir, checkpoint, available_now)


# ------------------------------------------------------------ text topics

def message_records_stream(topic: DataFrame) -> DataFrame:
    """Decoded, de-duplicated message records of a topic stream (tombstones dropped)."""
    return messages.message_fields(topic).dropDuplicates(MSG_KEY)


def _appended_records(topic: DataFrame) -> DataFrame:
    """The same records for jobs that count nothing: they remember ranges of offsets instead of every message.

    Spark allows one such step in a query, and the counting jobs have one already.
    """
    return first_copies(messages.message_fields(topic), ["topic", "part_no"], "msg_offset")


def _message_places(topic: DataFrame, tagger: GazetteerTagger) -> DataFrame:
    records = message_records_stream(topic)
    m = records.select(*MSG_KEY, "ts", "feed", F.inline_outer(tagger.mentions("text")))
    return m.where(F.col("label") == "LOCATION").withColumnRenamed("surface", "place")


def topic_archive_job(topic: DataFrame, topic_name: str, prefix: str, output_dir: str, checkpoint: str,
                      available_now: bool = True):
    """Append ``prefix + text`` for every distinct message of one topic to a text folder."""
    records = _appended_records(topic.where(F.col("topic") == topic_name))
    lines = records.select(F.concat(F.lit(prefix), F.col("text")).alias("record"))
    return _text_sink(lines, output_dir, checkpoint, available_now)


def message_mentions_job(topic: DataFrame, gazetteer: DataFrame, output_dir: str, checkpoint: str,
                         available_now: bool = True):
    """Append the name mentions of every distinct message to a Parquet table."""
    tagger = _stream_tagger(gazetteer)
    records = _appended_records(topic)
    m = records.select(*MSG_KEY, F.inline_outer(tagger.mentions("text"))).where(F.col("begin_pos").isNotNull())
    return _parquet_sink(m, output_dir, checkpoint, available_now)


def message_places_job(topic: DataFrame, gazetteer: DataFrame, output_dir: str, checkpoint: str,
                       available_now: bool = True):
    """Append every distinct message's time, feed and place names (possibly none) to a Parquet table.

    Reports that late messages may change, such as sessions, are computed
    from this table when they are read.
    """
    tagger = _stream_tagger(gazetteer)
    places = _appended_records(topic).select(*MSG_KEY, "ts", "feed", names(tagger.mentions("text"), "LOCATION").alias("places"))
    return _parquet_sink(places, output_dir, checkpoint, available_now)


def message_place_running_counts_job(topic: DataFrame, gazetteer: DataFrame, output_dir: str, checkpoint: str,
                                     available_now: bool = True):
    """Append ``(place,n)`` for every place mention of a topic stream."""
    places = _message_places(topic, _stream_tagger(gazetteer))
    return _text_sink(stream_running_counts(places, "place"), output_dir, checkpoint, available_now)


def message_place_count_windows_job(topic: DataFrame, gazetteer: DataFrame, output_dir: str, checkpoint: str,
                                    size: int = 20, available_now: bool = True):
    """Append ``(place,20)`` each time 20 more mentions of a place arrived on the topic."""
    places = _message_places(topic, _stream_tagger(gazetteer))
    return _text_sink(stream_count_windows(places, "place", size), output_dir, checkpoint, available_now)


def message_word_running_counts_job(topic: DataFrame, output_dir: str, checkpoint: str,
                                    available_now: bool = True):
    """Append ``(word,n)`` for every word occurrence of a topic stream."""
    records = message_records_stream(topic)
    occ = records.select(F.explode_outer(words("text")).alias("word")).where(F.col("word").isNotNull())
    return _text_sink(stream_running_counts(occ, "word"), output_dir, checkpoint, available_now)


def message_place_totals_job(topic: DataFrame, gazetteer: DataFrame, table_dir: str, checkpoint: str,
                             available_now: bool = True):
    """Keep the place totals of a topic in a table; every batch writes only the totals that it changed.

    :func:`latest_totals` reads the table.
    """
    places = _message_places(topic, _stream_tagger(gazetteer))
    totals = places.groupBy("place").agg(F.count(F.lit(1)).alias("frequency"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        add_changes(batch, batch_id, table_dir, ["place"], "batch_id")

    writer = totals.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def latest_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """The present totals written by :func:`message_place_totals_job`."""
    return newest_rows(spark, table_dir, ["place"], "batch_id", "place STRING, frequency BIGINT")


FEED_KEY = ["topic", "part_no", "msg_key"]


def feed_latest_messages_job(topic: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True):
    """Keep the newest message of every producer key in a table, read with :func:`latest_feed_messages`.

    The largest offset of a key decides, so older messages that arrive late
    change nothing.  Tombstones stay in the table to keep them from coming
    back.  Messages without a key are left out.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.where(F.col("msg_key").isNotNull()).select(*FEED_KEY, "msg_offset", "ts", "value")
        last = keyed.groupBy(*FEED_KEY).agg(F.max("msg_offset").alias("msg_offset"))
        add_changes(keyed.join(last, [*FEED_KEY, "msg_offset"], "left_semi").distinct(), batch_id, table_dir, FEED_KEY, "msg_offset")

    writer = topic.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def latest_feed_messages(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest message per topic, partition and key; keys whose newest message is a tombstone have none."""
    schema = "topic STRING, part_no INT, msg_key BINARY, msg_offset BIGINT, ts TIMESTAMP, value BINARY"
    rows = newest_rows(spark, table_dir, FEED_KEY, "msg_offset", schema).where(F.col("value").isNotNull())
    return rows.select(*FEED_KEY, "msg_offset", "ts", messages.decode_utf8("value").alias("text"))


def _publish_changes(counts: DataFrame, output_dir: str, checkpoint: str, available_now: bool):
    """Write every window whose count changed in a batch; :func:`latest_windows` reads the newest counts.

    No window waits for a watermark, so none is lost at the end of the input
    and late messages count.  A batch re-run replaces its own output.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(output_dir)

    writer = counts.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def latest_windows(spark: SparkSession, output_dir: str, keys: list[str]) -> DataFrame:
    """The newest counts per key and window that a sliding-window job has written."""
    rows = spark.read.parquet(output_dir)
    windows = [*keys, "window_start", "window_end"]
    newest = F.max_by(F.struct(*(c for c in rows.columns if c not in (*windows, "batch_id"))), "batch_id").alias("_new")
    return rows.groupBy(*windows).agg(newest).select(*windows, "_new.*")


def topic_place_sliding_counts_job(topic: DataFrame, gazetteer: DataFrame, checkpoint: str, sink: str,
                                   output: str, options: dict[str, str] | None = None, available_now: bool = True):
    """Count place mentions per sliding 5 s window by message time and publish JSON counts.

    ``sink`` is ``"kafka"`` (``output`` is the topic, ``options`` the client
    settings), ``"messages"`` (``output`` is a folder of the same messages) or
    ``"parquet"`` (``output`` is a folder, read with :func:`latest_windows`).

    Readers add messages up, so a window is published once and late mentions
    as additions to it.  The table gets a window's new count whenever
    it changes; the newest count of a window holds.
    """
    tagger = _stream_tagger(gazetteer)
    if sink == "parquet":
        places = _message_places(topic, tagger)
        counts = sliding_windows(places, ["place"], "ts", [F.count(F.lit(1)).alias("frequency")])
        return _publish_changes(counts.withColumn("value", encode_place("place", "frequency")), output, checkpoint, available_now)
    mentions = message_records_stream(topic).select("ts", F.inline_outer(tagger.mentions("text")))
    places = mentions.select("ts", F.when(F.col("label") == "LOCATION", F.col("surface")).alias("place"))
    published = stream_published_windows(places, "place").withColumn("value", encode_place("place", "frequency"))
    if sink == "messages":
        return _parquet_sink(published, output, checkpoint, available_now)
    return _trigger(sources.kafka_sink(published, output, options or {}, checkpoint), available_now).start()


def topic_place_sliding_processing_time_job(topic: DataFrame, gazetteer: DataFrame, output_dir: str,
                                            checkpoint: str, heartbeat_per_second: int = 1,
                                            trigger_interval: str = "1 second"):
    """Sliding place counts by arrival time; every window is emitted once, even while input is idle.

    Each micro-batch stamps its rows with the batch's clock.  A ``rate``
    heartbeat without places is unioned in so the watermark keeps moving when
    the topic is idle; heartbeat rows are dropped after aggregation.
    """
    spark = topic.sparkSession
    places = _message_places(topic, _stream_tagger(gazetteer)).select("place")
    beat = spark.readStream.format("rate").option("rowsPerSecond", heartbeat_per_second).load() \
        .select(F.lit(None).cast("string").alias("place"))
    arrived = places.unionByName(beat).withColumn("ts", F.current_timestamp()).withWatermark("ts", "0 seconds")
    counts = arrived.groupBy("place", F.window("ts", "5 seconds", "1 second").alias("w")) \
        .agg(F.count("place").alias("frequency"))
    out = counts.where(F.col("frequency") > 0).select(
        "place", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "frequency",
        encode_place("place", "frequency").alias("value"))
    writer = out.writeStream.format("parquet").outputMode("append") \
        .option("path", output_dir).option("checkpointLocation", checkpoint)
    return writer.trigger(processingTime=trigger_interval).start()


def entity_sliding_counts_job(topic: DataFrame, gazetteer: DataFrame, output_dir: str, checkpoint: str,
                              available_now: bool = True):
    """Mentions per (label, surface) and sliding 5 s window by message time."""
    tagger = _stream_tagger(gazetteer)
    records = message_records_stream(topic)
    m = records.select("ts", F.inline_outer(tagger.mentions("text"))).where(F.col("label").isNotNull())
    counts = sliding_windows(m, ["label", "surface"], "ts", [F.count(F.lit(1)).alias("frequency")])
    return _publish_changes(counts, output_dir, checkpoint, available_now)


def message_word_sliding_counts_job(topic: DataFrame, output_dir: str, checkpoint: str,
                                    available_now: bool = True):
    """Word occurrences per sliding 5 s window by message time."""
    records = message_records_stream(topic)
    occ = records.select("ts", F.explode_outer(words("text")).alias("word")).where(F.col("word").isNotNull())
    counts = sliding_windows(occ, ["word"], "ts", [F.count(F.lit(1)).alias("frequency")])
    return _publish_changes(counts, output_dir, checkpoint, available_now)


def published_place_sliding_sums_job(place_topic: DataFrame, output_dir: str, checkpoint: str,
                                     available_now: bool = True):
    """Published frequency per place and sliding 5 s window from the place-count topic."""
    decoded = place_topic.dropDuplicates(MSG_KEY).select("ts", decode_place("value").alias("d"))
    valid = decoded.where("d.valid AND d.place IS NOT NULL AND d.frequency IS NOT NULL") \
        .select("ts", "d.place", "d.frequency")
    sums = sliding_windows(valid, ["place"], "ts", [
        F.sum(F.col("frequency").cast("decimal(38,0)")).cast("bigint").alias("frequency"),
        F.count(F.lit(1)).alias("messages")])
    return _publish_changes(sums, output_dir, checkpoint, available_now)


def tag_messages_job(topic: DataFrame, model_path: str, table_dir: str, checkpoint: str,
                     available_now: bool = True):
    """Tag every distinct message with the saved statistical tagger and append spans to a table.

    Each micro-batch writes its spans into its own ``batch_id`` partition with
    dynamic overwrite, so a batch re-run after a restart replaces its own
    output instead of adding a second copy.
    """
    from lextide.operators import name_model

    model = name_model.load_model(model_path)
    records = _appended_records(topic).select(*MSG_KEY, "text")

    def write(batch: DataFrame, batch_id: int) -> None:
        spans = name_model.tag_records(model, batch, MSG_KEY, text_col="text")
        spans.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(table_dir)

    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()
