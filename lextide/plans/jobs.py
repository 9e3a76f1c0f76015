"""Batch jobs that write their results to output folders.

Record jobs write one ``(key,count)`` line per row as text and refuse to
overwrite an existing folder, so a finished result is never replaced by
accident.  Quarantine jobs write the rows a validation rejects, with their
raw values, to a Parquet table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lextide.operators import counting, entities, messages, training, words
from lextide.operators.gazetteer import gazetteer_report
from lextide.operators.tagging import GazetteerTagger
from lextide.plans import queries as q
from lextide.sources.tables import read_table
from lextide.sources.text import read_text_files


def write_records(df: DataFrame, output_dir: str) -> None:
    """Write the ``record`` column as text lines; fail if ``output_dir`` exists."""
    df.select("record").write.mode("errorifexists").text(output_dir)


def place_totals_job(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Total place mentions of the text files, one ``(place,n)`` line per place."""
    write_records(q.place_totals(spark, input_dir), output_dir)


def word_totals_job(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Total occurrences of every word, one ``(word,n)`` line per word."""
    write_records(q.word_totals(spark, input_dir), output_dir)


def text_word_totals_job(spark: SparkSession, text_path: str, output_dir: str) -> None:
    """Total occurrences of every word in plain text files."""
    occurrences = words.word_occurrences(read_text_files(spark, text_path))
    write_records(q.with_record(counting.totals(occurrences, "word"), "word"), output_dir)


def text_place_totals_job(spark: SparkSession, text_path: str, gazetteer: DataFrame, output_dir: str) -> None:
    """Total mentions of every place in plain text files."""
    tagger = GazetteerTagger.from_gazetteer(gazetteer)
    found = entities.mentions(read_text_files(spark, text_path), tagger, q.LINE_KEY, label="LOCATION")
    places = found.select(F.col("surface").alias("place"))
    write_records(q.with_record(counting.totals(places, "place"), "place"), output_dir)


def document_place_totals_job(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Place totals of the document table with the fixed document gazetteer."""
    write_records(q.document_place_totals(spark, input_dir), output_dir)


def model_place_totals_job(spark: SparkSession, input_dir: str, output_dir: str,
                           model_path: str | None = None) -> None:
    """Place totals with places found by the statistical tagger."""
    write_records(q.model_place_totals(spark, input_dir, model_path), output_dir)


def place_messages_quarantine_job(spark: SparkSession, input_dir: str, quarantine_dir: str) -> None:
    """Append invalid place-count messages with topic, partition, offset and raw value."""
    messages.write_quarantine(read_table(spark, input_dir, "place_messages"), quarantine_dir)


def training_quarantine_job(spark: SparkSession, input_dir: str, quarantine_dir: str) -> None:
    """Write the token rows of invalid labelled sentences, with the reason, to a table."""
    tokens = read_table(spark, input_dir, "tagged_tokens")
    check = training.sentence_check(tokens).where("NOT valid").select("sent_id", "reason")
    tokens.join(check, "sent_id").write.mode("append").parquet(quarantine_dir)


def gazetteer_report_job(spark: SparkSession, input_dir: str, report_dir: str) -> None:
    """Write the dropped, trimmed and overridden gazetteer entries to a table."""
    gazetteer_report(read_table(spark, input_dir, "gazetteer")).write.mode("errorifexists").parquet(report_dir)


def topic_report_job(spark: SparkSession, input_dir: str, report_dir: str) -> None:
    """Write per-topic counts of rows, messages, redelivered copies, tombstones and bad UTF-8."""
    messages.message_report(read_table(spark, input_dir, "topic_messages")) \
        .write.mode("errorifexists").parquet(report_dir)


def publish_text_files_job(spark: SparkSession, base_dir: str, topic: str, output: str | None = None,
                           options: dict[str, str] | None = None, partitions: int = 8) -> None:
    """Publish the paragraphs of the text files to ``topic``, keyed by their file, each file's in order.

    With ``output`` they become a new table laid out like a topic's records,
    or else messages of a Kafka topic, with ``options`` as client settings.
    """
    feed = q.text_file_feed(spark, base_dir)
    if output is None:
        ordered = feed.repartition("path").sortWithinPartitions("path", "message_no").select(F.col("path").alias("key"), F.col("text").alias("value"))
        settings = {k if k.startswith("kafka.") else f"kafka.{k}": v for k, v in (options or {}).items()}
        ordered.write.format("kafka").option("topic", topic).options(**settings).save()
        return
    earlier = Window.partitionBy("part_no").orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    files = feed.groupBy("path").agg(F.count(F.lit(1)).alias("messages")) \
        .withColumn("part_no", F.pmod(F.hash("path"), F.lit(partitions))) \
        .select("path", "part_no", F.coalesce(F.sum("messages").over(earlier), F.lit(0)).alias("before"))
    feed.join(files, "path").select(
        F.lit(topic).alias("topic"), "part_no", (F.col("before") + F.col("message_no")).alias("msg_offset"),
        F.encode("path", "UTF-8").alias("msg_key"), F.encode("text", "UTF-8").alias("value"), F.current_timestamp().alias("ts")) \
        .write.mode("errorifexists").parquet(output)
