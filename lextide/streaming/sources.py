"""Streaming sources shaped like the batch tables.

Text lines and topic messages arrive as Parquet files in a folder or, for
topics, from Kafka.  Kafka rows are renamed to the topic-table columns
(``part_no``, ``msg_offset``, ``msg_key``, ``ts``) so every transform works on
both.  The Kafka connector is optional: :func:`kafka_topic_stream` needs the
``spark-sql-kafka`` package on the cluster's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TEXT_LINES_SCHEMA = "path STRING, line_no INT, line STRING"
TOPIC_SCHEMA = "topic STRING, part_no INT, msg_offset BIGINT, msg_key BINARY, value BINARY, ts TIMESTAMP"
PLACE_TOPIC_SCHEMA = "topic STRING, part_no INT, msg_offset BIGINT, value BINARY, ts TIMESTAMP"


def file_stream(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of folder ``path`` as a stream; new files are picked up as they appear."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def topic_table_stream(spark: SparkSession, base_dir: str, name: str = "topic_messages") -> DataFrame:
    """The topic records of table ``<base_dir>/<name>.parquet`` as a stream, be the table one file or a folder of files."""
    # A stream's plain path must be a folder; a pattern, as the braces make it, may also name one file.
    return file_stream(spark, f"{base_dir.rstrip('/')}/{{{name}}}.parquet", TOPIC_SCHEMA)


def line_stream(spark: SparkSession, path: str, **kw) -> DataFrame:
    """Line records (``path, line_no, line``) from Parquet files."""
    return file_stream(spark, path, TEXT_LINES_SCHEMA, **kw)


def topic_file_stream(spark: SparkSession, path: str, **kw) -> DataFrame:
    """Topic records (``topic, part_no, msg_offset, msg_key, value, ts``) from Parquet files."""
    return file_stream(spark, path, TOPIC_SCHEMA, **kw)


def place_topic_file_stream(spark: SparkSession, path: str, **kw) -> DataFrame:
    """Place-count topic records from Parquet files."""
    return file_stream(spark, path, PLACE_TOPIC_SCHEMA, **kw)


def kafka_topic_stream(spark: SparkSession, topic: str, options: dict[str, str]) -> DataFrame:
    """One Kafka topic as topic records; ``options`` hold source options and client settings.

    Client settings have a dot in their names, such as ``bootstrap.servers``,
    and reach the client with or without their ``kafka.`` prefix.
    """
    reader = spark.readStream.format("kafka").option("subscribe", topic)
    for key, value in options.items():
        reader = reader.option(key if key.startswith("kafka.") or "." not in key else f"kafka.{key}", value)
    return reader.load().select(
        "topic", F.col("partition").alias("part_no"), F.col("offset").alias("msg_offset"),
        F.col("key").alias("msg_key"), "value", F.col("timestamp").alias("ts"))


def kafka_sink(df: DataFrame, topic: str, options: dict[str, str], checkpoint: str):
    """Publish the ``value`` column of a stream to a Kafka topic, without keys."""
    writer = df.select(F.col("value").cast("string").alias("value")).writeStream.format("kafka") \
        .option("topic", topic).option("checkpointLocation", checkpoint)
    for key, value in options.items():
        writer = writer.option(key if key.startswith("kafka.") else f"kafka.{key}", value)
    return writer


def text_file_stream(spark: SparkSession, path: str) -> DataFrame:
    """Plain text files of a folder as a stream of ``path, line`` rows.

    Streams do not number lines; use :func:`line_stream` over line records
    when repeated lines must be recognised by ``(path, line_no)``.
    """
    return spark.readStream.text(path).select(F.col("_metadata.file_path").alias("path"),
                                              F.col("value").alias("line"))
