"""Topic messages: identity, decoding, redelivery and lateness.

A message is identified by ``(topic, part_no, msg_offset)``; a redelivered
copy is an identical row.  Values are bytes: text messages are decoded as
UTF-8 with each maximal invalid byte sequence replaced by one U+FFFD, and
place-count messages are strict JSON objects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lextide.functions.records import decode_place

MESSAGE_KEY = ["topic", "part_no", "msg_offset"]


def decode_utf8(col):
    """Bytes to text; invalid sequences become U+FFFD (Unicode's recommended practice)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per ``(topic, part_no, msg_offset)``.

    A redelivered message is an identical row, so whole-row de-duplication
    (a hash aggregate) keeps exactly one row per message.
    """
    return messages.distinct()


def message_fields(messages: DataFrame) -> DataFrame:
    """Decode one topic row into ``topic, part_no, msg_offset, ts, feed, text, valid_utf8``.

    Tombstones (null values) are dropped; an empty value gives ``''``.
    """
    has_key = "msg_key" in messages.columns
    feed = decode_utf8("msg_key") if has_key else F.lit(None).cast("string")
    return messages.where(F.col("value").isNotNull()).select(
        *MESSAGE_KEY, "ts",
        feed.alias("feed"),
        decode_utf8("value").alias("text"),
        F.is_valid_utf8(F.col("value").cast("string")).alias("valid_utf8"),
    )


def message_records(messages: DataFrame) -> DataFrame:
    """Decoded records, one per message, tombstones dropped."""
    return distinct_messages(message_fields(messages))


def message_report(messages: DataFrame) -> DataFrame:
    """Side report per topic: rows, distinct messages, tombstones, invalid UTF-8 values."""
    checked = messages.select(
        *MESSAGE_KEY,
        F.col("value").isNull().alias("tombstone"),
        (~F.is_valid_utf8(F.col("value").cast("string"))).alias("invalid"))
    distinct = checked.groupBy(*checked.columns).agg(F.count(F.lit(1)).alias("copies"))
    return distinct.groupBy("topic").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("messages"),
        (F.sum("copies") - F.count(F.lit(1))).alias("redelivered"),
        F.count_if("tombstone").alias("tombstones"),
        F.count_if("invalid").alias("invalid_utf8"))


def redelivered(tables: dict[str, DataFrame]) -> DataFrame:
    """Messages stored in more than one row, per source table, with ``copies``."""
    parts = []
    for name, df in tables.items():
        parts.append(
            df.groupBy(*MESSAGE_KEY).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select(F.lit(name).alias("source"), *MESSAGE_KEY, "copies"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_messages(messages: DataFrame, delay_seconds: float = 5.0, offsets_per_chunk: int = 1 << 16) -> DataFrame:
    """Messages whose ``ts`` is more than the delay behind an earlier offset of their partition.

    ``max_prior_ts`` is the largest ``ts`` among messages of the same
    ``(topic, part_no)`` with a smaller offset.  A topic partition can hold a
    large share of all messages (keys choose partitions), so the running
    maximum is a two-level scan: a maximum per chunk of offsets, a prefix
    maximum over the chunk summaries, and a running maximum within each chunk.
    """
    part = ["topic", "part_no"]
    rows = distinct_messages(messages.select(*MESSAGE_KEY, "ts")) \
        .withColumn("_chunk", F.floor(F.col("msg_offset") / offsets_per_chunk))
    chunk_max = rows.groupBy(*part, "_chunk").agg(F.max("ts").alias("_cmax"))
    before = Window.partitionBy(*part).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prior_chunks = chunk_max.select(*part, "_chunk", F.max("_cmax").over(before).alias("_pmax"))
    within = Window.partitionBy(*part, "_chunk").orderBy("msg_offset").rowsBetween(Window.unboundedPreceding, -1)
    scanned = rows.join(prior_chunks, [*part, "_chunk"]).withColumn(
        "max_prior_ts", F.greatest(F.col("_pmax"), F.max("ts").over(within)))
    delay_us = F.unix_micros("max_prior_ts") - F.unix_micros("ts")
    return scanned.where(delay_us > int(delay_seconds * 1_000_000)).select(
        *MESSAGE_KEY, "ts", "max_prior_ts", delay_us.alias("delay_us"))


def decoded_place_messages(messages: DataFrame) -> DataFrame:
    """Every distinct place message with ``place``, ``frequency`` and ``valid``."""
    return distinct_messages(messages).select(
        *MESSAGE_KEY, "ts", "value", decode_place("value").alias("_d")
    ).select(*MESSAGE_KEY, "ts", "value", "_d.place", "_d.frequency", "_d.valid")


def valid_place_records(messages: DataFrame) -> DataFrame:
    """``topic, part_no, msg_offset, ts, place, frequency`` of the valid messages."""
    return decoded_place_messages(messages).where("valid").select(*MESSAGE_KEY, "ts", "place", "frequency")


def invalid_place_messages(messages: DataFrame) -> DataFrame:
    """Quarantine rows: ``topic, part_no, msg_offset, ts, value`` of invalid messages."""
    return decoded_place_messages(messages).where(~F.col("valid")).select(*MESSAGE_KEY, "ts", "value")


def strict_place_records(messages: DataFrame) -> DataFrame:
    """Valid records, failing the job on the first invalid message."""
    checked = decoded_place_messages(messages).withColumn(
        "_check", F.when(~F.col("valid"), F.raise_error(F.concat(
            F.lit("invalid place message at "), F.col("topic"), F.lit("/"),
            F.col("part_no").cast("string"), F.lit("/"), F.col("msg_offset").cast("string")))))
    return checked.where(F.col("_check").isNull()).select(*MESSAGE_KEY, "ts", "place", "frequency")


def write_quarantine(messages: DataFrame, path: str, mode: str = "append") -> None:
    """Write invalid place messages with their raw value to a Parquet table."""
    invalid_place_messages(messages).write.mode(mode).parquet(path)
