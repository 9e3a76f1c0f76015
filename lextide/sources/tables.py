"""Batch readers for the Parquet tables the jobs consume.

Every reader returns a lazy DataFrame; Catalyst prunes columns and pushes
filters into the Parquet scan, so a job that needs two columns reads two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The event table with ``ts`` as a UTC ``TIMESTAMP``.

    The stored column is a timestamp without time zone; its wall-clock value
    is read as UTC whatever the session's time zone.
    """
    events = read_table(spark, base_dir, "events")
    if dict(events.dtypes)["ts"] != "timestamp_ntz":
        return events
    return events.withColumn("ts", F.concat(F.col("ts").cast("string"), F.lit("Z")).cast("timestamp"))


def balanced(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least ``min_partitions`` tasks before heavy per-row work.

    Large inputs already arrive in many splits and pass through unchanged; a
    small table stored as one row group would otherwise be tagged by a
    single task.  Only batch DataFrames are checked.
    """
    if df.isStreaming:
        return df
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:
        return df  # sessions without RDD access plan their own splits
    return df.repartition(target) if current < target else df
