"""The newest value before a row, carried forward within a key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def carry_last(df: DataFrame, keys: list[str], order: list[str], value: str, bucket: Column, out: str) -> DataFrame:
    """Add ``out``: the last ``value`` that is not null, in ``order``, up to and including the row.

    ``bucket`` is a coarse slice of the order, such as the hour of a time.
    Each slice of a key hands its last value on, so no task holds more than
    one slice of a key.  Keys must not be null.
    """
    rows = df.withColumn("_bucket", bucket)
    place = F.when(F.col(value).isNotNull(), F.struct(*order))
    slices = rows.groupBy(*keys, "_bucket").agg(F.max_by(value, place).alias("_last"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    handed = slices.select(*keys, "_bucket", F.last("_last", ignorenulls=True).over(earlier).alias("_handed"))
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(handed, [*keys, "_bucket"]) \
        .withColumn(out, F.coalesce(F.last(value, ignorenulls=True).over(within), "_handed")).drop("_bucket", "_handed")
