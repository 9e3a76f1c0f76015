"""Counting a keyed stream of occurrences four ways.

For one key that occurs ``n`` times with unit weight:

* :func:`totals` gives one row ``(key, n)``;
* :func:`running_counts` gives ``n`` rows with counts ``1..n``;
* :func:`count_windows` gives ``n div size`` rows, one per full window of
  ``size`` occurrences (the last ``n mod size`` are never emitted;
  :func:`pending_counts` reports them);
* :func:`sliding_counts` gives one row per non-empty time window.

With unit weights the running counts and count windows depend only on each
key's total, so they are generated from the totals: the only shuffle moves
partial counts, and the rows of a hot key are generated in chunks spread over
many tasks.  Weighted, ordered forms (:func:`ordered_running_totals`,
:func:`ordered_count_windows`) use a two-level prefix scan so that no task has
to hold a whole key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lextide.functions.records import render_record

# Rows generated per task slice for one key; keeps a hot key's output spread.
CHUNK_ROWS = 1 << 20
# Seconds of a key that a task puts in order together; short, so that a frequent key is spread over many tasks.
SLICE_SECONDS = 600


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def totals(df: DataFrame, key: str | list[str], weight: str | None = None,
           out: str = "frequency") -> DataFrame:
    """Final total per key: ``count(*)`` or the sum of ``weight``.

    Partial aggregation runs before the shuffle, so a hot key costs one
    partial row per task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    agg = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return df.groupBy(*keys).agg(agg.cast("bigint").alias(out))


def expand_upto(df: DataFrame, upper: str, out: str, chunk: int = CHUNK_ROWS) -> DataFrame:
    """One row per value ``1..df[upper]``, named ``out``; other columns repeat.

    The range is cut into chunks of ``chunk`` values and the chunk rows are
    hash-spread (an explicit partition count, which adaptive execution keeps)
    before they are expanded, so a key with a billion rows is generated by
    many tasks.
    """
    n = F.col(upper)
    chunked = df.where(n > 0).withColumn(
        "_chunk", F.explode_outer(F.sequence(F.lit(0).cast("bigint"), ((n - 1) / chunk).cast("bigint"))))
    spread = chunked.repartition(_shuffle_partitions(df), *[c for c in df.columns if c != upper], "_chunk")
    lo = F.col("_chunk") * chunk + 1
    hi = F.least(n.cast("bigint"), (F.col("_chunk") + 1) * chunk)
    cols = [c for c in df.columns if c != upper]
    return spread.select(*cols, F.explode_outer(F.sequence(lo, hi)).alias(out))


def running_counts(df: DataFrame, key: str, out_key: str | None = None) -> DataFrame:
    """Running count per key: one row per occurrence, counts ``1..n``.

    ``out_key`` renames the key column.  Columns: ``<key>, frequency, record``.
    """
    name = out_key or key
    t = totals(df, key).withColumnRenamed(key, name)
    rows = expand_upto(t, "frequency", "frequency")
    return rows.select(name, "frequency", render_record(name, "frequency").alias("record"))


def count_windows(df: DataFrame, key: str, size: int = 20, out_key: str | None = None) -> DataFrame:
    """Tumbling count windows of ``size`` unit-weight occurrences per key.

    One row per full window: ``<key>, window_no, frequency (= size), record``.
    Rows are never de-duplicated; a key with ``n`` occurrences has
    ``n div size`` of them.
    """
    name = out_key or key
    t = totals(df, key).withColumnRenamed(key, name)
    full = t.select(name, (F.col("frequency") / size).cast("bigint").alias("windows"))
    rows = expand_upto(full, "windows", "window_no")
    return rows.select(
        name, "window_no", F.lit(size).cast("bigint").alias("frequency"),
        render_record(name, F.lit(size).cast("bigint")).alias("record"),
    )


def pending_counts(df: DataFrame, key: str, size: int = 20, out_key: str | None = None) -> DataFrame:
    """Occurrences held in each key's unfinished count window: ``n mod size``."""
    name = out_key or key
    t = totals(df, key).withColumnRenamed(key, name)
    return t.select(name, (F.col("frequency") % size).alias("pending")).where(F.col("pending") > 0)


def sliding_windows(df: DataFrame, keys: list[str], ts: str, aggs: list[Column],
                    size: str = "5 seconds", slide: str = "1 second") -> DataFrame:
    """Aggregate per key over sliding windows ``[s, s + size)`` every ``slide``.

    Windows start at whole multiples of ``slide`` (UTC); each row falls in
    ``size / slide`` windows and empty windows produce nothing.  Columns:
    ``keys..., window_start, window_end, aggs...``.
    """
    grouped = df.groupBy(*keys, F.window(ts, size, slide).alias("w")).agg(*aggs)
    names = [c for c in grouped.columns if c not in keys and c != "w"]
    return grouped.select(*keys, F.col("w.start").alias("window_start"),
                          F.col("w.end").alias("window_end"), *names)


def sliding_counts(df: DataFrame, keys: list[str], ts: str, size: int = 5, out: str = "frequency",
                   share: str | None = None) -> DataFrame:
    """Rows per key over sliding windows of ``size`` seconds that start every second, as :func:`sliding_windows` counts them.

    Rows are first counted per second.  A window is made from the first
    second in it that has rows, by adding up those that follow, so no row is
    copied into its windows before it is counted.  Seconds are put in order
    within slices of time; those whose windows begin in the slice before count
    there, too.  For batch input only.

    ``share`` names a column by which the rows are already dealt to tasks.
    They are then counted where they lie, and the windows add up the counts
    of all shares, which saves a shuffle.
    """
    second, part = F.col("_second"), F.col("_slice")
    counts = df.where(F.col(ts).isNotNull()).groupBy(*keys, *([share] if share else []), F.unix_seconds(ts).alias("_second")).agg(F.count(F.lit(1)).alias("_rows"))
    slices = F.array_distinct(F.array(F.floor((second - (size - 1)) / SLICE_SECONDS), F.floor(second / SLICE_SECONDS)))
    ordered = Window.partitionBy(*keys, "_slice").orderBy("_second")
    starts = [F.struct((second - back).alias("start"), F.sum("_rows").over(ordered.rangeBetween(0, size - 1 - back)).alias("rows")) for back in range(size)]
    found = counts.withColumn("_slice", F.explode_outer(slices)).select(
        *keys, "_slice", F.lag("_second").over(ordered).alias("_last"), F.array(*starts).alias("_windows"))
    windows = found.select(*keys, "_slice", "_last", F.inline_outer("_windows"))
    own = (F.floor(F.col("start") / SLICE_SECONDS) == part) & (F.col("_last").isNull() | (F.col("start") > F.col("_last")))
    return windows.where(own).select(*keys, F.timestamp_seconds("start").alias("window_start"),
                                     F.timestamp_seconds(F.col("start") + size).alias("window_end"), F.col("rows").alias(out))


def _bucketed(df: DataFrame, bucket: Column) -> DataFrame:
    return df.withColumn("_bucket", bucket)


def ordered_running_totals(df: DataFrame, key: str, order: list[str], weight: str,
                           bucket: Column, out: str = "running_total") -> DataFrame:
    """Running sum of ``weight`` per key in ``order``, one row per input row.

    ``bucket`` is a coarse, order-compatible slice of the order (for example
    the second of a timestamp): rows of a key are first summed per bucket,
    the bucket sums are prefix-summed per key (a small table), and each row
    adds the running sum within its own ``(key, bucket)``.  No task holds
    more than one bucket of one key, so a hot key does not serialise the job.
    Sums are exact 64-bit integers.
    """
    rows = _bucketed(df, bucket)
    per_bucket = rows.groupBy(key, "_bucket").agg(F.sum(F.col(weight).cast("decimal(38,0)")).cast("decimal(38,0)").alias("_bsum"))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_bucket.select(key, "_bucket", F.coalesce(F.sum("_bsum").over(before), F.lit(0)).alias("_prior"))
    within = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    joined = rows.join(prior, [key, "_bucket"])
    total = (F.col("_prior") + F.sum(F.col(weight).cast("decimal(38,0)")).over(within)).cast("bigint")
    return joined.withColumn(out, total).drop("_bucket", "_prior")


def ordered_positions(df: DataFrame, key: str, order: list[str], bucket: Column,
                      out: str = "position") -> DataFrame:
    """1-based position of every row within its key in ``order``.

    Same two-level scan as :func:`ordered_running_totals`, counting rows.
    """
    rows = _bucketed(df, bucket)
    per_bucket = rows.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_bn"))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_bucket.select(key, "_bucket", F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_prior"))
    within = Window.partitionBy(key, "_bucket").orderBy(*order)
    joined = rows.join(prior, [key, "_bucket"])
    return joined.withColumn(out, (F.col("_prior") + F.row_number().over(within)).cast("bigint")) \
        .drop("_bucket", "_prior")


def ordered_count_windows(df: DataFrame, key: str, order: list[str], weight: str,
                          bucket: Column, size: int = 20) -> DataFrame:
    """Tumbling windows of ``size`` rows per key in ``order``, summing ``weight``.

    One row per full window: ``<key>, window_no, frequency, record``.
    """
    pos = ordered_positions(df, key, order, bucket)
    windows = pos.withColumn("window_no", ((F.col("position") - 1) / size).cast("bigint") + 1) \
        .groupBy(key, "window_no").agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum(F.col(weight).cast("decimal(38,0)")).cast("bigint").alias("frequency"))
    full = windows.where(F.col("_n") == size)
    return full.select(key, "window_no", "frequency", render_record(key, "frequency").alias("record"))
