"""State on streams: copies removed, running counts, count windows and published windows.

Streaming aggregation in update mode emits the latest total per key, not one
row per occurrence.  These operators keep each key's total in checkpointed
state and emit, per micro-batch, the range of counts (or window numbers)
the batch's new occurrences produce.  The result does not depend on how the
input is split into batches and survives a restart from the checkpoint.

For scale:

* occurrences are first counted per key inside each Arrow batch (a stateless
  pandas step), so a hot key reaches the stateful step as one row per batch,
  not one row per occurrence, and a task holds one batch at a time;
* the stateful step emits ranges ``[lo, hi]`` cut into chunks, which are
  spread over tasks before they are expanded into rows.  The pandas state
  step hands out columnar rows that Spark's shuffle writer cannot take
  directly, so they pass through a generator first, which copies them into
  ordinary rows.

Sliding windows that other systems read as messages must add up: a message
cannot be taken back.  :func:`stream_published_windows` therefore publishes a
window once, when the watermark has passed its end, and late occurrences
afterwards as additions of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lextide.functions.records import render_record

CHUNK_ROWS = 1 << 20

#: Numbers whose arrival one state row remembers.
NUMBERS_PER_STATE = 1 << 16


def _unseen(number: str, size: int):
    def keep(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen = np.zeros(size, dtype=bool)
        for start, end in zip(*state.get) if state.exists else ():
            seen[start:end] = True
        for batch in batches:
            place = (batch[number] % size).fillna(0).astype("int64")
            new = ~seen[place] & ~place.duplicated().to_numpy()
            seen[place] = True
            yield batch[new].drop(columns="_slice")
        edges = np.flatnonzero(np.diff(seen.astype("int8"), prepend=0, append=0))
        state.update((edges[::2].tolist(), edges[1::2].tolist()))
    return keep


def first_copies(df: DataFrame, keys: list[str], number: str, size: int = NUMBERS_PER_STATE) -> DataFrame:
    """The rows of a stream whose ``keys`` and ``number`` have not come before.

    Offsets and line numbers arrive nearly without gaps, so the state holds
    ranges of them: one small row per ``size`` numbers, not one per record.
    A file or partition with many records is spread over the tasks by these
    slices.
    """
    times = [name for name, kind in df.dtypes if kind == "timestamp"]  # pandas would read them in the session's time zone
    rows = df.withColumns({t: F.unix_micros(t) for t in times})
    found = rows.withColumn("_slice", F.floor(F.col(number) / size)).groupBy(*keys, "_slice").applyInPandasWithState(
        _unseen(number, size), rows.schema, "starts ARRAY<INT>, ends ARRAY<INT>", "append", GroupStateTimeout.NoTimeout)
    return found.select(F.inline(F.array(F.struct(*df.columns)))).withColumns({t: F.timestamp_micros(t) for t in times})


def _precombine(key: str):
    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = batch[key].value_counts(dropna=False)
            yield pd.DataFrame({key: counts.index.astype(object), "n": counts.to_numpy(dtype="int64")})
    return combine


def _ranges(key_value, first: int, last: int, chunk: int) -> pd.DataFrame:
    starts = list(range(first, last + 1, chunk))
    return pd.DataFrame({"key": [key_value] * len(starts), "lo": starts,
                         "hi": [min(s + chunk - 1, last) for s in starts]})


def _emitter(window: int | None, chunk: int):
    def emit(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen = state.get[0] if state.exists else 0
        new = int(sum(int(b["n"].sum()) for b in batches))
        total = seen + new
        state.update((total,))
        if window is None:
            first, last = seen + 1, total
        else:
            first, last = seen // window + 1, total // window
        if last >= first:
            yield _ranges(key[0], first, last, chunk)
    return emit


def _stateful_ranges(df: DataFrame, key: str, window: int | None, chunk: int) -> DataFrame:
    combined = df.select(key).mapInPandas(_precombine(key), f"{key} STRING, n BIGINT")
    # A computed projection turns the pandas step's columnar rows into the
    # row format the shuffle expects.
    combined = combined.select(F.col(key), (F.col("n") + F.lit(0)).alias("n"))
    return combined.groupBy(key).applyInPandasWithState(
        _emitter(window, chunk), "key STRING, lo BIGINT, hi BIGINT", "seen BIGINT",
        "append", GroupStateTimeout.NoTimeout)


def _expand(ranges: DataFrame, name: str, out: str, partitions: int) -> DataFrame:
    rows = ranges.select(F.inline(F.array(F.struct("key", "lo", "hi"))))
    spread = rows.repartition(partitions, "key", "lo")
    return spread.select(F.col("key").alias(name), F.explode_outer(F.sequence("lo", "hi")).alias(out))


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _pane_counts(key: str):
    """Occurrences per key and pane in every batch of rows, and a row of its own with the batch's latest time.

    The state step skips rows whose time lies behind the watermark.  Counts
    carry no time, so late ones reach it; the extra row moves the watermark.
    """
    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = batch.groupby([key, "pane"], as_index=False, sort=False).size().rename(columns={"size": "n"})
            latest = pd.DataFrame({key: [None], "pane": [0], "n": [0], "seen": [batch["seen"].max()]})
            yield counts.assign(seen=pd.NaT)
            yield latest
    return combine


def _window_publisher(panes: int, slide: int):
    def publish(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known, published = {}, 0  # counts by pane; the pane before which all windows that end are published
        if state.exists:
            numbers, counts, published = state.get
            known = dict(zip(numbers, counts))
        new: dict[int, int] = {}
        if not state.hasTimedOut:
            for batch in batches:
                for pane, n in zip(batch["pane"].tolist(), batch["n"].tolist()):
                    if n:
                        new[pane] = new.get(pane, 0) + n
        passed = max(state.getCurrentWatermarkMs(), 0) // 1000 // slide
        counts = {pane: known.get(pane, 0) + new.get(pane, 0) for pane in known.keys() | new.keys()}
        found = []
        for start in {pane - i for pane in counts for i in range(panes)}:
            end = start + panes
            if end <= passed:
                source = new if end <= published else counts
                total = sum(source.get(pane, 0) for pane in range(start, end))
                if total:
                    found.append((key[0], start * slide, total))
        left = {pane: n for pane, n in counts.items() if pane + panes > passed}
        if left:
            state.update((list(left), list(left.values()), passed))
            state.setTimeoutTimestamp(max(min(left), passed) * slide * 1000 + slide * 1000)
        elif state.exists:
            state.remove()
        yield pd.DataFrame(found, columns=["key", "start", "frequency"])
    return publish


def stream_published_windows(df: DataFrame, key: str, ts: str = "ts", size: int = 5, slide: int = 1,
                             delay: str = "5 seconds") -> DataFrame:
    """Counts per key and sliding window as messages whose sum is right: ``<key>, window_start, window_end, frequency``.

    A window's count is published once, when the watermark (``delay`` behind
    the latest time) has passed its end.  An occurrence that comes later is
    published as an addition to its window, so nothing is lost or counted
    twice.  Windows still open when a run ends are published by a later one.
    Rows without a key count nowhere but move the watermark.  ``size`` and
    ``slide`` are seconds, ``size`` a multiple of ``slide``.

    Occurrences are counted once per slide-long pane, and windows are sums of
    panes, so no row is copied for each window it lies in.  A key's state is
    its panes of the last windows.
    """
    if size % slide:
        raise ValueError("the size of a window must be a multiple of its slide")
    panes = df.select(key, F.floor(F.unix_seconds(ts) / slide).alias("pane"), F.col(ts).alias("seen"))
    counted = panes.mapInPandas(_pane_counts(key), f"{key} STRING, pane BIGINT, n BIGINT, seen TIMESTAMP") \
        .withWatermark("seen", delay).select(key, "pane", (F.col("n") + F.lit(0)).alias("n"), "seen")
    found = counted.groupBy(key).applyInPandasWithState(
        _window_publisher(size // slide, slide), "key STRING, start BIGINT, frequency BIGINT",
        "panes ARRAY<BIGINT>, counts ARRAY<BIGINT>, published BIGINT", "append", GroupStateTimeout.EventTimeTimeout)
    return found.select(F.col("key").alias(key), F.timestamp_seconds("start").alias("window_start"),
                        F.timestamp_seconds(F.col("start") + size).alias("window_end"), "frequency")


def stream_running_counts(df: DataFrame, key: str, out_key: str | None = None,
                          chunk: int = CHUNK_ROWS) -> DataFrame:
    """One row per occurrence with the key's running count: ``<key>, frequency, record``."""
    name = out_key or key
    rows = _expand(_stateful_ranges(df, key, None, chunk), name, "frequency", _partitions(df))
    return rows.select(name, "frequency", render_record(name, "frequency").alias("record"))


def stream_count_windows(df: DataFrame, key: str, size: int = 20, out_key: str | None = None,
                         chunk: int = CHUNK_ROWS) -> DataFrame:
    """One row per full window of ``size`` occurrences: ``<key>, window_no, frequency, record``."""
    name = out_key or key
    rows = _expand(_stateful_ranges(df, key, size, chunk), name, "window_no", _partitions(df))
    size_col = F.lit(size).cast("bigint")
    return rows.select(name, "window_no", size_col.alias("frequency"), render_record(name, size_col).alias("record"))
