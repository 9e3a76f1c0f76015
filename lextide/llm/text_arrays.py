"""Flat numpy views of Arrow text columns: byte blocks, word ranges and 64-bit hashes.

Texts are handled as UTF-8 bytes, many rows at a time and in blocks of bounded size, so that the
work per byte stays inside numpy.  A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 18
#: Most bytes in an Arrow batch of texts, unless the session names another limit.
BATCH_BYTES = 8 << 20
#: A space and the ASCII controls from tab to carriage return.
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, length: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64; kept for blocks of the usual size."""
    known = _POWERS.get(base)
    if known is None or len(known) < length:
        known = np.full(max(length, BLOCK_BYTES + 1), base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if length <= 4 * BLOCK_BYTES:
            _POWERS[base] = known
    return known[:length]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the whole range."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of every span, equal for equal bytes wherever they stand."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.multiply(_BYTE_VALUES[data], _powers(_BASE, len(data)), out=sums[1:])
    np.cumsum(sums, out=sums)
    return mix((sums[ends] - sums[starts]) * _powers(pow(_BASE, -1, 1 << 64), len(data) + 1)[starts])


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and each row's first word number (one more than there are rows)."""
    inside = ~IS_SPACE[data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    if len(data):
        before[offsets[:-1][offsets[:-1] < len(data)]] = False
        after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, offsets)


def per_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of the values between each two neighbouring offsets."""
    sums = np.zeros(len(values) + 1, np.int64 if values.dtype.kind in "bui" else np.float64)
    np.cumsum(values, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def text_blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bytes, row offsets) for runs of whole rows of up to `size` bytes; a longer row comes alone."""
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def bound_batches(df: DataFrame) -> DataFrame:
    """Let the session hand its rows to Python workers in batches of few bytes, so that long texts fit in memory."""
    conf, name = df.sparkSession.conf, "spark.sql.execution.arrow.maxBytesPerBatch"
    if conf.get(name, None) in (None, f"{64 << 20}b"):  # Spark's own default
        conf.set(name, f"{BATCH_BYTES}b")
    return df


class HashIndex:
    """Numbers distinct non-zero 64-bit hashes in the order they are added (open addressing)."""

    def __init__(self, bits: int = 16):
        self.size = 0
        self._reset(bits)

    def _reset(self, bits: int) -> None:
        self._mask = np.uint64((1 << bits) - 1)
        self._keys = np.zeros(1 << bits, np.uint64)
        self._numbers = np.zeros(1 << bits, np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash, -1 where it is unknown."""
        out = np.full(len(hashes), -1, np.int32)
        slots, left = hashes & self._mask, np.arange(len(hashes))
        while len(left):
            held = self._keys[slots]
            hit = held == hashes[left]
            out[left[hit]] = self._numbers[slots[hit]]
            more = ~hit & (held != 0)
            left, slots = left[more], (slots[more] + np.uint64(1)) & self._mask
        return out

    def add(self, hashes: np.ndarray) -> None:
        """Add distinct hashes that are not known yet."""
        numbers = np.arange(self.size, self.size + len(hashes), dtype=np.int32)
        self.size += len(hashes)
        if 2 * self.size > len(self._keys):
            full = self._keys != 0
            hashes, numbers = np.concatenate([self._keys[full], hashes]), np.concatenate([self._numbers[full], numbers])
            self._reset(int(4 * self.size - 1).bit_length())
        self._put(hashes, numbers)

    def keep_first(self, size: int) -> None:
        """Forget all but the first `size` hashes."""
        kept = (self._keys != 0) & (self._numbers < size)
        hashes, numbers, self.size = self._keys[kept], self._numbers[kept], min(size, self.size)
        self._keys[:] = 0
        self._put(hashes, numbers)

    def _put(self, hashes: np.ndarray, numbers: np.ndarray) -> None:
        slots = hashes & self._mask
        while len(hashes):
            free = self._keys[slots] == 0
            self._keys[slots[free]] = hashes[free]  # of several for one slot the last one stays
            won = self._keys[slots] == hashes
            self._numbers[slots[won]] = numbers[won]
            hashes, numbers, slots = hashes[~won], numbers[~won], (slots[~won] + np.uint64(1)) & self._mask


def append_columns(df: DataFrame, new: str, compute: Callable[[pa.RecordBatch], list], keep: list[str] | None = None) -> DataFrame:
    """Add the columns of the DDL schema `new`, computed per Arrow batch, to the columns `keep` (default: all).

    An input column of the same name, in either case, gives way to the new one.
    """
    fields = StructType.fromDDL(new)
    names = {f.name.lower() for f in fields}
    kept = [f for f in df.schema if (keep is None or f.name in keep) and f.name.lower() not in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column(f.name) for f in kept] + compute(batch), names=[f.name for f in kept] + fields.names)

    return bound_batches(df).mapInArrow(run, StructType([*kept, *fields]))
