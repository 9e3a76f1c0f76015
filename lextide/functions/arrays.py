"""Array helpers evaluated inside a row, with no shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTS = T.ArrayType(T.IntegerType())


def running_sums(values: Column, block: int = 64) -> Column:
    """Inclusive running sums of an ``array<int>``.

    Appending to an array in a fold copies it each time, so a plain fold is
    quadratic in the array's length.  Here the array is cut into blocks of
    ``block`` values: one fold over the blocks carries the running offset and
    collects each block's sums (computed by a short fold of its own), so the
    cost is about ``n * block + (n / block) ** 2`` for ``n`` values.
    ``values`` should name an existing column: it is read once for its size
    and once per block.
    """
    n = F.size(values)
    starts = F.when(n > 0, F.sequence(F.lit(0), n - 1, F.lit(block))).otherwise(F.array().cast(INTS))
    blocks = F.transform(starts, lambda s: F.slice(values, s + 1, F.lit(block)))
    zero = F.struct(F.lit(0).alias("off"), F.array().cast(T.ArrayType(INTS)).alias("out"))

    def step(acc, b):
        inner = F.aggregate(
            b, F.array().cast(INTS),
            lambda a, x: F.concat(a, F.array(F.coalesce(F.try_element_at(a, F.lit(-1)), acc["off"]) + x)))
        total = F.aggregate(b, F.lit(0), lambda a, x: a + x)
        return F.struct((acc["off"] + total).alias("off"), F.concat(acc["out"], F.array(inner)).alias("out"))

    return F.flatten(F.aggregate(blocks, zero, step, lambda acc: acc["out"]))
