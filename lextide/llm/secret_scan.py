"""Secrets in texts: assigned credentials, access keys, long hex strings and strings of high entropy.

Candidate strings are runs of letters, digits and the signs of base64 that mix letters and digits.
A window slides over each, and its Shannon entropy follows from the counts of the character that
enters and of the one that leaves.  Each window is held against the threshold of its
own characters, so that a name or path before a key does not hide it.  Known harmless forms are on an
allow-list and are taken out of a string before the window slides over the rest.  Everything runs on
DataFrame functions.

A null text counts as empty and has no spans.  Offsets count code points, ends are exclusive.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lextide.llm.text_spans import SPANS, as_kind, locate, outside

KINDS = ("assign", "access", "hex", "entropy")
WINDOW = 20
#: Bits per character that a window must reach.  The lower ones hold for windows of letters and digits, with both in them.
MIN_ENTROPY = {"hex": 3.0, "alphanumeric": 3.7, "any": 3.9}
#: Harmless strings that look random: UUIDs, dates with times, counting sequences, placeholders.
ALLOWED = r"(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$|^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9-]*|0123456789|abcdefgh[i-z]*|example|placeholder|xxxx+"

_ASSIGN = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_RUN = "[A-Za-z0-9+/_=-]"
_PATTERNS = {
    "assign": _ASSIGN,
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"(?<![0-9a-f])[0-9a-f]{16,}",
    "entropy": rf"(?<!{_RUN})(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z]){_RUN}{{{WINDOW},}}+",
}


def window_excess(value: Column, window: int = WINDOW) -> Column:
    """The most bits per character by which any window's Shannon entropy exceeds the threshold of its characters.

    The sum of n log n over a window's characters changes only by the one that enters and the one that leaves;
    their counts are taken from the characters between them.  The work per character is the same in runs of any length.
    """
    weights = F.array(*(F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 2)))
    # What a window consists of follows from the last place of a digit, a letter, one beyond F, and a sign.
    last = {"digit": lambda c: c < 58, "letter": lambda c: c >= 65, "beyond_f": lambda c: (c > 102) | c.between(71, 90), "sign": lambda c: c.isin(*map(ord, "+/_=-"))}
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(-9.0).alias("best"), *(F.lit(-window).alias(n) for n in last))

    def best(state, end):
        """The best window so far, with the one before place `end`."""
        has = {n: end - state[n] <= window for n in last}
        least = F.when(has["sign"] | ~has["digit"] | ~has["letter"], MIN_ENTROPY["any"]).when(has["beyond_f"], MIN_ENTROPY["alphanumeric"]).otherwise(MIN_ENTROPY["hex"])
        return F.when(end >= window, F.greatest(state["best"], F.lit(math.log2(window)) - state["sum"] / window - least)).otherwise(state["best"])

    def excess(codes):
        def change(i, code):
            """What one more `code` adds to the sum of the characters between."""
            between = F.slice(codes, F.greatest(i - window + 2, F.lit(1)), F.least(i, F.lit(window - 1)))
            return F.element_at(F.transform(F.array(F.size(F.filter(between, lambda c: c == code))), lambda n: F.get(weights, n + 1) - F.get(weights, n)), 1)

        def step(state, i):
            code = F.get(codes, i)
            left = F.when(i >= window, change(i, F.get(codes, i - window))).otherwise(0.0)
            return F.struct((state["sum"] + change(i, code) - left).alias("sum"), best(state, i).alias("best"), *(F.when(is_one(code), i).otherwise(state[n]).alias(n) for n, is_one in last.items()))

        return F.when(F.size(codes) >= window, F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), start, step, lambda state: best(state, F.size(codes)))).otherwise(-9.0)

    codes = F.transform(F.regexp_extract_all(value, F.lit("."), F.lit(0)), lambda c: F.ascii(c))
    return F.element_at(F.transform(F.array(codes), excess), 1)  # a list of one, so that the codes are made once


def find_secrets(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add `base_spans` and `spans`: arrays of kind, start, end and score, by start, then in the order of KINDS.

    The score of an entropy span is the entropy above its threshold; that of any other span is 1.
    """
    df = locate(docs.withColumn("_text", F.coalesce(F.col(text_column), F.lit(""))), "_text", {f"_s_{n}": p for n, p in _PATTERNS.items()})
    assigned = F.filter("_s_assign", lambda x: F.length(F.regexp_extract(x["value"], _ASSIGN, 2)) >= 12)
    base = F.concat(as_kind(assigned, "assign", lambda x: 1), as_kind(F.col("_s_access"), "access", lambda x: 1), as_kind(F.col("_s_hex"), "hex", lambda x: 1))
    df = df.withColumn("_base", base.cast(SPANS))
    df = df.withColumn("_new", outside(F.col("_s_entropy"), F.col("_base")))
    df = df.withColumn("_new", as_kind(F.col("_new"), "entropy", lambda x: window_excess(F.regexp_replace(x["value"], ALLOWED, ""))))
    df = df.withColumn("_new", F.filter("_new", lambda x: x["score"] >= 0))

    def order(x, y):
        kinds = F.array(*map(F.lit, KINDS))
        return F.coalesce(F.nullif(x["start"] - y["start"], F.lit(0)), (F.array_position(kinds, x["kind"]) - F.array_position(kinds, y["kind"])).cast("int"))

    def ordered(spans: Column) -> Column:
        return F.when(F.size(spans) > 1, F.array_sort(spans, order)).otherwise(spans)

    df = df.withColumns({"base_spans": ordered(F.col("_base")), "spans": ordered(F.concat("_base", "_new"))})
    return df.drop("_text", "_base", "_new", *(f"_s_{n}" for n in _PATTERNS))
