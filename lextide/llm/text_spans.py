"""Places of regular-expression matches in text columns, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lextide.functions.arrays import running_sums

#: An empty list of spans.
SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"


def locate(df: DataFrame, text: str, patterns: dict[str, str]) -> DataFrame:
    """Add one column per name: array<struct<start, end, value>>, leftmost matches that do not overlap.

    Offsets count code points, the end is exclusive.  A pattern must not match the empty string.  It
    is searched once; only texts with a match are cut at their matches, to add up lengths.
    """
    df = df.withColumns({f"_{n}": F.regexp_extract_all(F.col(text), F.lit(p), F.lit(0)) for n, p in patterns.items()})

    def lengths(name: str, pattern: str) -> Column:
        gaps = F.slice(F.split(F.col(text), pattern, -1), 1, F.size(f"_{name}"))
        both = F.flatten(F.zip_with(gaps, F.col(f"_{name}"), lambda gap, value: F.array(F.length(gap), F.length(value))))
        return F.when(F.size(f"_{name}") > 0, both)

    df = df.withColumns({f"_{n}_lengths": lengths(n, p) for n, p in patterns.items()})
    df = df.withColumns({f"_{n}_ends": F.when(F.size(f"_{n}") > 0, running_sums(F.col(f"_{n}_lengths"))) for n in patterns})

    def spans(name: str) -> Column:
        ends = F.col(f"_{name}_ends")
        return F.transform(f"_{name}", lambda value, i: F.struct(F.get(ends, 2 * i).alias("start"), F.get(ends, 2 * i + 1).alias("end"), value.alias("value")))

    df = df.withColumns({n: spans(n) for n in patterns})
    return df.drop(*(f"_{n}{x}" for n in patterns for x in ("", "_lengths", "_ends")))


def as_kind(spans: Column, kind: str, score) -> Column:
    """The spans as structs of kind, start, end and score; `score` maps a span to a number or column."""
    return F.transform(spans, lambda x: F.struct(F.lit(kind).alias("kind"), x["start"].alias("start"), x["end"].alias("end"), F.lit(score(x)).cast("double").alias("score")))


def outside(spans: Column, others: Column) -> Column:
    """The spans that lie in none of the others."""
    return F.filter(spans, lambda x: ~F.exists(others, lambda y: (y["start"] <= x["start"]) & (x["end"] <= y["end"])))


def listed(spans: Column) -> Column:
    """kind:start:end of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def mask(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("end"))

    def step(before, x):
        more = F.concat(before["done"], F.substring(text, before["end"] + 1, F.greatest(x["start"] - before["end"], F.lit(0))), F.when(x["start"] < before["end"], "").otherwise(F.concat(F.lit("<"), F.upper(x["kind"]), F.lit(">"))))
        return F.when(x["end"] <= before["end"], before).otherwise(F.struct(more.alias("done"), x["end"].alias("end")))

    ordered = F.array_sort(spans, lambda a, b: F.coalesce(F.nullif(a["start"] - b["start"], F.lit(0)), b["end"] - a["end"]))
    masked = F.aggregate(ordered, start, step, lambda x: F.concat(x["done"], F.substring(text, x["end"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, masked).otherwise(text)
