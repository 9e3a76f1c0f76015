"""Corpus-level entity operators built on the dictionary tagger.

Records are tagged where they are read; only keys and mention arrays travel
through shuffles.  Repeated copies of a record are identical rows with
identical mentions, so de-duplication happens after tagging, on the much
smaller mention data, as a whole-row hash aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lextide.operators.carry import carry_last
from lextide.operators.tagging import GazetteerTagger, names, names_by_label


def record_mentions(records: DataFrame, tagger: GazetteerTagger, keys: list[str],
                    text_col: str = "line") -> DataFrame:
    """``keys..., mentions`` with one row per distinct key (copies removed after tagging)."""
    return tagger.record_mentions(records, keys, text_col).distinct()


def mentions(records: DataFrame, tagger: GazetteerTagger, keys: list[str],
             text_col: str = "line", label: str | None = None) -> DataFrame:
    """One row per distinct mention: ``keys..., begin_pos, end_pos, label, surface``.

    ``label`` keeps one label, chosen after overlaps are resolved.
    """
    rows = tagger.mention_rows(records, keys, text_col)
    if label is not None:
        rows = rows.where(F.col("label") == label)
    return rows.distinct()


def names_per_record(records: DataFrame, tagger: GazetteerTagger, keys: list[str], label: str,
                     out: str, text_col: str = "line") -> DataFrame:
    """Per record, the surfaces of one label in text order with repeats."""
    m = record_mentions(records, tagger, keys, text_col)
    return m.select(*keys, names("mentions", label).alias(out))


def unique_names_per_record(records: DataFrame, tagger: GazetteerTagger, keys: list[str], label: str,
                            out: str, text_col: str = "line") -> DataFrame:
    """Per record, the distinct surfaces of one label in order of first occurrence."""
    m = record_mentions(records, tagger, keys, text_col)
    return m.select(*keys, F.array_distinct(names("mentions", label)).alias(out))


def entities_by_label(records: DataFrame, tagger: GazetteerTagger, keys: list[str],
                      text_col: str = "line") -> DataFrame:
    """Per record, a map PERSON/ORGANIZATION/LOCATION -> surfaces in text order."""
    m = record_mentions(records, tagger, keys, text_col)
    return m.select(*keys, names_by_label("mentions").alias("entities"))


def person_markers(records: DataFrame, tagger: GazetteerTagger, keys: list[str],
                   text_col: str = "line") -> DataFrame:
    """Every person mention as ``keys..., name, begin_pos, end_pos``."""
    m = mentions(records, tagger, keys, text_col, label="PERSON")
    return m.select(*keys, F.col("surface").alias("name"), "begin_pos", "end_pos")


def mention_totals(records: DataFrame, tagger: GazetteerTagger, keys: list[str],
                   text_col: str = "line") -> DataFrame:
    """Mentions per ``(label, surface)`` over all distinct records."""
    m = mentions(records, tagger, keys, text_col)
    return m.groupBy("label", "surface").agg(F.count(F.lit(1)).alias("frequency"))


def cooccurrence(records: DataFrame, tagger: GazetteerTagger, keys: list[str],
                 first: str = "PERSON", second: str = "LOCATION",
                 text_col: str = "line", by: tuple[str, ...] = ()) -> DataFrame:
    """Distinct records mentioning each (``first``, ``second``) pair of names, for each value of the keys ``by``.

    Pairs are formed inside each record from its distinct names of the two
    labels (a generator over the record's own small arrays, not a join), then
    counted with a partially aggregated group-by.
    """
    tagged = tagger.record_mentions(records, keys, text_col).select(
        *keys,
        F.array_distinct(names("mentions", first)).alias("_a"),
        F.array_distinct(names("mentions", second)).alias("_b"),
    )
    # Only records holding both labels reach the de-duplication shuffle.
    m = tagged.where((F.size("_a") > 0) & (F.size("_b") > 0)).distinct()
    pairs = m.select(*by, F.explode_outer("_a").alias("person"), "_b") \
        .select(*by, "person", F.explode_outer("_b").alias("place"))
    return pairs.groupBy(*by, "person", "place").agg(F.count(F.lit(1)).alias("lines"))


def person_references(persons: DataFrame, lines_per_slice: int = 1 << 16) -> DataFrame:
    """References per file and person: ``path, person, full_mentions, short_mentions``.

    ``persons`` are person mentions with ``path, line_no, begin_pos, surface``.
    A name of one word stands for the nearest earlier name of several words
    in the file that holds this word, or else for itself.
    """
    parts = F.regexp_extract_all("surface", F.lit(r"[\p{L}\p{N}_]+"), F.lit(0))
    named = persons.select("path", "line_no", "begin_pos", "surface", parts.alias("parts"))
    short = F.size("parts") == 1
    by_word = named.where(F.size("parts") > 0).select(
        "path", "line_no", "begin_pos", "surface", short.alias("short"), F.when(~short, F.col("surface")).alias("full"),
        F.explode(F.array_distinct("parts")).alias("word"))
    meant = carry_last(by_word, ["path", "word"], ["line_no", "begin_pos"], "full", F.floor(F.col("line_no") / lines_per_slice), "meant")
    credited = meant.where("short").select("path", F.coalesce("meant", "surface").alias("person"), "surface") \
        .union(named.where(~short).select("path", F.col("surface").alias("person"), "surface"))
    own = F.col("surface") == F.col("person")
    return credited.groupBy("path", "person").agg(F.count_if(own).alias("full_mentions"), F.count_if(~own).alias("short_mentions"))
