"""Validate a gazetteer into the dictionary every tagging job uses.

Only the labels ``PERSON``, ``ORGANIZATION`` and ``LOCATION`` (exact case) are
kept.  Surfaces lose leading and trailing Unicode white space; entries empty
after that are dropped.  Each surface keeps the label of its entry with the
smallest ``entry_id``, so repeated entries collapse and a surface listed under
two labels takes its earliest label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LABELS = ("PERSON", "ORGANIZATION", "LOCATION")

# Leading or trailing characters with the Unicode White_Space property.
_EDGE_SPACE = "\\A\\p{IsWhite_Space}+|\\p{IsWhite_Space}+\\z"


def _cleaned(gazetteer: DataFrame) -> DataFrame:
    return gazetteer.select(
        "entry_id",
        F.col("surface").alias("raw_surface"),
        F.regexp_replace("surface", _EDGE_SPACE, "").alias("surface"),
        "label",
    )


def effective_gazetteer(gazetteer: DataFrame) -> DataFrame:
    """``surface, label, entry_id``: one row per distinct cleaned surface."""
    kept = _cleaned(gazetteer).where(F.col("label").isin(*LABELS) & (F.length("surface") > 0))
    return kept.groupBy("surface").agg(
        F.min_by("label", "entry_id").alias("label"),
        F.min("entry_id").alias("entry_id"),
    )


def gazetteer_report(gazetteer: DataFrame) -> DataFrame:
    """Every entry that does not reach the dictionary as written, with a reason.

    ``reason`` is ``label`` (not one of the three labels), ``empty`` (nothing
    left after trimming), ``repeat`` (same surface and label as an earlier
    entry) or ``overridden`` (an earlier entry gave the surface another
    label).  ``kept_entry_id`` and ``kept_label`` name the entry that wins.
    Trimmed entries that survive are listed with reason ``trimmed``.
    """
    cleaned = _cleaned(gazetteer)
    winners = effective_gazetteer(gazetteer).select(
        "surface", F.col("entry_id").alias("kept_entry_id"), F.col("label").alias("kept_label"))
    joined = cleaned.join(winners, "surface", "left")
    reason = (
        F.when(~F.col("label").isin(*LABELS) | F.col("label").isNull(), F.lit("label"))
        .when(F.length("surface") == 0, F.lit("empty"))
        .when((F.col("entry_id") != F.col("kept_entry_id")) & (F.col("label") == F.col("kept_label")), F.lit("repeat"))
        .when(F.col("entry_id") != F.col("kept_entry_id"), F.lit("overridden"))
        .when(F.col("raw_surface") != F.col("surface"), F.lit("trimmed"))
    )
    return joined.select(
        "entry_id", "raw_surface", "surface", "label", reason.alias("reason"),
        "kept_entry_id", "kept_label",
    ).where(F.col("reason").isNotNull())


# A small fixed dictionary for tagging the shared document table: the place,
# person and organization names below, as (surface, label) pairs.
DOCUMENT_GAZETTEER = [
    ("Stteen Erachtz", "LOCATION"), ("Stteen", "LOCATION"), ("Anon", "LOCATION"),
    ("Thon", "LOCATION"), ("Eren", "LOCATION"), ("Eron", "LOCATION"),
    ("Reoi", "LOCATION"), ("Orre", "LOCATION"),
    ("Thea", "PERSON"), ("Thor", "PERSON"), ("Erin", "PERSON"),
    ("Apache", "ORGANIZATION"), ("MIT", "ORGANIZATION"), ("GNU", "ORGANIZATION"),
]


def gazetteer_frame(spark: SparkSession, entries: list[tuple[str, str]]) -> DataFrame:
    """A gazetteer DataFrame (``entry_id, surface, label``) from pairs, in order."""
    rows = [(i, surface, label) for i, (surface, label) in enumerate(entries)]
    return spark.createDataFrame(rows, "entry_id BIGINT, surface STRING, label STRING")
