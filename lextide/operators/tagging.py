"""Dictionary tagging of person, organization and place names.

A mention is an occurrence of a dictionary surface, matched case-sensitively
and character for character, whose neighbouring characters are not Unicode
letters, numbers or underscore.  Mentions are chosen left to right: the
candidate with the smallest start, the longest there, then the scan continues
at its end, so overlapping candidates are dropped.  Offsets are 0-based code
points with an exclusive end.  Each record (a line, or a whole message) is
tagged alone.

The dictionary is compiled into one regular expression shaped like a trie
(shared prefixes are factored, and longer continuations are tried before
shorter ones).  Java's left-to-right matcher then yields exactly the
leftmost-longest mentions.  Tagging is a column expression evaluated inside the
scan's stage: no shuffle, no Python, and it works unchanged on streams.  The
dictionary is bounded (it is checked against ``max_surfaces`` before it is
collected), so shipping it with the plan is safe at any corpus size.  Larger
dictionaries are matched by :class:`JoinGazetteerTagger`, which never
collects them, or on streams, which cannot regroup a record's candidates
without keeping them in state, by :class:`HashedGazetteerTagger`.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lextide.functions.arrays import running_sums
from lextide.operators.gazetteer import LABELS, effective_gazetteer

# Letters, numbers and underscore.  U+1D400 is already a letter; writing one
# character from beyond the Basic Multilingual Plane into the pattern makes
# Java's matcher run look-behinds by code point, so a name right after a letter
# such as U+1D400 is rejected like one after an ASCII letter.
NAME_CHAR = "[\\p{L}\\p{N}_\U0001D400]"
MAX_PATTERN_SURFACES = 50_000
MAX_HASHED_SURFACES = 20_000_000  # about 180 MB in every worker

MENTION_TYPE = T.StructType([
    T.StructField("begin_pos", T.IntegerType()),
    T.StructField("end_pos", T.IntegerType()),
    T.StructField("label", T.StringType()),
    T.StructField("surface", T.StringType()),
])
MENTIONS_TYPE = T.ArrayType(MENTION_TYPE)


def _escape(ch: str) -> str:
    if ch.isascii() and ch.isalnum():
        return ch
    if not ch.isascii() and ch.isalpha():
        return ch
    return "\\x{%x}" % ord(ch)


def trie_pattern(surfaces: Iterable[str]) -> str:
    """A regular expression matching the longest surface at each start.

    Children of a trie node start with different characters, so at most one
    branch can match; a node that ends a surface makes its continuation an
    optional, greedy group, so longer surfaces are tried first and the
    matcher backtracks to shorter ones only if the right boundary fails.
    """
    root: dict = {}
    for surface in surfaces:
        node = root
        for ch in surface:
            node = node.setdefault(ch, {})
        node[""] = True
    if not root:
        return "(?!)"

    def emit(node: dict) -> str:
        branches = [_escape(ch) + emit(child) for ch, child in sorted(node.items()) if ch != ""]
        if not branches:
            return ""
        body = branches[0] if len(branches) == 1 else "(?:" + "|".join(branches) + ")"
        return "(?:" + body + ")?" if "" in node else body

    first = "".join(_escape(ch) for ch in sorted(root))
    return f"(?=[{first}])(?<!{NAME_CHAR})(?:{emit(root)})(?!{NAME_CHAR})"


class GazetteerTagger:
    """Leftmost-longest, whole-token, case-sensitive dictionary tagger."""

    def __init__(self, entries: Iterable[tuple[str, str]]):
        self.labels: dict[str, str] = {}
        for surface, label in entries:
            self.labels.setdefault(surface, label)
        self.pattern = trie_pattern(self.labels)
        self.gap_pattern = "\\G(?s:(.*?))(?:" + self.pattern + ")"

    @classmethod
    def from_gazetteer(cls, gazetteer: DataFrame, max_surfaces: int = MAX_PATTERN_SURFACES):
        """Validate a raw gazetteer and build a tagger for it.

        A dictionary of at most ``max_surfaces`` surfaces is collected (its
        size is checked first) and compiled into one pattern; a larger one
        stays distributed and is matched by :class:`JoinGazetteerTagger`.
        """
        dictionary = effective_gazetteer(gazetteer).select("surface", "label")
        rows = dictionary.limit(max_surfaces + 1).collect()
        if len(rows) > max_surfaces:
            return JoinGazetteerTagger(dictionary)
        return cls((r.surface, r.label) for r in rows)

    def record_mentions(self, records: DataFrame, keys: list[str], text_col: str) -> DataFrame:
        """``keys..., mentions`` for every record, in the scan's stage."""
        return records.select(*keys, self.mentions(text_col).alias("mentions"))

    def mention_rows(self, records: DataFrame, keys: list[str], text_col: str) -> DataFrame:
        """One row per mention: ``keys..., begin_pos, end_pos, label, surface``."""
        return records.select(*keys, F.inline_outer(self.mentions(text_col))).where(F.col("begin_pos").isNotNull())

    def _label_map(self) -> Column:
        surfaces = list(self.labels)
        if not surfaces:
            return F.create_map().cast(T.MapType(T.StringType(), T.StringType()))
        return F.map_from_arrays(
            F.array(*[F.lit(s) for s in surfaces]),
            F.array(*[F.lit(self.labels[s]) for s in surfaces]),
        )

    def mentions(self, text) -> Column:
        """``array<struct<begin_pos, end_pos, label, surface>>`` in text order.

        A null or empty text gives an empty array.  The surfaces come from one
        regex scan and the gaps between them from a second, anchored scan;
        one fold over (gap, surface) pairs turns lengths into offsets.
        """
        text = F.col(text) if isinstance(text, str) else text
        found = F.regexp_extract_all(text, F.lit(self.pattern), 0)
        # The same scan, anchored at the end of the previous match, captures
        # the text between mentions.  Both patterns are literals, compiled once
        # per task (``split`` would compile its pattern for every row).
        # Most records hold no mention; they skip the second scan.
        gaps = F.when(F.size(found) > 0, F.regexp_extract_all(text, F.lit(self.gap_pattern), 1))
        pairs = F.zip_with(
            gaps, found,
            lambda gap, surface: F.struct(F.length(gap).alias("gap"), surface.alias("surface")),
        )
        labels = self._label_map()
        zero = F.struct(F.lit(0).alias("pos"), F.array().cast(MENTIONS_TYPE).alias("out"))

        def step(acc, x):
            begin = acc["pos"] + x["gap"]
            end = begin + F.length(x["surface"])
            mention = F.struct(
                begin.alias("begin_pos"), end.alias("end_pos"),
                F.element_at(labels, x["surface"]).alias("label"),
                x["surface"].alias("surface"),
            )
            return F.struct(end.alias("pos"), F.concat(acc["out"], F.array(mention)).alias("out"))

        folded = F.aggregate(pairs, zero, step, lambda acc: acc["out"])
        return F.coalesce(folded, F.array().cast(MENTIONS_TYPE))


def names(mentions, label: str) -> Column:
    """Surfaces of one label, in text order with repeats."""
    m = F.col(mentions) if isinstance(mentions, str) else mentions
    return F.transform(F.filter(m, lambda x: x["label"] == label), lambda x: x["surface"])


def names_by_label(mentions) -> Column:
    """Map with exactly the keys PERSON, ORGANIZATION and LOCATION."""
    parts = []
    for label in LABELS:
        parts += [F.lit(label), names(mentions, label)]
    return F.create_map(*parts)


# Texts and surfaces are cut into the same pieces: maximal runs of letters,
# numbers and underscore, and every other character alone.
PIECE_PATTERN = "[\\p{L}\\p{N}_\U0001D400]+|[^\\p{L}\\p{N}_\U0001D400]"
_NAME_RUN = "\\A[\\p{L}\\p{N}_\U0001D400]"


class JoinGazetteerTagger:
    """The same mentions as :class:`GazetteerTagger` for a dictionary of any size.

    A candidate always starts and ends on piece boundaries (a name cannot
    begin or end inside a run of name characters), so a surface occurs where
    its pieces equal consecutive pieces of the text.  Every piece position
    is joined on its first piece to the dictionary (broadcast or shuffled,
    as adaptive execution measures), the following pieces and the
    boundary characters are checked, and one greedy fold per record keeps
    the leftmost-longest candidates.  White-space pieces never start a
    surface (surfaces are trimmed), so they are dropped before the join.
    """

    def __init__(self, dictionary: DataFrame):
        pieces = F.regexp_extract_all(F.col("surface"), F.lit(PIECE_PATTERN), 0)
        d = dictionary.select("surface", "label", pieces.alias("_sp"))
        self.dictionary = d.select(
            "surface", "label", F.element_at("_sp", 1).alias("_first"),
            F.slice("_sp", 2, F.size("_sp")).alias("_rest"), F.size("_sp").alias("_k"),
            F.col("surface").rlike(_NAME_RUN).alias("_starts_name"),
            F.reverse(F.col("surface")).rlike(_NAME_RUN).alias("_ends_name"))
        self.max_pieces = int(d.agg(F.max(F.size("_sp"))).first()[0] or 1)

    def _candidates(self, records: DataFrame, keys: list[str], text_col: str) -> DataFrame:
        k = self.max_pieces
        staged = records.select(*keys, F.regexp_extract_all(F.col(text_col), F.lit(PIECE_PATTERN), 0)
                                .alias("_p")).where(F.size("_p") > 0)
        staged = staged.withColumn("_lens", F.transform("_p", lambda p: F.length(p)))
        staged = staged.withColumn("_ends", running_sums(F.col("_lens")))
        pieces, ends = F.col("_p"), F.col("_ends")

        def position(p, i):
            prev = F.when(i > 0, F.element_at(pieces, i).rlike(_NAME_RUN)).otherwise(F.lit(False))
            return F.struct(
                p.alias("_first"), F.slice(pieces, i + 2, F.lit(k)).alias("_next"),
                prev.alias("_prev_name"),
                (F.element_at(ends, i + 1) - F.length(p)).alias("begin_pos"))

        positions = staged.select(*keys, F.explode_outer(F.transform(pieces, position)).alias("_x")) \
            .select(*keys, "_x.*").where(F.col("_first").isNotNull() & ~F.col("_first").rlike("\\A\\p{IsWhite_Space}\\z"))
        joined = positions.join(self.dictionary, "_first")
        after = F.try_element_at(F.col("_next"), F.col("_k"))
        ok = (F.slice("_next", 1, F.col("_k") - 1) == F.col("_rest")) \
            & (F.col("_starts_name") | ~F.col("_prev_name")) \
            & (F.col("_ends_name") | after.isNull() | ~F.coalesce(after.rlike(_NAME_RUN), F.lit(False)))
        return joined.where(ok).select(
            *keys, F.col("begin_pos").cast("int").alias("begin_pos"),
            (F.col("begin_pos") + F.length("surface")).cast("int").alias("end_pos"), "label", "surface")

    def _chosen(self, records: DataFrame, keys: list[str], text_col: str) -> DataFrame:
        cands = self._candidates(records, keys, text_col).distinct()
        grouped = cands.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(
            "begin_pos", (-F.col("end_pos")).alias("_neg_end"), "end_pos", "label", "surface"))).alias("_c"))
        zero = F.struct(F.lit(0).alias("last"), F.array().cast(MENTIONS_TYPE).alias("out"))

        def step(acc, c):
            take = c["begin_pos"] >= acc["last"]
            m = F.struct(c["begin_pos"], c["end_pos"], c["label"], c["surface"]).cast(MENTION_TYPE)
            return F.struct(F.when(take, c["end_pos"]).otherwise(acc["last"]).alias("last"),
                            F.when(take, F.concat(acc["out"], F.array(m))).otherwise(acc["out"]).alias("out"))

        return grouped.select(*keys, F.aggregate("_c", zero, step, lambda acc: acc["out"]).alias("mentions"))

    def mention_rows(self, records: DataFrame, keys: list[str], text_col: str) -> DataFrame:
        """One row per mention: ``keys..., begin_pos, end_pos, label, surface``."""
        return self._chosen(records, keys, text_col).select(*keys, F.inline_outer("mentions")) \
            .where(F.col("begin_pos").isNotNull())

    def record_mentions(self, records: DataFrame, keys: list[str], text_col: str) -> DataFrame:
        """``keys..., mentions`` for every record, records without mentions included."""
        chosen = self._chosen(records, keys, text_col)
        return records.select(*keys).join(chosen, keys, "left").select(
            *keys, F.coalesce("mentions", F.array().cast(MENTIONS_TYPE)).alias("mentions"))


class HashedGazetteerTagger:
    """The same mentions as :class:`GazetteerTagger` for a dictionary of up to ``MAX_HASHED_SURFACES``, record by record.

    Every Python worker gets the dictionary once, as sorted 64-bit hashes of
    its surfaces with their labels: nine bytes a surface.  A table of bits
    tells which pieces can begin a surface, so most words cost one look-up.
    """

    def __init__(self, dictionary: DataFrame):
        if dictionary.count() > MAX_HASHED_SURFACES:
            raise ValueError(f"the dictionary has more than {MAX_HASHED_SURFACES} surfaces")
        label = F.array_position(F.array(*map(F.lit, LABELS)), F.col("label")).cast("byte")
        pieces = F.regexp_extract_all("surface", F.lit(PIECE_PATTERN), 0)
        digest = F.conv(F.substring(F.sha2("surface", 256), 1, 16), 16, -10).cast("long")
        rows = dictionary.select(digest.alias("hash"), label.alias("label"), F.crc32(pieces[0]).alias("first"), F.size(pieces).alias("pieces")).toArrow()
        hashes = rows["hash"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        begins = np.zeros(1 << 24, bool)
        begins[rows["first"].to_numpy() & 0xFFFFFF] = True
        table = hashes[order], rows["label"].to_numpy()[order], np.packbits(begins), max(rows["pieces"].to_numpy(), default=0)
        self._table = dictionary.sparkSession.sparkContext.broadcast(table)

    def mentions(self, text) -> Column:
        """``array<struct<begin_pos, end_pos, label, surface>>`` in text order; a null text gives an empty array."""
        table = self._table

        @F.pandas_udf(MENTIONS_TYPE)
        def tag(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                yield pd.Series([_hashed_mentions(text or "", *table.value) for text in batch], dtype=object)

        return tag(text)


_PIECES = re.compile(r"\w+|\W")


def _hashed_mentions(text: str, hashes: np.ndarray, labels: np.ndarray, begins: np.ndarray, longest: int) -> list[dict]:
    found, free = [], 0
    ends = [m.end() for m in _PIECES.finditer(text)]
    for i, start in enumerate([0, *ends[:-1]] if ends else []):
        if start < free:
            continue
        slot = crc32(text[start : ends[i]].encode("utf-8", "replace")) & 0xFFFFFF
        if not begins[slot >> 3] >> (7 - (slot & 7)) & 1:
            continue
        if start and _is_name(text[start - 1]):
            continue
        for end in reversed(ends[i : i + longest]):
            if end < len(text) and _is_name(text[end]):
                continue
            surface = text[start:end]
            key = np.uint64(int.from_bytes(sha256(surface.encode("utf-8", "replace")).digest()[:8], "big"))
            at = int(np.searchsorted(hashes, key))
            if at < len(hashes) and hashes[at] == key:
                found.append({"begin_pos": start, "end_pos": end, "label": LABELS[labels[at] - 1], "surface": surface})
                free = end
                break
    return found


def _is_name(char: str) -> bool:
    return char.isalnum() or char == "_"
