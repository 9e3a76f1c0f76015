"""Rendering and codecs for count records.

* ``(key,count)`` text records, with no space or escaping; a null key prints
  as ``null``.
* JSON place records ``{"place":"X","frequency":2}`` and a strict decoder that
  accepts exactly one flat object with the members ``place`` (string or null)
  and ``frequency`` (integer literal in the signed 64-bit range, or null).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def render_record(key, count) -> Column:
    """``'(' + key + ',' + count + ')'``."""
    return F.format_string("(%s,%d)", _col(key), _col(count))


def encode_place(place="place", frequency="frequency") -> Column:
    """JSON text of a place record, members in the order place, frequency.

    Null members are written as ``null``; strings use standard JSON escaping
    and non-ASCII characters are written as they are.
    """
    return F.to_json(
        F.struct(_col(place).alias("place"), _col(frequency).cast("bigint").alias("frequency")),
        {"ignoreNullFields": "false"},
    )


# JSON grammar pieces for one flat place object.  White space is the four
# JSON white-space characters; a string forbids raw control characters.
# Possessive repeats (``++``, ``*+``) keep the matcher from recursing on long strings.
_WS = "[ \\t\\n\\r]*"
_STRING = '"(?:[^"\\\\\\x00-\\x1f]++|\\\\["\\\\/bfnrt]|\\\\u[0-9A-Fa-f]{4})*+"'
_INTEGER = "-?(?:0|[1-9][0-9]*)"
_PLACE_MEMBER = f'"place"{_WS}:{_WS}(?:{_STRING}|null)'
_FREQUENCY_MEMBER = f'"frequency"{_WS}:{_WS}(?:{_INTEGER}|null)'
_MEMBER = f"(?:{_PLACE_MEMBER}|{_FREQUENCY_MEMBER})"
PLACE_OBJECT_PATTERN = f"\\A{_WS}\\{{{_WS}(?:{_MEMBER}(?:{_WS},{_WS}{_MEMBER})*+)?{_WS}\\}}{_WS}\\z"
_FREQUENCY_LITERAL = f'"frequency"{_WS}:{_WS}({_INTEGER})'


def decode_place(value="value") -> Column:
    """Decode a binary JSON place message into ``struct<place, frequency, valid>``.

    ``valid`` is true only for UTF-8 text holding one JSON object whose member
    names are ``place`` and ``frequency``, each at most once, with the types
    above; ``place`` and ``frequency`` are null for invalid messages.  A
    missing member reads as null.
    """
    raw = _col(value)
    text = raw.cast("string")
    keys = F.json_object_keys(text)
    digits = F.regexp_extract(text, _FREQUENCY_LITERAL, 1)
    frequency = F.when(digits == "", F.lit(None).cast("bigint")).otherwise(digits.try_cast("bigint"))
    in_range = (digits == "") | frequency.isNotNull()
    valid = (
        raw.isNotNull()
        & F.is_valid_utf8(text)
        & text.rlike(PLACE_OBJECT_PATTERN)
        & (F.size(keys) == F.size(F.array_distinct(keys)))
        & in_range
    )
    valid = F.coalesce(valid, F.lit(False))
    parsed = F.from_json(text, "place STRING")
    return F.struct(
        F.when(valid, parsed["place"]).alias("place"),
        F.when(valid, frequency).alias("frequency"),
        valid.alias("valid"),
    )
