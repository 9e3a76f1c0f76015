"""Word splitting as column expressions.

A word is a maximal run of ASCII letters, digits and underscore; ASCII letters
are lower-cased and every other character, accented letters included,
separates words (so ``café`` gives ``caf``).  Only ASCII letters are mapped to
lower case, before extraction, so no non-ASCII character can turn into an
ASCII one (``lower`` would map the Kelvin sign to ``k``).
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = "[a-z0-9_]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_lower(c) -> Column:
    """Lower-case ASCII letters only; every other character is unchanged."""
    return F.translate(_col(c), string.ascii_uppercase, string.ascii_lowercase)


def words(c) -> Column:
    """``array<string>`` of the lower-cased ASCII words of a text, in order.

    A null text gives null.  Expand it with ``explode_outer`` and drop the
    null row: a plain ``explode`` makes the optimizer add a ``size > 0``
    filter below the projection, which evaluates the regex a second time.
    """
    return F.regexp_extract_all(ascii_lower(c), F.lit(WORD_PATTERN), 0)
