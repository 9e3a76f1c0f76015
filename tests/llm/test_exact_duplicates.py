"""Exact duplicates against a plain dictionary of texts."""

import hashlib
from collections import defaultdict

import pytest

from lextide.llm.exact_duplicates import exact_duplicates
from pyspark.sql import functions as F

COLUMNS = "doc_id long, text string, kept string, text_sha256 string, piece int"
ROWS = [(i, "one text " * 50) for i in range(300)] + [(1000, None), (1001, ""), (1002, " "), (1003, "A"), (1004, "a"), (1005, "a"), (1005, "a"), (None, "a"), (None, "nobody"), (None, "nobody"), (1006, "x" * 200_000 + "1"), (1007, "x" * 200_000 + "2"), (1008, "x" * 200_000 + "1")]


def documents(spark, rows=ROWS):
    return spark.createDataFrame([(*r, "mine", "theirs", 7) for r in rows], COLUMNS)


@pytest.mark.parametrize("keep, best", [("least", min), ("greatest", max)])
def test_groups_equal_those_of_a_dictionary(spark, keep, best):
    groups = defaultdict(list)
    for i, text in ROWS:
        groups[text or ""].append(i)
    found = exact_duplicates(documents(spark), keep=keep).collect()
    expected = []
    for text, ids in groups.items():
        named = [i for i in ids if i is not None]
        expected += [(i, best(named) if named else None, len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    assert sorted(map(str, expected)) == sorted(str((r.doc_id, r.keep_id, r.group_size, r.text_sha256)) for r in found)
    stay = [r for r in found if r.kept]
    assert len(stay) == len(groups) and all(r.doc_id == r.keep_id for r in stay)


def test_texts_are_normalised_before_they_are_compared(spark):
    found = exact_duplicates(documents(spark, [(1, "A  b"), (2, "a b"), (3, "ab")]), normalise=lambda t: F.lower(F.regexp_replace(t, " +", " "))).collect()
    assert {r.doc_id: r.keep_id for r in found} == {1: 1, 2: 1, 3: 3}


def test_a_table_without_rows(spark):
    assert exact_duplicates(documents(spark, [])).collect() == []
