"""Queries that plain SQL can state, checked against DuckDB on the mid-size tables."""

import pytest

from lextide.plans import queries as q
from lextide.plans import reference_sql
from tests.compare import assert_same, duck

CASES = {
    "line_records": q.line_records,
    "word_tokens": q.word_tokens,
    "word_totals": q.word_totals,
    "word_running_counts": q.word_running_counts,
    "word_count_windows": q.word_count_windows,
    "word_collocations": q.word_collocations,
    "text_file_feed": q.text_file_feed,
    "file_line_stats": q.file_line_stats,
    "approx_word_totals": q.approx_word_totals,
    "document_word_totals": q.document_word_totals,
    "document_place_totals": q.document_place_totals,
    "effective_gazetteer": q.effective_gazetteer_query,
    "redelivered_messages": q.redelivered_messages,
    "late_messages": q.late_messages,
    "event_sliding_counts": q.event_sliding_counts,
    "training_token_check": q.training_token_check,
    "gold_spans": q.gold_spans,
    "token_clusters": q.token_clusters,
    "cluster_coverage": q.cluster_coverage,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf_mid, name):
    expected = duck(sf_mid).execute(reference_sql.load(name)).df()
    assert_same(CASES[name](spark, sf_mid), expected)


def test_every_sql_file_has_a_case():
    assert set(reference_sql.all_sql()) == set(CASES)


def test_named_running_counts_print_the_same_records(spark, sf_mid):
    expected = duck(sf_mid).execute(reference_sql.load("word_running_counts")).df()
    assert_same(q.word_running_counts_named(spark, sf_mid), expected)


def test_distinct_word_estimates_within_five_percent(spark, sf_mid):
    exact = dict(duck(sf_mid).execute("""
        WITH l AS (SELECT DISTINCT path, line_no, line FROM text_lines)
        SELECT path, count(DISTINCT w) FROM
          (SELECT path, lower(unnest(regexp_extract_all(line, '[A-Za-z0-9_]+'))) AS w FROM l) GROUP BY path
    """).fetchall())
    got = {r.path: r.distinct_words for r in q.approx_distinct_words(spark, sf_mid).collect()}
    assert set(exact) <= set(got)
    for path, estimate in got.items():
        truth = exact.get(path, 0)
        assert abs(estimate - truth) <= 0.05 * truth, (path, estimate, truth)
