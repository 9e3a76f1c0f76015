"""Results do not depend on how rows are split across tasks."""

import pytest
from pyspark.sql import functions as F

from lextide.plans import queries as q
from lextide.sources.text import read_text_files

QUERIES = [q.place_totals, q.word_running_counts, q.late_messages, q.published_place_running_totals,
           q.line_locations, q.entity_cooccurrence]


@pytest.mark.parametrize("query", QUERIES, ids=lambda f: f.__name__)
def test_same_rows_for_any_partition_count(spark, sf_small, query):
    def rows(partitions):
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        try:
            return sorted(map(repr, query(spark, sf_small).collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")

    assert rows(1) == rows(16)


def test_lines_are_numbered_where_they_are_read(spark, scratch):
    spark.range(50).select(F.col("id").cast("string")).write.text(f"{scratch}/files")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = read_text_files(spark, f"{scratch}/files")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
