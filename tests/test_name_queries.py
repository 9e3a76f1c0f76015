"""Named queries on names that follow from the mentions of all lines."""

from collections import Counter

from lextide import cli
from lextide.plans import queries as q
from lextide.sources.tables import read_table


def test_markers_and_totals_follow_from_the_mentions(spark, sf_small):
    mentions = q.entity_mentions(spark, sf_small).collect()
    lines = {(r.path, r.line_no): r.line for r in read_table(spark, sf_small, "text_lines").collect()}
    markers = q.person_markers(spark, sf_small).collect()
    assert markers and all(lines[r.path, r.line_no][r.begin_pos : r.end_pos] == r.name for r in markers)
    assert Counter((r.path, r.line_no, r.surface, r.begin_pos, r.end_pos) for r in mentions if r.label == "PERSON") == Counter(map(tuple, markers))
    totals = {(r.label, r.surface): r.frequency for r in q.entity_totals_by_label(spark, sf_small).collect()}
    assert totals == Counter((r.label, r.surface) for r in mentions)


def test_messages_are_tagged_with_the_latest_tagger(spark, sf_small, scratch):
    read_table(spark, sf_small, "topic_messages").write.parquet(f"{scratch}/in")
    cli.main(["tag-messages", "--input", f"{scratch}/in", "--tables", sf_small, "--output", f"{scratch}/out", "--checkpoint", f"{scratch}/cp"], spark)
    columns = ["topic", "part_no", "msg_offset", "begin_pos", "end_pos", "label", "surface"]
    got = spark.read.parquet(f"{scratch}/out").select(columns).collect()
    assert got and sorted(map(tuple, got)) == sorted(map(tuple, q.tagger_tag_messages(spark, sf_small).select(columns).collect()))
