"""Dictionary tagging: small goldens, odd text, and agreement with a plain scanner."""

import os
import unicodedata

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lextide.operators import entities
from lextide.operators.gazetteer import effective_gazetteer, gazetteer_frame, gazetteer_report
from lextide.operators.tagging import GazetteerTagger, JoinGazetteerTagger, names_by_label
from lextide.sources.tables import read_table
from tests.conftest import data_root

SMALL = [("Ada", "PERSON"), ("Bo Lind", "PERSON"), ("London", "LOCATION"), ("New York", "LOCATION"),
         ("York", "LOCATION"), ("London Mint", "ORGANIZATION")]


def _name_char(c):
    return unicodedata.category(c)[0] in "LN" or c == "_"


def scan(line, lexicon):
    """Plain leftmost-longest whole-token scan, for comparison."""
    out, i, n = [], 0, len(line)
    by_length = sorted(lexicon, key=len, reverse=True)
    while i < n:
        if i > 0 and _name_char(line[i - 1]):
            i += 1
            continue
        for s in by_length:
            e = i + len(s)
            if line.startswith(s, i) and (e == n or not _name_char(line[e])):
                out.append((i, e, lexicon[s], s))
                i = e
                break
        else:
            i += 1
    return out


def _mentions(spark, tagger, lines):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "id int, line string")
    rows = df.select("id", tagger.mentions("line").alias("m")).collect()
    return {r.id: [(m.begin_pos, m.end_pos, m.label, m.surface) for m in r.m] for r in rows}


def test_small_goldens(spark):
    t = GazetteerTagger(SMALL)
    got = _mentions(spark, t, ["Bo Lind met Ada and Bo Lind.", "London Mint left London", "New York, York",
                               "LONDON Londoner Londoné", "😀 Ada", None, "", "𝐀Ada x𝟙Ada _Ada Ada_"])
    assert got[0] == [(0, 7, "PERSON", "Bo Lind"), (12, 15, "PERSON", "Ada"), (20, 27, "PERSON", "Bo Lind")]
    assert got[1] == [(0, 11, "ORGANIZATION", "London Mint"), (17, 23, "LOCATION", "London")]
    assert got[2] == [(0, 8, "LOCATION", "New York"), (10, 14, "LOCATION", "York")]
    assert got[3] == [] and got[5] == [] and got[6] == [] and got[7] == []
    assert got[4] == [(2, 5, "PERSON", "Ada")]


def test_by_label_map_has_three_keys(spark):
    t = GazetteerTagger(SMALL)
    df = spark.createDataFrame([("Ada saw London Mint",), ("nothing",)], "line string")
    maps = [r[0] for r in df.select(names_by_label(t.mentions("line"))).collect()]
    assert maps[0] == {"PERSON": ["Ada"], "ORGANIZATION": ["London Mint"], "LOCATION": []}
    assert maps[1] == {"PERSON": [], "ORGANIZATION": [], "LOCATION": []}


def test_effective_gazetteer_rules(spark):
    g = spark.createDataFrame([
        (5, " Reme ", "LOCATION"), (3, "Reme", "PERSON"), (7, "Day", "MISC"), (8, "   ", "PERSON"),
        (9, "reme", "LOCATION"), (10, "Reme", "PERSON"), (11, "X", "location")],
        "entry_id long, surface string, label string")
    got = sorted(tuple(r) for r in effective_gazetteer(g).collect())
    assert got == [("Reme", "PERSON", 3), ("reme", "LOCATION", 9)]
    reasons = {r.entry_id: r.reason for r in gazetteer_report(g).collect()}
    assert reasons == {5: "overridden", 7: "label", 8: "empty", 10: "repeat", 11: "label"}


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet="abAB .é_1-", min_size=1, max_size=6), min_size=1, max_size=6),
       st.lists(st.text(alphabet="abAB .é_1-😀", max_size=30), min_size=1, max_size=5))
def test_matches_plain_scan_on_random_text(spark, surfaces, lines):
    lexicon = {}
    for i, s in enumerate(surfaces):
        lexicon.setdefault(s, ("PERSON", "LOCATION", "ORGANIZATION")[i % 3])
    t = GazetteerTagger(lexicon.items())
    got = _mentions(spark, t, lines)
    for i, line in enumerate(lines):
        assert got[i] == scan(line, lexicon), (line, lexicon)


def _lexicon(base):
    g = pd.read_parquet(f"{base}/gazetteer.parquet")
    g = g[g.label.isin(["PERSON", "ORGANIZATION", "LOCATION"])].copy()
    g["surface"] = g.surface.str.strip()
    g = g[g.surface != ""].sort_values("entry_id").drop_duplicates("surface")
    return dict(zip(g.surface, g.label))


def _check_table(spark, base):
    lexicon = _lexicon(base)
    lines = pd.read_parquet(f"{base}/text_lines.parquet").drop_duplicates(["path", "line_no"])
    expected = {(p, n) + m for p, n, line in zip(lines.path, lines.line_no, lines.line) if line
                for m in scan(line, lexicon)}
    tagger = GazetteerTagger.from_gazetteer(read_table(spark, base, "gazetteer"))
    got = {tuple(r) for r in entities.mentions(read_table(spark, base, "text_lines"), tagger,
                                                ["path", "line_no"]).collect()}
    assert got == expected


def test_gazetteer_tables_match_plain_scan(spark):
    _check_table(spark, os.path.join(data_root(), "sf0.001"))


def test_odd_tables_match_plain_scan(spark):
    odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    _check_table(spark, odd)


def test_line_outputs_agree_with_mentions(spark, sf_small):
    tagger = GazetteerTagger.from_gazetteer(read_table(spark, sf_small, "gazetteer"))
    lines = read_table(spark, sf_small, "text_lines")
    keys = ["path", "line_no"]
    per_line = {(r.path, r.line_no): r.entities for r in entities.entities_by_label(lines, tagger, keys).collect()}
    distinct = lines.dropDuplicates(keys).count()
    assert len(per_line) == distinct
    mentions = sorted(entities.mentions(lines, tagger, keys).collect(), key=lambda r: (r.path, r.line_no, r.begin_pos))
    rebuilt = {}
    for m in mentions:
        rebuilt.setdefault((m.path, m.line_no), {"PERSON": [], "ORGANIZATION": [], "LOCATION": []})[m.label].append(m.surface)
    for key, value in per_line.items():
        assert value == rebuilt.get(key, {"PERSON": [], "ORGANIZATION": [], "LOCATION": []})
    uniq = {(r.path, r.line_no): r.persons for r in
            entities.unique_names_per_record(lines, tagger, keys, "PERSON", "persons").collect()}
    for key, value in per_line.items():
        assert uniq[key] == list(dict.fromkeys(value["PERSON"]))


def test_cooccurrence_counts_distinct_lines(spark):
    t = GazetteerTagger(SMALL)
    df = spark.createDataFrame([("f", 0, "Ada Ada in London and York"), ("f", 0, "Ada Ada in London and York"),
                                ("f", 1, "Bo Lind, Ada: London"), ("f", 2, "Ada alone")],
                               "path string, line_no int, line string")
    got = sorted(tuple(r) for r in entities.cooccurrence(df, t, ["path", "line_no"]).collect())
    assert got == [("Ada", "London", 2), ("Ada", "York", 1), ("Bo Lind", "London", 1)]


def test_fixed_gazetteer_frame_order(spark):
    rows = gazetteer_frame(spark, [("B", "PERSON"), ("A", "LOCATION")]).collect()
    assert [(r.entry_id, r.surface) for r in rows] == [(0, "B"), (1, "A")]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet="abAB .é_1-", min_size=1, max_size=6).filter(lambda s: s.strip() == s and s),
                min_size=1, max_size=6),
       st.lists(st.text(alphabet="abAB .é_1-😀", max_size=30), min_size=1, max_size=5))
def test_join_plan_matches_plain_scan(spark, surfaces, lines):
    lexicon = {}
    for i, s in enumerate(surfaces):
        lexicon.setdefault(s, ("PERSON", "LOCATION", "ORGANIZATION")[i % 3])
    gaz = gazetteer_frame(spark, list(lexicon.items()))
    tagger = GazetteerTagger.from_gazetteer(gaz, max_surfaces=0)
    assert isinstance(tagger, JoinGazetteerTagger)
    records = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "id int, line string")
    got = {}
    for r in entities.mentions(records, tagger, ["id"]).collect():
        got.setdefault(r.id, []).append((r.begin_pos, r.end_pos, r.label, r.surface))
    for i, line in enumerate(lines):
        assert sorted(got.get(i, [])) == scan(line, lexicon), (line, lexicon)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_join_plan_equals_pattern_plan_on_tables(spark, folder):
    base = os.path.join(data_root(), folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    g = read_table(spark, base, "gazetteer")
    lines = read_table(spark, base, "text_lines")
    keys = ["path", "line_no"]
    pattern = GazetteerTagger.from_gazetteer(g)
    joined = GazetteerTagger.from_gazetteer(g, max_surfaces=10)
    assert isinstance(joined, JoinGazetteerTagger)
    a = {tuple(r) for r in entities.mentions(lines, pattern, keys).collect()}
    b = {tuple(r) for r in entities.mentions(lines, joined, keys).collect()}
    assert a == b
    ma = {(r.path, r.line_no): r.entities for r in entities.entities_by_label(lines, pattern, keys).collect()}
    mb = {(r.path, r.line_no): r.entities for r in entities.entities_by_label(lines, joined, keys).collect()}
    assert ma == mb
