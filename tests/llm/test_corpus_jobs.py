"""Near duplicates, packing, nearest vectors and archives, against brute force or as round trips."""

import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np

from lextide.llm import near_duplicates, nearest, packing, warc


def test_classes_are_those_of_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " ", "one two", "one  two", "same words here"]
    for _ in range(12):  # families of copies with more and more changed words
        base = rng.choices(words, k=120)
        for changes in (0, 0, 1, 2, 3, 4, 8):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    base = rng.choices(words, k=120)
    for changes in [3] * 20 + [1, 2] * 40:  # one large family, partly held together by chains of links
        copy = list(base)
        for at in rng.sample(range(120), changes):
            copy[at] = rng.choice(words)
        texts.append(" ".join(copy))
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := re.findall(r"\S+", t or "")) else set() for t in texts]
    expected = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) > 0:
            low, high = sorted((expected[a], expected[b]))
            expected = [low if x == high else x for x in expected]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS id", "2 AS words")
    found = {r.id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert [found[i] for i in range(len(texts))] == expected
    assert near_duplicates.keep_one_of_each(docs).count() == len(set(expected))


def test_texts_with_repeated_passages_are_near_duplicates(spark):
    rng = random.Random(8)
    texts = []
    for _ in range(30):
        base = [f"w{rng.randrange(5000)}" for _ in range(120)]
        texts += [" ".join(base), " ".join(base * 2), " ".join(base * 3), " ".join(base + base[:60] * 4)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert all(r.class_id == r.id // 4 * 4 for r in near_duplicates.near_duplicate_classes(docs).collect())


def test_sketches_estimate_weighted_similarity():
    rng = np.random.default_rng(3)
    a, b = rng.integers(1, 2**63, 300, dtype=np.uint64), rng.integers(1, 2**63, 300, dtype=np.uint64)
    one, two = np.concatenate([a, a, b[:100]]), np.concatenate([a, a[:150], b])
    table = near_duplicates.sketch(np.concatenate([one, two]), np.array([0, len(one), len(one) + len(two)]), 4000)
    shared = 300 + 150 + 100
    assert abs((table[0] == table[1]).mean() - shared / (len(one) + len(two) - shared)) < 0.04


def test_packing_keeps_every_token_once(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", "a<|endoftext|>B <|Foo", "don't I'LL x's ,'s '' 'tis 12'34 é'S Éa,B 1é2 áb ≠ y\u0085z İX ΣΑΣ", "日本語 text。ok", "word " * 9000, "same", "same"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS length")
    rows = packing.pack_documents(docs, path, with_ids=True).orderBy("doc_id", "start").collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_TOKEN]
        pieces = [r for r in rows if r.doc_id == i]
        assert [x for r in pieces for x in r.ids] == ids and {r.doc_tokens for r in pieces} == {len(ids)}
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.length == len(r.ids) for r in pieces)
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= packing.SEQUENCE_TOKENS and sorted(ends) == list(range(len(ends)))
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_shortest_pack_first_uses_up_the_histogram():
    histogram = {100: 7, 60: 11, 40: 30, 7: 1000, 1: 3}
    patterns = packing.shortest_pack_first(histogram, 100)
    assert {n: sum(count * pattern.count(n) for pattern, count in patterns) for n in histogram} == histogram
    assert all(sum(pattern) <= 100 for pattern, _ in patterns)


def test_packs_are_full():
    rng = random.Random(6)
    for histogram in ({100: 1_000_000}, {n: 10_000 for n in range(20, 61)}, {4096: 50, 3000: 900, 1000: 700, 96: 5000, 5: 4000}, {rng.randrange(1, 4097): rng.randrange(1, 500) for _ in range(1500)}, {1: 5000}):
        patterns = packing.shortest_pack_first(histogram, 4096)
        assert {n: sum(count * pattern.count(n) for pattern, count in patterns) for n in histogram} == histogram
        tokens, packs = sum(n * count for n, count in histogram.items()), sum(count for _, count in patterns)
        assert max(sum(pattern) for pattern, _ in patterns) <= 4096 and packs <= -(-tokens // 4096) / 0.97 + 1


def test_nearest_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    x = rng.integers(-60, 60, (400, 8))
    x[200:260] = x[200]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000, None), (1001, []), (1002, [1, None] * 4), (1003, [1, 2])]
    vectors = spark.createDataFrame(rows, "id long, vector array<long>")
    found = nearest.nearest(vectors, vectors.where("id % 10 = 0"), 5, pivots=6).collect()
    expected = set()
    for q in range(0, 400, 10):
        scores = x @ x[q]
        best = sorted((i for i in range(400) if i != q), key=lambda i: (-scores[i], i))[:5]
        expected |= {(q, rank + 1, i, int(scores[i])) for rank, i in enumerate(best)}
    assert {tuple(r) for r in found} == expected
    assert nearest.nearest(vectors.limit(0), vectors.limit(0), 5).count() == 0


def test_archives_give_the_pages_back(spark, scratch):
    big = "<p>é</p>" * 40
    pages = [(1, "http://a.example/x y", big), (5, None, big), (-3, "http://b.example/ü", big), (7, "u\r\nWARC/1.1", "short"), (8, "u", "short"), (9, "u", None), (10, "u", "a\r\n\r\nb" * 30)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "0 AS shard")
    names = [sorted((r.name, r.sha256) for r in warc.write_archives(df.repartition(n), f"{scratch}/{n}", file_bytes=300).collect()) for n in (1, 5)]
    assert names[0] == names[1] and len(names[0]) > 1
    rows = {r.page_id: r for r in warc.read_archives(spark, f"{scratch}/5").collect()}
    for page, _, html in pages:
        payload = (html or "").encode()
        assert (rows[page].payload_bytes, rows[page].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert rows[page].refers_to == (-3 if page in (1, 5) else None)
        assert rows[page].payload is None if page in (1, 5) else bytes(rows[page].payload) == payload
    assert rows[5].url is None
    warc.write_archives(df.limit(0), f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0


def test_shards_begin_at_their_borders(spark):
    borders = np.unique(np.random.default_rng(1).integers(-10_000, 10_000, 2000))
    rows = spark.range(-10_050, 10_050).select(warc.F.col("id").alias("page_id")).withColumn("shard", warc._shard(borders)).toPandas()
    assert (rows["shard"] == np.searchsorted(borders, rows["page_id"], "right")).all()
