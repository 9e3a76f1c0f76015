"""Merkle proofs against a tree built level by level in plain Python."""

import hashlib
from collections import defaultdict

from lextide.llm.merkle import merkle_proofs, row_digest
from pyspark.sql import functions as F


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(leaves):
    """The root, and for every leaf its siblings as (before, after) from the bottom up."""
    paths, places, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
        for leaf, at in enumerate(places):
            run = runs[at // 16]
            paths[leaf].append(("".join(run[: at % 16]), "".join(run[at % 16 + 1 :])))
        places, nodes = [at // 16 for at in places], [h(*run) for run in runs]
    return nodes[0], paths


def documents(spark, rows):
    return spark.createDataFrame([(*r, 3, "mine") for r in rows], "doc_id long, source string, text string, rank int, root string")


def check(spark, rows):
    groups = defaultdict(list)
    for i, source, text in rows:
        groups[source].append((i is not None, i or 0, h(field(i), field(text)), i))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    inner = {name: tree([leaf for _, _, leaf, _ in sorted(groups[name])]) for name in names}
    root, above = tree([inner[name][0] for name in names])
    expected = set()
    for place, name in enumerate(names):
        for (_, _, leaf, i), path in zip(sorted(groups[name]), inner[name][1]):
            expected.add((i, leaf, inner[name][0], root, tuple(path + above[place])))
    found = merkle_proofs(documents(spark, rows), row_digest("doc_id", "text"), received=row_digest("doc_id", F.lower("text"))).collect()
    assert {(r.doc_id, r.leaf, r.subroot, r.root, tuple((s.before, s.after) for s in r.steps)) for r in found} == expected
    assert len(found) == len(rows)
    texts = {(i, h(field(i), field(text))): text for i, _, text in rows}
    for r in found:
        text, digest = texts[r.doc_id, r.leaf], h(field(r.doc_id), field((texts[r.doc_id, r.leaf] or "").lower() if texts[r.doc_id, r.leaf] is not None else None))
        for before, after in r.steps:
            digest = h(before, digest, after)
        assert r.folded_root == digest and r.verified == ((text or "") == (text or "").lower())


def test_groups_of_many_sizes_and_odd_rows(spark):
    rows = [(i, f"s{n}", f"Text {i}" if i % 3 else f"é {i}") for n in (1, 2, 16, 17, 256, 257) for i in range(1000 * n, 1001 * n)]
    check(spark, rows + [(1, None, None), (None, None, "x"), (5, "", ""), (5, "", ""), (6, "", None), (7, "ü", "A" * 100_000)])


def test_trees_of_several_blocks(spark):
    check(spark, [(i * 7, "large", f"t{i}") for i in range(4100)] + [(i, f"source {i}", "T") for i in range(20)])


def test_one_row_and_none(spark):
    check(spark, [(1, "s", "A")])
    assert merkle_proofs(documents(spark, []), row_digest("text")).collect() == []
