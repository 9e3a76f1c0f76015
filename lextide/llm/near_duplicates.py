"""Classes of near-duplicate documents by MinHash sketches made with darts.

A document is the set of its five-word shingles; how often one occurs does not count.  The sketch
throws darts at the sets: every shingle receives hashed darts whose ranks arrive as a Poisson
process, the same ones in every document that has it.  A document
keeps those below a rank that gives it enough darts to fill its coordinates, and each coordinate
keeps its earliest one.  Two sketches agree in a coordinate with the probability of the sets'
Jaccard similarity.  Work grows with shingles plus darts, not with their product.

Documents that agree in a band of coordinates share a bucket.  An exact comparison of the shingle
sets decides: a similarity of `threshold` or more links two documents, and links join documents into
classes.  Each document is compared with the smallest one of its bucket.  Where a bucket still holds
several classes, neighbours in shuffled order are compared, which joins most of what belongs
together.  Then all documents of different classes that share a rare shingle are compared, so that
no link between classes is missed, however large the bucket.

Texts with the same words are one text.  Texts of one to four words are one shingle.  Texts that are
null or without a word stay alone.  Ids must be unique integers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lextide.llm.components import connected_components
from lextide.llm.text_arrays import append_columns, mix, span_hashes, text_blocks, word_spans
from lextide.session import checkpointed

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS, ROWS = 20, 5
#: Neighbours on each side that a document of a bucket with several classes is compared with.
NEIGHBOURS = 4
#: Documents of a bucket that are put in order together.
ORDERED_TOGETHER = 2000
#: Leading bits of a shingle's hash that choose its slot in the table of frequencies.
SLOT_BITS = 20

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _shingles(column: pa.Array):
    """Per block of rows: shingle hashes, their row offsets, and a hash of each row's words (0 without words)."""
    for data, offsets in text_blocks(column):
        starts, ends, first = word_spans(data, offsets)
        words = span_hashes(data, starts, ends)
        counts = np.diff(first)
        size = np.where(counts > 0, np.maximum(counts - SHINGLE_WORDS + 1, 1), 0)
        rows = np.concatenate([[0], np.cumsum(size)])
        at = np.arange(rows[-1]) + np.repeat(first[:-1] - rows[:-1], size)
        last = np.repeat(first[1:], size)
        out = np.zeros(len(at), np.uint64)
        for step in range(SHINGLE_WORDS):
            inside = at + step < last
            out = mix(out + np.where(inside, words[np.minimum(at + step, max(len(words) - 1, 0))], np.uint64(step + 1)) if len(words) else out)
        place = np.arange(len(words)) - np.repeat(first[:-1], counts)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words + place.astype(np.uint64) * _STEP))])
        yield out, rows, np.where(counts > 0, mix(sums[first[1:]] - sums[first[:-1]]) | np.uint64(1), np.uint64(0))


def _unit(values: np.ndarray) -> np.ndarray:
    """Uniform numbers in (0, 1] from hashes."""
    return ((values >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53


def sketch(elements: np.ndarray, rows: np.ndarray, coordinates: int, weighted: bool = True) -> np.ndarray:
    """The earliest dart of each coordinate for every row of elements; repeated ones weigh more if `weighted`, else they count once."""
    n, size = len(rows) - 1, np.diff(rows)
    out = np.full(n * coordinates, 2**64 - 1, np.uint64)
    row = np.repeat(np.arange(n), size)
    keyed = mix(elements + mix(row.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keyed, kind="stable")  # number the repeats of an element within its row
    new = np.concatenate([[True], keyed[order][1:] != keyed[order][:-1]]) if len(keyed) else np.zeros(0, bool)
    places = np.arange(len(keyed))
    repeat = np.empty(len(keyed), np.uint64)
    repeat[order] = places - np.maximum.accumulate(np.where(new, places, 0))
    if not weighted:
        first = repeat == 0
        elements, row, repeat = elements[first], row[first], repeat[first]
        size = np.bincount(row, minlength=n)
    dart = mix(elements + repeat * _STEP)
    wanted = coordinates * (np.log(coordinates) + 2)
    limit = wanted / np.maximum(size, 1)
    rank = -np.log(_unit(dart))
    empty = size > 0
    while empty.any():
        # Darts up to the limit; a row with an empty coordinate goes on to twice as many.
        now, at, arrival = dart, row, rank
        keep = (arrival <= limit[at]) & empty[at]
        now, at, arrival = now[keep], at[keep], arrival[keep]
        while len(now):
            place = mix(now ^ _STEP)
            packed = ((arrival / limit[at] * 0.999999 * 2**31).astype(np.uint64) << np.uint64(33)) | (place >> np.uint64(31))
            np.minimum.at(out, at * coordinates + (place % np.uint64(coordinates)).astype(np.int64), packed)
            now = mix(now + _STEP)
            arrival = arrival - np.log(_unit(now))
            keep = arrival <= limit[at]
            now, at, arrival = now[keep], at[keep], arrival[keep]
        table = out.reshape(n, coordinates)
        empty = (size > 0) & (table == 2**64 - 1).any(1)
        table[empty] = 2**64 - 1
        limit = np.where(empty, 2 * limit, limit)
    return (out & np.uint64((1 << 33) - 1)).reshape(n, coordinates)


def _sketches(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(id, words, bands): a hash of the document's words, and one key per band."""

    def compute(batch: pa.RecordBatch) -> list:
        hashes, bands = [], []
        for elements, rows, words in _shingles(batch.column("text")):
            table = sketch(elements, rows, BANDS * ROWS, weighted=False).reshape(-1, BANDS, ROWS)
            keys = np.zeros(table.shape[:2], np.uint64)
            for i in range(ROWS):
                keys = mix(keys + table[:, :, i] + np.uint64(i + 1))
            hashes.append(words)
            bands.append(keys)
        keys = np.concatenate(bands).view(np.int64)
        return [pa.array(np.concatenate(hashes).view(np.int64)), pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.ravel())]

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return append_columns(texts, "words long, bands array<long>", compute, ["id"])


def _shingle_sets(docs: DataFrame, id_column: str, text_column: str, ids: DataFrame) -> DataFrame:
    """(id, shingles): distinct 32-bit shingle hashes of the documents in `ids`."""

    def compute(batch: pa.RecordBatch) -> list:
        sets = [np.unique((elements[rows[i] : rows[i + 1]] >> np.uint64(32)).astype(np.uint32)).view(np.int32) for elements, rows, _ in _shingles(batch.column("text")) for i in range(len(rows) - 1)]
        return [pa.array(sets, pa.list_(pa.int32()))]

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return append_columns(texts.join(ids, "id", "left_semi"), "shingles array<int>", compute, ["id"])


def _similar(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose shingle sets have a Jaccard similarity of the threshold or more."""
    found = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a")
    found = found.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b")
    shared, total = F.size(F.array_intersect("of_a", "of_b")), F.size("of_a") + F.size("of_b")
    return checkpointed(found.where(shared >= threshold * (total - shared) - 1e-9).select("a", "b"))


def _open_buckets(buckets: DataFrame, linked: DataFrame) -> DataFrame:
    """(band, key, id, component) of the buckets whose documents do not all belong together yet."""
    named = buckets.join(linked, "id", "left").select("band", "key", "id", F.coalesce("component", "id").alias("component"))
    still = named.groupBy("band", "key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    return checkpointed(named.join(still.select("band", "key"), ["band", "key"]))


def _ordered_pair(one: str, other: str) -> list[Column]:
    return [F.greatest(one, other).alias("a"), F.least(one, other).alias("b")]


def _neighbour_pairs(opened: DataFrame) -> DataFrame:
    """Pairs of different components that are near each other in a shuffled order of their bucket."""
    sizes = opened.groupBy("band", "key").agg(F.ceil(F.count("*") / ORDERED_TOGETHER).alias("parts"))
    parts = opened.join(sizes, ["band", "key"]).withColumn("part", F.pmod(F.xxhash64("id", "band"), "parts"))
    ordered = parts.groupBy("band", "key", "part").agg(F.sort_array(F.collect_list(F.struct(F.xxhash64("id", "key").alias("place"), "id", "component"))).alias("near"))
    near = ordered.select("near", F.posexplode("near").alias("i", "one"))
    pairs = near.select("one", F.explode(F.slice("near", F.col("i") + 2, F.lit(NEIGHBOURS))).alias("other")).where("one.component <> other.component")
    return pairs.select(*_ordered_pair("one.id", "other.id")).distinct()


def _rare_shingle_pairs(opened: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs of different components that may be similar enough, none left out.

    In any fixed order of all shingles, two sets of the wanted similarity share one of the first few
    of each.  The order here puts rare shingles first, so that common passages pair no documents.  How
    often shingles occur is counted over all documents in a table of fixed size.
    """
    texts = checkpointed(sets.join(opened.select("id", "component").distinct(), "id"))
    slots = texts.select(F.explode("shingles").alias("shingle")).groupBy(F.shiftrightunsigned("shingle", 32 - SLOT_BITS).alias("slot"))
    slots = slots.agg((4 * F.log2(F.count(F.lit(1)))).cast("int").alias("level")).toArrow()
    frequency = np.zeros(1 << SLOT_BITS, np.uint8)  # on a logarithmic scale
    frequency[slots["slot"].to_numpy()] = slots["level"].to_numpy()

    def compute(batch: pa.RecordBatch) -> list:
        rare, sizes = [], []
        for row in batch.column("shingles"):
            shingles = row.values.to_numpy().view(np.uint32)
            order = np.lexsort((shingles, frequency[shingles >> np.uint32(32 - SLOT_BITS)]))
            sizes.append(len(shingles))
            rare.append(shingles[order[: len(shingles) - int(np.ceil(threshold * len(shingles) - 1e-9)) + 1]].view(np.int32))
        return [pa.array(rare, pa.list_(pa.int32())), pa.array(sizes, pa.int32())]

    rare = checkpointed(append_columns(texts, "rare array<int>, size int", compute, ["id", "component"]))
    rows = rare.select("id", "component", "size", F.posexplode("rare").alias("place", "shingle"))
    # Documents of a shingle's largest component are paired with the others only, never with each other.
    main = rows.groupBy("shingle", "component").count().groupBy("shingle").agg(F.max_by("component", "count").alias("main"), F.count("*").alias("n")).where("n > 1").drop("n")
    minor = rows.join(main, "shingle").where("component <> main")
    pairs = minor.alias("x").join(rows.alias("y"), "shingle").where("x.component <> y.component")
    most = F.least(F.col("x.size") - F.col("x.place"), F.col("y.size") - F.col("y.place"))  # shingles shared from here on
    pairs = pairs.where(most >= threshold / (1 + threshold) * (F.col("x.size") + F.col("y.size")) - 1e-6)
    return pairs.select(*_ordered_pair("x.id", "y.id")).distinct()


def near_duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """(id, class_id) for every document; a class is named by its smallest id."""
    sketches = checkpointed(_sketches(docs, id_column, text_column))
    texts = sketches.where("words <> 0").groupBy("words").agg(F.min("id").alias("first"))
    first = sketches.join(texts.select(F.col("first").alias("id")), "id", "left_semi")
    rows = first.select("id", F.posexplode("bands").alias("band", "key"))
    leaders = rows.groupBy("band", "key").agg(F.min("id").alias("leader"), F.count("*").alias("n")).where("n > 1").drop("n")
    buckets = checkpointed(rows.join(leaders, ["band", "key"]))
    sets = checkpointed(_shingle_sets(docs, id_column, text_column, buckets.select("id").distinct()))

    links = _similar(buckets.where("id <> leader").select(F.col("id").alias("a"), F.col("leader").alias("b")).distinct(), sets, threshold)
    classes = connected_components(links)
    for more in (_neighbour_pairs, lambda opened: _rare_shingle_pairs(opened, sets, threshold)):
        links = classes.select(F.col("id").alias("a"), F.col("component").alias("b")).union(_similar(more(_open_buckets(buckets, classes)), sets, threshold))
        classes = connected_components(links)

    named = texts.join(classes.withColumnRenamed("id", "first"), "first", "left").select("words", F.coalesce("component", "first").alias("class_id"))
    return sketches.select("id", "words").join(named, "words", "left").select("id", F.coalesce("class_id", "id").alias("class_id"))


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The documents without those whose class has a smaller id; rows without an id are kept."""
    classes = near_duplicate_classes(docs, id_column, text_column, threshold)
    copies = classes.where("id <> class_id").select(F.col("id").alias("_copy"))
    return docs.join(copies, F.col(id_column).cast("long") == F.col("_copy"), "left_anti")
