"""Quality rules: counts over whole texts and a classifier on hashed word and character n-grams.

The classifier is a logistic regression over the relative frequencies of hashed words, word pairs
and three-byte sequences, fitted on a bounded sample of labelled documents.  Its probabilities are
calibrated on labelled documents kept apart, and held against a fixed threshold.

Null texts count as empty: all counts are 0 and the document is not kept.  Without labelled
documents of both classes only the counting rules decide.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lextide.llm.text_arrays import append_columns, mix, per_row, span_hashes, text_blocks, word_spans

BUCKET_BITS = 14
#: Labelled documents that the classifier is fitted and calibrated on.
MAX_TRAINING_DOCUMENTS = 6000
#: Parts of that sample; every step of the fitting visits each.
FITTING_TASKS = 8
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
KEEP_THRESHOLD = 0.2

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class QualityModel:
    """Weights of the hashed features, and the line that turns a margin into a calibrated log-odds."""

    words: np.ndarray
    chars: np.ndarray
    intercept: float
    slope: float = 1.0
    shift: float = 0.0

    def probability(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (margin + self.intercept) + self.shift, -500, 500)))


def _row_numbers(offsets: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Marks the keys that occur twice or more."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def _counts(data, offsets, starts, ends, first, hashes) -> list[np.ndarray]:
    in_word = np.zeros(len(data) + 1, np.int8)
    in_word[starts] += 1
    in_word[ends] -= 1
    letters = np.cumsum(in_word[:-1], dtype=np.int8).astype(bool) & ((data & 0xC0) != 0x80)

    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.minimum(np.append(line_starts[1:], len(data)), len(data))
    line_ends -= (data[line_ends - 1] == 10) & (line_ends > line_starts) if len(line_ends) else 0
    line_words = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[line_words], line_ends[line_words]
    rows = np.searchsorted(offsets, line_starts, "right") - 1
    lines = mix(span_hashes(data, line_starts, line_ends) + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    distinct = np.unique(lines, return_index=True)[1]
    copies = np.bincount(rows, minlength=len(offsets) - 1) - np.bincount(rows[distinct], minlength=len(offsets) - 1)

    covered = np.zeros(len(starts), bool)
    if len(starts) > 2:
        rows = _row_numbers(first).astype(np.uint64)
        windows = np.flatnonzero(rows[2:] == rows[:-2])
        keys = mix(mix(mix(hashes[windows]) + hashes[windows + 1]) + hashes[windows + 2]) + mix(rows[windows] + np.uint64(1))
        found = windows[_repeated(keys)]
        for step in range(3):
            covered[found + step] = True
    return [np.diff(first), per_row(letters, offsets), per_row(_SYMBOL[data], offsets), copies, per_row(covered, first)]


def _features(data, offsets, first, hashes):
    """Bucket numbers and row offsets of the word features and of the character features."""
    shift = np.uint64(64 - BUCKET_BITS)
    rows = _row_numbers(first)
    pair = np.append(rows[1:] == rows[:-1], False) if len(rows) else np.zeros(0, bool)
    following = np.append(hashes[1:], np.uint64(0)) if len(hashes) else hashes
    pairs = np.where(following == hashes, np.uint64(1), mix(hashes) + following)  # a word said twice is one feature
    both = np.stack([hashes >> shift, np.where(pair, mix(pairs) >> shift, hashes >> shift)], 1).ravel().astype(np.int32)
    wide = np.zeros(len(data) + 2, np.uint32)
    wide[: len(data)] = data
    triples = ((wide[:-2] | wide[1:-1] << np.uint32(8) | wide[2:] << np.uint32(16)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
    return both, 2 * first, triples.astype(np.int32), offsets


def _relative(buckets: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    found, counts = np.unique(buckets, return_counts=True)
    return found + base, counts / max(1, len(buckets))


def fit_quality_model(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality",
                      max_documents: int = MAX_TRAINING_DOCUMENTS) -> QualityModel | None:
    """Fit on about `max_documents` labelled rows, chosen by a hash of their id; None without both classes."""
    labels = labels.where(F.col(label_column).isin(0, 1)).select(F.col(id_column).alias("_id"), F.col(label_column).cast("double").alias("label"))
    by_class = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    if len(by_class) < 2:
        return None
    share = F.when(F.col("label") == 1, max_documents / 2 / by_class[1.0]).otherwise(max_documents / 2 / by_class[0.0])
    chosen = labels.where(F.pmod(F.xxhash64("_id"), F.lit(1 << 20)) < share * (1 << 20))
    texts = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("text")).join(F.broadcast(chosen), "_id")

    def features(batch: pa.RecordBatch) -> list:
        at, values = [], []
        for data, offsets in text_blocks(batch.column("text")):
            starts, ends, first = word_spans(data, offsets)
            words, word_rows, chars, char_rows = _features(data, offsets, first, span_hashes(data, starts, ends))
            for i in range(len(offsets) - 1):
                a, x = _relative(words[word_rows[i] : word_rows[i + 1]], 0)
                b, y = _relative(chars[char_rows[i] : char_rows[i + 1]], 1 << BUCKET_BITS)
                at.append(np.concatenate([a, b]).astype(np.int32))
                values.append(np.concatenate([x, y]) * 100)
        return [pa.array(at, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float64()))]

    vector = F.udf(lambda at, values: Vectors.sparse(2 << BUCKET_BITS, at, values), VectorUDT())
    rows = append_columns(texts, "at array<int>, shares array<double>", features, ["_id", "label"])
    rows = rows.repartition(FITTING_TASKS).select("_id", "label", vector("at", "shares").alias("features")).persist()
    apart = F.pmod(F.xxhash64("_id", F.lit(1)), F.lit(5)) == 0
    try:
        if rows.where(~apart).agg(F.count_distinct("label")).first()[0] < 2:
            return None
        fitted = LogisticRegression(maxIter=60, regParam=1e-4, standardization=False).fit(rows.where(~apart))
        weights = fitted.coefficients.toArray().astype(np.float32) * 100
        held = fitted.transform(rows.where(apart)).select("label", F.element_at(F.split(F.regexp_replace(F.col("rawPrediction").cast("string"), r"[\[\]]", ""), ","), 2).cast("double").alias("margin")).toPandas()
    finally:
        rows.unpersist()
    slope, shift = _calibrate(held["margin"].to_numpy(), held["label"].to_numpy())
    return QualityModel(weights[: 1 << BUCKET_BITS], weights[1 << BUCKET_BITS :], float(fitted.intercept), slope, shift)


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the log-odds (Platt scaling with its smoothed targets), by Newton steps."""
    good = labels.sum()
    if not 0 < good < len(labels):
        return 1.0, 0.0
    target = np.where(labels == 1, (good + 1) / (good + 2), 1 / (len(labels) - good + 2))
    x, line = np.stack([margins, np.ones_like(margins)], 1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -500, 500)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(2), x.T @ (p - target))
        line = line - np.clip(step, -1, 1)
    return float(max(line[0], 1e-3)), float(line[1])


def assess(docs: DataFrame, model: QualityModel | None, text_column: str = "text", keep: list[str] | None = None, threshold: float = KEEP_THRESHOLD) -> DataFrame:
    """Add the counts, `base_failed`, `quality` (probability, null without a model) and `kept` to every document."""

    def compute(batch: pa.RecordBatch) -> list:
        blocks = []
        for data, offsets in text_blocks(batch.column(text_column)):
            starts, ends, first = word_spans(data, offsets)
            hashes = span_hashes(data, starts, ends)
            counts = _counts(data, offsets, starts, ends, first, hashes)
            chance = np.full(len(offsets) - 1, np.nan)
            if model is not None:
                words, word_rows, chars, char_rows = _features(data, offsets, first, hashes)
                chance = model.probability(per_row(model.words[words], word_rows) / np.maximum(1, np.diff(word_rows))
                                           + per_row(model.chars[chars], char_rows) / np.maximum(1, np.diff(char_rows)))
            blocks.append([*counts, chance])
        n_words, letters, symbols, copies, repeated, chance = (np.concatenate(x) for x in zip(*blocks))
        failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
        kept = ~failed & ~(chance < threshold)
        return [*(pa.array(x, pa.int64()) for x in (n_words, letters, symbols, copies, repeated)), pa.array(failed), pa.array(chance, from_pandas=True), pa.array(kept)]

    return append_columns(docs, f"{_COUNTS}, base_failed boolean, quality double, kept boolean", compute, keep)
