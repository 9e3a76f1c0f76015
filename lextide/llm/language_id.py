"""Language identification with interpolated Kneser-Ney character models, one per language.

Texts are reduced to lower-case letters with single spaces between words.  Every language gets a
model of four-letter sequences, counted on a bounded sample of its documents.  The sequences of all
languages lie in one sorted array of 64-bit hashes, beside a log-probability per language, so one
search per letter serves every language.  The language with the lowest cross-entropy per
letter wins.  `score` is its calibrated probability; `accepted` is false for texts without a letter,
and for those whose cross-entropy is far above what is usual for documents of their language.

Null texts and texts without a letter are `und` with score 0.  Rows without a language are never
learned from.  Ties go to the language that sorts first.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lextide.llm.text_arrays import append_columns, bound_batches, text_blocks

ORDER = 4
#: Documents that each language's model is fitted and calibrated on, about.
MAX_TRAINING_DOCUMENTS = 600
UNDETERMINED = "und"
#: How far the cross-entropy per letter (in nats) may lie above that of nine tenths of a language's documents,
#: besides `REJECTION_SPREADS` times the distance from their median to there.
REJECTION_MARGIN, REJECTION_SPREADS = 1.5, 5
#: With fewer documents of a language than this, one odd document would move its quantiles; it gets the widest limit that applies.
FEW_DOCUMENTS = 10

_SYMBOL = np.uint64(16)


def letters(text: Column) -> Column:
    """The text's words in lower case, letters and their marks only, after the blank context of the first letter."""
    only = F.regexp_replace(F.lower(text), r"(?:[^\p{L}\p{M}]++\p{M}*+)++|^\p{M}++", " ")
    return F.concat(F.lit(" " * ORDER), F.trim(only), F.lit(" "))


def _sequences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the four-letter sequence ending at each letter behind the blank context, and row offsets."""
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    symbols = np.where(points == 32, 0, points % 65521 + 1).astype(np.uint64)
    lead = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=lead[1:])
    rows = lead[offsets]
    codes = symbols.copy()
    for back in range(1, ORDER):
        codes[back:] |= symbols[:-back] << (_SYMBOL * np.uint64(back))
    inside = np.ones(len(points), bool)
    inside[(rows[:-1, None] + np.arange(ORDER)).ravel()] = False
    return codes[inside], rows - ORDER * np.arange(len(rows))


@dataclass(frozen=True)
class _Level:
    """One order of a model: discounted shares of seen sequences, and what each context leaves to the order below."""

    codes: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    left: np.ndarray


def _lookup(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _levels(codes: np.ndarray, counts: np.ndarray) -> list[_Level]:
    """From the longest sequences down; shorter ones are counted by their distinct predecessors."""
    out = []
    for order in range(ORDER, 0, -1):
        once, twice = (counts == 1).sum(), (counts == 2).sum()
        discount = once / (once + 2 * twice) if once and twice else 0.5
        contexts, at = np.unique(codes >> _SYMBOL, return_inverse=True)
        total = np.bincount(at, counts)
        out.append(_Level(codes, np.maximum(counts - discount, 0) / total[at], contexts, discount * np.bincount(at) / total))
        codes, counts = np.unique(codes & np.uint64((1 << 16 * (order - 1)) - 1), return_counts=True)
    return out


def _probability(levels: list[_Level], codes: np.ndarray) -> np.ndarray:
    """Interpolated probability of each sequence's last letter after the letters before it."""
    if not levels:
        return np.full(len(codes), 1 / 65521)
    level, rest = levels[0], len(levels) - 1
    out = _probability(levels[1:], codes & np.uint64((1 << 16 * rest) - 1))
    at, seen = _lookup(level.contexts, codes >> _SYMBOL)
    out = np.where(seen, level.left[at], 1.0) * out
    at, seen = _lookup(level.codes, codes)
    return out + np.where(seen, level.shares[at], 0.0)


class _SortedHashes:
    """Finds codes in a sorted array of their hashes, from where a hash's leading bits first occur."""

    _SPREAD = np.uint64(0x9E3779B97F4A7C15)  # odd, so different codes have different hashes

    def __init__(self, codes: np.ndarray):
        hashes = codes * self._SPREAD
        self.order = np.argsort(hashes)
        bits = max(8, int(4 * len(codes)).bit_length())
        self._shift = np.uint64(64 - bits)
        self._hashes = np.append(hashes[self.order], np.uint64(2**64 - 1))
        self._first = np.searchsorted(self._hashes[:-1], np.arange(1 << bits, dtype=np.uint64) << self._shift).astype(np.int32)

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in the sorted array, and whether the codes are there."""
        hashes = codes * self._SPREAD
        at = self._first[hashes >> self._shift]
        found = self._hashes[at]
        behind = np.flatnonzero(found < hashes)
        while len(behind):
            at[behind] += 1
            found[behind] = self._hashes[at[behind]]
            behind = behind[found[behind] < hashes[behind]]
        return at, (found == hashes) & (at < len(self._hashes) - 1)


@dataclass
class LanguageModels:
    """`logs` has a row of log-probabilities for each language, in the order of the sorted hashes."""

    languages: list[str]
    levels: list[list[_Level]]
    index: _SortedHashes
    logs: np.ndarray
    sharpness: float = 1.0
    limits: np.ndarray | None = None

    @classmethod
    def from_counts(cls, counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModels:
        languages = sorted(counts)
        levels = [_levels(*counts[x]) for x in languages]
        codes = np.unique(np.concatenate([counts[x][0] for x in languages]))
        index = _SortedHashes(codes)
        logs = np.stack([np.log(_probability(x, codes[index.order])) for x in levels])
        return cls(languages, levels, index, np.pad(logs, ((0, 0), (0, 1))))

    def entropies(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per letter of every row under every language, and the rows' numbers of letters."""
        codes, rows = _sequences(data, offsets)
        at, seen = self.index.find(codes)
        unseen = np.flatnonzero(~seen)
        new, back = np.unique(codes[unseen], return_inverse=True)
        out = []
        for i, levels in enumerate(self.levels):
            logs = self.logs[i][at]
            if len(new):
                logs[unseen] = np.log(_probability(levels, new))[back]
            out.append(-np.add.reduceat(logs, rows[:-1]) / np.diff(rows))  # every row has its last space at least
        return np.stack(out, 1), np.diff(rows)

    def chances(self, entropies: np.ndarray) -> np.ndarray:
        spread = np.exp(-self.sharpness * (entropies - entropies.min(1, keepdims=True)))
        return spread / spread.sum(1, keepdims=True)

    def calibrate(self, entropies: np.ndarray, languages: list[str]) -> None:
        """Choose how sharply lower cross-entropy means higher probability, and each language's highest plausible cross-entropy.

        Documents that are taken for another language than their label says have no part in the limits.
        """
        truth = np.searchsorted(self.languages, languages)
        best = np.inf
        for sharpness in np.geomspace(0.5, 200, 40):
            self_like = -sharpness * (entropies - entropies.min(1, keepdims=True))
            loss = (np.log(np.exp(self_like).sum(1)) - self_like[np.arange(len(truth)), truth]).mean()
            if loss < best:
                best, self.sharpness = loss, float(sharpness)
        lowest, right = entropies.min(1), entropies.argmin(1) == truth

        def limit(values: np.ndarray) -> float:
            median, high = np.quantile(values, [0.5, 0.9])
            return high + REJECTION_MARGIN + REJECTION_SPREADS * (high - median)

        own = [lowest[right & (truth == i)] for i in range(len(self.languages))]
        usual = max((limit(x) for x in own if len(x) >= FEW_DOCUMENTS), default=0.0)
        self.limits = np.array([limit(x) if len(x) >= FEW_DOCUMENTS else max(usual, x.max() + REJECTION_MARGIN) if len(x) else np.inf for x in own])

    def plausible(self, entropies: np.ndarray) -> np.ndarray:
        """Whether each row's lowest cross-entropy is within the limit of its language."""
        return np.ones(len(entropies), bool) if self.limits is None else entropies.min(1) <= self.limits[entropies.argmin(1)]


def fit_language_models(docs: DataFrame, language_column: str = "lang", text_column: str = "text", id_column: str = "doc_id",
                        max_documents: int = MAX_TRAINING_DOCUMENTS) -> LanguageModels | None:
    """Fit on documents chosen by a hash of their id, about a quarter of them for calibration; None if there are none to learn from."""
    known = docs.where(F.col(language_column).isNotNull()).select(F.col(id_column).alias("_id"), F.col(language_column).alias("lang"), F.col(text_column).alias("text"))
    sizes = known.groupBy("lang").agg((F.lit(max_documents) / F.count("*") * (1 << 20)).alias("share"))
    drawn = F.pmod(F.xxhash64("_id"), F.lit(1 << 20))
    sample = known.join(F.broadcast(sizes), "lang").where(drawn < F.col("share")).select("lang", letters(F.col("text")).alias("text"), F.pmod(drawn, F.lit(4)).alias("part"))
    sample = sample.where(F.length("text") > ORDER + 1).persist()

    def count(batches):
        for batch in batches:
            languages = batch.column("lang").to_pylist()
            for row in range(batch.num_rows):
                codes, n = np.unique(np.concatenate([_sequences(*x)[0] for x in text_blocks(batch.column("text").slice(row, 1))]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([languages[row]] * len(n)), pa.array(codes.view(np.int64)), pa.array(n)], names=["lang", "code", "n"])

    try:
        # A language whose documents all fell into the calibration quarter is learned from them.
        scarce = [r.lang for r in sample.groupBy("lang").agg(F.max("part").alias("last")).where("last = 0").collect()]
        learned = (F.col("part") > 0) | F.col("lang").isin(scarce)
        counted = bound_batches(sample.where(learned)).mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas()
        if not len(counted):
            return None
        models = LanguageModels.from_counts({lang: _ordered(x["code"].to_numpy().view(np.uint64), x["n"].to_numpy()) for lang, x in counted.groupby("lang")})
        held = sample.where(~learned & F.col("lang").isin(models.languages))
        held = append_columns(held, "entropies array<double>", lambda b: [pa.array([row for x in text_blocks(b.column("text")) for row in models.entropies(*x)[0].tolist()])], ["lang"]).toPandas()
    finally:
        sample.unpersist()
    if len(held):
        models.calibrate(np.stack(held["entropies"].to_numpy()), held["lang"].to_list())
    return models


def _ordered(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(codes)
    return codes[order], counts[order]


def identify(docs: DataFrame, models: LanguageModels | None, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add `lang_pred`, `score` and `accepted` to every document."""

    def compute(batch: pa.RecordBatch) -> list:
        names, scores, accepted = [], [], []
        for data, offsets in text_blocks(batch.column("_letters")):
            if models is None:
                n = len(offsets) - 1
                names, scores, accepted = names + [UNDETERMINED] * n, [*scores, np.zeros(n)], [*accepted, np.zeros(n, bool)]
                continue
            entropies, size = models.entropies(data, offsets)
            best, some = entropies.argmin(1), size > 1
            names += [models.languages[i] if ok else UNDETERMINED for i, ok in zip(best, some)]
            scores.append(np.where(some, models.chances(entropies)[np.arange(len(best)), best], 0.0))
            accepted.append(some & models.plausible(entropies))
        return [pa.array(names, pa.string()), pa.array(np.concatenate(scores)), pa.array(np.concatenate(accepted))]

    keep = docs.columns if keep is None else keep
    return append_columns(docs.withColumn("_letters", letters(F.coalesce(F.col(text_column), F.lit("")))), "lang_pred string, score double, accepted boolean", compute, keep)
