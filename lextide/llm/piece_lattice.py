"""SentencePiece encoding with the N best segmentations, and decoding.

A text is a lattice of pieces.  A forward Viterbi pass gives every position the score of the best
way there.  These scores are exact heuristics for an A* search from the end back to the start, which
meets segmentations in the order of their total score.  As no piece runs over the start of a word,
words are segmented once each, and a text's best alternatives follow from those of its words.
Long runs without spaces, as in Chinese or in encoded data, are cut further at the places that none of
their pieces runs over, so time grows with the length of a text and not with its square.

The scores of a model are log-probabilities.  A merge-based model only ranks its pieces; Zipf's law
turns the ranks into log-probabilities.  Characters without a piece are encoded as their bytes.

Spaces, line ends and any other characters are kept: decoding gives the text back.  A null text has
null ids, an empty one has none.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lextide.llm.text_arrays import BLOCK_BYTES, HashIndex, append_columns, span_hashes, text_blocks

N_BEST = 3
#: Words whose segmentations a worker remembers at most.
REMEMBERED = 500_000
#: Pieces of remembered words that a worker holds at most.
REMEMBERED_PIECES = 16_000_000
#: Bytes beyond which a word counts as a long run.
LONG_RUN = 96
_BYTE_COST = 20.0
_MARK = "▁"


@dataclass
class _Words:
    """Best pieces of known words, and how much worse each word's second-best segmentation is."""

    index: HashIndex
    first: np.ndarray
    ids: np.ndarray
    gaps: np.ndarray
    scores: np.ndarray


class PieceModel:
    """Pieces with scores; `byte_ids` are the 256 pieces of single bytes."""

    _known: dict[str, PieceModel] = {}

    def __init__(self, pieces: dict[bytes, tuple[int, float]], byte_ids: list[int]):
        if any(b" " in p.lstrip(b" ") for p in pieces):
            raise ValueError("a piece runs over the start of a word")
        self.pieces, self.byte_ids = pieces, byte_ids
        self.longest = max(map(len, pieces), default=1)
        prefixes = {b"": 0}  # a trie: each prefix of a piece, and where every next byte leads
        for piece in pieces:
            for end in range(1, len(piece) + 1):
                prefixes.setdefault(piece[:end], len(prefixes))
        self._next = np.zeros((len(prefixes), 256), np.int32)
        self._piece = np.full(len(prefixes), -1, np.int32)
        self._score = np.full(len(prefixes), -np.inf)
        for prefix, node in prefixes.items():
            if node:
                self._next[prefixes[prefix[:-1]], prefix[-1]] = node
            if prefix in pieces:
                self._piece[node], self._score[node] = pieces[prefix]
        for byte, piece in enumerate(byte_ids):  # a byte that is no piece of its own
            if bytes([byte]) not in pieces:
                if not self._next[0, byte]:
                    self._next[0, byte] = len(self._piece)
                    self._next = np.vstack([self._next, np.zeros((1, 256), np.int32)])
                    self._piece, self._score = np.append(self._piece, -1), np.append(self._score, -np.inf)
                self._piece[self._next[0, byte]], self._score[self._next[0, byte]] = piece, -_BYTE_COST
        data = np.frombuffer(b"".join(pieces), np.uint8)
        self._alone = np.ones(256, bool)  # bytes below the letters that no longer piece has
        self._alone[32:] = False
        self._alone[np.unique(data[data < 32])] = False
        texts = {i: bytes([b]) for b, i in enumerate(byte_ids)} | {i: p for p, (i, _) in pieces.items()}
        sizes = np.zeros(max(texts) + 2, np.int64)
        sizes[[i + 1 for i in texts]] = [len(p) for p in texts.values()]
        self._text_ends = np.cumsum(sizes)
        self._texts = np.frombuffer(b"".join(texts[i] for i in sorted(texts)), np.uint8)
        self._alternatives: dict[bytes, list] = {}
        self._words = _Words(HashIndex(), np.zeros(1, np.int64), np.zeros(0, np.int32), np.zeros(0), np.zeros(0))

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """One model for each file and worker process."""
        if path not in cls._known:
            from sentencepiece import SentencePieceProcessor

            model = SentencePieceProcessor(model_file=path)
            plain = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
            scores = np.array([model.get_score(i) for i in plain])
            if len(scores) and (scores == np.round(scores)).all():
                scores = -np.log((1 - scores) * np.log(len(scores) + 1))
            names = {model.id_to_piece(i): i for i in range(model.vocab_size()) if model.is_byte(i)}
            pieces = {model.id_to_piece(i).replace(_MARK, " ").encode(): (i, float(s)) for i, s in zip(plain, scores)}
            cls._known[path] = cls(pieces, [names[f"<0x{b:02X}>"] for b in range(256)])
        return cls._known[path]

    def _matches(self, data: np.ndarray, places: np.ndarray, stops: np.ndarray) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Pieces that start at the places and end by their stops: places, length and trie nodes, shortest first."""
        node = np.zeros(len(places), np.int32)
        for size in range(1, self.longest + 1):
            more = places + size <= stops
            places, stops = places[more], stops[more]
            node = self._next[node[more], data[places + size - 1]]
            alive = node > 0
            places, stops, node = places[alive], stops[alive], node[alive]
            if not len(places):
                return
            done = self._piece[node] >= 0
            yield places[done], size, node[done]

    def _free_places(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Places in words that no piece runs over, so that every segmentation has a border there."""
        sizes = ends - starts
        places = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        reach = np.zeros(len(data), np.int64)
        for at, size, _ in self._matches(data, places, np.repeat(ends, sizes)):
            reach[at] = at + size
        return places[1:][np.maximum.accumulate(reach[places])[:-1] <= places[1:]]

    def _viterbi(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        """Best score, second-best score and last piece of every position in every word, longest word first."""
        size = ends - starts
        steps = int(size.max())
        best = np.full((steps + 1, len(size)), -np.inf)
        second, piece, back = best.copy(), np.full(best.shape, -1, np.int32), np.zeros(best.shape, np.int32)
        best[0] = 0
        for start in range(steps):
            words = np.arange(int(np.searchsorted(-size, -start, "left")))  # those longer than this
            node = np.zeros(len(words), np.int32)
            for end in range(start + 1, min(start + self.longest, steps) + 1):
                node = self._next[node, data[starts[words] + end - 1]]
                alive = node > 0
                words, node = words[alive], node[alive]
                done = self._piece[node] >= 0
                to, at = words[done], node[done]
                score, held = best[start, to] + self._score[at], best[end, to]
                better = score > held
                second[end, to] = np.where(better, held, np.maximum(second[end, to], score))
                to, at = to[better], at[better]
                best[end, to], piece[end, to], back[end, to] = score[better], self._piece[at], end - start
                more = size[words] > end
                words, node = words[more], node[more]
                if not len(words):
                    break
        return best, second, piece, back

    def _hashes(self, data, starts, ends):
        return span_hashes(data, starts, ends) | np.uint64(1)

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> None:
        order = np.argsort(starts - ends, kind="stable")
        starts, ends, hashes = starts[order], ends[order], hashes[order]
        best, second, piece, back = self._viterbi(data, starts, ends)
        at, words = ends - starts, np.arange(len(starts))
        scores, gaps, taken, of = best[at, words], np.full(len(words), np.inf), [], []
        while len(words):
            gaps[words] = np.minimum(gaps[words], best[at, words] - second[at, words])
            taken.append(piece[at, words])
            of.append(words)
            at = at - back[at, words]
            words, at = words[at > 0], at[at > 0]
        taken, of = np.concatenate(taken)[::-1], np.concatenate(of)[::-1]
        self._remember(hashes, np.bincount(of, minlength=len(starts)), taken[np.argsort(of, kind="stable")], gaps, scores)

    def _learn_long(self, words: list[bytes], hashes: np.ndarray, n: int) -> None:
        ids, gaps, scores = [], [], []
        for word in words:
            score, best, others = self._search(word, max(n, 2))
            self._alternatives[word] = others[: n - 1]
            ids.append(np.array(best, np.int32))
            gaps.append(others[0][0] if others else np.inf)
            scores.append(score)
        self._remember(hashes, np.array([len(x) for x in ids]), np.concatenate(ids), np.array(gaps), np.array(scores))

    def _remember(self, hashes: np.ndarray, sizes: np.ndarray, ids: np.ndarray, gaps: np.ndarray, scores: np.ndarray) -> None:
        known = self._words
        self._words = _Words(known.index, np.concatenate([known.first, known.first[-1] + np.cumsum(sizes)]), np.concatenate([known.ids, ids]),
                             np.concatenate([known.gaps, gaps]), np.concatenate([known.scores, scores]))
        known.index.add(hashes)

    def _pieces_into(self, word: bytes):
        """Starts, ids and scores of the pieces into all places of a word; those into place p have the numbers first[p] to first[p + 1]."""
        if len(word) > LONG_RUN:
            data = np.frombuffer(word, np.uint8)
            found = list(self._matches(data, np.arange(len(word)), np.full(len(word), len(word))))
            starts, nodes = np.concatenate([at for at, _, _ in found]), np.concatenate([node for _, _, node in found])
            ends = np.concatenate([at + size for at, size, _ in found])
            order = np.lexsort((starts, ends))
            first = np.searchsorted(ends[order], np.arange(len(word) + 2))
            return tuple(memoryview(x) for x in (first, starts[order], self._piece[nodes[order]], self._score[nodes[order]]))
        first, into = [0, 0], []
        for end in range(1, len(word) + 1):
            into += [(start, *self.pieces[word[start:end]]) for start in range(max(0, end - self.longest), end) if word[start:end] in self.pieces]
            if word[end - 1 : end] not in self.pieces:
                into.append((end - 1, self.byte_ids[word[end - 1]], -_BYTE_COST))
            first.append(len(into))
        return first, *zip(*into)

    def _search(self, word: bytes, n: int) -> tuple[float, list[int], list[tuple[float, int, int, list[int]]]]:
        """Score and pieces of a word's best segmentation, and the next n - 1.

        Of those: how much worse each is, and its pieces where it differs, which replace `count` from place `at`.
        """
        first, starts, ids, scores = self._pieces_into(word)
        forward = [0.0]
        for end in range(1, len(word) + 1):
            forward.append(max([forward[starts[i]] + scores[i] for i in range(first[end], first[end + 1])]))
        # Each entry: what its way loses against the best one, its place, a number that settles ties, its pieces as a chain.
        heap, pushed, ways = [(0.0, len(word), 0, None)], 0, []
        while heap and len(ways) < n:
            lost, at, _, chain = heapq.heappop(heap)
            if at == 0:
                pieces = []
                while chain:
                    piece, chain = chain
                    pieces.append(piece)
                ways.append((lost, pieces))
                continue
            for i in range(first[at], first[at + 1]):
                pushed += 1
                heapq.heappush(heap, (lost + (forward[at] - (forward[starts[i]] + scores[i])), starts[i], pushed, (ids[i], chain)))
        best, others = ways[0][1], []
        for lost, pieces in ways[1:]:
            low, high = 0, 0
            while best[low] == pieces[low]:
                low += 1
            while high < min(len(best), len(pieces)) - low - 1 and best[-1 - high] == pieces[-1 - high]:
                high += 1
            others.append((lost, low, len(best) - high - low, pieces[low : len(pieces) - high]))
        return forward[-1], best, others

    def encode(self, data: np.ndarray, offsets: np.ndarray, n: int):
        """For a block of texts: ids, the rows' offsets, their scores, and (row, score, [(at, count, pieces)]) of further segmentations."""
        full = np.flatnonzero(np.diff(offsets))
        data = np.insert(data, offsets[full], 32)  # every text starts as a word does
        offsets = offsets + np.concatenate([[0], np.cumsum(np.diff(offsets) > 0)])
        cuts = np.ones(len(data) + 1, bool)
        cuts[1:-1] = (data[1:] == 32) & (data[:-1] != 32) | self._alone[data[1:]] | self._alone[data[:-1]]
        cuts[offsets] = True
        bounds = np.flatnonzero(cuts) if len(data) else np.zeros(1, np.int64)
        runs = np.flatnonzero(np.diff(bounds) > LONG_RUN)
        if len(runs):
            cuts[self._free_places(data, bounds[runs], bounds[runs + 1])] = True
            bounds = np.flatnonzero(cuts)
        starts, ends = bounds[:-1], bounds[1:]
        hashes = self._hashes(data, starts, ends)
        if self._words.index.size > REMEMBERED or len(self._words.ids) > REMEMBERED_PIECES:
            self._words = _Words(HashIndex(), np.zeros(1, np.int64), np.zeros(0, np.int32), np.zeros(0), np.zeros(0))
            self._alternatives = {}
        at = self._words.index.find(hashes)
        missing = np.flatnonzero(at < 0)
        if len(missing):
            new, one = np.unique(hashes[missing], return_index=True)
            one = missing[one]
            size = ends[one] - starts[one]
            for low, high in ((0, 24), (24, LONG_RUN)):  # words of like length share a table
                some = (size > low) & (size <= high)
                if some.any():
                    self._learn(data, starts[one[some]], ends[one[some]], new[some])
            some = size > LONG_RUN
            if some.any():
                self._learn_long([data[starts[i] : ends[i]].tobytes() for i in one[some]], new[some], n)
            at[missing] = self._words.index.find(hashes[missing])
        words = self._words
        sizes = words.first[at + 1] - words.first[at]
        sums = np.concatenate([[0], np.cumsum(sizes)])
        ids = words.ids[np.arange(sums[-1]) + np.repeat(words.first[at] - sums[:-1], sizes)]
        first = np.searchsorted(starts, offsets)
        totals = np.concatenate([[0.0], np.cumsum(words.scores[at])])
        scores = totals[first[1:]] - totals[first[:-1]]
        gaps, text, more = words.gaps[at], data.tobytes(), []
        for row in range(len(offsets) - 1 if n > 1 else 0):
            near = gaps[first[row] : first[row + 1]]
            if len(near) >= n:  # the n - 1 words with the nearest alternatives hold the n - 1 best changes
                near = np.argpartition(near, n - 2)[: n - 1]
            else:
                near = np.arange(len(near))
            ways: list[tuple[float, tuple]] = [(0.0, ())]
            for word in sorted(near + first[row]):
                name = text[starts[word] : ends[word]]
                if name not in self._alternatives:
                    self._alternatives[name] = self._search(name, n)[2]
                place = int(sums[word] - sums[first[row]])
                changed = [(lost + worse, (*changes, (place + at, count, pieces))) for lost, changes in ways for worse, at, count, pieces in self._alternatives[name]]
                ways = heapq.nsmallest(n, ways + changed, key=lambda x: x[0])
            more += [(row, float(scores[row] - lost), changes) for lost, changes in ways[1:]]
        return ids, sums[first], scores, more

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes and row offsets of the texts of a block of id lists."""
        starts, ends = self._text_ends[ids], self._text_ends[ids + 1]
        sums = np.concatenate([[0], np.cumsum(ends - starts)])
        data = self._texts[np.arange(sums[-1]) + np.repeat(starts - sums[:-1], ends - starts)]
        rows = sums[offsets]
        some = np.diff(rows) > 0  # each begins with the space that encoding put there
        return np.delete(data, rows[:-1][some]), rows - np.concatenate([[0], np.cumsum(some)])


def encode(docs: DataFrame, model: str, text_column: str = "text", n_best: int = N_BEST, keep: list[str] | None = None) -> DataFrame:
    """Add `ids`, `score` and `alternatives` to every document.

    An alternative has a score and changes: `count` ids from place `at` of the best segmentation
    give way to others.
    """

    def compute(batch: pa.RecordBatch) -> list:
        pieces = PieceModel.load(model)
        column = batch.column(text_column)
        ids, offsets, scores, more, row = [], [np.zeros(1, np.int64)], [], [[] for _ in range(len(column))], 0
        for block in text_blocks(column):
            found, rows, score, ways = pieces.encode(*block, n_best)
            ids.append(found)
            offsets.append(rows[1:] + offsets[-1][-1])
            scores.append(score)
            for at, total, changes in ways:
                more[row + at].append({"score": total, "changes": [{"at": a, "count": c, "ids": p} for a, c, p in changes]})
            row += len(score)
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate(offsets), pa.int32()), pa.array(np.concatenate(ids), pa.int32()), mask=column.is_null() if column.null_count else None)
        change = pa.struct([("at", pa.int32()), ("count", pa.int32()), ("ids", pa.list_(pa.int32()))])
        return [lists, pa.array(np.concatenate(scores)), pa.array(more, pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(change))])))]

    return append_columns(docs, "ids array<int>, score double, alternatives array<struct<score:double,changes:array<struct<at:int,count:int,ids:array<int>>>>>", compute, keep)


def decode(docs: DataFrame, model: str, ids_column: str = "ids", keep: list[str] | None = None) -> DataFrame:
    """Add `decoded`, the text of every list of ids."""

    def compute(batch: pa.RecordBatch) -> list:
        pieces = PieceModel.load(model)
        column = batch.column(ids_column)
        offsets = column.offsets.to_numpy()
        texts, at = [], 0
        while at < len(column):
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + (BLOCK_BYTES >> 2), "right")) - 1)
            data, rows = pieces.decode(column.values.to_numpy()[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
            texts.append(pa.StringArray.from_buffers(end - at, pa.py_buffer(rows.astype(np.int32)), pa.py_buffer(data)))
            at = end
        return [pc.if_else(column.is_valid(), pa.concat_arrays(texts), None)]

    return append_columns(docs, "decoded string", compute, keep)
