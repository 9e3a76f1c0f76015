"""Packing of tokenised documents into training sequences of a fixed length.

Documents are tokenised and cut into pieces no longer than a sequence.  Shortest-pack-first places
piece lengths, longest first, into the open packs with the most room, as many to a pack as it holds and
many packs at a time: it works on the histogram of lengths, whose size doesn't depend on the number of documents.  The result is a
list of patterns (the lengths in a pack) with counts.  Pieces find their place by their rank among
the pieces of their length.

A null or empty text is a document of the end token alone.  Equal documents are packed one by one.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lextide.llm.text_arrays import IS_SPACE, HashIndex, append_columns, bound_batches, span_hashes, text_blocks
from lextide.session import checkpointed

SEQUENCE_TOKENS = 4096
END_TOKEN = 2
#: Pieces of one length that are ranked in one task.
RANKED_TOGETHER = 4000
#: Parts of words whose tokens a worker remembers at most.
REMEMBERED = 500_000

_SPACE, _LETTER, _DIGIT, _SIGN, _QUOTE, _OTHER = range(6)


def _cut_table() -> tuple[np.ndarray, np.ndarray]:
    kinds = np.full(256, _OTHER, np.int8)
    kinds[:128] = _SIGN
    kinds[IS_SPACE] = _SPACE
    kinds[[*range(65, 91), *range(97, 123)]] = _LETTER
    kinds[48:58] = _DIGIT
    kinds[39] = _QUOTE
    cuts = np.zeros((6, 6), bool)
    cuts[_SPACE, 1:] = cuts[1:, _SPACE] = True
    cuts[_DIGIT, 1:_OTHER] = cuts[1:_OTHER, _DIGIT] = True
    cuts[_LETTER, [_SIGN, _QUOTE]] = cuts[_SIGN, _LETTER] = True
    return kinds, cuts


_KINDS, _CUTS = _cut_table()


class WordTokenizer:
    """Token ids of a word-level tokenizer that lower-cases, remembering the ids of parts of words.

    Texts are cut where the tokenizer itself always separates: at white space, around ASCII digits,
    and between letters and ASCII signs (but not behind an apostrophe, which may open a suffix).
    Texts that may hold special tokens are not cut.
    """

    _known: dict[str, WordTokenizer] = {}

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task for every core already
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._index, self._ids, self._first, self._used = HashIndex(), np.zeros(1 << 16, np.int32), np.zeros(1 << 16, np.int64), 0

    @classmethod
    def load(cls, path: str) -> WordTokenizer:
        """One tokenizer for each file and worker process."""
        if path not in cls._known:
            cls._known[path] = cls(path)
        return cls._known[path]

    def _learn(self, hashes: np.ndarray, parts: list[str]) -> None:
        found = [x.ids for x in self._tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
        sizes = np.array([len(x) for x in found], np.int64)
        n, new = self._index.size, np.array([i for x in found for i in x], np.int32)
        if n + len(found) + 1 > len(self._first):
            self._first = np.resize(self._first, 2 * (n + len(found) + 1))
        if self._used + len(new) > len(self._ids):
            self._ids = np.resize(self._ids, 2 * (self._used + len(new)))
        self._ids[self._used : self._used + len(new)] = new
        self._first[n] = self._used
        self._first[n + 1 : n + 1 + len(found)] = self._used + np.cumsum(sizes)
        self._used += len(new)
        self._index.add(hashes)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows after each other, and the rows' offsets among them."""
        if self._index.size > REMEMBERED:
            self._index.keep_first(REMEMBERED // 2)  # frequent words came first
            self._used = int(self._first[REMEMBERED // 2])
        kinds = _KINDS[data]
        accented = np.flatnonzero((data[:-1] == 0xC3) & ((data[1:] & 0xBF) != 0x97) & (data[1:] != 0xB7))
        kinds[accented] = kinds[accented + 1] = _LETTER
        lower = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
        cuts = np.ones(len(data) + 1, bool)
        cuts[1:-1] = _CUTS.ravel()[kinds[:-1] * 6 + kinds[1:]]
        special = np.flatnonzero((data[:-1] == 60) & (data[1:] == 124))  # "<|"
        for row in np.unique(np.searchsorted(offsets, special, "right") - 1):
            cuts[offsets[row] + 1 : offsets[row + 1]] = False
            lower[offsets[row] : offsets[row + 1]] = data[offsets[row] : offsets[row + 1]]
            kinds[offsets[row]] = _OTHER
        cuts[offsets] = True
        bounds = np.flatnonzero(cuts)
        starts, ends = bounds[:-1], bounds[1:]
        words = kinds[starts] != _SPACE if len(starts) else np.zeros(0, bool)
        starts, ends = starts[words], ends[words]
        hashes = span_hashes(lower, starts, ends) | np.uint64(1)
        at = self._index.find(hashes)
        if (at < 0).any():
            missing = np.flatnonzero(at < 0)
            new, one = np.unique(hashes[missing], return_index=True)
            text = lower.tobytes()
            self._learn(new, [text[starts[i] : ends[i]].decode("utf-8", "replace") for i in missing[one]])
            at[missing] = self._index.find(hashes[missing])
        first, sizes = self._first[at], self._first[at + 1] - self._first[at]
        sums = np.concatenate([[0], np.cumsum(sizes)])
        ids = self._ids[np.arange(sums[-1]) + np.repeat(first - sums[:-1], sizes)]
        return ids, sums[np.searchsorted(starts, offsets)]


def token_pieces(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text", length: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN, with_ids: bool = False) -> DataFrame:
    """Pieces of at most `length` tokens: doc_id, start, length, ids_crc32, doc_tokens, and `ids` if asked for."""
    out = StructType([docs.schema[id_column], *StructType.fromDDL("start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids)])

    def run(batches):
        words = WordTokenizer.load(tokenizer)
        for batch in batches:
            row = 0
            for data, offsets in text_blocks(batch.column("text")):
                ids, rows = words.encode(data, offsets)
                ids = np.insert(ids, rows[1:], end_token).astype("<u4")
                rows = rows + np.arange(len(rows))
                sizes = np.diff(rows)
                pieces = -(-sizes // length)
                of = np.repeat(np.arange(len(sizes)), pieces)
                start = length * (np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
                size = np.minimum(sizes[of] - start, length)
                at = rows[of] + start
                columns = [batch.column(id_column).slice(row, len(sizes)).take(pa.array(of)), pa.array(start), pa.array(size), pa.array([zlib.crc32(ids[a : a + n].tobytes()) for a, n in zip(at, size)], pa.int64()), pa.array(sizes[of])]
                if with_ids:
                    columns.append(pa.array([ids[a : a + n].astype(np.int32) for a, n in zip(at, size)], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names=out.names)
                row += len(sizes)

    return bound_batches(docs.select(id_column, F.col(text_column).alias("text"))).mapInArrow(run, out)


def shortest_pack_first(histogram: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Patterns of lengths with the number of packs that have them; together they use up the histogram.

    Packs that have the same pattern are filled evenly, and a new pack is opened only when no open one has
    room for another piece.
    """
    open_packs: dict[int, list[tuple[list[int], int]]] = defaultdict(list)  # by the room left

    def add(pattern: list[int], packs: int, room: int, length: int, pieces: int) -> None:
        """Deal pieces of one length to packs of one pattern."""
        each, more = divmod(pieces, packs)
        for times, count in ((each + 1, more), (each, packs - more)):
            if count:
                open_packs[room - times * length].append((pattern + [length] * times, count))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        for room in sorted((r for r in open_packs if r >= length), reverse=True):
            if not left:
                break
            for pattern, packs in open_packs.pop(room):
                placed = min(left, packs * (room // length))
                add(pattern, packs, room, length, placed)
                left -= placed
        if left:
            add([], -(-left // (capacity // length)), capacity, length, left)
    return [pack for packs in open_packs.values() for pack in packs]


def _places(patterns: list[tuple[list[int], int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For runs of ranks of one length: (length << 44 | first rank), the sequence of rank 0, the offset in the sequence."""
    used: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for pattern, count in patterns:
        offset = 0
        for length in pattern:
            rows.append((length << 44 | used[length], sequence - used[length], offset))
            used[length] += count
            offset += length
        sequence += count
    return tuple(np.array(sorted(rows), np.int64).reshape(-1, 3).T)


def pack(pieces: DataFrame, id_column: str = "doc_id", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces that have distinct (id, start), a length, and no other unsettled columns."""
    pieces = checkpointed(pieces)
    sizes = pieces.groupBy("length").count().collect()  # at most `capacity` rows
    keys, sequences, offsets = _places(shortest_pack_first({r["length"]: r["count"] for r in sizes}, capacity))
    parts = pieces.sparkSession.createDataFrame([(r["length"], -(-r["count"] // RANKED_TOGETHER)) for r in sizes], "length long, parts long")
    named = pieces.join(F.broadcast(parts), "length").withColumn("part", F.pmod(F.xxhash64(id_column, "start"), "parts")).drop("parts")
    before = named.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = before.select("length", "part", (F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy(id_column, "start")) - 1
    ranked = named.withColumn("rank", within).join(before, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("before")).select(*pieces.columns, "rank")

    def place(batch: pa.RecordBatch) -> list:
        rank = batch.column("rank").to_numpy()
        at = np.searchsorted(keys, batch.column("length").to_numpy() << 44 | rank, "right") - 1
        return [pa.array(sequences[at] + rank), pa.array(offsets[at])]

    return append_columns(ranked, "sequence_id long, offset long", place, pieces.columns)


def pack_documents(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text", with_ids: bool = False) -> DataFrame:
    """Tokenise, cut and pack the documents: one row per piece."""
    return pack(token_pieces(docs, tokenizer, id_column, text_column, with_ids=with_ids), id_column)
