"""Repair of conversations whose turns are lost, repeated, emptied, cut off or given to the wrong speaker.

A sound conversation is an optional system turn, then user and assistant in turn, the assistant last; an
empty one is sound too.  Four edits lead there: keep a turn (K, free), give it to the user or the assistant
(R, 3), delete it (D, 4), or insert an empty one (I, 3).  Blank and repeated turns must be deleted; a
cut-off turn that stays costs 3 more.  Of the cheapest repairs the one with the least letters wins.

Both rules are one comparison of integers.  The high digits of a repair's weight are its cost.  Below
them every letter has a digit of its own, the first letter the highest one, and digits not used yet are
zero.  The repair is then the path of the smallest weight through a graph with four nodes per turn: which
speaker came last, or none.  Turns stream by in order, and only the best path to each node is kept, with
the running digest of its transcript, so a task never holds the texts of a conversation.  It holds three
bits per letter and 16 bytes per different turn.

Turns are ordered by their number, null first, then by role and text.  A null role is a role of its own,
a null text an empty one.  A conversation without turns gives no row.  Null is a conversation, too.  Other
columns play no part.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4
LETTERS = str.maketrans("1234", "DIKR")
DIGIT_BITS = 3
RESTORE, REMOVE, MEND = 3, 4, 3
#: White space is a space and the controls from tab to carriage return.
SPACE = " \t\n\v\f\r"
#: The role that may follow each of none, system, user, assistant, besides a system turn at the start.
NEXT = {"": "user", "s": "user", "u": "assistant", "a": "user"}
BATCH_ROWS = 2000


class _Path(NamedTuple):
    weight: int
    letters: int
    digest: object  # of the transcript so far


def _fault(role: str, text: str, seen: set[bytes]) -> str:
    """The first fault of a turn; remembers it."""
    words = text.rstrip(SPACE)
    if not words:
        return "blank"
    key = blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
    if key in seen:
        return "duplicate"
    seen.add(key)
    return "" if words[-1] in ".!?" else "truncated"


class _Repair:
    """The best repair of the turns so far, for each speaker that may have come last."""

    def __init__(self) -> None:
        self.paths = {"": _Path(0, 0, sha256())}
        self.width = 0  # digits for letters

    def _step(self, path: _Path, cost: int, edits: tuple[int, ...]) -> tuple[int, int]:
        """Weight and letters of a path with more edits; its digits have moved up by two places."""
        weight, letters = (path.weight << 2 * DIGIT_BITS) + (cost << DIGIT_BITS * self.width), path.letters
        for edit in edits:
            letters += 1
            weight += edit << DIGIT_BITS * (self.width - letters)
        return weight, letters

    def _choose(self, choices: list[tuple]) -> None:
        """Keep the smallest weight of each last speaker, and write its new turns into its digest."""
        best: dict[str, tuple] = {}
        for choice in choices:
            if choice[0] not in best or choice[1][0] < best[choice[0]][1][0]:
                best[choice[0]] = choice
        paths = {}
        for last, step, came_from, lines in best.values():
            digest = self.paths[came_from].digest
            if lines:
                digest = digest.copy()
                digest.update(("\n" * (came_from != "") + "\n".join(lines)).encode("utf-8", "surrogatepass"))
            paths[last] = _Path(*step, digest)
        self.paths = paths

    def add(self, role: str, text: str, fault: str) -> None:
        self.width += 2
        choices = []
        for last, path in self.paths.items():
            choices.append((last, self._step(path, REMOVE, (DELETE,)), last, ()))
            if fault in ("blank", "duplicate"):
                continue
            mend = MEND if fault == "truncated" else 0
            if last == "" and role[:1] == "s":
                choices.append(("s", self._step(path, mend, (KEEP,)), last, (f"{role}:{text}",)))
            first = NEXT[last]
            for inserted in ((), (f"{first}:",)):
                now = NEXT[first[0]] if inserted else first
                edits, cost = (INSERT,) * len(inserted), mend + RESTORE * len(inserted)
                if role[:1] == now[0]:
                    choices.append((now[0], self._step(path, cost, (*edits, KEEP)), last, (*inserted, f"{role}:{text}")))
                else:
                    choices.append((now[0], self._step(path, cost + RESTORE, (*edits, REROLE)), last, (*inserted, f"{now}:{text}")))
        self._choose(choices)

    def finish(self) -> tuple[int, str, str]:
        """Cost, letters and digest of the best repair, closed by the turns that are missing at its end."""
        self.width += 2
        missing = {"": (), "a": (), "u": ("assistant:",), "s": ("user:", "assistant:")}
        self._choose([("", self._step(path, RESTORE * len(missing[last]), (INSERT,) * len(missing[last])), last, missing[last]) for last, path in self.paths.items()])
        best = self.paths[""]
        bits = DIGIT_BITS * self.width
        letters = f"{best.weight & (1 << bits) - 1:0{self.width}o}"[: best.letters]
        return best.weight >> bits, letters.translate(LETTERS), best.digest.hexdigest()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_ROWS):
            yield from zip(*(column.slice(start, BATCH_ROWS).to_pylist() for column in batch.columns))


def _repaired(turns: Iterator[tuple]) -> tuple:
    repair, seen, faults = _Repair(), set(), {"blank": 0, "duplicate": 0, "truncated": 0, "": 0}
    illegal, before, first, last, numbers = 0, None, None, None, 0
    for _, turn, role, text in turns:
        if turn is not None and turn != last:
            first, last, numbers = turn if first is None else first, turn, numbers + 1
        role, text = role or "", text or ""
        fault = _fault(role, text, seen)
        faults[fault] += 1
        illegal += before is not None and before + role[:1] not in ("su", "ua", "au")
        before = role[:1]
        repair.add(role, text, fault)
    gaps = 0 if first is None else last - first + 1 - numbers
    return gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, *repair.finish()


def _ordered(turns: DataFrame, columns: list[str]) -> DataFrame:
    return turns.repartition(columns[0]).sortWithinPartitions(*columns)


def _columns(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    return turns.select(F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"), F.col(role).cast("string").alias("role"), F.col(text).cast("string").alias("text"))


def repair_conversations(turns: DataFrame, conversation_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row per conversation: its id, the numbers of missing turns and of faults, and the cheapest repair.

    `gaps` are turn numbers that are missing between the first and the last, `illegal` neighbours whose
    speakers cannot follow each other; `blank`, `duplicate` and `truncated` count turns by their first
    fault.  `audit` holds a letter per edit, and `repaired_sha256` is the digest of the repaired lines `role:text`.
    """
    ids = turns.schema[conversation_column]
    out = StructType([ids, *StructType.fromDDL("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")])

    def run(batches):
        found = []
        for conversation, rows in groupby(_rows(batches), itemgetter(0)):
            found.append((conversation, *_repaired(rows)))
            if len(found) == BATCH_ROWS:
                yield _batch(found, out)
                found = []
        if found:
            yield _batch(found, out)

    named = _columns(turns, conversation_column, turn_column, role_column, text_column)
    return _ordered(named, named.columns).mapInArrow(run, out)


def _batch(rows: list[tuple], schema: StructType) -> pa.RecordBatch:
    from pyspark.sql.pandas.types import to_arrow_schema

    types = to_arrow_schema(schema)
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), types)], schema=types)


def repaired_turns(turns: DataFrame, repairs: DataFrame, conversation_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """The turns of the repaired conversations: id, place (from 0), role, text and the letter of the edit."""
    ids = turns.schema[conversation_column]
    out = StructType([ids, *StructType.fromDDL("place long, role string, text string, edit string")])

    def edited(rows: Iterator[tuple]) -> Iterator[tuple]:
        place, last, at, audit = 0, "", 0, ""
        for conversation, _, role, text, audit in rows:
            while audit[at] == "I":
                yield conversation, place, NEXT[last], "", "I"
                place, last, at = place + 1, NEXT[last][0], at + 1
            edit, at = audit[at], at + 1
            if edit != "D":
                role = role if edit == "K" else NEXT[last]
                yield conversation, place, role, text, edit
                place, last = place + 1, role[0]
        for edit in audit[at:]:
            yield conversation, place, NEXT[last], "", edit
            place, last = place + 1, NEXT[last][0]

    def run(batches):
        found = []
        for _, rows in groupby(_rows(batches), itemgetter(0)):
            for row in edited(rows):
                found.append(row)
                if len(found) == BATCH_ROWS:
                    yield _batch(found, out)
                    found = []
        if found:
            yield _batch(found, out)

    named = _columns(turns, conversation_column, turn_column, role_column, text_column)
    audits = repairs.select(F.col(conversation_column).alias("repaired"), "audit")
    joined = named.join(audits, F.col("conversation").eqNullSafe(F.col("repaired"))).select(*named.columns, "audit")
    return _ordered(joined, named.columns).mapInArrow(run, out)
