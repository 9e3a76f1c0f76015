import os
import random
import time

import numpy as np
import pyarrow as pa
import pytest

from lextide.llm import piece_lattice
from lextide.llm.piece_lattice import PieceModel
from lextide.llm.text_arrays import text_blocks


@pytest.fixture(scope="module")
def toy():
    rng = random.Random(1)  # made-up pieces over two letters
    names = ["".join(rng.choice(" ab" if i == 0 else "ab") for i in range(rng.randint(1, 4))) for _ in range(25)]
    return PieceModel({name.encode(): (300 + i, -5 * rng.random()) for i, name in enumerate(dict.fromkeys(names))}, list(range(256)))


def every_way(model, text):
    """All segmentations with their scores, best first."""
    out = []

    def walk(at, score, pieces):
        if at == len(text):
            out.append((score, pieces))
        for end in range(at + 1, len(text) + 1):
            if text[at:end] in model.pieces:
                piece, worth = model.pieces[text[at:end]]
                walk(end, score + worth, [*pieces, piece])
        if at < len(text) and text[at : at + 1] not in model.pieces:
            walk(at + 1, score - 20.0, [*pieces, text[at]])

    walk(0, 0.0, [])
    return sorted(out, reverse=True)


def test_best_segmentations_are_those_of_an_enumeration(toy):
    rng = random.Random(2)
    texts = ["".join(rng.choice("ab  c\n") for _ in range(rng.randint(1, 9))) for _ in range(150)] + [""]
    for data, offsets in text_blocks(pa.array(texts)):
        ids, rows, scores, more = toy.encode(data, offsets, 4)
        restored, at = toy.decode(ids, rows)
        for i, text in enumerate(texts):
            expected = every_way(toy, b" " + text.encode())[:4] if text else [(0.0, [])]
            best = list(ids[rows[i] : rows[i + 1]])
            assert np.allclose([scores[i], *(s for r, s, _ in more if r == i)], [s for s, _ in expected])
            assert restored[at[i] : at[i + 1]].tobytes() == text.encode()
            ways = {tuple(best)}
            for _, _, changes in (x for x in more if x[0] == i):
                way = list(best)
                for place, count, pieces in sorted(changes, reverse=True):
                    way[place : place + count] = pieces
                ways.add(tuple(way))
            assert len(ways) == len(expected)


def test_long_runs_have_the_segmentations_of_short_words(toy, monkeypatch):
    rng = random.Random(3)
    texts = ["".join(rng.choice("abbc") for _ in range(rng.randint(1, 60))) for _ in range(60)]
    found = []
    for longest_word in (1000, 5):  # the second takes nearly all of them for long runs
        monkeypatch.setattr(piece_lattice, "LONG_RUN", longest_word)
        model = PieceModel(toy.pieces, toy.byte_ids)
        for data, offsets in text_blocks(pa.array(texts)):
            ids, rows, scores, more = model.encode(data, offsets, 3)
            assert model.decode(ids, rows)[0].tobytes() == "".join(texts).encode()
            found.append((scores, np.array([(row, score) for row, score, _ in more])))
    (scores, more), (run_scores, run_more) = found  # segmentations with equal scores are equally right
    assert np.allclose(scores, run_scores) and np.allclose(more, run_more)


@pytest.mark.parametrize("kind", ["signs", "letters", "one letter"])
def test_a_text_of_a_megabyte_without_spaces_takes_seconds(kind):
    rng = random.Random(4)
    text = {
        "signs": lambda: "".join(chr(rng.randint(0x4E00, 0x9FA5)) for _ in range(350_000)),
        "letters": lambda: "".join(rng.choices("ABCDEFGHabcdefghijklmnopqrst0123456789+/", k=1_000_000)),
        "one letter": lambda: "x" * 1_000_000,
    }[kind]()
    model = PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    began = time.monotonic()
    for data, offsets in text_blocks(pa.array([text])):
        ids, rows, _, more = model.encode(data, offsets, 3)
        assert model.decode(ids, rows)[0].tobytes() == text.encode()
        assert len(more) == 2 and more[0][1] >= more[1][1]
    assert time.monotonic() - began < 60


def test_decoding_restores_odd_texts(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [None, "", " ", "  two  spaces ", "line\n\n\tend\r\n", "é 𝄞 ▁ 日本", "x" * 5000, "same", "same"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'mine' AS Score")
    rows = piece_lattice.decode(piece_lattice.encode(docs, model), model).orderBy("doc_id").collect()
    assert [r.decoded for r in rows] == texts
    assert rows[0].ids is None and rows[1].ids == []
    assert all(len(r.alternatives) <= piece_lattice.N_BEST - 1 for r in rows)
    assert piece_lattice.encode(docs.limit(0), model).count() == 0
