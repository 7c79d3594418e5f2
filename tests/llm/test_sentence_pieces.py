"""Piece ids against those of the sentencepiece library; the texts are made up here."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from rentlens.llm import pair_merging, sentence_pieces

CHANCE = random.Random(3)
PARTS = ["the", " ", "  ", "\n", "é", "é", "漢", "0", "in", "er", "_", "▁", "😀", "TheRiver", "\t", "!!"]
ODD = ["", " ", " " * 700 + "x", "a" * 900, "ab" * 300, "▁x▁▁ ▁", "<s></s><unk><0x41>", "\x00\x01", "​\xa0x", "漢字かな交じり文" * 80,
       "int    main() {\n        return 0;\n}", "".join(CHANCE.choice("abcde") for _ in range(2000))]


@pytest.fixture(scope="module")
def model():
    return sentence_pieces.piece_model(sentence_pieces.model_file())


@pytest.mark.parametrize("slice_bytes", [40, 4 << 20])
def test_ids_and_texts_are_those_of_the_library(model, monkeypatch, slice_bytes):
    monkeypatch.setattr(sentence_pieces, "SLICE_BYTES", slice_bytes)
    texts = ODD + ["".join(CHANCE.choice(PARTS) for _ in range(CHANCE.randrange(60))) for _ in range(400)]
    coded = list(model.encode(pa.array([None, *texts], pa.string())))
    expected = [[], *model.processor.encode(texts)]
    assert [ids for part in coded for ids in part.to_pylist()] == expected
    assert [t for part in coded for t in model.decode(part).to_pylist()] == model.processor.decode(expected)


def test_long_words_merge_as_short_ones(model, monkeypatch):
    words = pa.array([w.encode() for w in (" " * 90, " internationalization", "aaaaaaaaaaaaa", "漢字!?", " x")])
    ids, counts = model.encode_words(words)
    monkeypatch.setattr(pair_merging, "LONG_WORD", 1)
    for one, other in zip((ids, counts), model.encode_words(words)):
        assert np.array_equal(one, other)


def test_ids_that_no_text_has(model):
    # Made-up ids: control ids, an unknown piece, bytes that are no UTF-8.
    odd = [[], [1, 5000], [0, 5000], [68, 203, 203, 264], [1, 264, 2, 264], [229, 153, 132, 68]]
    assert model.decode(pa.array(odd, pa.list_(pa.int32()))).to_pylist() == [model.processor.decode(i) for i in odd]


def test_documents_round_trip(spark):
    rows = [(1, "The river is  low.\n"), (None, "odd"), (2, None), (3, ""), (1, "The river is  low.\n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS ids")
    found = sentence_pieces.decode(sentence_pieces.encode(docs)).collect()
    assert sorted((str(r.doc_id), r.text) for r in found) == sorted((str(i), t or "") for i, t in rows)
    assert sentence_pieces.encode(docs.limit(0)).collect() == []
