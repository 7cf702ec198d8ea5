"""Piece ids and decoded texts equal the sentencepiece library's."""

import os
import random

import numpy as np
import pytest
import sentencepiece

from tillhouse.llm import pieces

ODD = ["", " ", "   ", "\n\n", "a" * 3000, " " * 3000, "▁▁ a", "<s> </s> <0x0A> <unk>", "🙂🙂 x漢字", "\x00", "  a  b   c    " * 40, "3.14, 2,5%", "words" * 5000]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def encoder(model_file):
    with open(model_file, "rb") as f:
        return pieces.PieceEncoder(f.read())


def same_as_library(encoder, text):
    expected = encoder.library.encode(text, add_bos=True, add_eos=True)
    ids = encoder.encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == expected
    assert encoder.decode(ids) == encoder.library.decode(expected)


def test_random_joins_of_pieces(encoder):
    rng, known = random.Random(1), list(encoder.id_of)
    for text in ODD:
        same_as_library(encoder, text)
    for _ in range(3000):
        same_as_library(encoder, "".join(rng.choices(known, k=rng.randrange(1, 8))).replace("▁", rng.choice(" ▁")))
        same_as_library(encoder, "".join(rng.choices("abeinrst  ▁=-*/\n\t_(){};é", k=rng.randrange(1, 60))))


def test_texts_encoded_in_parts(encoder, monkeypatch):
    monkeypatch.setattr(pieces, "_PART", 7)
    monkeypatch.setattr(pieces, "_KEPT_PAIRS", 50)
    monkeypatch.setattr(pieces, "_KEPT_WORDS", 5)
    for text in [*ODD[:11], "🙂é a ñ" * 60]:
        same_as_library(encoder, text)


def test_every_row_is_encoded(spark, model_file):
    texts = [None, *ODD, "again", "again"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as ids", "2 as decoded")
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    rows = pieces.encode_documents(df.unionByName(df.where("doc_id = 3")), model_file).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        ids = library.encode(texts[r.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.decoded == library.decode(ids)
    assert pieces.encode_documents(df.limit(0), model_file).count() == 0
