"""Packing: every token in exactly one place, full windows, and the tokenizers library's ids."""

import os
import random
from itertools import combinations_with_replacement as multisets

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillhouse.llm import packing


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_fullest_equals_all_multisets():
    rng = random.Random(4)
    for _ in range(150):
        counts = {rng.randrange(1, 30): rng.randrange(1, 4) for _ in range(4)}
        room = rng.randrange(0, 60)
        best = max(
            sum(m) for k in range(13) for m in multisets(counts, k) if sum(m) <= room and all(m.count(x) <= counts[x] for x in m)
        )
        taken = packing.fullest(counts, room)
        assert sum(x * n for x, n in taken.items()) == best and all(n <= counts[x] for x, n in taken.items())


def test_same_ids_as_tokenizers(tokenizer_file):
    odd = ["", " ", "  a  b\n\n c \t", "it's we'LL 'tis", "ünï çödé ß 漢字 🙂🙂", "1234 5,6.7", "x" * 5000, " a 　b ", "<|endoftext|> a", "a  <|endoftext|><|endoftext|>  b <|endoftext|", "a\r\n \r\n", "é ‍﻿", "\x00\x1c\x85 a"]
    t = Tokenizer.from_file(tokenizer_file)
    with open(tokenizer_file, encoding="utf-8") as f:
        own = packing.byte_bpe(f.read())
    assert [own.encode(x, allowed_special="all") for x in odd] == [x.ids for x in t.encode_batch(odd, add_special_tokens=False)]


@pytest.mark.parametrize("capacity, pool", [(2048, 4096), (64, 40)])
def test_round_trip(spark, tokenizer_file, monkeypatch, capacity, pool):
    monkeypatch.setattr(packing, "POOL", pool)
    monkeypatch.setattr(packing, "_RESERVE", pool // 8)
    rng = random.Random(6)
    texts = [None, "", "word", "one<|endoftext|> two", "long text " * 9000] + [" ".join(rng.choice("abcdefgh") * rng.randrange(1, 5) for _ in range(rng.randrange(400))) for _ in range(300)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as start", "2 as ids")
    rows = packing.pack_documents(df.repartition(2), tokenizer_file, capacity).collect()
    t = Tokenizer.from_file(tokenizer_file)
    docs, sequences = {}, {}
    for r in rows:
        assert len(r.ids) == 4 * r.length > 0
        docs.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    for doc, text in enumerate(texts):
        own = sorted(docs[doc], key=lambda r: r.start)
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]]
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == [*t.encode(text or "", add_special_tokens=False).ids, 1] and {r.doc_tokens for r in own} == {len(ids)}
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        size = sum(r.length for r in own)
        assert [r.offset for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]]
        assert size == capacity or size < capacity and size & (size - 1) == 0
    assert packing.pack_documents(df.limit(0), tokenizer_file).count() == 0
