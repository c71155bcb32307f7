"""Piece encoding and decoding against the sentencepiece library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from linework.llm import pieces

ODD = ["", " ", "a ", "  a  b", "▁x", "\0", "\r\n", "﻿x", "éé", "<s></s><0x41>", " " * 70 + "x" + " " * 33, "ab" * 999, "\U0001f600͸", "a" * 5000]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.VOCABULARY))


def same(library, texts):
    for text, ids in zip(texts, pieces.piece_model(None).encode(texts)):
        want = library.encode(text)
        assert ids.tolist() == want
        assert pieces.piece_model(None).decode(ids) == library.decode(want)


def test_joined_pieces_and_odd_texts(library):
    r = random.Random(4)
    names = [library.id_to_piece(i).replace("▁", " ") for i in range(260, library.get_piece_size())]
    same(library, [*ODD, *("".join(r.choices(names, k=30)) for _ in range(2000))])


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.one_of(st.sampled_from("ab  \n'"), st.characters(codec="utf-8")), max_size=60))
def test_any_text(library, text):
    same(library, [text])


def test_any_ids_decode_alike(library):
    r = random.Random(5)
    for _ in range(500):
        ids = [r.choice([r.randrange(259), r.randrange(32_000), 28705]) for _ in range(8)]
        assert pieces.piece_model(None).decode(np.array(ids)) == library.decode(ids)


def test_documents(spark, library):
    rows = [(i, t, 3, "x") for i, t in enumerate([None, *ODD])] + [(None, "null id", 3, "x"), (2, "again", 3, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int, decoded string")
    got = pieces.decode_ids(pieces.encode_texts(docs)).collect()
    want = [(i, library.encode(t or ""), library.decode(library.encode(t or ""))) for i, t, *_ in rows]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
    at_once = pieces.encode_texts(docs, decode=True).collect()
    assert sorted(map(repr, map(tuple, at_once))) == sorted(map(repr, want))
    assert pieces.decode_ids(pieces.encode_texts(docs.limit(0))).count() == 0
