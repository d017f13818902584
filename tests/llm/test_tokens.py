"""Token ids, decoding and token counts against the tokenizer's own library."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridlens.llm import bpe, token_counts
from gridlens.llm.jobs import tokenizer_path

TEXTS = [
    None,
    "",
    " ",
    "Don't stop, we'll see 12345 things\n\n  twice \t\n",
    "a" * 5000,
    "ab" * 3000 + " é全角\u0085\u001c 🙂🙂",
    "<|endoftext|>one<|endoftext|><|endoftext|> two",
    "plain words plain words",
    "plain words plain words",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path())


def test_documents_encode_decode_and_count(spark, library):
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(TEXTS)], "doc_id int, text string, ids string, n int")
    out = bpe.encode_documents(docs, tokenizer_path(), decoded=True)
    rows = out.withColumn("count", token_counts.token_count(F.col("text"), tokenizer_path())).collect()
    assert out.columns == ["doc_id", "text", "n", "ids", "decoded"]
    assert len(rows) == len(TEXTS)
    for r in rows:
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(r.ids), "<u4").tolist() == ids
        assert r.decoded == (r.text or "") == library.decode(ids, skip_special_tokens=False)
        assert r["count"] == len(ids)
    assert bpe.encode_documents(docs.limit(0), tokenizer_path()).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from("aehtinos '\n1é.,T全"), max_size=60))
def test_any_text(text):
    library = Tokenizer.from_file(tokenizer_path()) if not hasattr(test_any_text, "library") else test_any_text.library
    test_any_text.library = library
    ids = library.encode(text, add_special_tokens=False).ids
    codec = bpe.encoder(tokenizer_path())
    assert np.frombuffer(codec.encode(text), "<u4").tolist() == ids
    assert codec.decode(codec.encode(text)) == text
    assert token_counts.count_tokens(token_counts.counter(tokenizer_path()), text) == len(ids)


def test_chunks_of_any_size_give_the_same_count(monkeypatch):
    pieces = token_counts.counter(tokenizer_path())
    text = "Some words, " * 20 + "x" * 100
    whole = token_counts.count_tokens(pieces, text)
    for size in (1, 2, 7, 64):
        monkeypatch.setattr(token_counts, "CHUNK", size)
        assert token_counts.count_tokens(pieces, text) == whole


def test_ids_that_are_not_text_decode_to_replacements():
    assert bpe.encoder(tokenizer_path()).decode(np.array([222], "<u4").tobytes()) == "�"
    assert os.path.exists(tokenizer_path())


def test_bounded_stores_change_no_result(monkeypatch, library):
    text = " ".join(f"{i}abc{i * 7919}xyz" for i in range(400)) + " common words, common words" * 50 + "qwzx" * 3000
    ids = library.encode(text, add_special_tokens=False).ids
    monkeypatch.setattr(token_counts, "MOST_STATES", 50)
    monkeypatch.setattr(token_counts, "STRETCH", 64)
    pieces = token_counts.Pieces(token_counts.Transducer(bpe.Vocabulary(tokenizer_path())))
    codec = bpe.Encoder(bpe.Vocabulary(tokenizer_path()))
    pieces.most = codec.most = 20
    for _ in range(2):
        assert token_counts.count_tokens(pieces, text) == len(ids)
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == ids
    assert len(pieces) <= 20 >= len(pieces.older)
    assert len(pieces.machine.states) < 50 + 64 * 2
