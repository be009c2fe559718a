"""Piece ids against the sentencepiece library, on made-up texts."""

from __future__ import annotations

import hashlib
import random

import pytest
from sentencepiece import SentencePieceProcessor

from flowlens.llm.pieces import piece_encoder, unlike_library, with_pieces
from flowlens.llm.queries import piece_round_trips
from flowlens.llm.tokens import tokenizer_file

MODEL = "piece_bpe_32k.model"
ODD = [
    None, "", " ", "a", "  a  b ", "a\tb\n\nc  ", " \n x", "\x00x", "ﬁ Ａ é é", "▁x", "x ▁ y", "<s> </s> <unk>", "<0x41>", "a​b　c",
    "日本 😀 ", "\r\n", "it's don't. a.b.c (x) \"y\"", "x" * 40_000, " " * 100 + "a" + " " * 33, "aaaaabababab" * 500, ".\nNew line,\nnext",
]


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(3)
    letters = "aaeeiinorstlduhc  ..,\nAÉéß1! 木"
    rows = list(enumerate(ODD)) + [(100 + i, "".join(rng.choices(letters, k=rng.choice([3, 40, 900])))) for i in range(200)]
    rows += [rows[4], rows[4], (None, "no id")]
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, ids string").repartition(4)


def test_ids_and_decoded_texts_are_those_of_the_library(documents):
    library = SentencePieceProcessor(model_file=tokenizer_file(MODEL))
    given = sorted(((r.doc_id or -1, r.text or "") for r in documents.collect()))
    found = sorted((r.doc_id or -1, r.ids, r.decoded) for r in with_pieces(documents, tokenizer_file(MODEL)).collect())
    assert [(i, library.encode(t), library.decode(library.encode(t))) for i, t in given] == found
    assert unlike_library(documents, tokenizer_file(MODEL)).isEmpty()


def test_no_rows(documents):
    assert with_pieces(documents.limit(0), tokenizer_file(MODEL)).collect() == []


def test_words_met_before_and_after_the_kept_ones_are_full(documents):
    import pyarrow as pa

    encoder = type(piece_encoder(tokenizer_file(MODEL)))(tokenizer_file(MODEL))
    encoder.kept = 5
    for text in ["one two three", "four five six seven", "one two four"]:
        assert encoder.encode(pa.array([text]))[0].tolist() == encoder.library.encode(text)


def test_query_returns_the_digests(spark, odd_dir):
    library = SentencePieceProcessor(model_file=tokenizer_file(MODEL))
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    for row in piece_round_trips(spark, odd_dir).collect():
        ids = library.encode(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
