"""Subword ids against the SentencePiece library, and exact round trips. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from welltide.llm.jobs import pieces_job
from welltide.llm.pieces import MODEL, decode_pieces, encode_pieces, read_model

LETTERS = "abcdethe  ▁'\n\t.,=-_éß漢字的是不😀½\x00\x010123"
ODD = [None, "", " ", "  two  blanks ", "=" * 1000, " " * 20_000, "ab" * 3000, "x" * 300 + " y", "<s>no mark</s>", "é"]


@pytest.fixture(scope="module")
def library():
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL))


@pytest.fixture(scope="module")
def pieces():
    return read_model()


def encoded(pieces, texts):
    ids, ends = pieces.encode(pa.array(texts, pa.string()))
    return [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:], strict=True)]


def test_ids_equal_the_library(library, pieces):
    draw = random.Random(3)
    texts = ODD + ["".join(draw.choice(LETTERS) for _ in range(draw.randint(0, 60))) for _ in range(3000)]
    assert encoded(pieces, texts) == [library.encode(x or "") for x in texts]


def test_long_texts_are_cut_without_a_trace(library, pieces, monkeypatch):
    monkeypatch.setattr("welltide.llm.pieces.STEP", 50)
    texts = ["the thermal theatre, " * 40, "", "unbroken" * 30, "漢字 的" * 25]
    assert encoded(pieces, texts) == [library.encode(x) for x in texts]


def test_any_ids_decode_like_the_library(spark, library):
    draw = random.Random(4)
    rows = [(i, [draw.randrange(3, 259) if draw.random() < 0.5 else draw.randrange(32_000) for _ in range(draw.randint(0, 9))])
            for i in range(2000)]
    got = decode_pieces(spark.createDataFrame([*rows, (-1, None)], "doc_id long, ids array<int>")).collect()
    assert {r.doc_id: r.text for r in got} == {i: library.decode(ids) for i, ids in rows} | {-1: ""}


def test_odd_rows_and_clashing_columns(spark, library):
    docs = spark.createDataFrame([(i, x, 1, "y") for i, x in enumerate(ODD)] * 2, "doc_id long, text string, ids long, start string")
    rows = decode_pieces(encode_pieces(docs)).collect()
    assert len(rows) == 2 * len(ODD)
    assert all(r.ids == library.encode(ODD[r.doc_id] or "") and r.text == (ODD[r.doc_id] or "") for r in rows)
    assert encode_pieces(docs.limit(0)).count() == 0


def test_checksums_of_the_whole_table(spark, sf_small, library):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()}
    rows = pieces_job(spark, sf_small).where(F.col("n_tokens") >= 0).collect()
    want = {i: library.encode(text) for i, text in docs.items()}
    assert {(r.doc_id, r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in rows} == {
        (i, len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids))) for i, ids in want.items()}
