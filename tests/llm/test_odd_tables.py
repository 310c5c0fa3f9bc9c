"""Empty tables and extreme texts. All texts are made up for the test."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

from welltide.llm.languages import predict_languages, train_languages
from welltide.llm.packing import ANY_SHAPE, pack_documents
from welltide.llm.quality import score_quality, train_quality


def test_a_million_blanks_are_packed(spark):
    text = "a" + " " * 1_000_000 + "b <|endoftext|>"
    docs = spark.createDataFrame([(1, text), (2, "short")], "doc_id long, text string").coalesce(1)
    pieces = sorted((r.start, r.ids) for r in pack_documents(docs).where("doc_id = 1").collect())
    got = np.frombuffer(b"".join(bytes(ids) for _, ids in pieces), "<u4").tolist()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], ANY_SHAPE))
    assert got == [*library.encode(text, add_special_tokens=False).ids, 1]


def test_models_of_empty_tables(spark):
    """Without labels no language is known and every text is as likely good as bad."""
    docs = spark.createDataFrame([(1, "some text", None), (2, None, None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    chain, (net, names) = train_quality(docs, labels), train_languages(docs)
    assert {tuple(r) for r in score_quality(docs, chain).collect()} == {(1, 0.5), (2, 0.5)}
    assert {tuple(r) for r in predict_languages(docs, net, names).collect()} == {(1, "und", 0.0), (2, "und", 0.0)}
    assert score_quality(docs.limit(0), chain).count() == predict_languages(docs.limit(0), net, names).count() == 0
