"""Ranked search against plain counting in SQL, over whole tables and over small made-up rows."""

from __future__ import annotations

import random

import duckdb
import pytest

from tests.frames import differences, duckdb_over
from welltide.llm.jobs import RANKED_SEARCH_SQL as SQL
from welltide.llm.jobs import ranked_search_job
from welltide.llm.search import ranked_search


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_tables(spark, data_root, folder):
    got = ranked_search_job(spark, f"{data_root}/{folder}").toPandas()
    assert len(got) > 100
    assert not differences(got, duckdb_over(f"{data_root}/{folder}").sql(SQL).df())


def small_rows():
    draw = random.Random(5)
    words = ["Pump", "valve", "ÉTÉ", "été", "rod", "7", "well", "gas", "oil", "test", "x" * 50]
    texts = ["-".join(draw.choice(words) for _ in range(draw.choice([0, 1, 3, 20, 300]))) for _ in range(400)]
    docs = [*enumerate(texts * 2), (9000, None), (9001, ""), (9002, "?!"), (9003, "pump " * 40_000)]
    items = [(1, "pump PUMP valve"), (2, "Été 7"), (3, None), (4, ""), (5, "unheard of"), (1, "pump PUMP valve"), (6, "well, oil: gas")]
    return docs, items


@pytest.mark.parametrize("postings", [1 << 20, 100])
def test_ties_copies_and_odd_texts(spark, monkeypatch, postings):
    """Copies tie at every rank; small shards must give the same documents as one large shard."""
    monkeypatch.setattr("welltide.llm.search.SHARD_POSTINGS", postings)
    docs, items = small_rows()
    got = ranked_search(
        spark.createDataFrame([(i, t, 0, 0) for i, t in docs], "doc_id long, text string, rank int, score long").repartition(5),
        spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, terms string")).toPandas()
    con = duckdb.connect()
    con.execute("create table documents(doc_id bigint, text varchar)")
    con.executemany("insert into documents values (?, ?)", docs)
    con.execute("create table benchmark(item_id bigint, text varchar)")
    con.executemany("insert into benchmark values (?, ?)", list(dict.fromkeys(items)))
    assert not differences(got, con.sql(SQL).df())


def test_blocks_of_items_and_empty_tables(spark, monkeypatch):
    docs, items = small_rows()
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame(items, "item_id long, text string")
    whole = sorted(ranked_search(docs, items, 3).collect())
    monkeypatch.setattr("welltide.llm.search.BLOCK_CHARS", 16)
    assert sorted(ranked_search(docs, items, 3).collect()) == whole
    assert ranked_search(docs.limit(0), items).count() == 0
    assert ranked_search(docs, items.limit(0)).count() == 0
