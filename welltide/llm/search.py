"""Ranked lexical search: the best documents for every item of a query set, with exact scores.

One pass over the texts writes posting lists for the terms of the queries. Documents are then
searched in shards. In a shard every posting list carries a sparse table of range maxima, so the
highest impact that a term has between two documents is two lookups away, and the sum over a query's
terms bounds the score of every document in that interval. The search always opens the intervals of
the highest bounds: it scores the document where the interval's largest impact lies and splits the
interval there, until no interval can hold a better document than the best ones found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from welltide.llm.shared import Scratch
from welltide.llm.words import slices

#: Query texts handled in one pass over the documents, in characters: their terms are sent to every task.
BLOCK_CHARS = 1 << 22
#: Postings searched at a time, which bounds a task's memory.
SHARD_POSTINGS = 1 << 20
#: Intervals opened at a time.
OPENED = 32
_TERM_BYTE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_SMALL = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_DOC_BITS = 24
_DOC_MASK = (1 << _DOC_BITS) - 1

INDEX = ("docs binary, sizes binary, terms binary, counts binary, doc binary, tf binary, "
         "n_docs long, n_terms long, n_postings long")


def terms_of(data: np.ndarray, bounds: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All terms of texts given as bytes and offsets, and the number of terms of each text.

    A term is a run of ASCII letters, digits and characters beyond ASCII; only A to Z are made small.
    """
    inside = _TERM_BYTE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    begins[edges] = inside[edges]
    counts = np.diff(np.searchsorted(np.flatnonzero(begins), bounds))
    letters = _SMALL[data[inside]]
    offsets = np.append(np.flatnonzero(begins[inside]), len(letters)).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(letters)]), counts


def _index(vocabulary: pa.Array):
    """Posting lists of the vocabulary's terms, one row per few megabytes of text."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for row, data, bounds in slices(batch["text"], 1 << 23):
                words, sizes = terms_of(data, bounds)
                term = pc.fill_null(pc.index_in(words, value_set=vocabulary), -1).to_numpy()
                doc = np.repeat(np.arange(len(sizes)), sizes)
                known = term >= 0
                keys = np.sort(term[known].astype(np.int64) * len(sizes) + doc[known])
                first = np.flatnonzero(np.diff(keys, prepend=-1))
                terms, docs = np.divmod(keys[first], len(sizes))
                used, counts = np.unique(terms, return_counts=True)
                found, docs = np.unique(docs, return_inverse=True)
                columns = [ids[row + found].astype(np.int64), sizes[found].astype(np.int64), used.astype(np.int32),
                           counts.astype(np.int32), docs.astype(np.int32), np.diff(first, append=len(keys)).astype(np.int32)]
                totals = [(sizes > 0).sum(), sizes.sum(), len(first)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x.tobytes()], pa.binary()) for x in columns] + [pa.array([int(x)]) for x in totals],
                    [c.split()[0] for c in INDEX.split(", ")])
    return index


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per term, added up over one task's posting lists."""
    total = np.zeros(0, np.int64)
    for batch in batches:
        for terms, counts in zip(batch["terms"], batch["counts"], strict=True):
            terms, counts = (np.frombuffer(x.as_py(), np.int32) for x in (terms, counts))
            if len(terms):
                total = np.pad(total, (0, max(0, terms[-1] + 1 - len(total))))
                total[terms] += counts
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["term", "df"])


class Corpus(NamedTuple):
    """Counts over all documents: those with a term, all terms, and the weight of every query term."""

    documents: int
    terms: int
    weights: np.ndarray


def term_weights(documents: int, df: np.ndarray) -> np.ndarray:
    """Weight of terms that `df` of the documents hold, in thousandths."""
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * x + 1))) for x in df.tolist()], np.int64)


class Shard:
    """Posting lists of some documents, with the impacts' range maxima."""

    def __init__(self, blocks: list[dict[str, np.ndarray]], corpus: Corpus) -> None:
        ids = np.concatenate([b["docs"] for b in blocks])
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order]
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        sizes = np.concatenate([b["sizes"] for b in blocks])
        before = np.cumsum([0] + [len(b["docs"]) for b in blocks])
        doc = np.concatenate([b["doc"] + start for b, start in zip(blocks, before, strict=False)])
        term = np.concatenate([np.repeat(b["terms"], b["counts"]) for b in blocks]).astype(np.int64)
        tf = np.concatenate([b["tf"] for b in blocks]).astype(np.int64)
        length = 75 + 25 * sizes[doc] * corpus.documents // max(corpus.terms, 1)
        impact = corpus.weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * length))
        keys = term * len(ids) + place[doc]
        order = np.argsort(keys)
        self.keys = keys[order]
        # An impact and its document in one number: the larger impact wins, then the earlier document.
        levels = [impact[order] << _DOC_BITS | (_DOC_MASK - self.keys % len(ids))]
        longest = int(np.bincount(term).max()) if len(term) else 0
        while 2 << len(levels) - 1 <= longest:
            last, step = levels[-1], 1 << len(levels) - 1
            levels.append(np.maximum(last, np.append(last[step:], np.zeros(step, np.int64))))
        self.maxima = np.concatenate(levels)

    def highest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The largest entry of each range of postings, 0 where the range is empty."""
        size = high - low
        level = np.frexp(np.maximum(size, 1))[1].astype(np.int64) - 1
        row = level * len(self.keys)
        found = np.maximum(self.maxima[row + np.minimum(low, len(self.keys) - 1)], self.maxima[row + np.maximum(high - (1 << level), 0)])
        return np.where(size > 0, found, 0)

    def search(self, terms: np.ndarray, repeats: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and places of the `most` best documents for a query, best first, ties by place."""
        docs = len(self.ids)
        low = np.searchsorted(self.keys, terms * docs)[:, None]
        high = np.searchsorted(self.keys, (terms + 1) * docs)[:, None]
        held = (high > low)[:, 0]
        keys, repeats, low, high = (terms * docs)[held, None], repeats[held, None], low[held], high[held]
        left = np.zeros(1, np.int64)
        best, best_at = np.zeros(0, np.int64), np.zeros(0, np.int64)
        waiting = []
        while True:
            if len(left) and len(keys):
                top = self.highest(low, high)
                part = repeats * (top >> _DOC_BITS)
                bound = part.sum(0)
                split = _DOC_MASK - (top[part.argmax(0), np.arange(len(left))] & _DOC_MASK)
                waiting.append((bound, left, split, low, high))
            if not waiting:
                return best, best_at
            bound, left, split = (np.concatenate([w[k] for w in waiting]) for k in range(3))
            low, high = (np.concatenate([w[k] for w in waiting], axis=1) for k in (3, 4))
            worst, worst_at = (best[-1], best_at[-1]) if len(best) == most else (0, 0)
            useful = (bound > worst) | ((bound == worst) & (left < worst_at))
            order = np.flatnonzero(useful)
            if not len(order):
                return best, best_at
            order = order[np.lexsort((left[order], -bound[order]))]
            now, later = order[:OPENED], order[OPENED:]
            waiting = [(bound[later], left[later], split[later], low[:, later], high[:, later])]
            left, split, low, high = left[now], split[now], low[:, now], high[:, now]
            at = np.searchsorted(self.keys, keys + split)
            inside = np.minimum(at, len(self.keys) - 1)
            has = self.keys[inside] == keys + split
            score = (repeats * np.where(has, self.maxima[inside] >> _DOC_BITS, 0)).sum(0)
            best, best_at = np.concatenate([best, score]), np.concatenate([best_at, split])
            order = np.lexsort((best_at, -best))[:most]
            best, best_at = best[order], best_at[order]
            left = np.concatenate([left, split + 1])
            low, high = np.concatenate([low, at + has], axis=1), np.concatenate([at, high], axis=1)


class Query(NamedTuple):
    item_id: int
    terms: np.ndarray
    repeats: np.ndarray


def _search(queries: list[Query], corpus: Corpus, most: int):
    """The best documents of every query among a task's documents, shard by shard."""
    kinds = {"docs": np.int64, "sizes": np.int64, "terms": np.int32, "counts": np.int32, "doc": np.int32, "tf": np.int32}

    def found(blocks: list[dict[str, np.ndarray]]) -> pa.RecordBatch:
        shard = Shard(blocks, corpus)
        hits = [shard.search(q.terms, q.repeats, most) for q in queries]
        counts = [len(scores) for scores, _ in hits]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.array([q.item_id for q in queries]), counts)),
             pa.array(shard.ids[np.concatenate([at for _, at in hits])]), pa.array(np.concatenate([scores for scores, _ in hits]))],
            ["item_id", "doc_id", "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, held = [], 0
        for batch in batches:
            for row in range(len(batch)):
                blocks.append({c: np.frombuffer(batch[c][row].as_py(), kind) for c, kind in kinds.items()})
                held += len(blocks[-1]["doc"])
                if held >= SHARD_POSTINGS:
                    yield found(blocks)
                    blocks, held = [], 0
        if held:
            yield found(blocks)
    return search


def ranked_search(docs: DataFrame, items: DataFrame, most: int = 20) -> DataFrame:
    """The `most` best documents for every item: item_id, rank (from 1), doc_id, score.

    The score sums, over an item's terms with repeats, the term's weight times a share that grows
    with its occurrences in the document and shrinks with the document's length. Equal scores rank by
    doc_id; documents without any of the terms are left out. Null and empty texts have no terms, as
    documents and as items; equal item rows count once; an item_id with several texts has all their
    terms. Rows without an id and other columns are ignored. An empty table gives an empty result.

    Items are handled in blocks of about four million characters, each with its own pass over the
    documents, so what is sent to the tasks stays bounded however many items there are.
    """
    scratch = Scratch(docs.sparkSession, "ranked_search")
    items = items.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null").distinct()
    blocks = math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / BLOCK_CHARS)
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    results = [_search_block(docs, items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block), most, scratch)
               for block in range(blocks)]
    result = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for part in results:
        result = result.unionByName(part)
    return scratch.finish(result)


def _search_block(docs: DataFrame, items: DataFrame, most: int, scratch: Scratch) -> DataFrame:
    rows = items.groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_list("text")), " ").alias("text")).toArrow()
    texts = rows["text"].combine_chunks()
    _, data, bounds = next(slices(texts, 1 << 40), (0, np.zeros(0, np.uint8), np.zeros(1, np.int64)))
    words, sizes = terms_of(data, bounds)
    coded = words.dictionary_encode()
    per_item = np.split(coded.indices.to_numpy(), np.cumsum(sizes)[:-1])
    queries = [Query(i, *(x.astype(np.int64) for x in np.unique(terms, return_counts=True)))
               for i, terms in zip(rows["item_id"].to_pylist(), per_item, strict=True)]
    index = scratch.written(docs.mapInArrow(_index(coded.dictionary), INDEX))
    totals = index.agg(F.sum("n_docs"), F.sum("n_terms"), F.sum("n_postings")).first()
    df = np.zeros(len(coded.dictionary), np.int64)
    for term, count in index.mapInArrow(_frequencies, "term long, df long").groupBy("term").agg(F.sum("df")).collect():
        df[term] = count
    corpus = Corpus(totals[0] or 0, totals[1] or 0, term_weights(totals[0] or 0, df))
    shards = max(1, math.ceil((totals[2] or 0) / SHARD_POSTINGS))
    found = index.repartition(shards).mapInArrow(_search(queries, corpus, most), "item_id long, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return scratch.written(ranked.select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score"))
