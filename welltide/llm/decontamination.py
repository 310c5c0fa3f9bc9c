"""Documents that contain benchmark items, found with spaced seeds.

A spaced seed is a fixed mask over consecutive words that ignores some positions, so its hash
survives substitutions there. Test and training texts that share a seed hash are laid over each
other at that place, and the words around it decide, tolerating substitutions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from welltide.llm.words import Words, mix, slices, words

MASKS = ("1101100111", "1110010111", "1011101101", "1111111")
REACH = 40
OVERLAP_WORDS = 20
SIMILARITY = 0.8
FILTER_HASHES = 1_000_000
FILTER_BITS = 22


def seed_hashes(found: Words, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the mask's words at every place where the mask fits inside one text, and the places."""
    n = max(0, len(found.hashes) - len(mask) + 1)
    total = np.full(n, hash_seed(mask), np.uint64)
    for k, used in enumerate(mask):
        if used == "1":
            total = total * np.uint64(0x9E3779B97F4A7C15) + found.hashes[k:k + n]
    text = np.searchsorted(found.first, np.arange(n), "right") - 1
    at = np.flatnonzero(np.arange(n) + len(mask) <= found.first[text + 1])
    return mix(total[at]), at


def hash_seed(mask: str) -> int:
    return int(mask, 2) * 2 + 1


def _hits(known: np.ndarray | None):
    """Seed hits of a batch of texts with the words around them; `known` limits them to those hashes."""
    table = None
    if known is not None:
        table = np.zeros(1 << FILTER_BITS, bool)
        table[known & np.uint64((1 << FILTER_BITS) - 1)] = True

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in slices(batch["text"]):
                found = words(data, bounds)
                ids = batch[0].slice(row, len(bounds) - 1)
                for mask in MASKS:
                    key, at = seed_hashes(found, mask)
                    if table is not None:
                        keep = np.flatnonzero(table[key & np.uint64((1 << FILTER_BITS) - 1)])
                        keep = keep[np.isin(key[keep], known)]
                        key, at = key[keep], at[keep]
                    text = np.searchsorted(found.first, at, "right") - 1
                    start = np.maximum(at - REACH, found.first[text])
                    end = np.minimum(at + REACH, found.first[text + 1])
                    around = [found.hashes[s:e].view(np.int64) for s, e in zip(start, end, strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key.view(np.int64)), ids.take(pa.array(text)),
                         pa.array(at - found.first[text], pa.int32()), pa.array(at - start, pa.int32()),
                         pa.array(around, pa.list_(pa.int64())),
                         pa.array(np.diff(found.first)[text], pa.int32())],
                        ["seed", "id", "at", "before", "around", "size"])
    return emit


_HIT = "seed long, id long, at int, before int, around array<long>, size int"


def overlap(a: np.ndarray, at_a: int, b: np.ndarray, at_b: int, similarity: float = SIMILARITY) -> int:
    """Words in the longest stretch through the given places where enough aligned words are equal."""
    low, high = min(at_a, at_b), min(len(a) - at_a, len(b) - at_b)
    equal = a[at_a - low:at_a + high] == b[at_b - low:at_b + high]
    score = np.concatenate([[0.0], np.cumsum(equal - similarity)])
    # The earliest start for an end is the first one whose score is no higher than the end's.
    lowest = np.minimum.accumulate(score[:low + 1])
    first = np.searchsorted(-lowest, -score[low:] - 1e-9)
    return int(np.max(np.where(first <= low, np.arange(low, low + high + 1) - first, 0)))


def _compare(least: int, similarity: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.zeros(batch.num_rows, np.int64)
            for i in range(batch.num_rows):
                a, b = (np.array(batch[x][i].values) for x in ("item_around", "around"))
                size[i] = overlap(a, batch["item_before"][i].as_py(), b, batch["before"][i].as_py(), similarity)
            enough = size >= np.minimum(least, batch["item_size"].to_numpy())
            out = pa.RecordBatch.from_arrays([batch["id"], batch["item_id"], batch["start"], pa.array(size)],
                                             ["doc_id", "item_id", "start", "words"])
            yield out.filter(pa.array(enough))
    return compare


def contaminated(docs: DataFrame, benchmark: DataFrame, overlap_words: int = OVERLAP_WORDS,
                 similarity: float = SIMILARITY) -> DataFrame:
    """Benchmark items found in documents: (doc_id, item_id, start, words), one row per pair.

    start is the word of the document where the item would begin, words how many aligned words the
    overlap spans (at most 40 on either side of a hit). An overlap counts if it spans
    `overlap_words` words, or the whole item if that is shorter, and the share `similarity` of them
    is equal. Clean documents have no row. Null texts and items under seven words match nothing.

    The benchmark's hashes prefilter the corpus inside the scan while there are at most
    FILTER_HASHES of them; a larger benchmark goes straight to the join.
    """
    items = benchmark.select("item_id", "text").mapInArrow(_hits(None), _HIT).select(
        "seed", F.col("id").alias("item_id"), F.col("at").alias("item_at"), F.col("before").alias("item_before"),
        F.col("around").alias("item_around"), F.col("size").alias("item_size"))
    seeds = items.select("seed").distinct().limit(FILTER_HASHES + 1).toArrow()["seed"].to_numpy()
    known = seeds.view(np.uint64) if len(seeds) <= FILTER_HASHES else None
    hits = docs.select("doc_id", "text").mapInArrow(_hits(known), _HIT)
    # Every hit is compared: hits of one alignment can lie in different stretches.
    placed = hits.join(items, "seed").withColumn("start", F.col("at") - F.col("item_at"))
    return (placed.select("id", "item_id", "start", "before", "around", "item_before", "item_around", "item_size")
            .mapInArrow(_compare(overlap_words, similarity), "doc_id long, item_id long, start int, words long")
            .groupBy("doc_id", "item_id").agg(F.min_by("start", F.struct(-F.col("words"), "start")).alias("start"),
                                              F.max("words").alias("words")))
