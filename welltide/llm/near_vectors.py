"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction made of one random direction per block of coordinates (a product code), and
a vector passes the filters it points to most closely. Because a filter's score is a sum over
blocks, all exceeding filters are listed block by block without trying every filter. The best one is
the vector's home. Vectors meet in a filter that is the home of either, and are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from welltide.llm.shared import Scratch, components

SIMILARITY = 0.98
BLOCKS = 4
#: Vectors of one filter that are compared in one piece; more are dealt into pieces.
PIECE = 1024


@cache
def code_words(size: int, per_block: int) -> tuple[np.ndarray, ...]:
    """Random unit directions for each block of coordinates, as columns over all `size` coordinates.

    The blocks are taken after a random rotation, so that no vector is zero in a whole block.
    """
    random = np.random.default_rng(size)
    rotation = np.linalg.qr(random.normal(size=(size, size)))[0]
    words = []
    for block in np.array_split(np.arange(size), min(BLOCKS, size)):
        directions = random.normal(size=(per_block, len(block)))
        directions = np.unique(directions / np.linalg.norm(directions, axis=1, keepdims=True), axis=0)
        words.append(rotation[:, block] @ directions.T)
    return tuple(words)


def margin(size: int, similarity: float) -> float:
    """How far below its best filter's score a vector still passes a filter: four times the usual
    difference between the scores that two vectors at the limit of similarity have in one filter."""
    return 4 * float(np.sqrt((2 - 2 * similarity) / size))


def passed_filters(vectors: np.ndarray, per_block: int, most: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, filter and distance to the row's best score, for every filter at most `most` below it."""
    row = np.arange(len(vectors))
    code, below = np.zeros(len(vectors), np.int64), np.zeros(len(vectors))
    for words in code_words(vectors.shape[1], per_block):
        score = vectors @ words
        lack = score.max(axis=1, keepdims=True) - score
        owner, word = np.nonzero(lack <= most)
        counts = np.bincount(owner, minlength=len(vectors))
        first, repeat = np.cumsum(counts) - counts, counts[row]
        word = word[np.arange(repeat.sum()) - np.repeat(np.cumsum(repeat) - repeat - first[row], repeat)]
        row, code, below = (np.repeat(x, repeat) for x in (row, code, below))
        code, below = code * per_block + word, below + lack[row, word]
        row, code, below = (x[below <= most] for x in (row, code, below))
    return row, code, below


def _units(column: pa.Array) -> np.ndarray:
    """Vectors of equal length, scaled to length one in double precision."""
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _filters(per_block: int, similarity: float):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["size"].to_numpy()
            for size in np.unique(lengths):
                group = batch.filter(pa.array(lengths == size))
                for start in range(0, group.num_rows, 1024):
                    part = group.slice(start, 1024)
                    row, code, below = passed_filters(_units(part["embedding"]), per_block, margin(size, similarity))
                    order = np.lexsort((code, below, row))
                    row, code = row[order], code[order]
                    offsets = np.searchsorted(row, np.arange(part.num_rows + 1))
                    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(code))
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(code[offsets[:-1]]), lists],
                                                     [*part.schema.names, "home", "filters"])
    return emit


def _linked(per_block: int, similarity: float):
    def compare(group: pa.Table) -> pa.Table:
        """Links among the vectors of one filter: for each vector the copies it links to, and the
        smallest vector it reaches here. A pair that meets in both its homes counts in the smaller."""
        ids, part, copies, home = (group[x].to_numpy() for x in ("vec_id", "part", "copies", "home"))
        units, here = _units(group["embedding"].combine_chunks()), group["filter"][0].as_py()
        link = units @ units.T >= similarity
        np.fill_diagonal(link, False)
        if part.min() != part.max():
            link &= part[:, None] != part
        link &= (home == here)[:, None] | (home == here)
        if link.any() and (home != here).any():
            homes, own = np.unique(home, return_inverse=True)
            score, rest = np.zeros((len(ids), len(homes))), homes
            for words in code_words(units.shape[1], per_block)[::-1]:
                score += (units @ words)[:, rest % per_block]
                rest = rest // per_block
            passes = score >= score[np.arange(len(ids)), own][:, None] - margin(units.shape[1], similarity)
            elsewhere = passes[:, own] & (home < here) & (home == here)[:, None]
            link &= ~(elsewhere | elsewhere.T)
        reach = ids
        while True:
            further = np.minimum(reach, np.where(link, reach, np.iinfo(np.int64).max).min(axis=1))
            if (further == reach).all():
                break
            reach = further
        some = link.any(axis=1)
        return pa.table({"vec_id": ids[some], "reach": reach[some], "links": (link @ copies)[some]})
    return compare


def near_vectors(embeddings: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Link vectors of equal label with a cosine of at least `similarity`.

    One row per vector: vec_id, n_links (vectors linked directly), component_id (smallest vec_id
    reachable by links, itself included), kept (vec_id = component_id). Vectors that are null, empty,
    zero or hold null or non-finite components, and those without a label, link with nothing, nor do
    vectors of different lengths. vec_id must be unique.

    Equal vectors are compared as one. A filter that very many different vectors pass is compared
    piece by piece, and only counts and reached vectors leave a task, never pairs.
    """
    scratch = Scratch(embeddings.sparkSession, "near_vectors")
    rows = embeddings.select("vec_id", "label", "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (rows.where(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
              .withColumn("size", F.size("embedding")))
    same = ["label", "size", "print", "print_2"]
    prints = usable.select("vec_id", "label", "size", F.xxhash64("embedding").alias("print"), F.hash("embedding").alias("print_2"))
    firsts = prints.groupBy(*same).agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    members = scratch.written(prints.join(firsts, same).select("vec_id", "first", "copies"))

    # With about twenty filters per vector, few vectors meet by chance at any size of the table.
    per_block = int(np.clip((20 * max(1, members.count())) ** (1 / BLOCKS), 8, 1024))
    kinds = {x.name: x.dataType.simpleString() for x in rows.schema}
    vectors = scratch.written(
        usable.join(members.where("vec_id = first").select("vec_id", "copies"), "vec_id")
        .select("vec_id", "label", "size", "copies", "embedding")
        .mapInArrow(_filters(per_block, similarity),
                    f"vec_id long, label {kinds['label']}, size int, copies long, embedding {kinds['embedding']}, "
                    "home long, filters array<long>"))
    place = ["label", "size", "filter"]
    homes = vectors.select("label", "size", F.col("home").alias("filter")).distinct()
    passing = scratch.written(vectors.select("vec_id", "label", "size", F.explode("filters").alias("filter"))
                              .join(homes, place, "left_semi"))
    pieces = (passing.groupBy(*place).agg(F.count("*").alias("n")).where("n > 1")
              .select(*place, F.ceil(F.col("n") / PIECE).cast("int").alias("pieces")))
    low, high = F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")
    found = scratch.written(
        passing.join(pieces, place)
        .withColumns({"part": F.pmod(F.xxhash64("vec_id"), "pieces").cast("int"),
                      "other": F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))})
        .join(vectors.select("vec_id", "copies", "home", "embedding"), "vec_id")
        .select(*place, low, high, "part", "vec_id", "copies", "home", "embedding")
        .groupBy(*place, "low", "high").applyInArrow(_linked(per_block, similarity), "vec_id long, reach long, links long"))

    reached = components(found.select(F.col("vec_id").alias("a"), F.col("reach").alias("b")), scratch)
    links = found.groupBy(F.col("vec_id").alias("first")).agg(F.sum("links").alias("links"))
    linked = (members.join(links, "first", "left").join(reached, F.col("first") == F.col("node"), "left")
              .select("vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "first").alias("component_id")))
    return scratch.finish(
        rows.select("vec_id").join(linked, "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id")))
