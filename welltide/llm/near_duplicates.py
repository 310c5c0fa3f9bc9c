"""Near-duplicate documents by probability Jaccard of weighted five-word shingles.

A shingle's weight is how often the document repeats it. Each shingle sends a Poisson process of
arrivals, at a rate equal to its weight, to the registers of its document's signature; a register
keeps its earliest arrival, and a shingle stops sending once it is later than every register. Two
documents agree in a register with a probability equal to their probability Jaccard similarity.
Bands of registers name candidates, and an exact comparison of the texts decides. Documents that no
band brings together are found by the shingles with which their texts open in one order for all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from welltide.llm.shared import Scratch, components
from welltide.llm.words import mix, shingles, slices, words

SIMILARITY = 0.8
REGISTERS = 80
BAND = 4
#: In a bucket of up to so many documents all are compared; larger ones are dealt into blocks.
SMALL_BUCKET = 8
BLOCK = 1024
#: Share of a text that it must have in common with others at its opening to be compared outside bands.
OPENING = 0.05


def weighted(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: owner, fingerprint and number of repeats."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    _, at, repeats = np.unique(hashes ^ mix(owner.astype(np.uint64)), return_index=True, return_counts=True)
    return owner[at], hashes[at], repeats.astype(np.float64)


def signatures(hashes: np.ndarray, first: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """The shingle that arrives first in each register, one row per text that has shingles."""
    owner, element, weight = weighted(hashes, first)
    texts = len(first) - 1
    earliest = np.full(texts * registers, np.inf)
    winner = np.zeros(texts * registers, np.uint64)
    alone = np.bincount(owner, minlength=texts) == 1
    single = alone[owner]
    winner.reshape(texts, registers)[owner[single]] = element[single][:, None]
    owner, element, weight = owner[~single], element[~single], weight[~single]
    clock, sent, step = np.zeros(len(owner)), 0, 1
    while len(owner):
        number = np.arange(sent, sent + step, dtype=np.uint64)
        draw = mix(element[:, None] + (number + np.uint64(1)) * np.uint64(0xD1B54A32D192ED03))
        wait = -np.log1p((draw >> np.uint64(11)) * -2.0 ** -53) / weight[:, None]
        times = clock[:, None] + np.cumsum(wait, axis=1)
        register = ((draw & np.uint64(2047)) * np.uint64(registers) >> np.uint64(11)).astype(np.int64)
        slot, flat = (owner[:, None] * registers + register).ravel(), times.ravel()
        np.minimum.at(earliest, slot, flat)
        won = earliest[slot] == flat
        winner[slot[won]] = np.repeat(element, step)[won]
        clock = times[:, -1]
        going = clock < earliest.reshape(texts, registers).max(axis=1)[owner]
        owner, element, weight, clock = owner[going], element[going], weight[going], clock[going]
        sent += step
        step = min(2 * step, 32)
    return winner.reshape(texts, registers)


def openings(hashes: np.ndarray, first: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The first distinct shingles of each text, in one order for all texts, and each text's first of them.

    Two similar texts share at least `least` of either one. So what they share of the smallest shingles
    makes up a share of OPENING before 1 - least + OPENING of either text is over, and lies in both
    openings. A shingle's upper 40 bits are followed by 24 bits with its repeats.
    """
    counts = np.diff(first)
    owner = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    found, repeats = np.unique(owner << np.uint64(40) | hashes >> np.uint64(24), return_counts=True)
    text = (found >> np.uint64(40)).astype(np.int64)
    before = np.cumsum(repeats) - repeats - first[text]
    taken = before <= (1 - least + OPENING) * counts[text]
    values = found[taken] << np.uint64(24) | np.minimum(repeats[taken], (1 << 24) - 1).astype(np.uint64)
    return values, np.searchsorted(text[taken], np.arange(len(first)))


def _marks(least: float):
    """Band keys, opening and number of shingles of each text."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in slices(batch["text"]):
                hashes, first = shingles(words(data, bounds))
                opening, start = openings(hashes, first, least)
                part = batch.slice(row, len(bounds) - 1)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["copy"], part["size"], _band_keys(hashes, first), pa.array(np.diff(first)),
                     pa.ListArray.from_arrays(pa.array(start, pa.int32()), pa.array(opening.view(np.int64)))],
                    ["doc_id", "copy", "size", "bands", "shingles", "opening"])
    return emit


def _band_keys(hashes: np.ndarray, first: np.ndarray) -> pa.ListArray:
    """A key for every band of each text's signature; texts without shingles have none."""
    marks = signatures(hashes, first).reshape(len(first) - 1, -1, BAND)
    keys = np.broadcast_to(np.arange(marks.shape[1], dtype=np.uint64), marks.shape[:2])
    for k in range(BAND):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + marks[:, :, k])
    full = np.diff(first) > 0
    offsets = np.concatenate([[0], np.cumsum(np.where(full, keys.shape[1], 0))])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys[full].ravel().view(np.int64)))


def probability_jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Exact probability Jaccard similarity of two sorted lists of shingles, repeats being weights."""
    if not len(a) or not len(b):
        return 0.0
    everything = np.sort(np.concatenate([a, b]))
    common = int(np.count_nonzero(everything[1:] == everything[:-1]))
    if not common:
        return 0.0
    if (a[1:] != a[:-1]).all() and (b[1:] != b[:-1]).all():
        return common / (len(everything) - common)
    (ea, wa), (eb, wb) = (np.unique(x, return_counts=True) for x in (a, b))
    _, ia, ib = np.intersect1d(ea, eb, assume_unique=True, return_indices=True)
    x, y = wa[ia].astype(float), wb[ib].astype(float)
    order = np.argsort(-x / y)
    x, y = x[order], y[order]
    # For a shingle d, the larger of the two relative weights of each shingle, summed: those at
    # least as heavy in a as d is count by a's weight, the others by b's.
    in_a = len(a) - x.sum() + np.cumsum(x)
    in_b = len(b) - np.cumsum(y)
    return float(np.sum(1 / (in_a / x + in_b / y)))


def _shingle_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, bounds in slices(batch["text"]):
            hashes, first = shingles(words(data, bounds))
            short = (hashes >> np.uint64(32)).astype(np.uint32)
            lists = [np.sort(short[s:e]).tobytes() for s, e in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(row, len(lists)), pa.array(lists, pa.binary())], ["doc_id", "shingles"])


def _similar(least: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = [probability_jaccard(np.frombuffer(a.as_buffer(), np.uint32),
                                         np.frombuffer(b.as_buffer(), np.uint32)) >= least
                     for a, b in zip(batch["shingles_a"], batch["shingles_b"], strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))
    return compare


def _compare_pairs(pairs: DataFrame, lists: DataFrame, least: float) -> DataFrame:
    return (pairs.join(lists.toDF("a", "shingles_a"), "a").join(lists.toDF("b", "shingles_b"), "b")
            .select("a", "b", "shingles_a", "shingles_b").mapInArrow(_similar(least), "a long, b long"))


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every distinct shingle of each document, with its repeats and the number of all its shingles."""
    for batch in batches:
        for start in range(0, batch.num_rows, 64):
            part = batch.slice(start, 64)
            own = [np.unique(np.frombuffer(x.as_buffer(), np.uint32), return_counts=True) for x in part["shingles"]]
            text = np.repeat(np.arange(len(own)), [len(x) for x, _ in own])
            repeats = np.concatenate([n for _, n in own])
            size = np.bincount(text, repeats, len(own))[text]
            yield pa.RecordBatch.from_arrays(
                [part["b"].take(pa.array(text)), part["class"].take(pa.array(text)), pa.array(size.astype(np.int32)),
                 pa.array(np.concatenate([x for x, _ in own]).view(np.int32)), pa.array(repeats.astype(np.int32))],
                ["b", "class", "size", "shingle", "repeats"])


def _rare_meetings(members: DataFrame, lists: DataFrame, least: float) -> DataFrame:
    """Where members (b, class) may be similar to a member of another class: (shingle, b, class).

    What two similar documents share makes up at least `least` of either one. Going from a document's
    rarest shingle to its most common one, the first that both have therefore comes while that share
    is still ahead, in both. Documents that meet no other class in such a shingle have no partner.
    Texts around one common passage differ in their rare shingles and so drop out, at a cost in
    proportion to their length.
    """
    shares = (members.join(lists.toDF("b", "shingles"), "b")
              .mapInArrow(_repeats, "b long, class long, size int, shingle int, repeats int"))
    holders = shares.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    common_first = (Window.partitionBy("b").orderBy(F.desc("holders"), F.desc("shingle"))
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rare = (shares.join(holders, "shingle").withColumn("ahead", F.sum("repeats").over(common_first))
            .where(F.col("ahead") >= F.col("size") * least - 1e-6).select("shingle", "b", "class"))
    meeting = rare.groupBy("shingle").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    return rare.join(meeting, "shingle", "left_semi")


def _strangers(marked: DataFrame, classes: DataFrame, least: float) -> DataFrame:
    """Documents (b, class) whose openings have enough in common with other classes to be similar to one."""
    shingle = Window.partitionBy(F.shiftrightunsigned("mark", 24))
    return (marked.join(classes, F.col("doc_id") == F.col("b")).select("b", "class", F.explode("opening").alias("mark"))
            .withColumns({"low": F.min("class").over(shingle), "high": F.max("class").over(shingle)}).where("low < high")
            .groupBy("b", "class").agg(F.sum(F.col("mark").bitwiseAND((1 << 24) - 1)).alias("common"))
            .join(marked.select(F.col("doc_id").alias("b"), F.col("shingles").alias("all")), "b")
            .where(F.col("common") >= F.col("all") * OPENING - 1e-6).select("b", "class"))


def _pairs_without_bucket(rare: DataFrame, marked: DataFrame) -> DataFrame:
    """Pairs of documents of different classes that meet in a rare shingle, but in no bucket."""
    one = rare.join(marked.select(F.col("doc_id").alias("b"), "bands"), "b").select("shingle", "b", "class", "bands")
    other = one.toDF("shingle", "c", "class_c", "bands_c")
    return (one.join(other, (one.shingle == other.shingle) & F.expr("b < c and class <> class_c and not arrays_overlap(bands, bands_c)"))
            .select(F.col("b").alias("a"), F.col("c").alias("b")).distinct())


def _similar_in_block(least: float):
    def compare(group: pa.Table) -> pa.Table:
        """Pairs from two blocks of one bucket, or within one, unless an earlier band has them too."""
        ids, part, classes = (group[x].to_numpy() for x in ("b", "part", "class"))
        bands = group["bands"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        lists = [np.frombuffer(x.as_buffer(), np.uint32) for x in group["shingles"]]
        band = int(np.argmax(bands[0] == group["bucket"][0].as_py()))
        across, out = part.min() != part.max(), []
        for i in range(len(ids)):
            common = bands[i + 1:] == bands[i]
            rest = (classes[i + 1:] != classes[i]) & (common.argmax(axis=1) == band)
            if across:
                rest &= part[i + 1:] != part[i]
            out += [(ids[i], ids[j]) for j in np.flatnonzero(rest) + i + 1 if probability_jaccard(lists[i], lists[j]) >= least]
        a, b = np.array(out, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})
    return compare


def _compare_blocks(members: DataFrame, lists: DataFrame, marked: DataFrame, least: float) -> DataFrame:
    """Compare documents of large buckets (bucket, b, class, n) block by block: no task holds more
    than two blocks, and no list of pairs is made."""
    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    low, high = F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")
    return (members.withColumns({"part": F.pmod(F.xxhash64("b"), parts).cast("int"),
                                 "other": F.explode(F.sequence(F.lit(0), parts - 1))})
            .join(lists.toDF("b", "shingles"), "b").join(marked.select(F.col("doc_id").alias("b"), "bands"), "b")
            .select("bucket", low, high, "part", "b", "class", "bands", "shingles")
            .groupBy("bucket", "low", "high").applyInArrow(_similar_in_block(least), "a long, b long"))


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Group near-duplicate documents: (doc_id, class_id, kept), one row per document.

    class_id is the smallest doc_id that a chain of similar documents reaches; kept marks that
    document. Null text counts as empty. Equal texts are always one class; texts under five words
    have no shingles and match only equal texts. Other columns of `docs` play no part.

    In each band's bucket every document is first compared with one leader only: the document that
    shares buckets with the most others, as the source of many edited copies does. Then documents
    that share a bucket but not yet a class are compared with each other, if they have a rare shingle
    in common with another class.
    At a similarity of 0.8 two texts share eight of the twenty buckets on average, and none with a
    chance of 0.00003. To find these too, documents that have much of their opening in common with
    other classes are also compared with those that they share a rare shingle, but no bucket with.
    """
    scratch = Scratch(docs.sparkSession, "near_duplicates")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    marked = scratch.written(
        docs.select("doc_id", F.xxhash64("text").alias("copy"),
                    (F.octet_length("text") * F.lit(1 << 32) + F.hash("text")).alias("size"), "text")
        .mapInArrow(_marks(similarity), "doc_id long, copy long, size long, bands array<long>, shingles long, opening array<long>"))
    first = marked.groupBy("copy", "size").agg(F.min("doc_id").alias("original"))
    copies = scratch.written(marked.select("doc_id", "copy", "size").join(first, ["copy", "size"]).select("doc_id", "original"))
    originals = copies.where("doc_id = original").select("doc_id")
    buckets = marked.select("doc_id", F.explode("bands").alias("bucket")).join(originals, "doc_id", "left_semi")
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = scratch.written(buckets.join(shared, "bucket"))
    # Written, so that its size is known: while it is small, the texts are filtered without a shuffle.
    company = scratch.written(members.groupBy("doc_id").agg(F.sum("n").alias("company")))
    leaders = members.join(company, "doc_id").groupBy("bucket").agg(
        F.min_by("doc_id", F.struct(-F.col("company"), "doc_id")).alias("a"))
    members = scratch.written(members.join(leaders, "bucket").select("bucket", "a", F.col("doc_id").alias("b"), "n"))
    lists = scratch.written(docs.join(company.select("doc_id"), "doc_id", "left_semi")
                            .mapInArrow(_shingle_lists, "doc_id long, shingles binary"))
    led = members.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = scratch.written(_compare_pairs(led, lists, similarity))

    classes = components(links, scratch)
    placed = scratch.written(members.where("n > 2").join(classes, F.col("b") == F.col("node"), "left")
                             .select("bucket", "a", "b", "n", F.coalesce("component", "b").alias("class")))
    mixed = placed.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high"))
    apart = placed.where("a <> b").join(mixed.where("low < high").select("bucket"), "bucket").select("bucket", "b", "class")
    partners = _rare_meetings(apart.select("b", "class").distinct(), lists, similarity).select("b").distinct()
    apart = scratch.written(apart.join(partners, "b", "left_semi"))
    apart = apart.join(apart.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "bucket")
    small = apart.where(F.col("n") <= SMALL_BUCKET).select("bucket", "b", "class")
    other = small.toDF("bucket", "c", "class_c")
    rest = (small.join(other, "bucket").where("b < c and class <> class_c")
            .select(F.col("b").alias("a"), F.col("c").alias("b")).distinct())
    links = (links.unionByName(_compare_pairs(rest, lists, similarity))
             .unionByName(_compare_blocks(apart.where(F.col("n") > SMALL_BUCKET), lists, marked, similarity)))

    placed = (originals.join(classes, F.col("doc_id") == F.col("node"), "left")
              .select(F.col("doc_id").alias("b"), F.coalesce("component", "doc_id").alias("class")))
    strangers = scratch.written(_strangers(marked, placed, similarity))
    lists = scratch.written(docs.join(strangers.select(F.col("b").alias("doc_id")), "doc_id", "left_semi")
                            .mapInArrow(_shingle_lists, "doc_id long, shingles binary"))
    missed = scratch.written(_pairs_without_bucket(_rare_meetings(strangers, lists, similarity), marked))
    links = links.unionByName(_compare_pairs(missed, lists, similarity))

    classes = components(links, scratch)
    return scratch.finish(
        copies.join(classes, F.col("original") == F.col("node"), "left")
        .select("doc_id", F.coalesce("component", "original").alias("class_id"))
        .withColumn("kept", F.col("doc_id") == F.col("class_id")))
