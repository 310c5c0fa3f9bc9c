"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad, judged by its own features, its neighbours' and the state of the line
before. Forward and backward sums give each line's probability of being good; weighted by line
length they make the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from welltide.llm.words import mix, shingles, slices, words

TRAIN_DOCUMENTS = 4000
GOOD_AT = 0.3
#: Kinds of bytes whose share of a line is a feature; the rest are small letters.
KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b".,;:'\"-()", b"!?", b"#$%&*+<=>@[\\]^_`{|}~/",
         bytes(range(128, 256)))


class Lines(NamedTuple):
    """Lines of several texts in order; text i owns lines first[i] to first[i + 1]."""

    features: np.ndarray
    sizes: np.ndarray
    first: np.ndarray


class Chain(NamedTuple):
    """Weights of the features (log odds of good), of state changes [from, to], and feature scales."""

    weights: np.ndarray
    moves: np.ndarray
    mean: np.ndarray
    spread: np.ndarray


def _repeats(keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Whether each key appeared earlier in the same text."""
    seen = np.ones(len(keys), bool)
    seen[np.unique(keys ^ mix(owner.astype(np.uint64)), return_index=True)[1]] = False
    return seen


def line_features(data: np.ndarray, bounds: np.ndarray) -> Lines:
    """Features of every line; an empty text is one empty line."""
    breaks = np.flatnonzero(data == 10)
    text = np.searchsorted(bounds, breaks, "right") - 1
    starts = np.sort(np.concatenate([bounds[:-1], breaks + 1]), kind="stable")
    first = np.concatenate([[0], np.cumsum(1 + np.bincount(text, minlength=len(bounds) - 1))])
    ends = np.append(starts[1:], bounds[-1])
    ends[np.setdiff1d(np.arange(len(starts)), first[1:] - 1)] -= 1
    sizes = ends - starts
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    some = np.maximum(sizes, 1)

    def share(marks: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(marks, dtype=np.int32)])
        return (sums[ends] - sums[starts]) / some

    columns = [np.log1p(sizes), sizes == 0]
    for kind in KINDS:
        table = np.zeros(256, bool)
        table[list(kind)] = True
        columns.append(share(table[data]))
    found = words(data, bounds)
    line = np.searchsorted(starts, found.starts, "right") - 1
    count = np.maximum(np.bincount(line, minlength=len(starts)), 1)
    runs, run_first = shingles(found, 3)
    run_owner = np.repeat(np.arange(len(first) - 1), np.diff(run_first))
    at = np.arange(len(runs)) + (found.first[:-1] - run_first[:-1])[run_owner]
    again = _repeats(runs, run_owner)
    columns += [sizes / count / 10, np.bincount(line[at], again, minlength=len(starts)) / count]
    own = np.stack(columns, axis=1).astype(np.float64)
    inner = owner[1:] == owner[:-1]
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:][inner], after[:-1][inner] = own[:-1][inner], own[1:][inner]
    share_again = np.bincount(run_owner, again, minlength=len(first) - 1) / np.maximum(np.diff(run_first), 1)
    return Lines(np.column_stack([own, before, after, share_again[owner], np.ones(len(own))]), sizes, first)


def _after(odds: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Log odds of the next state, from those of this one, by the moves [from, to]."""
    return np.logaddexp(odds + moves[1, 1], moves[0, 1]) - np.logaddexp(odds + moves[1, 0], moves[0, 0])


def marginals(own: np.ndarray, first: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log odds of good for every line, and those that the lines before and after it bring."""
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    head, length = first[:-1][order], length[order]
    ahead, behind = np.zeros(len(own)), np.zeros(len(own))
    for t in range(1, int(length.max(initial=0))):
        n = int(np.searchsorted(-length, -t, "left"))
        here, there = head[:n] + t, head[:n] + length[:n] - 1 - t
        ahead[here] = _after(ahead[here - 1] + own[here - 1], moves)
        behind[there] = _after(behind[there + 1] + own[there + 1], moves.T)
    return own + ahead + behind, ahead, behind


def train(lines: Lines, good: np.ndarray, passes: int = 250, rate: float = 0.05, shrink: float = 1e-3) -> Chain:
    """Fit the chain by gradient ascent on the likelihood that all lines share their text's label."""
    mean, spread = lines.features.mean(axis=0), lines.features.std(axis=0) + 1e-6
    mean[-1], spread[-1] = 0, 1
    x = (lines.features - mean) / spread
    length = np.diff(lines.first)
    y = np.repeat(good.astype(float), length)
    share = np.repeat(1 / length / len(length), length)
    inner = np.setdiff1d(np.arange(1, len(x)), lines.first)
    values = np.zeros(x.shape[1] + 4)
    slope, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, passes + 1):
        own, moves = x @ values[:-4], values[-4:].reshape(2, 2)
        odds, ahead, behind = marginals(own, lines.first, moves)
        left, right = (ahead + own)[inner - 1], (own + behind)[inner]
        pair = np.stack([moves[i, j] + i * left + j * right for i in (0, 1) for j in (0, 1)])
        pair = np.exp(pair - pair.max(axis=0))
        pair /= pair.sum(axis=0)
        seen = np.stack([1 - y[inner], 0 * y[inner], 0 * y[inner], y[inner]])
        gradient = np.concatenate([((y - 1 / (1 + np.exp(-odds))) * share) @ x, (seen - pair) @ share[inner]])
        gradient -= shrink * values
        slope = 0.9 * slope + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        values += rate * (slope / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Chain(values[:-4], values[-4:].reshape(2, 2), mean, spread)


def score_lines(lines: Lines, chain: Chain) -> np.ndarray:
    """Score of every text: probability of good averaged over its lines by length."""
    own = ((lines.features - chain.mean) / chain.spread) @ chain.weights
    odds, _, _ = marginals(own, lines.first, chain.moves)
    weight = lines.sizes + 1.0
    good = weight / (1 + np.exp(-np.clip(odds, -500, 500)))
    return np.add.reduceat(good, lines.first[:-1]) / np.add.reduceat(weight, lines.first[:-1])


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, bounds in slices(batch["text"]):
            lines = line_features(data, bounds)
            parts = [(lines.features[s:e].tobytes(), lines.sizes[s:e].tobytes())
                     for s, e in zip(lines.first[:-1], lines.first[1:], strict=True)]
            features, sizes = zip(*parts, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch["quality"].slice(row, len(parts)), pa.array(features), pa.array(sizes)],
                ["quality", "features", "sizes"])


def train_quality(docs: DataFrame, labels: DataFrame, documents: int = TRAIN_DOCUMENTS) -> Chain:
    """Fit the chain on at most `documents` labelled documents, drawn by a hash of their ids.

    `labels` holds doc_id and quality (1 good, 0 bad); rows without a label are left out. Only line
    features of the drawn documents reach the driver. Without any labelled document nothing is learned,
    and the chain scores every text 0.5.
    """
    drawn = (labels.where("quality is not null").select("doc_id", F.col("quality").cast("int").alias("quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents))
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("quality", "text").mapInArrow(
        _gather, "quality int, features binary, sizes binary").toArrow()
    if not rows.num_rows:
        width = line_features(np.zeros(0, np.uint8), np.zeros(2, np.int64)).features.shape[1]
        return Chain(np.zeros(width), np.zeros((2, 2)), np.zeros(width), np.ones(width))
    sizes = [np.frombuffer(x.as_buffer(), np.int64) for x in rows["sizes"]]
    features = np.concatenate([np.frombuffer(x.as_buffer(), np.float64) for x in rows["features"]])
    first = np.concatenate([[0], np.cumsum([len(x) for x in sizes])])
    lines = Lines(features.reshape(first[-1], -1), np.concatenate(sizes), first)
    return train(lines, rows["quality"].to_numpy())


def _score(chain: Chain):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in slices(batch["text"]):
                scores = score_lines(line_features(data, bounds), chain)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, len(scores)), pa.array(np.clip(scores, 0, 1))], ["doc_id", "score"])
    return score


def score_quality(docs: DataFrame, chain: Chain) -> DataFrame:
    """Score every document: (doc_id, score), one row per row, from 0 (bad) to 1 (good).

    Null text counts as empty, which is one empty line and is scored as such.
    """
    return docs.select("doc_id", "text").mapInArrow(_score(chain), "doc_id long, score double")
