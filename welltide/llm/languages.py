"""Language of documents by a bidirectional gated recurrent network over bytes.

The network reads each word forwards and backwards and labels every byte with language
probabilities; a document pools those of all its bytes. Words recur, so each task reads a distinct
word once and counts it as often as it appears.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from welltide.llm.words import fold_case, mix, slices, words

TRAIN_DOCUMENTS = 3000
TRAIN_WORDS = 30_000
STATE = 16
PIECE = 16
MEMORY = 1 << 20
UNKNOWN = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _read(codes: np.ndarray, inputs: np.ndarray, gates: np.ndarray) -> tuple[np.ndarray, list]:
    """States after every byte, and what backpropagation needs of each step."""
    n, steps = codes.shape
    states, trace = np.zeros((steps + 1, n, STATE), np.float32), []
    for t in range(steps):
        x, h = inputs[codes[:, t]], states[t]
        u = h @ gates
        keep, reset = np.split(_sigmoid(x[:, :2 * STATE] + u[:, :2 * STATE]), 2, axis=1)
        new = np.tanh(x[:, 2 * STATE:] + reset * u[:, 2 * STATE:])
        states[t + 1] = (1 - keep) * new + keep * h
        trace.append((keep, reset, new, u[:, 2 * STATE:]))
    return states, trace


def _unread(codes: np.ndarray, gates: np.ndarray, states: np.ndarray, trace: list, slope: np.ndarray,
            shape: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the input and gate weights, from those of the states, going back through time."""
    to_inputs, to_gates = np.zeros(shape, np.float32), np.zeros_like(gates)
    back = np.zeros_like(states[0])
    for t in range(len(trace) - 1, -1, -1):
        keep, reset, new, fed = trace[t]
        back = back + slope[t]
        into_new = back * (1 - keep) * (1 - new**2)
        into_keep = back * (states[t] - new) * keep * (1 - keep)
        into_reset = into_new * fed * reset * (1 - reset)
        u = np.concatenate([into_keep, into_reset, into_new * reset], axis=1)
        np.add.at(to_inputs, codes[:, t], np.concatenate([into_keep, into_reset, into_new], axis=1))
        to_gates += states[t].T @ u
        back = back * keep + u @ gates.T
    return to_inputs, to_gates


def _mirror(codes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word backwards, and the step at which that reading meets each byte."""
    at = np.maximum(sizes[:, None] - 1 - np.arange(codes.shape[1]), 0)
    return np.take_along_axis(codes, at, axis=1), at


def _label(codes: np.ndarray, sizes: np.ndarray, net: list[np.ndarray]) -> tuple[np.ndarray, tuple]:
    """Log probabilities of the languages at every byte of every word."""
    ahead, ahead_gates, behind, behind_gates, out, bias = net
    turned, at = _mirror(codes, sizes)
    first, first_trace = _read(codes, ahead, ahead_gates)
    second, second_trace = _read(turned, behind, behind_gates)
    rows = np.arange(len(codes))
    both = np.concatenate([first[1:], second[1:][at.T, rows]], axis=2)
    logits = both @ out + bias
    logits -= logits.max(axis=2, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=2, keepdims=True)), (turned, at, first, first_trace, second, second_trace, both)


def train(codes: np.ndarray, sizes: np.ndarray, target: np.ndarray, weight: np.ndarray, passes: int = 400,
          batch: int = 256, rate: float = 0.01, seed: int = 7) -> list[np.ndarray]:
    """Fit the network to words with language shares, by backpropagation through time."""
    random = np.random.default_rng(seed)
    shapes = [(256, 3 * STATE), (STATE, 3 * STATE)] * 2 + [(2 * STATE, target.shape[1]), (target.shape[1],)]
    net = [random.normal(0, 0.2, shape).astype(np.float32) for shape in shapes]
    slope, square = ([np.zeros_like(x) for x in net] for _ in range(2))
    chance = weight / weight.sum()
    for step in range(1, passes + 1):
        pick = random.choice(len(codes), batch, p=chance)
        size, code = sizes[pick], codes[pick][:, :sizes[pick].max()]
        logs, (turned, at, first, first_trace, second, second_trace, both) = _label(code, size, net)
        inside = (np.arange(code.shape[1])[:, None] < size)[:, :, None]
        miss = ((np.exp(logs) - target[pick]) * inside / inside.sum()).astype(np.float32)
        states = miss @ net[4].T
        turned_states = np.zeros_like(states[:, :, STATE:])
        np.add.at(turned_states, (at.T, np.arange(batch)), states[:, :, STATE:])
        gradient = [*_unread(code, net[1], first, first_trace, states[:, :, :STATE], net[0].shape),
                    *_unread(turned, net[3], second, second_trace, turned_states, net[2].shape),
                    np.einsum("tnh,tnk->hk", both, miss), miss.sum(axis=(0, 1))]
        for k, g in enumerate(gradient):
            slope[k] = 0.9 * slope[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g**2
            net[k] -= rate * (slope[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return net


def _pieces(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Words cut into pieces of at most PIECE bytes: text, key, start and size of each."""
    found = words(data, bounds)
    parts = -(-(found.ends - found.starts) // PIECE)
    word = np.repeat(np.arange(len(parts)), parts)
    place = np.arange(len(word)) - np.repeat(np.cumsum(parts) - parts, parts)
    start = found.starts[word] + place * PIECE
    text = np.searchsorted(found.first, word, "right") - 1
    key = found.hashes[word] + mix(place.astype(np.uint64))
    return text, key, start, np.minimum(found.ends[word] - start, PIECE)


def _codes(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    inside = np.arange(PIECE) < size[:, None]
    return np.where(inside, data[np.minimum(start[:, None] + np.arange(PIECE), len(data) - 1)], 0)


def _evidence(data: np.ndarray, start: np.ndarray, size: np.ndarray, net: list[np.ndarray]) -> np.ndarray:
    """Log probabilities summed over the bytes of each piece."""
    out = np.zeros((len(start), len(net[5])), np.float32)
    order = np.argsort(size, kind="stable")
    for k in range(0, len(order), 4096):
        part = order[k:k + 4096]
        longest = size[part].max()
        logs, _ = _label(_codes(data, start[part], size[part])[:, :longest], size[part], net)
        out[part] = (logs * (np.arange(longest)[:, None] < size[part])[:, :, None]).sum(axis=0)
    return out


def _predict(net: list[np.ndarray], names: list[str]):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, learned = np.zeros(0, np.uint64), np.zeros((0, len(names)), np.float32)
        for batch in batches:
            for row, data, bounds in slices(batch["text"]):
                data = fold_case(data)
                text, key, start, size = _pieces(data, bounds)
                distinct, at, back = np.unique(key, return_index=True, return_inverse=True)
                place = np.minimum(np.searchsorted(known, distinct), max(len(known) - 1, 0))
                old = known[place] == distinct if len(known) else np.zeros(len(distinct), bool)
                evidence = np.zeros((len(distinct), len(names)), np.float32)
                evidence[old] = learned[place[old]]
                evidence[~old] = _evidence(data, start[at[~old]], size[at[~old]], net)
                if len(known) > MEMORY:
                    known, learned = distinct, evidence
                else:
                    known = np.concatenate([known, distinct[~old]])
                    order = np.argsort(known, kind="stable")
                    known, learned = known[order], np.concatenate([learned, evidence[~old]])[order]
                rows = len(bounds) - 1
                total = np.stack([np.bincount(text, evidence[back, k], minlength=rows) for k in range(len(names))], axis=1)
                # Bytes of a word say much the same, so four of them count as one witness.
                total = total / 4
                chance = np.exp(total - total.max(axis=1, keepdims=True))
                chance /= chance.sum(axis=1, keepdims=True)
                part = batch.slice(row, rows)
                letters = part["letters"].to_numpy(zero_copy_only=False)
                best = np.where(letters, np.array(names, object)[chance.argmax(axis=1)], UNKNOWN)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(best, pa.string()), pa.array(np.where(letters, chance.max(axis=1), 0.0))],
                    ["doc_id", "lang_pred", "score"])
    return predict


def train_languages(docs: DataFrame, documents: int = TRAIN_DOCUMENTS,
                    most_words: int = TRAIN_WORDS) -> tuple[list[np.ndarray], list[str]]:
    """Fit the network on the commonest words of at most `documents` labelled documents (text, lang),
    drawn by a hash of their ids. Returns the network and the languages' names, both empty where no
    text is labelled."""
    labelled = docs.where("lang is not null and text is not null")
    drawn = labelled.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    counts = (labelled.select("doc_id", "text", "lang").join(F.broadcast(drawn), "doc_id")
              .select("lang", F.explode(F.split("text", r"[^\p{L}\p{N}]+")).alias("word")).where("word <> ''")
              .groupBy("lang", "word").count().orderBy(F.desc("count"), "word", "lang").limit(most_words).toPandas())
    if counts.empty:
        return [], []
    names = sorted(counts["lang"].unique())
    table = counts.pivot_table(index="word", columns="lang", values="count", fill_value=0.0)[names]
    weight = np.sqrt(table.to_numpy().sum(axis=1))
    share = table.to_numpy() / table.to_numpy().sum(axis=0)
    _, data, bounds = next(slices(pa.array(table.index.tolist()), 1 << 30))
    data = fold_case(data)
    text, _, start, size = _pieces(data, bounds)
    target = (share / share.sum(axis=1, keepdims=True))[text]
    return train(_codes(data, start, size), size, target, weight[text]), names


def predict_languages(docs: DataFrame, net: list[np.ndarray], names: list[str]) -> DataFrame:
    """Predict every document's language: (doc_id, lang_pred, score), one row per row.

    score is the pooled probability of the language. Null texts and texts without letters are `und`
    with score 0, and so are all texts if no language was learned. Only the text is read.
    """
    if not names:
        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    return docs.select("doc_id", "text", letters).mapInArrow(
        _predict(net, names), "doc_id long, lang_pred string, score double")
