"""Packs tokenized documents into fixed-length training sequences without reordering them.

The documents' tokens form one stream. A dynamic program chooses where the stream is cut so that
padding plus penalties for cutting inside documents is smallest; a queue that keeps only windows'
best earlier cuts in order makes each step constant time. Cuts fall at document or sentence ends.
"""

from __future__ import annotations

import base64
import os
from collections import deque
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
SENTENCE_PENALTY = 4.0
STREAM_TOKENS = 1 << 19
RANKS = "byte_bpe_50k.tiktoken"
#: The same vocabulary for the library that takes texts of any shape.
ANY_SHAPE = "byte_bpe_50k.json"
#: How the vocabulary's authors split text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Marks that are one token wherever a text has them.
SPECIAL = {"<|endoftext|>": 50256}


def _vocabulary(data: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


def padding(length: int, most: int = SEQUENCE_TOKENS) -> int:
    """Padding a sequence needs: none at a power of two, else up to the full length."""
    return 0 if length & (length - 1) == 0 else most - length


def choose_cuts(places: np.ndarray, penalties: np.ndarray, most: int = SEQUENCE_TOKENS) -> list[int]:
    """Cut places, ending with the last one, that minimise padding plus penalties.

    `places` are rising token counts at which a cut is allowed, none more than `most` apart. The
    cheapest earlier cut within reach is at the head of a queue kept in order of cost, since a later
    cut that is no dearer is always the better one.
    """
    cost, back, queue = [0.0], [0], deque([(0.0, 0, 0)])
    for k, (place, penalty) in enumerate(zip(places.tolist(), penalties.tolist(), strict=True), 1):
        while queue[0][1] < place - most:
            queue.popleft()
        best, _, origin = queue[0]
        # best is the earlier cost less its place, so adding place gives cost plus padding less most.
        total = best + most - place + penalty
        cost.append(total)
        back.append(origin)
        entry = total + place
        while queue and queue[-1][0] >= entry:
            queue.pop()
        queue.append((entry, place, k))
    cuts, k = [], len(places)
    while k:
        cuts.append(int(places[k - 1]))
        k = back[k]
    return cuts[::-1]


def allowed_cuts(ends: np.ndarray, sentence: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where the stream may be cut, with penalties: document ends free, sentence ends cheap,
    and, where neither comes for a whole sequence, every full sequence at a higher price."""
    places = np.union1d(ends, sentence)
    before = np.concatenate([[0], places[:-1]])
    wide = np.flatnonzero(places - before > most)
    forced = [np.arange(before[k] + most, places[k], most) for k in wide]
    every = np.union1d(places, np.concatenate([np.zeros(0, np.int64), *forced]).astype(np.int64))
    penalties = np.full(len(every), SENTENCE_PENALTY)
    penalties[np.isin(every, ends)] = 0
    penalties[~np.isin(every, places)] = 4 * SENTENCE_PENALTY
    return every, penalties


class Encoder:
    """Token ids of texts: by the faster library, or by the other one where a text is too much for it.

    The faster library gives up on white space that runs on for hundreds of thousands of characters.
    Both give the same ids.
    """

    def __init__(self, ranks: bytes, any_shape: str) -> None:
        import tiktoken

        self.vocabulary = _vocabulary(ranks)
        self.fast = tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=self.vocabulary, special_tokens=SPECIAL)
        self.any_shape = any_shape

    @cached_property
    def slow(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self.any_shape)

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all").astype(np.int64)
        except ValueError:
            return np.array(self.slow.encode(text, add_special_tokens=False).ids, np.int64)


def _pack(ranks: bytes, any_shape: str, most: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks, any_shape)
        ends_sentence = np.zeros(max(encoder.vocabulary.values()) + 1, bool)
        for token, rank in encoder.vocabulary.items():
            ends_sentence[rank] = token.rstrip(b" ")[-1:] in (b".", b"!", b"?", b"\n")
        sequence = TaskContext.get().partitionId() << 32
        ids: list = []
        tokens: list[np.ndarray] = []
        held = 0

        def flush() -> pa.RecordBatch:
            nonlocal sequence, held
            stream = np.concatenate(tokens)
            sizes = np.array([len(x) for x in tokens])
            ends = np.cumsum(sizes)
            sentence = np.flatnonzero(ends_sentence[np.minimum(stream, len(ends_sentence) - 1)]) + 1
            cuts = np.array(choose_cuts(*allowed_cuts(ends, sentence, most), most))
            stops = np.union1d(cuts, ends)
            starts = np.concatenate([[0], stops[:-1]])
            owner = np.searchsorted(ends, starts, "right")
            window = np.searchsorted(cuts, starts, "right")
            opens = np.concatenate([[0], cuts[:-1]])[window]
            data = stream.astype("<u4")
            out = pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()).take(pa.array(owner)), pa.array(starts - (ends - sizes)[owner]),
                 pa.array(stops - starts), pa.array([data[s:e].tobytes() for s, e in zip(starts, stops, strict=True)]),
                 pa.array(sizes[owner]), pa.array(sequence + window), pa.array(starts - opens)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            sequence += len(cuts)
            ids.clear()
            tokens.clear()
            held = 0
            return out

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids.append(doc_id.as_py())
                tokens.append(np.append(encoder.encode(text.as_py() or ""), END_OF_DOCUMENT))
                held += len(tokens[-1])
                if held >= STREAM_TOKENS:
                    yield flush()
        if tokens:
            yield flush()
    return pack


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut and pack documents into sequences of at most `sequence_tokens` tokens.

    One row per piece of a document: doc_id, start and length (tokens of the document, which ends
    with the id 1), ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset in the
    sequence. Null text counts as empty, so such a document is its end id alone. Repeated doc_ids are
    packed row by row.

    Each task packs the documents it reads in the order it reads them, half a million tokens at a
    time, so nothing is shuffled and a task that is run again gives the same sequences. Only the
    last sequence of such a run can be short. The vocabulary files are read on the driver, from
    `tokenizer_dir` or the folder that TOKENIZER_DIR names, and sent along with the tasks.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, RANKS), "rb") as ranks_file, open(os.path.join(folder, ANY_SHAPE), encoding="utf-8") as json_file:
        ranks, any_shape = ranks_file.read(), json_file.read()
    return docs.select("doc_id", "text").mapInArrow(
        _pack(ranks, any_shape, sequence_tokens),
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
