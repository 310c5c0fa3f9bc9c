"""Subword ids of whole texts by byte-pair merges, and texts back from ids.

A text is cut wherever no piece of the vocabulary could reach across, so each run between two cuts
("word") can be encoded alone. Every distinct word is encoded once: all words lie in one flat symbol
array, each round finds the best-ranked pair of every word and merges its leftmost occurrence, and
the array is closed up, until no word has a pair left.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from welltide.llm.words import slices, text_bytes

MODEL = "piece_bpe_32k.model"
BLANK = 0x2581
#: Characters encoded at a time, which bounds the memory of very long texts.
STEP = 1 << 20
#: Longer words are merged by a queue: a round for each of their pairs would read them too often.
LONG = 256
_NEVER = np.int64(1 << 40)
_SEAMS = 1 << 22


def _ragged(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indexes of `counts[i]` entries from `first[i]` on, for all i in order."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - counts), counts)


def _seam(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Place of a pair of characters in the table of pairs that pieces contain."""
    return (left.astype(np.int64) * 40503 + right) % _SEAMS


class Pieces:
    """The vocabulary of a SentencePiece BPE model with byte fallback, as arrays.

    Works for models that leave texts as they are, but for one blank put in front.
    """

    def __init__(self, model: bytes) -> None:
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = library.vocab_size()
        names = [library.id_to_piece(i) for i in range(self.size)]
        plain = [i for i in range(self.size)
                 if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        self.byte_ids = np.array([i for i in range(self.size) if library.is_byte(i)], np.int32)
        if len(self.byte_ids) != 256 or any(library.is_unused(i) for i in plain):
            raise ValueError("the model needs pieces for all bytes and no unused pieces")
        symbols = {c: self.size + ord(c) for i in plain for c in names[i]} | {names[i]: i for i in plain}
        ranks = {score: k for k, score in enumerate(sorted({library.get_score(i) for i in plain}, reverse=True))}
        pairs = sorted((symbols[names[i][:k]] * self.symbols + symbols[names[i][k:]], ranks[library.get_score(i)], i)
                       for i in plain for k in range(1, len(names[i])) if names[i][:k] in symbols and names[i][k:] in symbols)
        self.keys, self.ranks, self.merged = np.array([*pairs, (1 << 62, int(_NEVER), 0)], np.int64).T.copy()
        self.of_char = np.arange(self.size, self.symbols, dtype=np.int32)
        for i in plain:
            if len(names[i]) == 1:
                self.of_char[ord(names[i])] = i
        inner = np.array([(ord(a), ord(b)) for i in plain for a, b in zip(names[i], names[i][1:], strict=False)], np.int64)
        self.inner = np.unique(_seam(*inner.T))
        texts = [b""] * self.size
        for i in plain:
            texts[i] = names[i].replace(chr(BLANK), " ").encode()
        for byte, i in enumerate(self.byte_ids.tolist()):
            texts[i] = bytes([byte])
        for i in range(self.size):
            if library.is_unknown(i):
                texts[i] = " ⁇ ".encode()
        self.text = np.frombuffer(b"".join(texts), np.uint8)
        self.text_first = np.concatenate([[0], np.cumsum([len(x) for x in texts])])
        probe = " Two  blanks,\ta tab\n½ \U0001f600 theatre"
        ids, _ = self.encode(pa.array([probe]))
        if ids.tolist() != library.encode(probe):
            raise ValueError("the model changes texts before it encodes them, which is not supported")

    @property
    def symbols(self) -> int:
        """Number of symbols: all pieces, then all characters that are no piece."""
        return self.size + 0x110000

    @cached_property
    def joined(self) -> np.ndarray:
        """True where a pair of characters may lie inside a piece; a wrong True only makes a word longer."""
        table = np.zeros(_SEAMS, bool)
        table[self.inner] = True
        return table

    @cached_property
    def pair_map(self) -> dict[int, tuple[int, int]]:
        return dict(zip(self.keys.tolist(), zip(self.ranks.tolist(), self.merged.tolist(), strict=True), strict=True))

    def pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place of each pair in the merge table, or of its last entry, which never merges."""
        key = left.astype(np.int64) * self.symbols + right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, at, len(self.keys) - 1)

    def merge(self, symbols: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge words of `counts` symbols each until no pair is left; all symbols and the counts left."""
        never = len(self.keys) - 1
        word = np.repeat(np.arange(len(counts)), counts)
        pairs = np.full(len(symbols), never)
        inside = np.flatnonzero(word[:-1] == word[1:])
        pairs[inside] = self.pair(symbols[inside], symbols[inside + 1])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(word):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(starts, append=len(word))
            rank = self.ranks[pairs]
            best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            live = best < _NEVER
            done.append((word[~live], symbols[~live]))
            at = np.flatnonzero((rank == best) & live)
            at = at[np.diff(word[at], prepend=-1) != 0]
            symbols[at] = self.merged[pairs[at]]
            live[at + 1] = False
            # Closing up moves every merged symbol by the words that lie before it and the merges there.
            at = np.cumsum(live)[at] - 1
            word, symbols, pairs = word[live], symbols[live], pairs[live]
            changed = np.concatenate([at, at[at > 0] - 1])
            pairs[changed] = never
            changed = changed[changed < len(word) - 1]
            changed = changed[word[changed] == word[changed + 1]]
            pairs[changed] = self.pair(symbols[changed], symbols[changed + 1])
        word = np.concatenate([w for w, _ in done]) if done else word
        order = np.argsort(word, kind="stable")
        out = np.concatenate([s for _, s in done])[order] if done else symbols
        return out, np.bincount(word, minlength=len(counts))

    def merge_long(self, symbols: list[int]) -> list[int]:
        """The same for one long word: a queue of pairs by rank and place, and links between symbols."""
        after = [*range(1, len(symbols)), -1]
        before = list(range(-1, len(symbols) - 1))
        queue: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] >= 0:
                found = self.pair_map.get(symbols[i] * self.symbols + symbols[after[i]])
                if found:
                    heapq.heappush(queue, (found[0], i, symbols[i], symbols[after[i]]))

        for i in range(len(symbols)):
            offer(i)
        while queue:
            _, i, left, right = heapq.heappop(queue)
            j = after[i]
            if symbols[i] != left or j < 0 or symbols[j] != right:
                continue
            symbols[i], symbols[j] = self.pair_map[left * self.symbols + right][1], -1
            after[i] = after[j]
            if after[i] >= 0:
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [s for s in symbols if s >= 0]

    def words(self, chars: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words of `chars`, which tile it from `starts`, and the number of ids of each."""
        offsets = pa.py_buffer(np.append(starts, len(chars)).astype(np.int64) * 4)
        column = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, offsets, pa.py_buffer(chars)])
        distinct = column.dictionary_encode()
        data, bounds = text_bytes_of(distinct.dictionary)
        symbols, counts = self.of_char[data.view(np.uint32)], np.diff(bounds) // 4
        long = counts > LONG
        ids, sizes = self.merge(symbols[np.repeat(~long, counts)], np.where(long, 0, counts))
        if long.any():
            first = bounds[:-1] // 4
            merged = {w: self.merge_long(symbols[first[w]:first[w] + counts[w]].tolist()) for w in np.flatnonzero(long)}
            parts = np.split(ids, np.cumsum(sizes)[list(merged)])
            ids = np.concatenate([x for part, tail in zip(parts, [*merged.values(), []], strict=True) for x in (part, np.array(tail, np.int64))])
            sizes[list(merged)] = [len(x) for x in merged.values()]
        index = distinct.indices.to_numpy()
        ids = ids[_ragged((np.cumsum(sizes) - sizes)[index], sizes[index])].astype(np.int64)
        return self.spell(ids, sizes[index])

    def spell(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Characters that are no piece become the pieces of their UTF-8 bytes."""
        odd = np.flatnonzero(ids >= self.size)
        if not len(odd):
            return ids.astype(np.int32), counts
        code = ids[odd] - self.size
        data = np.frombuffer(code.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)
        width = np.ones(len(ids), np.int64)
        width[odd] = 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)
        out = np.repeat(ids, width)
        out[np.repeat(ids >= self.size, width)] = self.byte_ids[data]
        total = np.concatenate([[0], np.cumsum(width)])
        ends = np.cumsum(counts)
        return out.astype(np.int32), total[ends] - total[ends - counts]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids begin and end."""
        data, bounds = text_bytes(texts)
        chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        lead = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[bounds]
        filled = np.diff(lead) > 0
        chars = np.insert(chars, lead[:-1][filled], BLANK)
        chars[chars == ord(" ")] = BLANK
        edges = lead + np.concatenate([[0], np.cumsum(filled)])
        ids: list[np.ndarray] = [np.zeros(0, np.int32)]
        before = np.zeros(len(edges), np.int64)
        at, step, held = 0, STEP, 0
        while at < len(chars):
            part = chars[at:at + step]
            cut = np.ones(len(part), bool)
            cut[1:] = ~self.joined[_seam(part[:-1], part[1:])]
            inside = (edges > at) & (edges < at + len(part))
            cut[edges[inside] - at] = True
            starts = np.flatnonzero(cut)
            if at + len(part) < len(chars):
                if len(starts) == 1:
                    step *= 2
                    continue
                part, starts = part[:starts[-1]], starts[:-1]
            found, counts = self.words(part, starts)
            total = np.concatenate([[0], np.cumsum(counts)])
            here = (edges > at) & (edges <= at + len(part))
            before[here] = held + total[np.searchsorted(starts, edges[here] - at)]
            ids.append(found)
            held += len(found)
            at, step = at + len(part), STEP
        return np.concatenate(ids), np.maximum.accumulate(before)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> Iterator[str]:
        """The text of each row of ids; bytes that are no UTF-8 become U+FFFD one by one."""
        first = self.text_first[ids]
        counts = self.text_first[ids + 1] - first
        data = self.text[_ragged(first, counts)].tobytes()
        total = np.concatenate([[0], np.cumsum(counts)])
        spelled = np.zeros(self.size, bool)
        spelled[self.byte_ids] = True
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            text = data[total[start]:total[end]]
            seen = start + int(np.argmax(counts[start:end] > 0)) if text else start
            if text[:1] == b" " and not spelled[ids[seen]]:
                text = text[1:]
            try:
                yield text.decode()
            except UnicodeDecodeError:
                yield _one_by_one(text)


def text_bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column without nulls, and the offsets of its values."""
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def _one_by_one(data: bytes) -> str:
    out = []
    while data:
        try:
            out.append(data.decode())
            break
        except UnicodeDecodeError as fault:
            out += [data[:fault.start].decode(), "�" * (fault.end - fault.start)]
            data = data[fault.end:]
    return "".join(out)


def read_model(path: str | None = None) -> Pieces:
    """The vocabulary in a model file: the given one, or the usual one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return Pieces(file.read())


def encode_pieces(docs: DataFrame, pieces: Pieces | None = None) -> DataFrame:
    """Ids of every document's whole text: one row (doc_id, ids) per row of `docs`.

    The ids are those of the SentencePiece library without begin or end ids. A null or empty text
    has no ids. Other columns are ignored, repeated rows stay repeated, and an empty table gives an
    empty one. The vocabulary is read on the driver, a few megabytes, and sent along with the tasks.
    """
    pieces = pieces or read_model()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in slices(batch["text"]):
                texts = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1,
                                              [None, pa.py_buffer(np.ascontiguousarray(bounds)), pa.py_buffer(data)])
                ids, ends = pieces.encode(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][row:row + len(texts)], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))],
                    ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_pieces(encoded: DataFrame, pieces: Pieces | None = None) -> DataFrame:
    """Texts of ids: `encoded` with a column text after doc_id and ids. No ids, or null, give an empty text."""
    pieces = pieces or read_model()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, len(batch), 256):
                part = batch.slice(row, 256)
                lists = part["ids"]
                sizes = lists.value_lengths().fill_null(0).to_numpy()
                ids = lists.flatten().to_numpy()
                texts = list(pieces.decode(ids, np.concatenate([[0], np.cumsum(sizes)])))
                yield pa.RecordBatch.from_arrays([part["doc_id"], lists, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, ids array<int>, text string")
