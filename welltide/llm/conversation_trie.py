"""Prefix trie over conversations: which openings are shared, by how many, and what sharing saves.

A burst trie. Every distinct conversation starts in one container under the root. A container with
too many conversations bursts: its conversations move into containers under its head's next turns.
When all containers are small, shards of them are sorted and swept once, which gives every node below
the heads; the heads that burst are then added up from their children, deepest first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from welltide.llm.shared import Scratch

#: Distinct conversations that a container may hold.
CONTAINER = 4096

_NODE = ("node string, parent string, depth int, conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long")
#: A container's head also says whether it burst, and which turns lead to it.
_SWEPT = f"{_NODE}, burst boolean, path array<string>, sizes array<int>"


class Trie(NamedTuple):
    """`nodes`: one row per node. `members`: one row (conv_id, node) per conversation, naming the node where it ends."""

    nodes: DataFrame
    members: DataFrame


class _Open:
    """A node whose subtree is still being read."""

    def __init__(self, node: str, size: int) -> None:
        self.node, self.size = node, size
        self.conv_id: int | None = None
        self.convs = self.children = self.leaves = self.saved = 0

    def add(self, conv_id: int, convs: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.convs += convs


def node_id(path: Column, depth: Column) -> Column:
    """Name of the node that the first `depth` turns lead to."""
    return F.sha2(F.array_join(F.slice(path, F.lit(1), depth), ""), 256)


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of containers whose conversations come in sorted order; only the current path is held."""
    names = [c.split()[0] for c in _SWEPT.split(", ")]
    schema = pa.schema(list(zip(names, [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * 5, pa.bool_(),
                                        pa.list_(pa.string()), pa.list_(pa.int32())], strict=True)))
    rows: list[tuple] = []
    stack: list[_Open] = []
    head, top, path, sizes, burst = None, 0, [], [], False

    def close(keep: int) -> None:
        while len(stack) > keep:
            done, depth = stack.pop(), top + len(stack)
            leaves, saved = done.leaves or 1, done.saved + (done.convs - 1) * done.size
            if stack:
                stack[-1].add(done.conv_id, done.convs)
                stack[-1].children += 1
                stack[-1].leaves += leaves
                stack[-1].saved += saved
            ends = (None, None, None) if stack else (burst, path[:top], sizes[:top])
            rows.append((done.node, stack[-1].node if stack else None, depth, done.conv_id, done.convs, done.children,
                         leaves, saved, *ends))

    def flush() -> pa.RecordBatch:
        out = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)
        rows.clear()
        return out

    for batch in batches:
        for row in batch.to_pylist():
            if row["head"] != head:
                close(0)
                head, top, path, burst = row["head"], row["depth"], row["path"], row["burst"]
                stack.append(_Open(head, 0))
                shared = top
            else:
                shared = next((k for k in range(top, len(path)) if path[k] != row["path"][k]), len(path))
                close(shared - top + 1)
            path, sizes = row["path"], row["sizes"]
            so_far = hashlib.sha256("".join(path[:shared]).encode())
            for step, size in zip(path[shared:], sizes[shared:], strict=True):
                so_far.update(step.encode())
                stack.append(_Open(so_far.hexdigest(), size))
            stack[-1].add(row["conv_id"], row["n_convs"])
            if len(rows) > 10_000:
                yield flush()
    close(0)
    if rows:
        yield flush()


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, container: int = CONTAINER) -> Trie:
    """The trie of all conversations' turns.

    `turns` has conv_id, turn, role and text; a conversation's turns are ordered by turn, null first,
    and equal ones by role and text checksum. Null roles and texts count as empty, rows without a
    conv_id are left out, repeated rows are repeated turns, and other columns are ignored.
    `conversations` may list further conv_ids, which count as conversations without turns if `turns`
    has none for them. Without any conversation there are no nodes.

    A node stands for one distinct sequence of first turns: conv_id is the smallest conversation that
    starts with it, n_convs their number, n_leaves the childless nodes in its subtree (itself
    included), and saved_tokens the characters that are stored once instead of n_convs times, summed
    over its subtree. parent_conv_id is the parent's conv_id; the root has none.

    One row holds a conversation's turn names, 68 bytes a turn, but never its texts; equal
    conversations are counted before they meet. Bursting takes a pass for every turn that more than
    `container` distinct conversations still agree on.
    """
    scratch = Scratch(turns.sparkSession, "conversation_trie")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    step = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    order = F.struct("turn", role.alias("role"), step.alias("step"), F.length(text).alias("size"))
    paths = (turns.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id"))
             .agg(F.sort_array(F.collect_list(order)).alias("turns"))
             .select("conv_id", F.col("turns.step").alias("path"), F.col("turns.size").alias("sizes")))
    if conversations is not None:
        named = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        paths = paths.join(named, "conv_id", "full").select(
            "conv_id", F.coalesce("path", F.array().cast("array<string>")).alias("path"),
            F.coalesce("sizes", F.array().cast("array<int>")).alias("sizes"))
    paths = scratch.written(paths.withColumn("node", node_id(F.col("path"), F.size("path"))))
    rows = scratch.written(
        paths.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("path").alias("path"),
                                  F.first("sizes").alias("sizes"))
        .select("conv_id", "n_convs", "path", "sizes", F.lit(0).alias("depth"), F.lit(False).alias("burst"),
                node_id(F.col("path"), F.lit(0)).alias("head")))
    while True:
        large = scratch.written(rows.groupBy("head").count().where(F.col("count") > container).select("head", F.lit(True).alias("large")))
        if large.isEmpty():
            break
        moves = F.col("large").isNotNull() & (F.size("path") > F.col("depth"))
        rows = scratch.written(rows.join(large, "head", "left").select(
            "conv_id", "n_convs", "path", "sizes", (F.col("depth") + moves.cast("int")).alias("depth"),
            (F.col("burst") | (F.col("large").isNotNull() & ~moves)).alias("burst"),
            F.when(moves, node_id(F.col("path"), F.col("depth") + 1)).otherwise(F.col("head")).alias("head")))
    swept = scratch.written(rows.repartition("head").sortWithinPartitions("head", "path").mapInArrow(_sweep, _SWEPT))
    nodes = _with_burst_heads(swept, scratch)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(parents, "parent", "left").select(
        "node", "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    members = paths.select("conv_id", "node")
    return Trie(*scratch.finish_all(nodes, members))


def _with_burst_heads(swept: DataFrame, scratch: Scratch) -> DataFrame:
    """All nodes: those of the sweep, completed by the heads that burst, added up from their children."""
    columns = [c.split()[0] for c in _NODE.split(", ")]
    nodes = swept.where("path is null").select(columns)
    heads = swept.where("path is not null")
    deepest = heads.agg(F.max("depth")).first()[0] or 0
    level = heads.where(F.col("depth") == deepest)
    for depth in range(deepest, -1, -1):
        own = F.when(F.col("depth") > 0, F.element_at("sizes", -1)).otherwise(0) if depth else F.lit(0)
        whole = scratch.written(
            level.withColumn("parent", node_id(F.col("path"), F.lit(depth - 1)) if depth else F.lit(None).cast("string"))
            .withColumn("saved_tokens", F.col("saved_tokens") + (F.col("n_convs") - 1) * own))
        nodes = nodes.unionByName(whole.select(columns))
        if depth:
            above = heads.where(F.col("depth") == depth - 1)
            # A head that burst keeps the conversations that end there; they are no child of it.
            parts = whole.select(
                F.col("parent").alias("node"), "conv_id", "n_convs", F.lit(1).alias("n_children"), "n_leaves", "saved_tokens",
                F.slice("path", 1, depth - 1).alias("path"), F.slice("sizes", 1, depth - 1).alias("sizes")).unionByName(
                above.where("burst").select("node", "conv_id", "n_convs", F.lit(0).alias("n_children"), F.lit(0).alias("n_leaves"),
                                            F.lit(0).alias("saved_tokens"), "path", "sizes"))
            level = parts.groupBy("node").agg(
                F.lit(depth - 1).alias("depth"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
                F.min("conv_id").alias("conv_id"), F.first("path").alias("path"), F.first("sizes").alias("sizes")).unionByName(
                above.where("not burst").select("node", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "conv_id", "path", "sizes"))
    return nodes


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of one node's sorted conversation ids as text, each at most one batch long."""
    for batch in batches:
        nodes, ids = batch["node"].to_pylist(), batch["conv_id"].to_pylist()
        cuts = [0, *(k for k, (a, b) in enumerate(pairwise(nodes), 1) if a != b), len(nodes)] if nodes else []
        runs = [(nodes[a], ids[a], ",".join(map(str, ids[a:b]))) for a, b in pairwise(cuts)]
        if runs:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*runs, strict=True)], ["node", "first", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of every node's runs, joined by commas, as they stream by."""
    current, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for node, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True):
            if node == current:
                digest.update(b",")
            else:
                done.append((current, digest.hexdigest()))
                current, digest = node, hashlib.sha256()
            digest.update(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in done], pa.string()) for k in (0, 1)], ["node", "ends_sha256"])
    yield pa.RecordBatch.from_arrays([pa.array([current], pa.string()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def with_end_digests(trie: Trie) -> DataFrame:
    """The nodes with a checksum of the conversations that end there: their ids, ascending, joined by commas.

    The ids are sorted and written out in parallel; only the checksum itself, which has to read a
    node's ids in order, runs in one task per node, and holds one run of ids at a time.
    """
    runs = trie.members.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(
        _chunks, "node string, first long, ids string")
    digests = runs.repartition("node").sortWithinPartitions("node", "first").mapInArrow(
        _digests, "node string, ends_sha256 string").where("node is not null")
    return trie.nodes.join(digests, "node", "left").select(
        *trie.nodes.columns[1:], F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
