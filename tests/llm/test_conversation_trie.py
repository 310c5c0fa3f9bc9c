"""The conversation trie against a plain walk over all prefixes. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from welltide.llm.conversation_trie import conversation_trie, with_end_digests


def made_up_turns():
    draw = random.Random(7)
    rows = []
    for conv in range(60):
        texts = ["hi", "hi", "help", None, "", "ça va 😀"]
        rows += [(conv, turn, draw.choice(["user", "bot", None]) if turn > 2 else "user", draw.choice(texts)) for turn in range(draw.randint(1, 7))]
    hot = [(100 + k, turn, "user", f"copy {turn}") for k in range(50) for turn in range(4)]
    return rows + hot + [(5, None, "user", "first"), (5, None, "user", "first"), (None, 1, "user", "lost")]


def plain_walk(rows, extra):
    convs = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            convs[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: () for c in extra} | {c: tuple(t[2:] for t in sorted(turns)) for c, turns in convs.items()}
    members, children = defaultdict(list), defaultdict(set)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
            if depth:
                children[path[:depth - 1]].add(path[:depth])
    leaves, saved = {}, {}
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = sum(leaves[k] for k in children[p]) or 1
        saved[p] = sum(saved[k] for k in children[p]) + ((len(members[p]) - 1) * len(p[-1][1]) if p else 0)
    return {(min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]), leaves[p], saved[p],
             hashlib.sha256(",".join(str(c) for c in sorted(m) if paths[c] == p).encode()).hexdigest()) for p, m in members.items()}


@pytest.mark.parametrize("container", [4096, 4])
def test_nodes_equal_a_plain_walk(spark, container):
    """Small containers burst several times and must give the same nodes as one large container."""
    rows = made_up_turns()
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, node string, depth int")
    extra = [3, 700, 701]
    trie = conversation_trie(turns, spark.createDataFrame([(c,) for c in extra], "conv_id long"), container)
    got = [tuple(r) for r in with_end_digests(trie).collect()]
    want = plain_walk(rows, extra)
    assert len(got) == len(want)
    assert set(got) == want


def test_no_conversations_give_no_nodes(spark):
    trie = conversation_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert trie.nodes.count() == trie.members.count() == 0
    assert with_end_digests(trie).count() == 0
