"""Training-data operators against brute force, exact round trips and held-out accuracy.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from welltide.llm import words as W
from welltide.llm.chats import escape, format_chats, read_back, unescape
from welltide.llm.decontamination import contaminated
from welltide.llm.languages import predict_languages, train_languages
from welltide.llm.near_duplicates import _similar_in_block, near_duplicates, probability_jaccard, signatures
from welltide.llm.near_vectors import near_vectors
from welltide.llm.packing import choose_cuts, pack_documents, padding
from welltide.llm.quality import marginals, score_quality, train_quality
from welltide.llm.sharding import assign_shards
from welltide.llm.shared import Scratch, components
from welltide.llm.url_filter import filter_urls

DOCS = "doc_id long, text string, lang string, spare string, component long"


def prose(seed: int, count: int) -> list[str]:
    """Words that no two seeds share by chance in the same order."""
    draw = random.Random(seed)
    return ["".join(draw.choice("aeiou") + draw.choice("bdklmnrst") for _ in range(draw.randint(1, 3))) for _ in range(count)]


def frame(spark, texts):
    """Documents with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, None, "x", 1) for i, t in texts], DOCS)


ODD = [(900, None), (901, ""), (902, " \n\n "), (903, "one"), (904, "!!! ???"), (905, "É" * 40_000), (906, "a b " * 30_000)]


def test_words_match_a_regular_expression():
    texts = ["Été à la mer, 42 fois!", "", None, "x", "a-b c", "nord\nsud"]
    data, bounds = W.text_bytes(pa.array(texts))
    found = W.words(data, bounds)
    for i, text in enumerate(texts):
        got = [data[s:e].tobytes().decode() for s, e in
               zip(found.starts[found.first[i]:found.first[i + 1]], found.ends[found.first[i]:found.first[i + 1]], strict=True)]
        assert got == re.findall(r"\w+", text or "")


def test_words_ignore_case():
    found = W.words(*W.text_bytes(pa.array(["Été ÇA", "été ça"])))
    assert list(found.hashes[:2]) == list(found.hashes[2:])


def test_signature_agreement_estimates_probability_jaccard():
    draw = np.random.default_rng(1)
    agree, exact = [], []
    for _ in range(60):
        a = draw.integers(0, 1 << 62, 300).astype(np.uint64)
        b = np.concatenate([a[:260], draw.integers(0, 1 << 62, 30).astype(np.uint64), a[:40]])
        marks = signatures(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]))
        agree.append((marks[0] == marks[1]).mean())
        exact.append(probability_jaccard(np.sort(a), np.sort(b)))
    assert abs(np.mean(agree) - np.mean(exact)) < 0.03


def test_probability_jaccard_matches_its_definition():
    a, b = np.array([1, 1, 2, 3, 4, 4, 4]), np.array([1, 2, 2, 3, 5])
    wa, wb = ({x: int((v == x).sum()) for x in range(1, 6)} for v in (a, b))
    expected = sum(1 / sum(max(wa[e] / wa[d], wb[e] / wb[d]) for e in wa) for d in wa if wa[d] and wb[d])
    assert probability_jaccard(a, b) == pytest.approx(expected)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 102)], "a long, b long")
    found = {r.node: r.component for r in components(links, Scratch(spark, "chain")).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100}


def classes_by_brute_force(texts):
    """Smallest id that a chain of texts with a Jaccard similarity of 0.8 reaches, for each text."""
    sets = {i: {tuple(t.split()[k:k + 5]) for k in range(len(t.split()) - 4)} for i, t in texts}
    label = {i: i for i in sets}
    for _ in sets:
        label = {i: min(label[j] for j in sets if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])) for i in sets}
    return label


def test_near_duplicates_match_brute_force(spark):
    draw, texts = random.Random(3), []
    for family in range(6):
        base = prose(family, 150)
        for copy in range(12):
            own = list(base)
            for _ in range(copy % 5):
                own[draw.randrange(len(own))] = f"edit{draw.random()}".replace(".", "")
            texts.append((len(texts), " ".join(own)))
    label = classes_by_brute_force(texts)
    rows = near_duplicates(frame(spark, texts + ODD)).collect()
    found = {r.doc_id: r.class_id for r in rows}
    assert {i: found[i] for i in label} == label
    assert len(rows) == len(texts) + len(ODD)
    assert found[901] == 900 and found[903] == 903
    assert all(r.kept == (r.doc_id == r.class_id) for r in rows)


def test_near_duplicates_around_a_common_passage(spark):
    common, texts = prose(1, 110), []
    for k in range(60):
        own = prose(1000 + k, 30)
        texts.append((len(texts), " ".join(common + own)))
        if k % 6 == 0:
            texts.append((len(texts), " ".join(common + own[:12] + ["edited"] + own[13:])))
    label = classes_by_brute_force(texts)
    assert len(set(label.values())) == 60
    assert {r.doc_id: r.class_id for r in near_duplicates(frame(spark, texts)).collect()} == label


def test_large_buckets_link_documents_that_share_no_other_bucket():
    shingles = np.arange(100, dtype=np.uint32).tobytes()
    group = pa.table({"bucket": [7, 7], "part": [0, 0], "b": [1, 2], "class": [1, 2], "bands": [[3, 7], [4, 7]], "shingles": [shingles] * 2})
    assert _similar_in_block(0.8)(group).to_pylist() == [{"a": 1, "b": 2}]


def test_near_duplicates_that_share_no_bucket(spark):
    """Pairs at exactly 0.8, picked because no band of their signatures is equal."""
    texts = []
    for made_up in (35796, 63675):
        same = " ".join(f"w{made_up}x{k}" for k in range(12))
        texts += [(len(texts), f"{same} first"), (len(texts) + 1, f"{same} second")]
        marks = signatures(*W.shingles(W.words(*W.text_bytes(pa.array([x for _, x in texts[-2:]])))))
        assert not (marks[0] == marks[1]).reshape(-1, 4).all(axis=1).any()
    texts += [(10 + k, " ".join(prose(k, 40))) for k in range(20)]
    found = {r.doc_id: r.class_id for r in near_duplicates(frame(spark, texts)).collect()}
    assert found == {i: i for i, _ in texts} | {1: 0, 3: 2}


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates(frame(spark, [])).count() == 0


def test_decontamination_tolerates_substitutions(spark):
    items = [(i, " ".join(prose(300 + i, 30))) for i in range(5)] + [(8, None), (9, "too short")]
    leaked = prose(301, 30)
    leaked[7] = leaked[19] = "swapped"
    texts = [(0, " ".join(prose(1, 80))), (1, " ".join(prose(2, 40) + prose(300, 30))), (2, " ".join(leaked + prose(3, 9))),
             (3, " ".join(prose(302, 30)[:9] + prose(4, 60)))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contaminated(frame(spark, texts + ODD), benchmark).collect()}
    assert found == {(1, 0), (2, 1)}
    assert contaminated(frame(spark, texts), benchmark.limit(0)).count() == 0


def test_decontamination_of_short_items_with_one_changed_word(spark):
    item, long = prose(310, 20), prose(311, 60)
    texts = [(k, " ".join(prose(320 + k, 30) + item[:k] + ["swapped"] + item[k + 1:] + prose(350 + k, 30))) for k in range(20)]
    texts.append((20, " ".join(long[:7] + prose(312, 11) + long[18:45] + prose(313, 30))))
    benchmark = spark.createDataFrame([(0, " ".join(item)), (1, " ".join(long))], "item_id long, text string")
    found = {r.doc_id: (r.item_id, r.start, r.words) for r in contaminated(frame(spark, texts), benchmark).collect()}
    assert {k: found[k] for k in range(20)} == {k: (0, 30, 20) for k in range(20)}
    assert found[20][:2] == (1, 0) and found[20][2] >= 27


def test_cuts_match_brute_force():
    draw = random.Random(9)
    for _ in range(40):
        places = np.cumsum([draw.randint(1, 9) for _ in range(10)])
        penalties = np.array([draw.choice([0.0, 2.0]) for _ in places])
        cost = {0: 0.0}
        for place, penalty in zip(places.tolist(), penalties, strict=True):
            cost[place] = min(cost[p] + 16 - (place - p) + penalty for p in cost if place - p <= 16)
        cuts = choose_cuts(places, penalties, 16)
        price = dict(zip(places.tolist(), penalties, strict=True))
        total = sum(16 - (b - a) + price[b] for a, b in zip([0, *cuts], cuts, strict=False))
        assert cuts[-1] == places[-1] and total == pytest.approx(cost[places[-1]])


def test_packing_gives_back_every_token(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [(i, ". ".join(prose(i, 30 * i + 1))) for i in range(40)] + ODD + [(7, "again"), (950, "<|endoftext|> it's 10"),
                                                                                    (951, "a \n <|endoftext|><|endoftext|>  b")]
    pieces = pack_documents(frame(spark, texts)).toPandas()
    for i, text in texts:
        if i == 7:
            continue
        own = pieces[pieces.doc_id == i].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert ids == [*expected, 1]
        assert own.start.tolist() == (own.length.cumsum() - own.length).tolist()
    sequences = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    for _, rows in sequences:
        assert rows.offset.tolist() == (rows.length.cumsum() - rows.length).tolist()
        assert rows.length.sum() <= 2048
    assert padding(1024) == 0 and padding(2000) == 48


def test_quality_marginals_match_enumeration():
    own, moves = np.array([0.4, -1.0, 0.2, 0.7]), np.array([[0.5, -0.3], [-0.2, 0.9]])
    total = np.zeros(4)
    everything = 0.0
    for number in range(16):
        states = [number >> k & 1 for k in range(4)]
        weight = np.exp(own @ states + sum(moves[a, b] for a, b in zip(states, states[1:], strict=False)))
        everything += weight
        total += weight * np.array(states)
    odds, _, _ = marginals(own, np.array([0, 4]), moves)
    assert 1 / (1 + np.exp(-odds)) == pytest.approx(total / everything)


def test_quality_on_held_out_documents(spark, sf_mid):
    docs, labels = (spark.read.parquet(f"{sf_mid}/{t}.parquet") for t in ("documents", "labels"))
    even = F.col("doc_id") % 2 == 0
    chain = train_quality(docs, labels.where(even))
    rows = score_quality(docs, chain).join(labels.where(~even), "doc_id").toPandas()
    assert ((rows.score >= 0.3) == (rows.quality == 1)).mean() > 0.93
    odd = score_quality(frame(spark, ODD), chain).toPandas()
    assert len(odd) == len(ODD) and odd.score.between(0, 1).all()


def test_languages_on_held_out_documents(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    even = F.col("doc_id") % 2 == 0
    net, names = train_languages(docs.where(even))
    rows = predict_languages(docs.where(~even), net, names).join(docs.select("doc_id", "lang"), "doc_id").toPandas()
    assert (rows.lang == rows.lang_pred).mean() > 0.97
    odd = predict_languages(frame(spark, ODD), net, names).toPandas().set_index("doc_id")
    assert set(odd.lang_pred[[900, 901, 902, 904]]) == {"und"} and odd.lang_pred[905] in names


def test_a_new_shard_takes_rows_only_into_itself(spark):
    rows = assign_shards(frame(spark, [(i, "x" * (i % 7)) for i in range(4000)] + ODD + [(5, "copy")])).toPandas()
    moved = rows[rows.shard != rows.grown_shard]
    assert len(moved) and set(moved.grown_shard) == {8}
    for _, slots in rows.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))
        assert 350 < len(slots) < 650


def test_url_rules(spark):
    urls = [None, "no scheme", "http://Shop.COM?q", "https://a.example.com/en/1#x", "http://www.example.com/en/2",
            "http://x.net/es/", "http://net/fr/a", "http://xnet/fr/", "ftp://cheap-pills.example/buy?a", "://", "http://example.com/EN/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages).collect()}
    assert got[0] == got[1] == got[9] == ("", "", None, "allow")
    assert got[2] == ("shop.com", "", None, got[2][3])
    assert got[3] == ("a.example.com", "/en/1", "example.com/en/", "block")
    assert got[4][2:] == ("www.example.com/en/", "allow")
    assert got[5][2:] == ("net/es/", "block") and got[6][2:] == ("net/fr/", "block") and got[7][2] is None
    assert got[8][2:] == (None, "block")
    assert got[10][2:] == ("com/", "allow")


def test_near_vectors_match_brute_force(spark):
    draw = np.random.default_rng(11)
    rows = []
    for centre in draw.normal(size=(12, 16)):
        for spread in (0.0, 0.002, 0.05, 0.05, 0.15, 0.2):
            rows.append((len(rows), (centre + spread * draw.normal(size=16)).tolist(), len(rows) % 3 // 2))
    odd = [(500, None, 0), (501, [0.0] * 16, 0), (502, [float("nan")] + [1.0] * 15, 0), (503, [None] + [1.0] * 15, 0),
           (504, rows[0][1], None), (505, [], 0), (506, [1.0, 2.0], 0), (507, [1.0, 2.0], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    unit = np.array([r[1] for r in rows]) / np.linalg.norm([r[1] for r in rows], axis=1)[:, None]
    label = np.array([r[2] for r in rows])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    got = {r.vec_id: r for r in near_vectors(table).collect()}
    assert [got[i].n_links for i in range(len(rows))] == (linked.sum(axis=1) - 1).tolist()
    smallest = np.arange(len(rows))
    for _ in rows:
        smallest = np.array([smallest[x].min() for x in linked])
    assert [got[i].component_id for i in range(len(rows))] == smallest.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(500, 506)) and got[507].component_id == 506


def test_escaping_is_reversible(spark):
    texts = ["<|end|>\n", r"<\|end|> <\\|", "[INST] [/INST] </s><s>", r"[\/INST] \[", "<<SYS>>", "plain <b>", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escape(F.col("t")).alias("e"))
    for row in rows.select("t", "e", unescape(F.col("e")).alias("u")).collect():
        assert row.u == row.t and "<|" not in row.e and "[INST]" not in row.e and "</s>" not in row.e


@pytest.mark.parametrize("budget", [120, 2048])
def test_chats_survive_formatting(spark, budget):
    draw = random.Random(13)
    rows = [(1, 0, "system", "be brief"), (2, 0, None, None), (2, 0, None, None), (3, None, "assistant", "<|end|>\n x"), (None, 1, "user", "?")]
    for turn in range(1, 300):
        rows.append((1, turn, ("user", "assistant")[turn % 2], " ".join(prose(turn, draw.choice([0, 3, 20, 200])))))
    windows = format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), budget, 30).cache()
    got = {r.conv_id: r for r in read_back(windows).collect()}
    for conv in (1, 2, 3, None):
        turns = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        text = "".join(f"{r}\n{t}\n" for r, t in turns)
        loss = "".join(t for r, t in turns if r == "assistant")
        assert got[conv].n_turns == len(turns)
        assert got[conv].turns_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    long = windows.where("conv_id = 1").collect()
    assert len(long) > 3 and all(r.text.startswith("<|turn|>system\nbe brief<|end|>") for r in long)
    assert all(r.tokens <= budget or r.text.count("<|turn|>") <= r.context + 1 for r in long)
