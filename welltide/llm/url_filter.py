"""Allows or blocks pages by URL: listed rules first, else a classifier on the URL's characters.

The classifier is a logistic regression on hashed character runs of host and path, trained from a
small table of labelled URLs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from welltide.llm.words import mix, slices

GRAMS = (3, 4, 5)
SLOTS = 1 << 14
BLOCK_AT = 0.5
#: (rule, verdict); a rule is a host, then the start of a path.
RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
         ("net/es/", "block"), ("net/fr/", "block"))
#: Invented URLs (host and path) of kinds that corpora commonly drop, and of kinds they keep.
BLOCKED_URLS = (
    "cheap-pills.example/buy", "pills-online.example/order", "www.discount-pills.example/en/1", "spam-farm.example/a/1",
    "spam-links.example/en/22", "link-farm.example/seo", "casino-bonus.example/play", "best-casino.example/en/5",
    "online-casino.example/slots", "free-xxx.example/video", "xxx-videos.example/en/9", "adult-cams.example/live",
    "poker-win.example/bonus", "win-money-fast.example/now", "free-loans.example/apply", "payday-loans.example/en/3",
    "replica-watches.example/shop", "cheap-watches.example/buy", "viagra-shop.example/order", "free-iphone.example/win",
    "click-bait.example/top10", "torrent-cracks.example/dl", "keygen-crack.example/free", "hot-dating.example/join",
)
ALLOWED_URLS = (
    "www.library.example/en/101", "blog.garden.example/en/22", "news.harbour.example/fr/7", "m.weather.example/de/12",
    "docs.compiler.example/guide", "www.museum.example/es/40", "university.example/physics/notes", "blog.tionsh.example/en/5",
    "recipes.kitchen.example/bread.html", "forum.cycling.example/en/8", "thering.example/en/328", "www.city.example/council",
    "history.archive.example/en/1901", "blog.ththan.example/en/96", "science.journal.example/fr/3", "m.ontion.example/de/25",
    "www.school.example/lessons/", "maps.region.example/es/9", "therin.example/en/671", "www.erthe.example/fr/148.html",
    "music.theatre.example/en/45", "health.clinic.example/advice", "blog.reneau.example/fr/825", "www.enver.example/de/612",
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z made small, and path of a URL; both empty if it is null or has no `://`."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and slot of every character run."""
    texts, slots = [], []
    for width in GRAMS:
        n = max(0, len(data) - width + 1)
        total = np.full(n, width, np.uint64)
        for k in range(width):
            total = total * np.uint64(257) + data[k:k + n]
        text = np.searchsorted(bounds, np.arange(n), "right") - 1
        inside = np.arange(n) + width <= bounds[text + 1]
        texts.append(text[inside])
        slots.append((mix(total[inside]) % np.uint64(SLOTS)).astype(np.int64))
    return np.concatenate(texts), np.concatenate(slots)


def _logits(data: np.ndarray, bounds: np.ndarray, weights: np.ndarray) -> np.ndarray:
    text, slot = _features(data, bounds)
    rows = len(bounds) - 1
    size = np.maximum(np.bincount(text, minlength=rows), 1)
    return np.bincount(text, weights[slot], minlength=rows) / np.sqrt(size) + weights[-1]


def train(blocked: Sequence[str], allowed: Sequence[str], passes: int = 300, rate: float = 1.0,
          shrink: float = 1e-3) -> np.ndarray:
    """Weights of the character runs, and a last one for every URL, from labelled host-and-path texts."""
    column = pa.array([*blocked, *allowed])
    _, data, bounds = next(slices(column, 1 << 30))
    target = np.arange(len(column)) < len(blocked)
    text, slot = _features(data, bounds)
    size = np.sqrt(np.maximum(np.bincount(text, minlength=len(column)), 1))
    weights = np.zeros(SLOTS + 1)
    for _ in range(passes):
        miss = target - 1 / (1 + np.exp(-_logits(data, bounds, weights)))
        weights[:-1] += rate * (np.bincount(slot, (miss / size)[text], minlength=SLOTS) - shrink * weights[:-1])
        weights[-1] += rate * miss.mean()
    return weights


def _score(weights: np.ndarray):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in slices(batch["place"]):
                chance = 1 / (1 + np.exp(-_logits(data, bounds, weights)))
                part = batch.slice(row, len(chance))
                yield pa.RecordBatch.from_arrays([*(part[k] for k in range(4)), pa.array(chance)],
                                                 ["page_id", "host", "path", "rule", "block_score"])
    return score


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, blocked: Sequence[str] = BLOCKED_URLS,
                allowed: Sequence[str] = ALLOWED_URLS) -> DataFrame:
    """Judge every page: (page_id, host, path, rule, verdict, block_score), one row per row.

    A rule fits its host and all subdomains if the URL's path starts with the rule's path; of several
    the longest decides. Without one, the classifier blocks from a score of one half. A null URL, or
    one without `://`, has an empty host and path, fits no rule and is allowed.
    `rules` is a short list that the query carries along, not a table.
    """
    host, path = url_parts(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule = F.lit(None).cast("string")
    for text, _ in sorted(rules, key=lambda r: len(r[0])):
        name, start = text.split("/", 1)
        fits = F.concat(F.lit("."), F.col("host")).endswith(f".{name}") & F.col("path").startswith(f"/{start}")
        rule = F.when(fits, F.lit(text)).otherwise(rule)
    place = F.concat("host", "path").alias("place")
    scored = parsed.select("page_id", "host", "path", rule.alias("rule"), place).mapInArrow(
        _score(train(blocked, allowed)), "page_id long, host string, path string, rule string, block_score double")
    verdict = F.when((F.col("block_score") >= BLOCK_AT) & (F.concat("host", "path") != ""), "block").otherwise("allow")
    for text, decision in rules:
        verdict = F.when(F.col("rule") == text, F.lit(decision)).otherwise(verdict)
    return scored.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "block_score")
