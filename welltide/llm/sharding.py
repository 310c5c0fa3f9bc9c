"""Places documents on shards by descending a weighted hash tree of regions, racks and shards.

At each level a document draws a number for every branch from a hash of its id and the branch, and
takes the branch whose draw, scaled by weight, is smallest. A draw does not depend on the other
branches, so a changed weight moves documents only into or out of that branch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RACKS = 2
SHARDS_PER_RACK = 2
SLOT_BUCKETS = 4096


def shard_tree(shards: int) -> dict[int, dict[int, list[int]]]:
    """Region -> rack -> shard numbers, filled in order: shard 8 opens a third region."""
    tree: dict[int, dict[int, list[int]]] = {}
    for shard in range(shards):
        rack = shard // SHARDS_PER_RACK
        tree.setdefault(rack // RACKS, {}).setdefault(rack, []).append(shard)
    return tree


def _draw(key: Column, level: str, branches: dict[int, int]) -> Column:
    """The branch with the smallest exponential draw at a rate equal to its weight."""
    def wait(branch: int, weight: int) -> Column:
        # 52 bits of the hash, moved off 0 and 1, as a uniform number.
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(level), F.lit(branch)), 12) + F.lit(0.5)) / F.lit(2.0**52)
        return F.struct((-F.log(uniform) / F.lit(float(weight))).alias("wait"), F.lit(branch).alias("branch"))
    draws = [wait(*item) for item in branches.items()]
    return (F.least(*draws) if len(draws) > 1 else draws[0])["branch"]


def shard_of(key: Column, shards: int) -> Column:
    """Shard number of a key. The tree's weights are numbers of shards below each branch.

    A new shard that opens a region of its own takes keys only into itself; one that joins a region
    may also move keys between the shards of that region.
    """
    def below(node: dict | list) -> int:
        return len(node) if isinstance(node, list) else sum(map(below, node.values()))

    def descend(node: dict | list, level: int) -> Column:
        if isinstance(node, list):
            return _draw(key, "shard", dict.fromkeys(node, 1))
        chosen = _draw(key, ("region", "rack")[level], {k: below(v) for k, v in node.items()})
        paths = [(k, descend(v, level + 1)) for k, v in node.items()]
        out = paths[-1][1]
        for branch, path in paths[:-1]:
            out = F.when(chosen == branch, path).otherwise(out)
        return out
    return descend(shard_tree(shards), 0)


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Place every document: (doc_id, size, text_crc32, shard, slot, grown_shard), one row per row.

    size is the text's UTF-8 bytes plus one (null text: one), slot counts the rows of a shard from 0
    without gaps, grown_shard is the place if one more shard existed. Equal doc_ids share a shard.

    Slots are numbered inside hash buckets of each shard, after the rows of the buckets before, so
    no task sees a whole shard.
    """
    text = F.coalesce("text", F.lit(""))
    placed = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                         shard_of(F.col("doc_id"), shards).alias("shard"),
                         shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"),
                         F.pmod(F.xxhash64("doc_id"), F.lit(SLOT_BUCKETS)).alias("bucket"))
    counts = placed.groupBy("shard", "bucket").count()
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("shard", "bucket").orderBy("doc_id", "size", "text_crc32")
    return (placed.withColumn("place", F.row_number().over(within) - 1).join(offsets, ["shard", "bucket"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("base") + F.col("place")).alias("slot"), "grown_shard"))
