"""Exact running totals over a global order, without one-partition windows.

Range bounds of the order are taken from the data once and give every row a bucket number that
depends on its value alone. Bucket totals (one small row each) become offsets, and the running
total inside a bucket is a window over that bucket. Work and memory stay spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(df: DataFrame, order: str, sums: dict[str, Column],
                   buckets: int | None = None, inclusive: bool = True) -> DataFrame:
    """Add ``cum_<name>`` = sum of ``sums[name]`` over rows ordered up to the current one.

    ``order`` names a numeric column of distinct values, such as a distinct score. With
    ``inclusive=False`` the current row is excluded. The bounds only balance the buckets: totals are
    exact whatever they are. Finding them reads the column once more.
    """
    n = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted(set(df.approxQuantile(order, [i / n for i in range(1, n)], 0.2 / n))) if n > 1 else []
    value = F.col(order).cast("double")
    bucket = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= value)) if bounds else F.lit(0)
    placed = df.select("*", *[c.alias(f"_v_{k}") for k, c in sums.items()], bucket.alias("_bucket"))
    totals = placed.groupBy("_bucket").agg(*[F.sum(f"_v_{k}").alias(f"_t_{k}") for k in sums])
    # One row per bucket: a global window here is bounded by the bucket count.
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_bucket", *[F.coalesce(F.sum(f"_t_{k}").over(before), F.lit(0)).alias(f"_o_{k}")
                                         for k in sums])
    frame_end = Window.currentRow if inclusive else -1
    w = Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, frame_end)
    inner = placed.select("*", *[F.coalesce(F.sum(f"_v_{k}").over(w), F.lit(0)).alias(f"_i_{k}") for k in sums])
    joined = inner.join(F.broadcast(offsets), "_bucket")
    return joined.select(*df.columns, *[(F.col(f"_o_{k}") + F.col(f"_i_{k}")).alias(f"cum_{k}") for k in sums])
