"""Keep-last, whole-row survivorship and group counts.

All of these are aggregations rather than sorted windows: Spark combines them
map-side before the shuffle, so a key that holds a large share of the rows
costs one partial aggregate per task instead of one oversized sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_last(df: DataFrame, keys: Sequence[str], order: Column | str,
              count_as: str | None = None) -> DataFrame:
    """One row per key: the row with the largest ``order`` value (e.g. arrival sequence).

    The whole row is kept, nulls included. ``count_as`` adds the number of rows the
    key had. Ties on ``order`` must only occur between identical rows.
    """
    order = F.col(order) if isinstance(order, str) else order
    others = [c for c in df.columns if c not in keys]
    aggs = [F.max_by(F.struct(*others), order).alias("_row")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_row.{c}").alias(c) for c in others]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def best_row(df: DataFrame, keys: Sequence[str], rank: Column, cols: Sequence[str]) -> DataFrame:
    """One whole row per key: the one with the greatest ``rank`` struct."""
    out = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), rank).alias("_row"))
    return out.select(*[F.col(k) for k in keys], *[F.col(f"_row.{c}").alias(c) for c in cols])


def first_non_null_by_rank(c: str, rank: Column) -> Column:
    """Aggregate: the value of ``c`` on the best-ranked row where ``c`` is not null.

    Used for column-by-column survivorship merges: each column takes the first
    non-null value in the ranking, so two partial reports of one day combine.
    """
    return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), rank))


def with_group_count(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add the number of rows sharing each key (null key parts match each other).

    Counted with a partial aggregation and joined back, so a hot key is
    counted map-side and the join can be split by adaptive skew handling.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    # Fresh names for the key copies, so the join is not an ambiguous self-join.
    counts = counts.select(*[F.col(k).alias(f"_gk{i}") for i, k in enumerate(keys)], name)
    cond = [df[k].eqNullSafe(counts[f"_gk{i}"]) for i, k in enumerate(keys)]
    return df.join(counts, cond, "inner").select(df["*"], counts[name])


def exact_duplicate_groups(df: DataFrame, count_as: str = "copies") -> DataFrame:
    """Groups of rows equal in every column (null equals null, NaN equals NaN), size >= 2."""
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_as))
            .filter(F.col(count_as) >= 2))
