"""Table-level fallbacks that stay inside one lazy plan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unless_any(primary: DataFrame, fallback: DataFrame) -> DataFrame:
    """``primary`` if it has any row, otherwise ``fallback`` (same columns).

    The choice is made for the whole table, not per key: fallback rows are
    kept only when a scalar subquery probing ``primary`` for one row finds
    none. Spark runs the probe once and stops at the first row.
    """
    probe = primary.select(F.lit(1).alias("_probe")).limit(1).scalar()
    return primary.unionByName(fallback.filter(probe.isNull()))


def with_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row table (a global total) to every row.

    Each column becomes an uncorrelated scalar subquery, which Spark
    evaluates once (subqueries over the same table are merged) and inlines
    as a constant: no join and no shuffle of ``df``.
    """
    return df.select("*", *[one_row.select(c).scalar().alias(c) for c in one_row.columns])
