"""Row-based window features, as-of lookups and streaks over daily panels.

Daily panels hold at most one row per entity and day, so a window partition
is bounded by the number of calendar days, whatever the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from welltide.functions.numeric import snap


def ordered(partition: Sequence[str], order: Sequence[str] | str = "date") -> WindowSpec:
    if isinstance(order, str):
        order = [order]
    return Window.partitionBy(*partition).orderBy(*order)


def trailing_rows(spec: WindowSpec, n: int) -> WindowSpec:
    """The current row and the n-1 rows before it (rows, not days)."""
    return spec.rowsBetween(1 - n, Window.currentRow)


def rolling_sum(c: Column, spec: WindowSpec, n: int) -> Column:
    """Sum over the trailing n rows, rounded as :func:`welltide.functions.snap`."""
    return snap(F.sum(c).over(trailing_rows(spec, n)))


def rolling_mean(c: Column, spec: WindowSpec, n: int) -> Column:
    """Mean over the trailing n rows, rounded as :func:`welltide.functions.snap`."""
    return snap(F.avg(c).over(trailing_rows(spec, n)))


def running_streak(flag: Column, spec: WindowSpec) -> Column:
    """Consecutive rows with ``flag`` true ending at the current row; 0 when false.

    Gaps and islands: row number minus the row number of the latest false row.
    """
    rn = F.row_number().over(spec)
    upto = spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_reset = F.max(F.when(~flag, rn)).over(upto)
    return F.when(flag, rn - F.coalesce(last_reset, F.lit(0))).otherwise(F.lit(0)).cast("int")


def asof_backward(spine: DataFrame, events: DataFrame, keys: Sequence[str],
                  date_col: str, event_cols: Sequence[str], out: str = "asof") -> DataFrame:
    """For each spine row, the latest event of the same key on or before its date.

    Events and spine rows are unioned and ordered by date, events first on
    equal dates; a running ``last(..., ignorenulls)`` carries the whole event
    record forward, so an event whose values are null still replaces the
    earlier one. No pairs are generated: the cost is one sort per key.
    The result is the spine with a struct column ``out`` (null before the
    first event) holding ``event_cols`` and the event's date as ``_date``.
    """
    spine_cols = spine.columns
    ev = events.select(*keys, F.col(date_col).alias("_d"),
                       F.struct(F.col(date_col).alias("_date"), *event_cols).alias("_ev"),
                       F.lit(0).alias("_kind"))
    sp = spine.select(*keys, F.col(date_col).alias("_d"),
                      F.lit(None).cast(ev.schema["_ev"].dataType).alias("_ev"),
                      F.lit(1).alias("_kind"),
                      F.struct(*[F.col(c) for c in spine_cols]).alias("_sp"))
    ev = ev.withColumn("_sp", F.lit(None).cast(sp.schema["_sp"].dataType))
    both = ev.unionByName(sp)
    w = (Window.partitionBy(*keys).orderBy("_d", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = both.withColumn(out, F.last("_ev", ignorenulls=True).over(w))
    return (carried.filter(F.col("_kind") == 1)
            .select(*[F.col(f"_sp.{c}").alias(c) for c in spine_cols], F.col(out)))


def next_event_after(spine: DataFrame, events: DataFrame, keys: Sequence[str],
                     date_col: str, order_struct_cols: Sequence[str], out: str = "next") -> DataFrame:
    """For each spine row, the earliest event of the same key strictly after its date.

    Union ordered by date descending with spine rows first on equal dates; a running
    ``min`` over the rows already passed gives the nearest later event. The event is a
    struct whose first field is its date (``_date``) followed by ``order_struct_cols``,
    so ties on date go to the smallest of those values.
    """
    spine_cols = spine.columns
    ev = events.select(*keys, F.col(date_col).alias("_d"),
                       F.struct(F.col(date_col).alias("_date"), *order_struct_cols).alias("_ev"),
                       F.lit(1).alias("_kind"))
    sp = spine.select(*keys, F.col(date_col).alias("_d"),
                      F.lit(None).cast(ev.schema["_ev"].dataType).alias("_ev"),
                      F.lit(0).alias("_kind"),
                      F.struct(*[F.col(c) for c in spine_cols]).alias("_sp"))
    ev = ev.withColumn("_sp", F.lit(None).cast(sp.schema["_sp"].dataType))
    both = ev.unionByName(sp)
    # Descending date; on one date spine rows come before events, so a
    # same-day event is not "after" the spine row.
    w = (Window.partitionBy(*keys).orderBy(F.col("_d").desc(), F.col("_kind"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = both.withColumn(out, F.min("_ev").over(w))
    return (carried.filter(F.col("_kind") == 0)
            .select(*[F.col(f"_sp.{c}").alias(c) for c in spine_cols], F.col(out)))
