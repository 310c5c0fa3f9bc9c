"""Core facts: daily production, failure and workover events, month close."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from welltide.functions import clean_text, is_truthy, yyyymmdd_or_na
from welltide.operators.dedupe import best_row
from welltide.operators.prefix import running_totals
from welltide.plans.staging import production_rows, stage_workovers

log = logging.getLogger(__name__)

# Gas is converted to barrels of oil equivalent at 6 mcf per barrel.
GAS_MCF_PER_BOE = 6.0


def fact_production_daily(daily_production: DataFrame) -> DataFrame:
    """One measured row per well and day, whole row chosen by completeness.

    The kept row has the most non-null volumes, then the largest volume total,
    then the earliest arrival; its columns are not mixed with other reports.
    """
    rows = production_rows(daily_production).filter(F.col("date").isNotNull())
    vols = ("oil_bbl", "gas_mcf", "water_bbl")
    rank = F.struct(sum(F.col(v).isNotNull().cast("int") for v in vols),
                    sum(F.coalesce(F.col(v), F.lit(0.0)) for v in vols),
                    -F.col("load_seq"))
    kept = best_row(rows, ["well_id", "date"], rank, ["oil_bbl", "gas_mcf", "water_bbl", "gfflap", "load_seq"])
    oil, gas, water = (F.coalesce(F.col(c), F.lit(0.0)) for c in vols)
    return kept.select(
        "well_id", "date", "oil_bbl", "gas_mcf", "water_bbl", "gfflap",
        (oil + water).alias("total_fluid_bbl"),
        (oil + gas / GAS_MCF_PER_BOE).alias("boe"),
        F.lit("MEASURED").alias("production_status"),
        "load_seq",
    )


def unique_key_guard(daily_production: DataFrame, raise_error: bool = False) -> DataFrame:
    """Staged production keys held by more than one distinct row.

    Warns with the total and the first 20 keys; with ``raise_error`` the job
    fails when any key repeats, so a fact with a broken grain is never published.
    """
    rows = production_rows(daily_production).filter(F.col("date").isNotNull()).distinct()
    dups = (rows.groupBy("well_id", "date").agg(F.count(F.lit(1)).alias("row_count"))
            .filter(F.col("row_count") > 1))
    first = dups.orderBy("well_id", "date").limit(20).collect()
    if first:
        total = dups.count()
        log.warning("duplicate well-day keys: %d; first: %s", total,
                    [(r.well_id, str(r.date), r.row_count) for r in first])
        if raise_error:
            raise ValueError(f"production grain is not unique: {total} repeated well-day keys")
    return dups


def require_unique(table: DataFrame, keys: list[str]) -> None:
    """Fail if any key repeats, naming a few of those that do."""
    repeated = table.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1").limit(5).collect()
    if repeated:
        raise ValueError(f"{', '.join(keys)} must be unique; repeated: {[tuple(map(str, r)) for r in repeated]}")


def fact_failure_event(failure_events: DataFrame) -> DataFrame:
    """Failure events with a readable id (well_install_fail) and run life in days."""
    f = failure_events
    well = clean_text("well_id")
    return f.select(
        F.concat_ws("_", well, yyyymmdd_or_na("install_date"), yyyymmdd_or_na("fail_date")).alias("failure_event_id"),
        well.alias("well_id"),
        "install_date", "fail_date", "equipment_type", "failure_type", "failure_cause",
        "failure_location", "depth", "failure_cost", "vendor", "comment",
        F.datediff("fail_date", "install_date").alias("run_life_days"),
        F.lit("failures_file").alias("failure_source"),
    )


def fact_workover_event(workover_jobs: DataFrame) -> DataFrame:
    """Workover events with an id of well, date and arrival position.

    The position (0-based rank of the arrival sequence in the whole feed) is a
    distributed running count over the distinct sequence numbers.
    """
    staged = stage_workovers(workover_jobs)
    seqs = staged.select("load_seq").distinct()
    pos = running_totals(seqs, "load_seq", {"n": F.lit(1)}, inclusive=False)
    j = staged.join(pos, "load_seq", "left")
    return j.select(
        F.concat_ws("_", F.col("well_id"), yyyymmdd_or_na("event_date"),
                    F.col("cum_n").cast("string")).alias("workover_event_id"),
        "well_id", "event_date", "work_type", "repair_detail", "parts_replaced", "vendor",
        "cost", "comment", "load_seq",
    )


def month_close_status(fact_production: DataFrame, staged_failures: DataFrame,
                       staged_scada: DataFrame, staged_cost: DataFrame, month_locks: DataFrame,
                       as_of: str = "2024-12-15") -> DataFrame:
    """Per month: coverage, spend coverage and OPEN / PRELIMINARY / FINAL status.

    ``staged_scada`` needs only ``well_id`` and ``date``: each distinct
    telemetry well-day counts as one operational record.
    """
    ops = (fact_production.select("date", F.lit(0).alias("fin"))
           .unionByName(staged_failures.filter(F.col("fail_date").isNotNull())
                        .select(F.col("fail_date").alias("date"), F.lit(0).alias("fin")))
           .unionByName(staged_scada.select("well_id", "date").distinct().select("date", F.lit(0).alias("fin")))
           .unionByName(staged_cost.filter(F.col("date").isNotNull())
                        .select("date", F.col("actual_cost").isNotNull().cast("int").alias("fin"))))
    per_month = ops.groupBy(F.date_format("date", "yyyy-MM").alias("month_key")).agg(
        F.max("date").alias("operational_through"),
        F.count(F.lit(1)).alias("operational_records"),
        F.sum("fin").cast("long").alias("financial_records"))
    locks = month_locks.select(clean_text("month_key").alias("month_key"),
                               is_truthy("lock_flag").alias("lock_flag"), "lock_reason")
    j = per_month.join(F.broadcast(locks), "month_key", "left")
    as_of_d = F.lit(as_of).cast("date")
    this_month = F.date_format(as_of_d, "yyyy-MM")
    prev_month = F.date_format(F.add_months(as_of_d, -1), "yyyy-MM")
    locked = F.coalesce("lock_flag", F.lit(False))
    status = (F.when(locked, "FINAL").when(F.col("month_key") == this_month, "OPEN")
              .when((F.col("month_key") == prev_month) & (F.col("financial_records") == 0), "PRELIMINARY")
              .otherwise("FINAL"))
    return j.select(
        "month_key", "operational_through",
        F.when(F.col("financial_records") > 0, F.col("operational_through")).alias("financial_through"),
        "operational_records", "financial_records",
        locked.alias("lock_flag"), "lock_reason", status.alias("month_status"))
