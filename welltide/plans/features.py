"""Well-day features on the production spine, and the failure labels.

The spine is the daily production fact: one row per well and day. Each
feature source is aggregated to that grain first and left-joined on
(well, day); all trailing features are then row windows per well ordered by
day. A well's window partition holds at most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from welltide.operators.windows import (asof_backward, next_event_after, ordered,
                                        rolling_mean, rolling_sum)

SPINE = ["well_id", "date"]


def _spine(fact_production: DataFrame, *cols: str) -> DataFrame:
    return fact_production.select(*SPINE, *cols)


# ---------------------------------------------------------------- per-day inputs

def chemistry_per_day(recon_coded: DataFrame) -> DataFrame:
    """Chemistry exception and gap counts and spend per well-day."""
    return recon_coded.groupBy(*SPINE).agg(
        F.count_if(F.col("exception_code") != "OK").alias("chem_exceptions"),
        F.count_if(F.col("feed_status").isin("UNDERFEED", "OVERFEED")).alias("chem_non_compliant"),
        F.count_if(F.col("feed_status").isin("MISSING_TARGET", "MISSING_ACTUAL")).alias("chem_any_missing"),
        F.count_if(F.col("feed_status") == "MISSING_TARGET").alias("chem_target_missing"),
        F.count_if(F.col("feed_status") == "MISSING_ACTUAL").alias("chem_actual_missing"),
        F.sum("actual_cost").alias("chem_spend"))


def telemetry_per_day(daily_scada: DataFrame) -> DataFrame:
    return daily_scada.select(*SPINE, "runtime_hr", "fillage_pct", "trip_count", "shutdown_count",
                              "deterioration_score", "pre_failure_flag")


def dated_failures(fact_failures: DataFrame) -> DataFrame:
    """Failures with a fail date, repeated reports counted once per event id."""
    return (fact_failures.filter(F.col("fail_date").isNotNull())
            .dropDuplicates(["failure_event_id"]))


def failures_per_day(fact_failures: DataFrame) -> DataFrame:
    fails = dated_failures(fact_failures).select("well_id", F.col("fail_date").alias("date"))
    return fails.groupBy(*SPINE).agg(F.count(F.lit(1)).alias("n_fail"))


def workovers_per_day(fact_workovers: DataFrame) -> DataFrame:
    return (fact_workovers.filter(F.col("event_date").isNotNull())
            .groupBy("well_id", F.col("event_date").alias("date"))
            .agg(F.count(F.lit(1)).alias("n_workover"), F.sum("cost").alias("workover_cost")))


def feature_panel(fact_production: DataFrame, *per_day: DataFrame) -> DataFrame:
    """The production spine with the columns of every per-day input, one row per well-day.

    All inputs are unioned and reduced with one aggregation on (well, day), so
    the spine and its inputs are shuffled once, whatever their number. Every
    input holds at most one row per well-day, so ``max`` picks its value.
    Failures on days off the spine are kept until ``latest_fail_date`` is
    carried forward, then only spine rows remain; the caller's row windows
    reuse this partitioning by well and its order by day.
    """
    spine = _spine(fact_production, "oil_bbl", "gas_mcf", "water_bbl", "total_fluid_bbl", "boe",
                   "gfflap").withColumn("_on_spine", F.lit(True))
    rows = spine
    for frame in per_day:
        rows = rows.unionByName(frame, allowMissingColumns=True)
    values = [c for c in rows.columns if c not in SPINE]
    panel = rows.groupBy(*SPINE).agg(*[F.max(c).alias(c) for c in values])
    if "n_fail" in panel.columns:
        upto = ordered(["well_id"]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        fail_day = F.when(F.col("n_fail") > 0, F.col("date"))
        panel = panel.withColumn("latest_fail_date", F.max(fail_day).over(upto))
    return panel.filter(F.col("_on_spine")).drop("_on_spine")


# ---------------------------------------------------------------- feature columns

def _z(c: str, zero=0) -> Column:
    return F.coalesce(F.col(c), F.lit(zero))


def trend_columns(w) -> list[Column]:
    oil, water = _z("oil_bbl", 0.0), _z("water_bbl", 0.0)
    boe = F.col("boe")
    return [
        F.when(oil + water != 0, water / (oil + water)).alias("water_cut"),
        (boe - F.lag(boe, 7).over(w)).alias("boe_change_7"),
        rolling_mean(boe, w, 7).alias("boe_mean_7"),
    ]


def sparse_first_pass(w) -> list[Column]:
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    test_date = F.when(F.col("gfflap").isNotNull(), F.col("date"))
    return [F.last("gfflap", ignorenulls=True).over(upto).alias("gfflap_last"),
            F.last(test_date, ignorenulls=True).over(upto).alias("_test_date")]


def sparse_columns(w) -> list[Column]:
    return [F.datediff("date", "_test_date").alias("days_since_gfflap"),
            (F.col("gfflap_last") - F.lag("gfflap_last", 1).over(w)).alias("gfflap_change")]


def chemistry_columns(w) -> list[Column]:
    return [
        rolling_sum(_z("chem_exceptions"), w, 7).cast("long").alias("chem_exception_7"),
        rolling_sum(_z("chem_non_compliant"), w, 7).cast("long").alias("chem_non_compliant_7"),
        rolling_sum(_z("chem_any_missing"), w, 7).cast("long").alias("chem_any_missing_7"),
        rolling_sum(_z("chem_target_missing"), w, 7).cast("long").alias("chem_target_missing_7"),
        rolling_sum(_z("chem_actual_missing"), w, 7).cast("long").alias("chem_actual_missing_7"),
        rolling_sum(_z("chem_spend", 0.0), w, 30).alias("chem_spend_30"),
    ]


def telemetry_columns(w) -> list[Column]:
    return [
        rolling_mean(_z("runtime_hr", 0.0), w, 7).alias("runtime_7_mean"),
        rolling_mean(_z("fillage_pct", 0.0), w, 7).alias("fillage_7_mean"),
        rolling_sum(_z("trip_count", 0.0), w, 7).alias("trip_count_7"),
        rolling_sum(_z("shutdown_count", 0.0), w, 7).alias("shutdown_count_7"),
        (F.col("fillage_pct") - F.lag("fillage_pct", 7).over(w)).alias("fillage_change_7"),
        _z("deterioration_score", 0.0).alias("deterioration_score"),
        F.coalesce(F.col("pre_failure_flag"), F.lit(False)).alias("pre_failure_flag"),
    ]


def recency_columns(w) -> list[Column]:
    return [F.datediff(F.col("date"), F.col("latest_fail_date")).alias("days_since_failure"),
            rolling_sum(_z("n_fail"), w, 90).cast("long").alias("failures_90")]


def workover_columns(w) -> list[Column]:
    return [rolling_sum(_z("n_workover"), w, 90).cast("long").alias("workovers_90"),
            rolling_sum(_z("workover_cost", 0.0), w, 90).alias("workover_cost_90")]


def _names(cols: list[Column], panel: DataFrame) -> list[str]:
    return panel.select(*cols).columns


# ---------------------------------------------------------------- feature tables

def production_trend_features(fact_production: DataFrame) -> DataFrame:
    w = ordered(["well_id"])
    return feature_panel(fact_production).select(*SPINE, "boe", *trend_columns(w))


def sparse_test_features(fact_production: DataFrame) -> DataFrame:
    """Latest sparse test value carried forward, its age and change from the previous row."""
    w = ordered(["well_id"])
    first = feature_panel(fact_production).select(*SPINE, *sparse_first_pass(w))
    return first.select(*SPINE, "gfflap_last", *sparse_columns(w))


def chemistry_history_features(fact_production: DataFrame, recon_coded: DataFrame) -> DataFrame:
    w = ordered(["well_id"])
    panel = feature_panel(fact_production, chemistry_per_day(recon_coded))
    return panel.select(*SPINE, *chemistry_columns(w))


def telemetry_history_features(fact_production: DataFrame, daily_scada: DataFrame) -> DataFrame:
    w = ordered(["well_id"])
    panel = feature_panel(fact_production, telemetry_per_day(daily_scada))
    return panel.select(*SPINE, *telemetry_columns(w))


def failure_recency_features(fact_production: DataFrame, fact_failures: DataFrame) -> DataFrame:
    w = ordered(["well_id"])
    panel = feature_panel(fact_production, failures_per_day(fact_failures))
    return panel.select(*SPINE, *recency_columns(w))


def workover_history_features(fact_production: DataFrame, fact_workovers: DataFrame) -> DataFrame:
    w = ordered(["well_id"])
    panel = feature_panel(fact_production, workovers_per_day(fact_workovers))
    return panel.select(*SPINE, *workover_columns(w))


def risk_inputs(fact_production: DataFrame, daily_scada: DataFrame, fact_failures: DataFrame) -> DataFrame:
    """Spine well-days with the day's deterioration score and failures over 90 rows."""
    w = ordered(["well_id"])
    panel = feature_panel(fact_production, telemetry_per_day(daily_scada), failures_per_day(fact_failures))
    return panel.select(*SPINE, _z("deterioration_score", 0.0).alias("deterioration_score"),
                        rolling_sum(_z("n_fail"), w, 90).cast("long").alias("failures_90"))


ATTRIBUTES = ("well_name", "asset", "route", "lift_type", "well_status", "equipment_profile_id")


def ml_feature_well_daily(fact_production: DataFrame, recon_coded: DataFrame, daily_scada: DataFrame,
                          fact_failures: DataFrame, fact_workovers: DataFrame,
                          dim_well_df: DataFrame) -> DataFrame:
    """All well-day features plus well attributes; one row per well and day.

    One panel holds the spine and every per-day input; all trailing features
    are computed over one window specification (one sort per well).
    """
    w = ordered(["well_id"])
    panel = feature_panel(fact_production, chemistry_per_day(recon_coded), telemetry_per_day(daily_scada),
                          failures_per_day(fact_failures), workovers_per_day(fact_workovers))
    base = ["oil_bbl", "gas_mcf", "water_bbl", "total_fluid_bbl", "boe"]
    first = panel.select(*SPINE, *base, *trend_columns(w), *sparse_first_pass(w), *chemistry_columns(w),
                         *telemetry_columns(w), *recency_columns(w), *workover_columns(w))
    feats = first.select(*SPINE, *base, "water_cut", "boe_change_7", "boe_mean_7", "gfflap_last",
                         *sparse_columns(w),
                         *[c for c in first.columns if c.startswith("chem_")],
                         "runtime_7_mean", "fillage_7_mean", "trip_count_7", "shutdown_count_7",
                         "fillage_change_7", "deterioration_score", "pre_failure_flag",
                         "days_since_failure", "failures_90", "workovers_90", "workover_cost_90")
    attrs = dim_well_df.groupBy("well_id").agg(F.min(F.struct(*ATTRIBUTES)).alias("a"))
    attrs = attrs.select("well_id", *[F.col(f"a.{c}").alias(c) for c in ATTRIBUTES])
    j = feats.join(attrs, "well_id", "left")
    known = [F.col("well_name").isNotNull().alias("well_known_flag"),
             (F.coalesce(F.col("lift_type"), F.lit("UNKNOWN")) != "UNKNOWN").alias("lift_type_known_flag")]
    filled = [F.coalesce(F.col(c), F.lit("EQP_UNKNOWN" if c == "equipment_profile_id" else "UNKNOWN")).alias(c)
              for c in ATTRIBUTES]
    return j.select(*[c for c in feats.columns], *filled, *known)


# ---------------------------------------------------------------- labels

LABEL_HORIZONS = (7, 14, 30)


def failure_labels(fact_production: DataFrame, fact_failures: DataFrame) -> DataFrame:
    """Does the well fail within the next 7, 14 or 30 calendar days, and how next.

    The nearest later failure is found with one descending window per well;
    a failure on the day itself is not "within" (the horizon is (day, day + h]).
    """
    spine = _spine(fact_production).distinct()
    # Every report counts here: reports that share an event id may differ in type.
    fails = fact_failures.filter(F.col("fail_date").isNotNull()).select(
        "well_id", F.col("fail_date").alias("date"),
        F.col("failure_type").isNull().alias("_type_null"), "failure_type")
    nxt = next_event_after(spine, fails, ["well_id"], "date", ["_type_null", "failure_type"])
    gap = F.datediff(F.col("next._date"), F.col("date"))
    cols = [F.coalesce(gap <= h, F.lit(False)).alias(f"failure_within_{h}d") for h in LABEL_HORIZONS]
    out = nxt.select(*SPINE, *cols, F.col("next.failure_type").alias("failure_type_future"))
    return out.select(*SPINE, *[f"failure_within_{h}d" for h in LABEL_HORIZONS],
                      F.col("failure_within_30d").cast("int").alias("failure_next_30d_flag"),
                      "failure_type_future")
