"""Calendar and well dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from welltide.functions import clean_lift_type, clean_text

WELL_ATTRIBUTES = ["well_name", "asset", "route", "lift_type"]


def dim_date(daily_production: DataFrame, chem_rate_changes: DataFrame,
             failure_events: DataFrame) -> DataFrame:
    """Every day from the earliest to the latest operational date, with calendar parts."""
    dates = (daily_production.select(F.col("date").alias("d"))
             .unionByName(chem_rate_changes.select(F.col("date").alias("d")))
             .unionByName(failure_events.select(F.col("install_date").alias("d")))
             .unionByName(failure_events.select(F.col("fail_date").alias("d"))))
    bounds = dates.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).filter(F.col("lo").isNotNull())
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    d = F.col("date")
    return days.select(
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.date_format(d, "MMM").alias("month_name"),
        F.date_format(d, "yyyy-MM").alias("month_key"),
        F.quarter(d).alias("quarter"),
        F.dayofmonth(d).alias("day"),
        F.date_format(d, "EEEE").alias("weekday_name"),
        F.weekofyear(d).alias("iso_week"),
        (F.last_day(d) == d).alias("is_month_end"),
        F.dayofmonth(F.last_day(d)).alias("days_in_month"),
    )


def dim_well(well_master: DataFrame) -> DataFrame:
    """Distinct well attribute rows with UNKNOWN defaults and constant profile columns."""
    w = well_master.select(
        clean_text("well_id").alias("well_id"),
        clean_text("well_name").alias("well_name"),
        clean_text("asset").alias("asset"),
        clean_text("route").alias("route"),
        clean_lift_type("lift_type").alias("lift_type"),
    ).distinct()
    return w.select(
        "well_id",
        *[F.coalesce(c, F.lit("UNKNOWN")).alias(c) for c in WELL_ATTRIBUTES],
        F.lit("UNKNOWN").alias("well_status"),
        F.lit("EQP_UNKNOWN").alias("equipment_profile_id"),
        F.lit(True).alias("is_active_flag"),
    )


def well_attributes(dim_well_df: DataFrame) -> DataFrame:
    """One attribute row per well: the smallest (name, asset, route, lift type).

    Reports join this, never the raw dimension, so a well listed twice does not
    multiply their rows.
    """
    best = dim_well_df.groupBy("well_id").agg(F.min(F.struct(*WELL_ATTRIBUTES)).alias("a"))
    return best.select("well_id", *[F.col(f"a.{c}").alias(c) for c in WELL_ATTRIBUTES])


def with_well_attributes(df: DataFrame, attrs: DataFrame, default: str | None = "UNKNOWN") -> DataFrame:
    j = df.join(attrs, "well_id", "left")
    if default is None:
        return j
    return j.select(*[F.coalesce(F.col(c), F.lit(default)).alias(c) if c in WELL_ATTRIBUTES else F.col(c)
                      for c in j.columns])


def well_lift_types(well_master: DataFrame) -> DataFrame:
    """Lift type per well from the master list: the smallest non-null value."""
    return (well_master.select(clean_text("well_id").alias("well_id"),
                               clean_lift_type("lift_type").alias("lt"))
            .groupBy("well_id").agg(F.min("lt").alias("lift_type")))
