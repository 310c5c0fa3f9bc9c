"""Production reports: monthly summary, decline forecast, and what workovers gained."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from welltide.functions.numeric import snap

FORECAST_DAYS = 365
#: A decline line through fewer producing days says little.
LEAST_PRODUCING_DAYS = 30
#: Calendar days looked at on either side of a workover.
UPLIFT_DAYS = 30
_SAME = 1e-6


def production_summary(fact_production: DataFrame, attrs: DataFrame) -> DataFrame:
    """Monthly production per route, asset and field.

    One row per month and well is made first. It is small, has one asset and route, and counts as one
    well at every level, so the three levels need no distinct count.
    """
    f = fact_production.where("date is not null")
    down = (F.col("boe") == 0) & (F.col("oil_bbl").isNotNull() | F.col("gas_mcf").isNotNull())
    volumes = ["oil_bbl", "gas_mcf", "water_bbl", "boe"]
    per_well = f.groupBy("well_id", F.date_format("date", "yyyy-MM").alias("month_key")).agg(
        F.count("*").alias("reported_days"), F.count_if(down).alias("down_days"), *[F.coalesce(F.sum(v), F.lit(0.0)).alias(v) for v in volumes])
    placed = per_well.join(attrs.select("well_id", "asset", "route"), "well_id", "left").fillna("UNKNOWN", ["asset", "route"])
    month, asset, route = (F.col(c) for c in ("month_key", "asset", "route"))
    levels = placed.groupingSets([[month, asset, route], [month, asset], [month]], month, asset, route).agg(
        F.when(F.grouping("route") == 0, "ROUTE").when(F.grouping("asset") == 0, "ASSET").otherwise("FIELD").alias("row_level"),
        F.count("*").alias("well_count"), *[F.sum(c).alias(c) for c in ("reported_days", "down_days")], *[snap(F.sum(v)).alias(v) for v in volumes])
    # A group's window holds one row per month.
    before = Window.partitionBy("row_level", "asset", "route").orderBy("month_key")
    first_day = F.to_date(F.concat("month_key", F.lit("-01")))
    follows = F.lag(first_day).over(before) == F.add_months(first_day, -1)
    return levels.select(
        "month_key", "row_level", "asset", "route", "well_count", "reported_days", "down_days", *volumes,
        (F.col("boe") / F.col("reported_days")).alias("boe_per_well_day"),
        F.when(follows, snap(F.col("boe") - F.lag("boe").over(before))).alias("boe_change"))


def production_decline_forecast(fact_production: DataFrame) -> DataFrame:
    """Exponential oil decline per well, fitted to the logarithm of its rates, and the oil of the next year.

    The line comes from aggregates that combine in every task, so a well's days never meet in one place.
    """
    day, rate = F.datediff("date", F.lit("2000-01-01")).cast("double"), F.log("oil_bbl")
    wells = fact_production.where("oil_bbl > 0 and date is not null").groupBy("well_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count("*").alias("producing_days"),
        F.regr_slope(rate, day).alias("slope"), F.regr_r2(rate, day).alias("r2"), F.avg(day).alias("mean_day"), F.avg(rate).alias("mean_rate"),
        F.min(day).alias("first_day"), F.max(day).alias("last_day"), (F.min("oil_bbl") < F.max("oil_bbl")).alias("varies"))

    def line(at: Column) -> Column:
        return F.exp(F.col("mean_rate") + F.col("slope") * (at - F.col("mean_day")))

    slope = F.col("slope")
    # A geometric series; its factor tends to the number of days as the slope tends to 0.
    days = F.when(F.abs(slope) < 1e-12, F.lit(float(FORECAST_DAYS))).otherwise(F.expm1(slope * FORECAST_DAYS) / F.expm1(slope))
    enough = F.col("producing_days") >= LEAST_PRODUCING_DAYS
    return wells.select(
        "well_id", "first_date", "last_date", "producing_days", F.when(enough, line(F.col("first_day"))).alias("initial_rate"),
        F.when(enough, -slope).alias("decline_per_day"), F.when(enough & F.col("varies"), F.col("r2")).alias("r_squared"),
        F.when(enough, line(F.col("last_day") + 1) * days).alias("forecast_oil_365"))


def workover_uplift(fact_workovers: DataFrame, fact_production: DataFrame) -> DataFrame:
    """Mean production in the 30 calendar days before and after every dated workover, and its cost per barrel gained.

    Workovers and production days of a well lie on one time line, and frames of calendar days read both
    sides; no workover is joined to its days. A window holds one well's days and workovers.
    """
    columns = ["load_seq", "workover_event_id", "well_id", "event_date", "work_type", "cost"]
    events = fact_workovers.where("event_date is not null").select(*columns, F.lit(True).alias("event"))
    days = fact_production.where("date is not null").select("well_id", F.col("date").alias("event_date"), "boe", F.lit(False).alias("event"))
    line = events.unionByName(days, allowMissingColumns=True).withColumn("day", F.datediff("event_date", F.lit("2000-01-01")))
    order = Window.partitionBy("well_id").orderBy("day")
    produced = F.when(~F.col("event"), F.lit(1))
    sides = {"before": order.rangeBetween(-UPLIFT_DAYS, -1), "after": order.rangeBetween(1, UPLIFT_DAYS)}
    seen = line.select("*", *[snap(F.avg("boe").over(w)).alias(f"boe_{k}") for k, w in sides.items()],
                       *[F.count(produced).over(w).alias(f"days_{k}") for k, w in sides.items()],
                       (F.count_if("event").over(order.rangeBetween(-UPLIFT_DAYS, UPLIFT_DAYS)) - 1).alias("other_workovers")).where("event")
    gain = F.col("boe_after") - F.col("boe_before")
    uplift = F.when(F.abs(gain) < _SAME, F.lit(0.0)).otherwise(gain)
    return seen.withColumn("uplift_boe", uplift).select(
        *columns, "boe_before", "boe_after", "days_before", "days_after", "uplift_boe",
        F.when(F.col("uplift_boe") > 0, F.col("cost") / F.col("uplift_boe")).alias("cost_per_boe"), "other_workovers")
