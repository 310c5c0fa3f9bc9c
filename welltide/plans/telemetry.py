"""Pump telemetry: daily fact, tag mapping, lift-type summaries and surveillance.

Readings are the largest feed and one well may be polled far more often than
the rest. Every daily figure is therefore one aggregation over (well, day)
with conditional aggregates (no pivot, no per-tag joins): Spark combines
partial aggregates map-side, so a hot well never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from welltide.functions.numeric import round_half_even, snap

NUMERIC_TAGS = ["runtime_hr", "shutdown_count", "restart_count", "fillage_pct", "spm",
                "polished_rod_load", "amps", "trip_count", "intake_pressure",
                "discharge_pressure", "frequency_hz", "motor_temp"]
TEXT_TAGS = ["dyno_condition", "fault_family"]

# Deterioration score weights: per shutdown, per trip, fillage shortfall below
# 100 % per 25 points, motor temperature above 180 per 20 degrees.
SHUTDOWN_WEIGHT = 0.8
TRIP_WEIGHT = 1.2
FILLAGE_FULL, FILLAGE_DIVISOR = 100.0, 25.0
MOTOR_TEMP_BASE, MOTOR_TEMP_DIVISOR = 180.0, 20.0
PRE_FAILURE_SCORE = 3.0


def deterioration_score(shutdowns: Column, trips: Column, fillage: Column, temp: Column) -> Column:
    terms = [
        F.lit(SHUTDOWN_WEIGHT) * shutdowns,
        F.lit(TRIP_WEIGHT) * trips,
        F.greatest(F.lit(FILLAGE_FULL) - fillage, F.lit(0.0)) / FILLAGE_DIVISOR,
        F.greatest(temp - F.lit(MOTOR_TEMP_BASE), F.lit(0.0)) / MOTOR_TEMP_DIVISOR,
    ]
    return round_half_even(sum(F.coalesce(t, F.lit(0.0)) for t in terms), 3)


def daily_partials(readings: DataFrame) -> list[Column]:
    """Aggregates of one well-day: mean per numeric tag, latest text per text tag."""
    tag = F.col("tag_name")
    aggs = [snap(F.avg(F.when(tag == t, F.col("value_num")))).alias(t) for t in NUMERIC_TAGS]
    for t in TEXT_TAGS:
        has = (tag == t) & F.col("value_text").isNotNull()
        aggs.append(F.max_by(F.when(has, F.col("value_text")),
                             F.when(has, F.struct("ts", "load_seq"))).alias(t))
    return aggs


def with_scores(daily: DataFrame) -> DataFrame:
    score = deterioration_score(F.col("shutdown_count"), F.col("trip_count"),
                                F.col("fillage_pct"), F.col("motor_temp"))
    return (daily.withColumn("deterioration_score", score)
            .withColumn("pre_failure_flag", F.col("deterioration_score") >= PRE_FAILURE_SCORE))


def scada_daily(staged_scada: DataFrame) -> DataFrame:
    """One row per well-day with a known tag: tag means, latest conditions, score."""
    known = staged_scada.filter(F.col("tag_name").isin(NUMERIC_TAGS + TEXT_TAGS))
    daily = known.groupBy("well_id", "date").agg(*daily_partials(known))
    return with_scores(daily).select("well_id", "date", *NUMERIC_TAGS, *TEXT_TAGS,
                                     "deterioration_score", "pre_failure_flag")


def scada_tag_mapping(staged_scada: DataFrame, lift_types: DataFrame, tag_catalog: DataFrame) -> DataFrame:
    """Each reading's standard metric for its well's lift type (tag catalog is broadcast)."""
    cat = tag_catalog.select(F.trim("tag_name").alias("_tag"), F.col("lift_type").alias("_lt"),
                             "metric_name", "low_threshold", "high_threshold")
    r = staged_scada.join(lift_types, "well_id", "left")
    j = r.join(F.broadcast(cat), (r["tag_name"] == cat["_tag"]) & (r["lift_type"] == cat["_lt"]), "left")
    return j.select("load_seq", "well_id", "ts", "date", "tag_name", "lift_type", "metric_name",
                    "value_num", "value_text", "low_threshold", "high_threshold")


def readings_read_as(staged_scada: DataFrame, tag_catalog: DataFrame, lift_type: str) -> DataFrame:
    """Readings with the metrics their tags stand for on wells of one lift type, whatever the well's own is."""
    cat = (tag_catalog.filter(F.col("lift_type") == lift_type)
           .select(F.trim("tag_name").alias("tag_name"), "lift_type", "metric_name"))
    return staged_scada.join(F.broadcast(cat), "tag_name")


def wells_of_type(daily: DataFrame, lift_types: DataFrame, lift_type: str) -> DataFrame:
    """Daily rows of the wells of one lift type.

    Picking wells after the aggregation keeps single readings out of the join on the well, where one
    well polled far more than others would fill one task.
    """
    return daily.join(lift_types.filter(F.col("lift_type") == lift_type).select("well_id"), "well_id", "left_semi")


def scada_alarm_episodes(mapped: DataFrame) -> DataFrame:
    """Unbroken runs of readings out of limits on one side, per well and metric.

    Runs are found day by day and joined where they continue on the next day that has readings, so no
    task sorts all readings of a well.
    """
    series, moment = ["well_id", "metric_name"], F.struct("ts", "load_seq")
    v = F.col("value_num")
    side = F.when(v < F.col("low_threshold"), "LOW").when(v > F.col("high_threshold"), "HIGH").otherwise("WITHIN")
    readings = mapped.filter(F.col("metric_name").isNotNull() & v.isNotNull()).select(
        *series, "date", moment.alias("first"), moment.alias("last"), v.alias("low"), v.alias("high"),
        F.lit(1).cast("long").alias("n"), side.alias("side"))

    def runs(rows: DataFrame, within: list[str]) -> DataFrame:
        order = Window.partitionBy(*within).orderBy("first")
        turn = F.coalesce(F.lag("side").over(order) != F.col("side"), F.lit(True)).cast("int")
        return (rows.withColumn("turn", turn).withColumn("run", F.sum("turn").over(order))
                .groupBy(*within, "run", "side").agg(F.min("first").alias("first"), F.max("last").alias("last"),
                                                     F.min("low").alias("low"), F.max("high").alias("high"), F.sum("n").alias("n")))

    whole = runs(runs(readings, [*series, "date"]).drop("run"), series)
    newest = F.max("run").over(Window.partitionBy(*series))
    return (whole.withColumn("is_open", F.col("run") == newest).filter(F.col("side") != "WITHIN")
            .select(F.col("first.load_seq").alias("first_load_seq"), *series, F.col("side").alias("breach_side"),
                    F.col("first.ts").alias("start_ts"), F.col("last.ts").alias("end_ts"), F.col("n").alias("reading_count"),
                    F.when(F.col("side") == "LOW", F.col("low")).otherwise(F.col("high")).alias("worst_value"), "is_open"))


def _metric(name: str) -> Column:
    return F.col("metric_name") == name


def _mode_or_unknown(name: str) -> Column:
    """Most frequent text of a metric, null text as UNKNOWN, ties to the smallest."""
    return F.mode(F.when(_metric(name), F.coalesce(F.col("value_text"), F.lit("UNKNOWN"))), True)


def esp_daily_summary(mapped: DataFrame) -> DataFrame:
    esp = mapped.filter((F.col("lift_type") == "ESP") & F.col("metric_name").isNotNull())
    v = F.col("value_num")
    def of(m):
        return F.when(_metric(m), v)
    return esp.groupBy("well_id", "date").agg(
        snap(F.sum(of("runtime_hr"))).alias("runtime_hr"),
        snap(F.sum(of("shutdown_count"))).alias("shutdown_count"),
        snap(F.sum(of("restart_count"))).alias("restart_count"),
        snap(F.sum(of("trip_count"))).alias("trip_count"),
        snap(F.avg(of("amps"))).alias("amps_mean"),
        snap(F.stddev_samp(of("amps"))).alias("amps_std"),
        snap(F.avg(of("intake_pressure"))).alias("intake_pressure"),
        snap(F.avg(of("discharge_pressure"))).alias("discharge_pressure"),
        snap(F.avg(of("frequency_hz"))).alias("frequency_hz"),
        F.max(of("motor_temp")).alias("motor_temp_max"),
        F.count_if(_metric("fault_family") & F.col("value_text").isNotNull()).alias("fault_count"),
        _mode_or_unknown("fault_family").alias("top_fault"),
    )


# Rod pump fillage below this percentage counts as a low-fillage reading.
LOW_FILLAGE_PCT = 55.0
HIGH_SHUTDOWNS = 3


def rod_pump_daily_summary(mapped: DataFrame) -> DataFrame:
    rod = mapped.filter((F.col("lift_type") == "ROD_PUMP") & F.col("metric_name").isNotNull())
    v = F.col("value_num")
    def of(m):
        return F.when(_metric(m), v)
    daily = rod.groupBy("well_id", "date").agg(
        snap(F.sum(of("runtime_hr"))).alias("runtime_hr"),
        snap(F.sum(of("shutdown_count"))).alias("shutdown_count"),
        snap(F.sum(of("restart_count"))).alias("restart_count"),
        snap(F.avg(of("fillage_pct"))).alias("fillage_mean"),
        F.min(of("fillage_pct")).alias("fillage_min"),
        F.count_if(_metric("fillage_pct") & (v < LOW_FILLAGE_PCT)).alias("low_fillage_readings"),
        snap(F.avg(of("spm"))).alias("spm"),
        snap(F.avg(of("polished_rod_load"))).alias("polished_rod_load"),
        F.count_if(_metric("dyno_condition") & F.col("value_text").isNotNull()).alias("dyno_cards"),
        _mode_or_unknown("dyno_condition").alias("top_dyno"),
    )
    sev = (F.coalesce(F.col("fillage_mean") < LOW_FILLAGE_PCT, F.lit(False)).cast("int")
           + F.coalesce(F.col("shutdown_count") > HIGH_SHUTDOWNS, F.lit(False)).cast("int"))
    return daily.withColumn("severity", sev.cast("int"))


def surveillance_flags(daily: DataFrame, lift_types: DataFrame) -> DataFrame:
    """Warning points per well-day by lift type; flagged at two or more."""
    j = daily.join(lift_types, "well_id", "left")
    lt = F.coalesce(F.col("lift_type"), F.lit("UNKNOWN"))
    def point(cond):
        return F.when(cond, 1).otherwise(0)
    score = (point(F.col("shutdown_count") > 3) + point(F.col("runtime_hr") < 12)
             + point((lt == "ROD_PUMP") & (F.col("fillage_pct") < 55))
             + point((lt == "ESP") & (F.col("trip_count") > 2))
             + point((lt == "ESP") & (F.col("motor_temp") > 220)))
    return j.select("well_id", "date", lt.alias("lift_type"), score.cast("int").alias("surveillance_score"),
                    (score >= 2).alias("surveillance_flag"))


def threshold_breaches(mapped: DataFrame) -> DataFrame:
    """Mapped readings below the low or above the high limit of their metric."""
    r = mapped.filter(F.col("metric_name").isNotNull() & F.col("value_num").isNotNull())
    v = F.col("value_num")
    side = (F.when(v < F.col("low_threshold"), "LOW").when(v > F.col("high_threshold"), "HIGH"))
    return (r.withColumn("breach_side", side).filter(F.col("breach_side").isNotNull())
            .select("load_seq", "well_id", "ts", "lift_type", "metric_name", v.alias("value"),
                    "low_threshold", "high_threshold", "breach_side"))


def scada_report(daily: DataFrame, attrs: DataFrame) -> DataFrame:
    j = daily.join(attrs, "well_id", "left")
    return j.select("well_id", "date",
                    *[F.coalesce(c, F.lit("UNKNOWN")).alias(c) for c in ("well_name", "asset", "route", "lift_type")],
                    "runtime_hr", "fillage_pct", "trip_count", "shutdown_count", "motor_temp",
                    "deterioration_score", "pre_failure_flag")
