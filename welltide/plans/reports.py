"""Published reports and rule-table jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welltide.functions.dates import parse_reading_ts
from welltide.functions import clean_text, round_half_even, snap
from welltide.operators.dedupe import keep_last
from welltide.operators.exceptions import union_all
from welltide.operators.windows import asof_backward
from welltide.plans.model import with_risk_columns

# ---------------------------------------------------------------- risk reports

PROXY_DETERIORATION_WEIGHT = 0.1
PROXY_FAILURE_WEIGHT = 0.2
TOP_RISK_WELLS = 25


def proxy_risk_score(risk_inputs: DataFrame) -> DataFrame:
    """Deterministic stand-in risk: min(1, 0.1 x deterioration + 0.2 x failures_90).

    ``risk_inputs`` holds one row per spine well-day with ``deterioration_score``
    and ``failures_90`` (see :func:`welltide.plans.features.risk_inputs`).
    """
    j = risk_inputs
    raw = (F.lit(PROXY_DETERIORATION_WEIGHT) * F.coalesce("deterioration_score", F.lit(0.0))
           + F.lit(PROXY_FAILURE_WEIGHT) * F.coalesce(F.col("failures_90").cast("double"), F.lit(0.0)))
    j = j.select("well_id", "date", round_half_even(F.least(F.lit(1.0), raw), 3).alias("proxy_risk"))
    return with_risk_columns(j, "proxy_risk").select(
        "well_id", "date", "proxy_risk", "risk_bucket", "high_risk_flag", "risk_rank")


def top_risk_wells(features: DataFrame, risk: DataFrame, risk_col: str = "proxy_risk") -> DataFrame:
    """The riskiest wells on the latest day, with explanation flags."""
    latest = features.agg(F.max("date").alias("date"))
    day = features.join(F.broadcast(latest), "date", "left_semi")
    j = day.join(risk.select("well_id", "date", risk_col), ["well_id", "date"], "left")
    def flag(cond):
        return F.when(cond, 1).otherwise(0)
    flags = {
        "flag_low_runtime": F.col("runtime_7_mean") < 12,
        "flag_high_trips": F.col("trip_count_7") > 5,
        "flag_high_shutdowns": F.col("shutdown_count_7") > 3,
        "flag_chem_exceptions": F.col("chem_exception_7") > 0,
        "flag_recent_failures": F.col("failures_90") > 0,
        "flag_deterioration": F.col("deterioration_score") > 0,
    }
    top = j.orderBy(F.col(risk_col).desc_nulls_last(), "well_id").limit(TOP_RISK_WELLS)
    out = top.select("well_id", "date", risk_col, *[flag(c).alias(n) for n, c in flags.items()])
    return out.withColumn("risk_driver_count", sum(F.col(n) for n in flags).cast("int"))


def failure_risk_report(scored: DataFrame) -> DataFrame:
    rows = scored.filter(F.col("date").isNotNull())
    if "_scored_seq" not in rows.columns:
        rows = rows.withColumn("_scored_seq", F.monotonically_increasing_id())
    last = keep_last(rows, ["well_id", "date"], "_scored_seq")
    return last.select("well_id", "date", "failure_risk_30d", "risk_bucket", "risk_rank",
                       *[F.coalesce(F.nullif(F.col(c), F.lit("")), F.lit("UNKNOWN")).alias(c)
                         for c in ("well_name", "asset", "route", "lift_type")])


def prediction_summary(scored: DataFrame, risk_col: str, metrics: DataFrame) -> DataFrame:
    s = scored.agg(
        F.count(F.lit(1)).cast("double").alias("rows_scored"),
        F.count_if(F.col("risk_bucket") == "CRITICAL").cast("double").alias("critical_rows"),
        F.count_if(F.col("risk_bucket") == "HIGH").cast("double").alias("high_rows"),
        F.avg(risk_col).alias("mean_risk"))
    head = s.unpivot([], ["rows_scored", "critical_rows", "high_rows", "mean_risk"], "metric", "value")
    model = metrics.select(F.concat(F.lit("model_"), F.col("metric")).alias("metric"), "value")
    return head.unionByName(model)


def ml_readiness(fact_production: DataFrame, labels: DataFrame) -> DataFrame:
    spine = fact_production.select("well_id", "date").distinct()
    f = spine.agg(F.lit("ml_feature_well_daily").alias("dataset"), F.count(F.lit(1)).alias("row_count"),
                  F.count_distinct("well_id").alias("well_count"), F.min("date").alias("min_date"),
                  F.max("date").alias("max_date"), F.lit(None).cast("bigint").alias("positive_30d"))
    lab = labels.agg(F.lit("ml_label_failure").alias("dataset"), F.count(F.lit(1)).alias("row_count"),
                     F.count_distinct("well_id").alias("well_count"), F.min("date").alias("min_date"),
                     F.max("date").alias("max_date"),
                     F.count_if("failure_within_30d").cast("bigint").alias("positive_30d"))
    return f.unionByName(lab)


# ---------------------------------------------------------------- well reports

def bad_actor_wells(fact_failures: DataFrame, recon_coded: DataFrame, daily_scada: DataFrame,
                    fact_workovers: DataFrame, attrs: DataFrame) -> DataFrame:
    """Wells ranked by failures, chemistry exceptions, alert days, deterioration and workovers.

    Each source is reduced per well and the partial rows are unioned and
    summed in one aggregation instead of a chain of outer joins.
    """
    def part(df, **cols):
        base = {"failures": 0, "failure_cost": None, "run_life_sum": None, "run_life_n": 0,
                "chem_exception_days": 0, "alert_days": 0, "det_sum": None, "det_n": 0,
                "workover_count": 0, "workover_cost": None}
        base.update(cols)
        return df.select("well_id", *[(v if not isinstance(v, (int, type(None))) else F.lit(v)).cast(
            "double").alias(k) for k, v in base.items()])
    f = part(fact_failures, failures=F.lit(1), failure_cost=F.col("failure_cost"),
             run_life_sum=F.col("run_life_days"), run_life_n=F.col("run_life_days").isNotNull().cast("int"))
    c = part(recon_coded, chem_exception_days=(F.col("exception_code") != "OK").cast("int"))
    s = part(daily_scada, alert_days=F.col("pre_failure_flag").cast("int"), det_sum=F.col("deterioration_score"),
             det_n=F.col("deterioration_score").isNotNull().cast("int"))
    w = part(fact_workovers, workover_count=F.lit(1), workover_cost=F.col("cost"))
    u = union_all([f, c, s, w])
    g = u.groupBy("well_id").agg(
        F.sum("failures").cast("long").alias("failures"),
        F.coalesce(snap(F.sum("failure_cost")), F.lit(0.0)).alias("failure_cost"),
        F.coalesce(snap(F.try_divide(F.sum("run_life_sum"), F.sum("run_life_n"))), F.lit(0.0)).alias("avg_run_life"),
        F.sum("chem_exception_days").cast("long").alias("chem_exception_days"),
        F.coalesce(F.sum("alert_days"), F.lit(0.0)).cast("long").alias("alert_days"),
        F.coalesce(snap(F.try_divide(F.sum("det_sum"), F.sum("det_n"))), F.lit(0.0)).alias("avg_deterioration"),
        F.sum("workover_count").cast("long").alias("workover_count"),
        F.coalesce(snap(F.sum("workover_cost")), F.lit(0.0)).alias("workover_cost"))
    score = (3 * F.col("failures") + 0.1 * F.col("chem_exception_days") + 1.5 * F.col("alert_days")
             + 2 * F.col("avg_deterioration") + 1.25 * F.col("workover_count"))
    g = g.withColumn("risk_score", snap(score.cast("double")))
    return (g.join(attrs, "well_id", "left")
            .orderBy(F.col("risk_score").desc(), "well_id"))


def workover_report(fact_workovers: DataFrame, attrs: DataFrame) -> DataFrame:
    j = fact_workovers.join(attrs, "well_id", "left")
    return j.select("workover_event_id", "well_id", "event_date", "work_type", "cost",
                    *[F.coalesce(c, F.lit("UNKNOWN")).alias(c) for c in ("well_name", "asset", "route", "lift_type")],
                    "load_seq")


def feed_coverage_by_well(tables: dict[str, DataFrame]) -> DataFrame:
    """Which feeds cover each well, and over which dates; every delivered row counts."""
    readings = tables["scada_readings"].select("well_id", F.to_date(parse_reading_ts("timestamp")).alias("date"))
    def part(df, p_date=None, s_date=None, **counts):
        cols = {"in_master": F.lit(False), "production_rows": F.lit(0), "rate_rows": F.lit(0),
                "invoice_rows": F.lit(0), "scada_rows": F.lit(0), "failure_count": F.lit(0),
                "workover_count": F.lit(0)}
        cols.update(counts)
        no_date = F.lit(None).cast("date")
        return df.select(clean_text("well_id").alias("well_id"),
                         *[v.alias(k) for k, v in cols.items()],
                         (F.col(p_date) if p_date else no_date).alias("p_date"),
                         (F.col(s_date) if s_date else no_date).alias("s_date"))
    parts = [
        part(tables["well_master"], in_master=F.lit(True)),
        part(tables["daily_production"], p_date="date", production_rows=F.lit(1)),
        part(tables["chem_rate_changes"], rate_rows=F.lit(1)),
        part(tables["chem_invoice_lines"], invoice_rows=F.lit(1)),
        part(readings, s_date="date", scada_rows=F.lit(1)),
        part(tables["failure_events"], failure_count=F.lit(1)),
        part(tables["workover_jobs"], workover_count=F.lit(1)),
    ]
    u = union_all(parts).filter(F.col("well_id").isNotNull())
    return u.groupBy("well_id").agg(
        F.bool_or("in_master").alias("in_master"),
        F.sum("production_rows").cast("long").alias("production_rows"),
        F.min("p_date").alias("production_first"), F.max("p_date").alias("production_last"),
        F.sum("rate_rows").cast("long").alias("rate_rows"),
        F.sum("invoice_rows").cast("long").alias("invoice_rows"),
        F.sum("scada_rows").cast("long").alias("scada_rows"),
        F.min("s_date").alias("scada_first"), F.max("s_date").alias("scada_last"),
        F.sum("failure_count").cast("long").alias("failure_count"),
        F.sum("workover_count").cast("long").alias("workover_count"))


# ---------------------------------------------------------------- rule tables

# Failure type to failure category (the shipped failure-class table).
FAILURE_CLASSES = [
    ("Rod Part", "Rod"),
    ("Pump Failure", "Pump"),
    ("Tubing Leak", "Tubing"),
    ("Scale Blockage", "Scale"),
    ("Paraffin Buildup", "Paraffin"),
    ("Electrical Failure", "ESP"),
    ("Corrosion", "Corrosion"),
]

# Maintenance rules (failure type, metric, comparison, limit, recommendation);
# rules on metrics the daily telemetry lacks are listed but never fire.
MAINTENANCE_RULES = [
    ("Rod Part", "fillage_pct", "<", 40.0, "Pull rod string"),
    ("Pump Failure", "fillage_pct", "<", 30.0, "Schedule pump replacement"),
    ("Tubing Leak", "casing_psi", ">", 500.0, "Run pressure test"),
    ("Scale Blockage", "tubing_psi", ">", 800.0, "Increase scale inhibitor"),
    ("Paraffin Buildup", "fluid_temp", "<", 120.0, "Increase paraffin inhibitor"),
    ("Corrosion", "chem_exception_days", ">", 5.0, "Increase corrosion inhibitor"),
    ("ESP Failure", "runtime_hr", "<", 6.0, "Inspect motor and cable"),
]

# Alert thresholds: under- and over-treatment ratio of actual to expected
# chemical volume, and the deterioration score.
UNDERTREAT_RATIO = 0.6
OVERTREAT_RATIO = 1.5
DETERIORATION_ALERT = 2.5


def failure_classification(spark: SparkSession, fact_failures: DataFrame) -> DataFrame:
    classes = spark.createDataFrame(FAILURE_CLASSES, "failure_type string, failure_category string")
    j = fact_failures.join(F.broadcast(classes.withColumnRenamed("failure_type", "_ft")),
                           clean_text("failure_type") == F.col("_ft"), "left")
    cat = F.coalesce("failure_category", F.lit("UNCLASSIFIED"))
    return j.groupBy(cat.alias("failure_category")).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.coalesce(F.sum("failure_cost"), F.lit(0.0)).alias("total_cost"),
        F.count_distinct("well_id").alias("well_count"))


def maintenance_recommendations(daily_scada: DataFrame, fact_failures: DataFrame) -> DataFrame:
    """A recommendation per well-day and maintenance rule whose telemetry condition holds."""
    fired = []
    for ftype, metric, op, limit, action in MAINTENANCE_RULES:
        if metric not in daily_scada.columns:
            continue
        v = F.col(metric)
        cond = v < limit if op == "<" else v > limit
        fired.append(F.when(cond, F.struct(F.lit(ftype).alias("rule_failure_type"),
                                           F.lit(action).alias("recommendation"))))
    hits = daily_scada.select("well_id", "date", F.explode(F.filter(F.array(*fired), lambda x: x.isNotNull())).alias("r"))
    hits = hits.select("well_id", "date", "r.rule_failure_type", "r.recommendation")
    fails = (fact_failures.filter(F.col("fail_date").isNotNull())
             .select("well_id", F.col("fail_date").alias("date"),
                     F.col("failure_type").isNull().alias("_tn"), "failure_type"))
    spine = hits.select("well_id", "date").distinct()
    # Latest failure on or before the day; same-day ties go to the smallest type.
    latest = (fails.groupBy("well_id", "date")
              .agg(F.min(F.struct("_tn", "failure_type")).alias("t"))
              .select("well_id", "date", F.col("t.failure_type").alias("failure_type")))
    recent = asof_backward(spine, latest, ["well_id"], "date", ["failure_type"])
    recent = recent.select("well_id", "date", F.col("asof.failure_type").alias("recent_failure_type"))
    j = hits.join(recent, ["well_id", "date"], "left")
    return j.select("well_id", "date", "rule_failure_type", "recommendation", "recent_failure_type",
                    F.coalesce(F.col("recent_failure_type") == F.col("rule_failure_type"), F.lit(False))
                    .alias("matches_history"))


def treatment_alerts(recon: DataFrame, daily_scada: DataFrame) -> DataFrame:
    ok = F.col("actual_gpd").isNotNull() & (F.col("expected_gpd") > 0)
    ratio = F.col("actual_gpd") / F.col("expected_gpd")
    r = recon.filter(ok).select("well_id", "date", "chemical_key", ratio.alias("value"))
    under = r.filter(F.col("value") < UNDERTREAT_RATIO).select(
        "well_id", "date", "chemical_key", F.lit("UNDER_TREATMENT").alias("alert_type"), "value",
        F.lit(UNDERTREAT_RATIO).alias("threshold"))
    over = r.filter(F.col("value") > OVERTREAT_RATIO).select(
        "well_id", "date", "chemical_key", F.lit("OVER_TREATMENT").alias("alert_type"), "value",
        F.lit(OVERTREAT_RATIO).alias("threshold"))
    det = daily_scada.filter(F.col("deterioration_score") >= DETERIORATION_ALERT).select(
        "well_id", "date", F.lit(None).cast("string").alias("chemical_key"),
        F.lit("DETERIORATION").alias("alert_type"), F.col("deterioration_score").alias("value"),
        F.lit(DETERIORATION_ALERT).alias("threshold"))
    return union_all([under, over, det])


def table_counts(batch_id: str, frames: dict[str, DataFrame]) -> DataFrame:
    """Row count per table as (batch_id, table_name, row_count) rows, one union of counts."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(batch_id).alias("batch_id"), F.lit(name).alias("table_name"), "row_count")
        for name, df in frames.items()]
    return union_all(parts)

