"""Jobs: each takes ``(spark, base_dir)`` with the feed folder and returns its result.

Most jobs build one lazy plan over the feed folder, which runs when the caller acts on
the returned DataFrame. Jobs that write tables, check keys or count rows say so in their
docstring; they run Spark work before they return.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welltide.plans import chemistry as chem
from welltide.plans import dimensions as dims
from welltide.plans import facts, features, model, production, recon, reports, staging, telemetry, validation
from welltide.plans.context import WellData
from welltide.plans.runs import replace_table
from welltide.session import materialize, run_dir

log = logging.getLogger(__name__)

_FEED_TABLES = ["well_master", "daily_production", "chem_rate_changes", "chem_invoice_lines",
                "failure_events", "workover_jobs", "scada_readings"]


def _tables(w: WellData, names=_FEED_TABLES) -> dict[str, DataFrame]:
    return {n: w.raw(n) for n in names}


def _set_aside(rows: DataFrame, name: str, path: str | None) -> None:
    """Write rows that a job reports beside its result, to `path` or a new folder in the shared folder."""
    replace_table(rows, path or run_dir(rows.sparkSession, name))


def _one_row_per_day(table: DataFrame, name: str) -> DataFrame:
    """Write the table, so that it is computed once, and fail if a well-day repeats."""
    written = materialize(table.sparkSession, table, name)
    facts.require_unique(written, ["well_id", "date"])
    return written


# ---------------------------------------------------------------- staging

def stage_well_master_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return WellData(spark, base_dir).stage_well_master


def stage_production_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return WellData(spark, base_dir).stage_production


def stage_chemical_rates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return WellData(spark, base_dir).stage_chemical_rates


def stage_chemical_cost_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return WellData(spark, base_dir).stage_chemical_cost


def chem_cost_category_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return staging.chem_cost_category_counts(WellData(spark, base_dir).raw("chem_invoice_lines"))


def stage_failures_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return WellData(spark, base_dir).stage_failures


def stage_workovers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return WellData(spark, base_dir).stage_workovers


def stage_scada_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged readings; warns with the number of readings dropped for an unreadable time."""
    w = WellData(spark, base_dir)
    staged = w.stage_scada
    dropped = staging.scada_dropped_rows(w.raw("scada_readings")).first().dropped_rows
    if dropped:
        log.warning("readings dropped for an unreadable time: %d", dropped)
    return staged


def latest_production_feed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return staging.latest_production_feed(WellData(spark, base_dir).raw("daily_production"))


def production_file_inventory_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return staging.production_file_inventory(WellData(spark, base_dir).raw("daily_production"))


# ---------------------------------------------------------------- validation

def required_column_check_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return validation.required_column_check(spark, _tables(WellData(spark, base_dir)))


def null_required_field_exceptions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return validation.null_required_field_exceptions(_tables(WellData(spark, base_dir)))


def negative_value_exceptions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return validation.negative_value_exceptions(_tables(WellData(spark, base_dir)))


def duplicate_key_exceptions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    w = WellData(spark, base_dir)
    return validation.duplicate_key_exceptions(w.raw("well_master"), w.raw("daily_production"))


def exact_duplicate_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return validation.exact_duplicate_rows(_tables(WellData(spark, base_dir)))


def keep_last_chem_targets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return chem.keep_last_chem_targets(WellData(spark, base_dir).stage_chemical_rates)


def unique_key_guard_job(spark: SparkSession, base_dir: str, raise_error: bool = False) -> DataFrame:
    return facts.unique_key_guard(WellData(spark, base_dir).raw("daily_production"), raise_error)


# ---------------------------------------------------------------- dimensions and facts

def dim_date_job(spark: SparkSession, base_dir: str) -> DataFrame:
    w = WellData(spark, base_dir)
    return dims.dim_date(w.raw("daily_production"), w.raw("chem_rate_changes"), w.raw("failure_events"))


def dim_well_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return WellData(spark, base_dir).dim_well


def chem_name_normalization_job(spark: SparkSession, base_dir: str) -> DataFrame:
    w = WellData(spark, base_dir)
    return chem.chem_name_normalization(w.raw("chem_rate_changes"), w.raw("chem_invoice_lines"))


def dim_chemical_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return WellData(spark, base_dir).dim_chemical


def fact_production_daily_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The production fact, after a check that no well-day repeats."""
    return _one_row_per_day(WellData(spark, base_dir).fact_production, "fact_production_daily")


def fact_failure_event_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return WellData(spark, base_dir).fact_failures


def fact_workover_event_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return WellData(spark, base_dir).fact_workovers


def month_close_status_job(spark: SparkSession, base_dir: str, as_of: str = "2024-12-15") -> DataFrame:
    w = WellData(spark, base_dir, as_of=as_of)
    return facts.month_close_status(w.fact_production, w.stage_failures, w.scada_well_days,
                                    w.stage_chemical_cost, w.raw("month_locks"), as_of)


# ---------------------------------------------------------------- chemistry

def map_chemical_names_job(spark: SparkSession, base_dir: str, exceptions_path: str | None = None) -> DataFrame:
    """Rates with chemical keys; writes one warning for every row whose name the map lacks."""
    w = WellData(spark, base_dir)
    mapped = chem.map_chemical_names(w.stage_chemical_rates, w.raw("chem_name_map"))
    _set_aside(chem.unmapped_name_exceptions(mapped), "unmapped_name_exceptions", exceptions_path)
    return mapped


def chem_spend_by_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly chemical spend less credits, for month close."""
    w = WellData(spark, base_dir)
    return chem.chem_spend_by_month(w.raw("chem_invoice_lines"), w.raw("chem_name_map"), w.dim_chemical)


def unmapped_chemical_rejects_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return chem.unmapped_chemical_rejects(WellData(spark, base_dir).resolved_rates)


def chemical_alias_resolution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    w = WellData(spark, base_dir)
    return chem.chemical_alias_resolution(w.raw("chem_rate_changes"), w.raw("chem_invoice_lines"),
                                          w.raw("chem_name_map"))


def chem_target_daily_v1_job(spark: SparkSession, base_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Targets on change days; writes the rate rows that give no target to a reject table."""
    w = WellData(spark, base_dir)
    _set_aside(chem.rejected_rates(w.resolved_rates), "rejected_rates", rejects_path)
    return w.targets_v1


def same_day_target_ppm_job(spark: SparkSession, base_dir: str) -> DataFrame:
    w = WellData(spark, base_dir)
    return chem.same_day_target_ppm(w.targets_v1, w.fact_production)


def chem_target_asof_daily_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return WellData(spark, base_dir).target_asof.drop("oil_bbl", "water_bbl")


def chem_program_daily_job(spark: SparkSession, base_dir: str, horizon_start: str = "2023-01-01",
                           horizon_end: str = "2024-12-31", exceptions_path: str | None = None) -> DataFrame:
    """Program days within the horizon; writes one warning for every program that ends before it starts."""
    w = WellData(spark, base_dir, horizon_start=horizon_start, horizon_end=horizon_end)
    _set_aside(chem.program_exceptions(w.raw("chem_programs")), "program_exceptions", exceptions_path)
    return w.program_days


def expected_chem_daily_v1_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return WellData(spark, base_dir).expected_v1


def expected_chem_daily_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return WellData(spark, base_dir).expected


def chem_actual_daily_v1_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return WellData(spark, base_dir).actual_v1


def chem_actual_daily_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return WellData(spark, base_dir).actual


def chem_recon_daily_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return WellData(spark, base_dir).recon


def chem_recon_codes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return recon.chem_recon_codes(WellData(spark, base_dir).recon_coded)


def chem_priority_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    w = WellData(spark, base_dir)
    return recon.chem_priority_report(w.recon_coded, w.well_attributes)


def chem_rolling_feed_gap_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return recon.chem_rolling_feed_gap(WellData(spark, base_dir).recon)


def missing_actual_streak_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return recon.missing_actual_streak(WellData(spark, base_dir).recon)


def chem_recon_daily_v1_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return WellData(spark, base_dir).recon_v1


def chemistry_report_v1_job(spark: SparkSession, base_dir: str) -> DataFrame:
    w = WellData(spark, base_dir)
    return recon.chemistry_report_v1(w.recon_v1, w.well_attributes, w.dim_chemical)


def chemistry_report_v2_job(spark: SparkSession, base_dir: str, report_path: str | None = None) -> DataFrame:
    """The full chemistry report, most urgent rows of each day first; it is written and returned."""
    w = WellData(spark, base_dir)
    report = recon.chemistry_report_v2(w.recon_coded, w.target_asof, w.well_attributes, w.dim_chemical)
    path = report_path or run_dir(spark, "chemistry_report_v2")
    replace_table(report, path)
    return recon.most_urgent_first(spark.read.schema(report.schema).parquet(path))


def treatment_alerts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    w = WellData(spark, base_dir)
    return reports.treatment_alerts(w.recon, w.scada_daily)


# ---------------------------------------------------------------- telemetry

def scada_daily_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return WellData(spark, base_dir).scada_daily


def scada_tag_mapping_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return WellData(spark, base_dir).tag_mapping.select(
        "load_seq", "well_id", "ts", "tag_name", "lift_type", "metric_name", "value_num", "value_text")


def esp_daily_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    w = WellData(spark, base_dir)
    readings = telemetry.readings_read_as(w.readings, w.raw("tag_catalog"), "ESP")
    return telemetry.wells_of_type(telemetry.esp_daily_summary(readings), w.lift_types, "ESP")


def rod_pump_daily_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    w = WellData(spark, base_dir)
    readings = telemetry.readings_read_as(w.readings, w.raw("tag_catalog"), "ROD_PUMP")
    return telemetry.wells_of_type(telemetry.rod_pump_daily_summary(readings), w.lift_types, "ROD_PUMP")


def scada_alarm_episodes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per unbroken alarm instead of one per reading."""
    return telemetry.scada_alarm_episodes(WellData(spark, base_dir).tag_mapping)


def surveillance_flags_job(spark: SparkSession, base_dir: str) -> DataFrame:
    w = WellData(spark, base_dir)
    return telemetry.surveillance_flags(w.scada_daily, w.lift_types)


def threshold_breaches_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return telemetry.threshold_breaches(WellData(spark, base_dir).tag_mapping)


def scada_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    w = WellData(spark, base_dir)
    return telemetry.scada_report(w.scada_daily, w.well_attributes)


def maintenance_recommendations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    w = WellData(spark, base_dir)
    return reports.maintenance_recommendations(w.scada_daily, w.fact_failures)


# ---------------------------------------------------------------- features and labels

def production_trend_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return WellData(spark, base_dir).trend_features


def sparse_test_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return WellData(spark, base_dir).sparse_features


def chemistry_history_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return WellData(spark, base_dir).chem_features


def telemetry_history_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return WellData(spark, base_dir).telemetry_features


def failure_recency_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return WellData(spark, base_dir).recency_features


def workover_history_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return WellData(spark, base_dir).workover_features


def ml_feature_well_daily_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model features, after a check that no well-day repeats."""
    return _one_row_per_day(WellData(spark, base_dir).ml_features, "ml_feature_well_daily")


def failure_labels_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return WellData(spark, base_dir).labels


def training_dataset_job(spark: SparkSession, base_dir: str) -> DataFrame:
    w = WellData(spark, base_dir)
    return w.ml_features.join(w.labels, ["well_id", "date"], "inner")


def time_split_train_test_job(spark: SparkSession, base_dir: str, test_fraction: float = 0.2,
                              gap_days: int = 0) -> DataFrame:
    return model.time_split_train_test(WellData(spark, base_dir).labels, test_fraction, gap_days)


def ml_readiness_job(spark: SparkSession, base_dir: str) -> DataFrame:
    w = WellData(spark, base_dir)
    return reports.ml_readiness(w.fact_production, w.labels)


# ---------------------------------------------------------------- risk (deterministic score)

def proxy_risk_score_job(spark: SparkSession, base_dir: str) -> DataFrame:
    w = WellData(spark, base_dir)
    return reports.proxy_risk_score(w.risk_inputs)


def _proxy_test_rows(w: WellData, proxy: DataFrame) -> DataFrame:
    split = model.time_split_train_test(w.labels)
    return (split.filter(F.col("split") == "test")
            .join(w.labels, ["well_id", "date"]).join(proxy, ["well_id", "date"]))


def evaluate_failure_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    w = WellData(spark, base_dir)
    return model.evaluate_scores(_proxy_test_rows(w, reports.proxy_risk_score(w.risk_inputs)), "failure_within_30d", "proxy_risk")


def top_risk_wells_job(spark: SparkSession, base_dir: str) -> DataFrame:
    w = WellData(spark, base_dir)
    # Written once: the latest day, its flags and the risk all come from the same features.
    features = materialize(spark, w.ml_features.select(
        "well_id", "date", "runtime_7_mean", "trip_count_7", "shutdown_count_7", "chem_exception_7", "failures_90",
        "deterioration_score"), "risk_features")
    return reports.top_risk_wells(features, reports.proxy_risk_score(features))


def prediction_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    w = WellData(spark, base_dir)
    # Written once for the summary of the scores and for their metrics.
    proxy = materialize(spark, reports.proxy_risk_score(w.risk_inputs), "proxy_risk")
    metrics = model.evaluate_scores(_proxy_test_rows(w, proxy), "failure_within_30d", "proxy_risk")
    return reports.prediction_summary(proxy, "proxy_risk", metrics)


def bad_actor_wells_job(spark: SparkSession, base_dir: str) -> DataFrame:
    w = WellData(spark, base_dir)
    return reports.bad_actor_wells(w.fact_failures, w.recon_coded, w.scada_daily, w.fact_workovers,
                                   w.well_attributes)


def workover_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    w = WellData(spark, base_dir)
    return reports.workover_report(w.fact_workovers, w.well_attributes)


def feed_coverage_by_well_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.feed_coverage_by_well(_tables(WellData(spark, base_dir)))


def failure_classification_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.failure_classification(spark, WellData(spark, base_dir).fact_failures)


# ---------------------------------------------------------------- production reports

def production_summary_job(spark: SparkSession, base_dir: str, report_path: str | None = None) -> DataFrame:
    """Monthly production per route, asset and field; the report is written and returned."""
    w = WellData(spark, base_dir)
    report = production.production_summary(w.fact_production, w.well_attributes)
    path = report_path or run_dir(spark, "production_summary")
    replace_table(report, path)
    return spark.read.schema(report.schema).parquet(path)


def production_decline_forecast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each well's oil decline and its oil of the next 365 days."""
    return production.production_decline_forecast(WellData(spark, base_dir).fact_production)


def workover_uplift_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each workover gained, and at which cost per barrel."""
    w = WellData(spark, base_dir)
    return production.workover_uplift(w.fact_workovers, w.fact_production)
