"""Shared derived tables of one feed folder.

``WellData`` builds each derived DataFrame once per job, so a job that needs
the production fact in several places reuses one plan (and Spark reuses the
exchange) instead of re-deriving it. Nothing here runs until an action.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from welltide.plans import chemistry as chem
from welltide.plans import dimensions as dims
from welltide.plans import facts, features, recon, staging, telemetry
from welltide.sources.feeds import Feeds


class WellData:
    def __init__(self, spark: SparkSession, base_dir: str, batch_id: str = "manual",
                 as_of: str = "2024-12-15", horizon_start: str = "2023-01-01",
                 horizon_end: str = "2024-12-31", allow_missing: bool = False):
        self.spark = spark
        self.feeds = Feeds(spark, base_dir, allow_missing=allow_missing)
        self.batch_id = batch_id
        self.as_of = as_of
        self.horizon = (horizon_start, horizon_end)

    # -- raw feeds
    def raw(self, name: str) -> DataFrame:
        return self.feeds.table(name)

    # -- staging
    @cached_property
    def stage_well_master(self) -> DataFrame:
        return staging.stage_well_master(self.raw("well_master"), self.batch_id)

    @cached_property
    def stage_production(self) -> DataFrame:
        return staging.stage_production(self.raw("daily_production"))

    @cached_property
    def stage_chemical_rates(self) -> DataFrame:
        return staging.stage_chemical_rates(self.raw("chem_rate_changes"))

    @cached_property
    def stage_chemical_cost(self) -> DataFrame:
        return staging.stage_chemical_cost(self.raw("chem_invoice_lines"))

    @cached_property
    def stage_failures(self) -> DataFrame:
        return staging.stage_failures(self.raw("failure_events"))

    @cached_property
    def stage_workovers(self) -> DataFrame:
        return staging.stage_workovers(self.raw("workover_jobs"))

    @cached_property
    def stage_scada(self) -> DataFrame:
        return staging.stage_scada(self.raw("scada_readings"))

    @cached_property
    def readings(self) -> DataFrame:
        """Staged readings without the arrival time, for the daily facts."""
        return staging.stage_scada(self.raw("scada_readings"), with_arrival=False)

    @cached_property
    def scada_well_days(self) -> DataFrame:
        return staging.scada_well_days(self.raw("scada_readings"))

    # -- dimensions and facts
    @cached_property
    def dim_well(self) -> DataFrame:
        return dims.dim_well(self.raw("well_master"))

    @cached_property
    def well_attributes(self) -> DataFrame:
        return dims.well_attributes(self.dim_well)

    @cached_property
    def lift_types(self) -> DataFrame:
        return dims.well_lift_types(self.raw("well_master"))

    @cached_property
    def dim_chemical(self) -> DataFrame:
        return chem.dim_chemical(self.raw("chem_rate_changes"), self.raw("chem_invoice_lines"),
                                 self.raw("chem_name_map"))

    @cached_property
    def chem_types(self) -> DataFrame:
        return chem.chemical_type_by_key(self.dim_chemical)

    @cached_property
    def fact_production(self) -> DataFrame:
        return facts.fact_production_daily(self.raw("daily_production"))

    @cached_property
    def fact_failures(self) -> DataFrame:
        return facts.fact_failure_event(self.raw("failure_events"))

    @cached_property
    def fact_workovers(self) -> DataFrame:
        return facts.fact_workover_event(self.raw("workover_jobs"))

    # -- chemistry
    @cached_property
    def resolved_rates(self) -> DataFrame:
        return chem.resolved_rates(self.stage_chemical_rates, self.raw("chem_name_map"), self.dim_chemical)

    @cached_property
    def rate_changes(self) -> DataFrame:
        return chem.keyed_rate_changes(self.resolved_rates)

    @cached_property
    def targets_v1(self) -> DataFrame:
        return chem.chem_target_daily_v1(self.rate_changes, self.raw("chem_name_map"))

    @cached_property
    def target_asof(self) -> DataFrame:
        return chem.chem_target_asof_daily(self.rate_changes, self.fact_production)

    @cached_property
    def program_days(self) -> DataFrame:
        return chem.chem_program_daily(self.raw("chem_programs"), *self.horizon)

    @cached_property
    def expected_v1(self) -> DataFrame:
        return chem.expected_chem_daily_v1(self.targets_v1, self.program_days)

    @cached_property
    def expected(self) -> DataFrame:
        return chem.expected_chem_daily(self.target_asof, self.program_days, self.fact_production)

    @cached_property
    def keyed_lines(self) -> DataFrame:
        return chem.keyed_invoice_lines(self.stage_chemical_cost, self.raw("chem_name_map"), self.dim_chemical)

    @cached_property
    def actual(self) -> DataFrame:
        return chem.chem_actual_daily(self.keyed_lines, self.fact_production)

    @cached_property
    def actual_v1(self) -> DataFrame:
        return chem.chem_actual_daily_v1(self.keyed_lines)

    @cached_property
    def recon_detail(self) -> DataFrame:
        return recon.recon_detail(self.expected, self.actual, self.chem_types, self.raw("chem_tolerance"))

    @cached_property
    def recon(self) -> DataFrame:
        return recon.chem_recon_daily(self.recon_detail)

    @cached_property
    def recon_coded(self) -> DataFrame:
        return recon.with_recon_codes(self.recon_detail)

    @cached_property
    def recon_v1(self) -> DataFrame:
        return recon.chem_recon_daily_v1(self.expected_v1, self.targets_v1, self.actual_v1,
                                         self.fact_production, self.dim_chemical, self.raw("chem_tolerance"))

    # -- telemetry
    @cached_property
    def scada_daily(self) -> DataFrame:
        return telemetry.scada_daily(self.readings)

    @cached_property
    def tag_mapping(self) -> DataFrame:
        return telemetry.scada_tag_mapping(self.readings, self.lift_types, self.raw("tag_catalog"))

    # -- features and labels
    @cached_property
    def trend_features(self) -> DataFrame:
        return features.production_trend_features(self.fact_production)

    @cached_property
    def sparse_features(self) -> DataFrame:
        return features.sparse_test_features(self.fact_production)

    @cached_property
    def chem_features(self) -> DataFrame:
        return features.chemistry_history_features(self.fact_production, self.recon_coded)

    @cached_property
    def telemetry_features(self) -> DataFrame:
        return features.telemetry_history_features(self.fact_production, self.scada_daily)

    @cached_property
    def recency_features(self) -> DataFrame:
        return features.failure_recency_features(self.fact_production, self.fact_failures)

    @cached_property
    def workover_features(self) -> DataFrame:
        return features.workover_history_features(self.fact_production, self.fact_workovers)

    @cached_property
    def ml_features(self) -> DataFrame:
        return features.ml_feature_well_daily(
            self.fact_production, self.recon_coded, self.scada_daily, self.fact_failures,
            self.fact_workovers, self.dim_well)

    @cached_property
    def risk_inputs(self) -> DataFrame:
        return features.risk_inputs(self.fact_production, self.scada_daily, self.fact_failures)

    @cached_property
    def labels(self) -> DataFrame:
        return features.failure_labels(self.fact_production, self.fact_failures)
