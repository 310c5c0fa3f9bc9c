"""Run-level jobs: model training and scoring, the exception log, the table audit
and the nightly warehouse build.

These jobs write: tables go to the shared folder the cluster names in
``spark.checkpoint.dir`` (see :func:`welltide.session.shared_dir`), or to an
explicit folder. Logs and histories are partitioned by ``batch_id`` and written
one folder per batch, so rerunning a batch replaces its rows.
"""

from __future__ import annotations

import datetime as dt
import logging
import re

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from welltide.plans import dimensions as dims
from welltide.plans import facts, model, recon, reports, telemetry, validation
from welltide.plans.context import WellData
from welltide.plans.model_store import failure_models
from welltide.session import materialize, run_dir, shared_dir
from welltide.sources.feeds import FEEDS, REQUIRED_COLUMNS

log = logging.getLogger(__name__)

KEYS = ["well_id", "date"]

EXCEPTION_LOG_SCHEMA = ("module string, well_id string, exception_type string, severity string, "
                        "message string, logged_at timestamp_ntz, batch_id string")
AUDIT_SCHEMA = "table_name string, row_count bigint, batch_id string"
RUN_HISTORY_SCHEMA = "table_name string, row_count bigint, status string, finished_at timestamp_ntz, batch_id string"


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def write_batch(df: DataFrame, path: str, batch_id: str) -> None:
    """Replace this batch's partition of a batch-partitioned table, keep the others.

    The partition's own folder is overwritten, so a batch that has no rows any more ends up empty.
    """
    folder = re.sub(r"""["#%'*/:=?\\\x7f{\[\]^\x00-\x1f]""", lambda m: f"%{ord(m[0]):02X}", batch_id)
    replace_table(df.drop("batch_id"), f"{path}/batch_id={folder}")


def replace_table(df: DataFrame, path: str, partition: str | None = None) -> None:
    """Overwrite a whole table, partitions that left it included, whatever the session's setting."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    (writer.partitionBy(partition) if partition else writer).parquet(path)


def read_batch(spark: SparkSession, path: str, schema: str, batch_id: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path).filter(F.col("batch_id") == batch_id)


# ---------------------------------------------------------------- model

def training_rows(w: WellData, test_fraction: float = 0.2) -> DataFrame:
    """Feature rows with labels and their time split."""
    split = model.time_split_train_test(w.labels, test_fraction)
    return w.ml_features.join(w.labels, KEYS, "inner").join(split, KEYS, "inner")


def written_training_rows(spark: SparkSession, w: WellData) -> DataFrame:
    """The training rows, written once; scoring reads the same written features instead of
    recomputing every feature from the raw feeds. They are in order of time, so that a model that
    draws samples by position is the same on a rerun."""
    w.__dict__["ml_features"] = materialize(spark, w.ml_features, "model_features")
    ordered = training_rows(w).repartitionByRange("date", "well_id").sortWithinPartitions("date", "well_id")
    return materialize(spark, ordered, "training_set")


def _fit(spark: SparkSession, w: WellData, model_path: str, target: str = model.TARGET):
    rows = written_training_rows(spark, w)
    fitted = model.train_failure_model(rows.filter(F.col("split") == "train"), model_path, target)
    return rows, fitted


def _release_new(spark: SparkSession, w: WellData, target: str = model.TARGET):
    """Fit a model as a new version and put it in force; returns it and its path."""
    store = failure_models(spark, w.feeds.base_dir, target)
    version = store.next_version()
    _, fitted = _fit(spark, w, store.path(version), target)
    store.release(version)
    return fitted, store.path(version)


def train_failure_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the 30-day failure model, put it in force for scoring, and return its terms and coefficients."""
    fitted, _ = _release_new(spark, WellData(spark, base_dir))
    return model.coefficients_frame(spark, fitted)


def saved_model(spark: SparkSession, base_dir: str, model_path: str | None = None, target: str = model.TARGET,
                w: WellData | None = None) -> str:
    """Path of the failure model to use: the given one, else the release in force for the feed folder.

    Where nothing has been released yet, a model is fitted and released first.
    """
    if model_path:
        return model_path
    store = failure_models(spark, base_dir, target)
    version = store.released()
    return store.path(version) if version else _release_new(spark, w or WellData(spark, base_dir), target)[1]


def feature_importance_job(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Terms of the saved model, largest coefficient first."""
    fitted = PipelineModel.load(saved_model(spark, base_dir, model_path))
    return model.feature_importance(model.coefficients_frame(spark, fitted))


def score_failure_risk_job(spark: SparkSession, base_dir: str, model_path: str | None = None,
                           scored_path: str | None = None) -> DataFrame:
    """Score every feature well-day with the saved model; write the scored table and return it."""
    w = WellData(spark, base_dir)
    path = saved_model(spark, base_dir, model_path, w=w)
    scored = model.score_failure_risk(w.ml_features, path, w.well_attributes)
    path = scored_path or run_dir(spark, "scored")
    replace_table(scored, path)
    return spark.read.schema(scored.schema).parquet(path)


def failure_risk_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.failure_risk_report(score_failure_risk_job(spark, base_dir))


def train_and_score_run_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole model run; writes every output and returns the prediction summary.

    Outputs under ``out_dir``: model, metrics, feature_importance, scored,
    top_risk_wells, failure_risk_report, prediction_summary. Scoring reads the
    saved model, so rerunning it alone reproduces the scores.
    """
    out = out_dir or run_dir(spark, "model_run")
    w = WellData(spark, base_dir)
    rows, fitted = _fit(spark, w, f"{out}/model")
    model.coefficients_frame(spark, fitted).write.mode("overwrite").parquet(f"{out}/coefficients")
    model.feature_importance(model.coefficients_frame(spark, fitted)).write.mode("overwrite").parquet(
        f"{out}/feature_importance")
    features = w.ml_features
    scored = model.score_failure_risk(features, f"{out}/model", w.well_attributes)
    scored.write.mode("overwrite").parquet(f"{out}/scored")
    scored = spark.read.parquet(f"{out}/scored")
    test = rows.filter(F.col("split") == "test").select(*KEYS, "failure_within_30d")
    metrics = model.evaluate_scores(test.join(scored, KEYS), "failure_within_30d", "failure_risk_30d")
    metrics.write.mode("overwrite").parquet(f"{out}/metrics")
    metrics = spark.read.parquet(f"{out}/metrics")
    reports.top_risk_wells(features, scored, "failure_risk_30d").write.mode("overwrite").parquet(
        f"{out}/top_risk_wells")
    reports.failure_risk_report(scored).write.mode("overwrite").parquet(f"{out}/failure_risk_report")
    summary = reports.prediction_summary(scored, "failure_risk_30d", metrics)
    summary.write.mode("overwrite").parquet(f"{out}/prediction_summary")
    return spark.read.parquet(f"{out}/prediction_summary")


# ---------------------------------------------------------------- exceptions and audit

def _feed_tables(w: WellData) -> dict[str, DataFrame]:
    return {n: w.raw(n) for n in ["well_master", "daily_production", "chem_rate_changes",
                                  "chem_invoice_lines", "failure_events", "workover_jobs",
                                  "scada_readings"]}


def exception_log_rows(spark: SparkSession, w: WellData, batch_id: str) -> DataFrame:
    tables = _feed_tables(w)
    complete = set(REQUIRED_COLUMNS["workover_jobs"]) <= set(tables["workover_jobs"].columns)
    recs = validation.exception_records(spark, tables, w.stage_workovers if complete else None)
    return validation.exception_log_rows(recs, batch_id, _now())


def exception_log_job(spark: SparkSession, base_dir: str, batch_id: str = "manual",
                      log_path: str | None = None) -> DataFrame:
    """Append this batch's exceptions to the log (a rerun replaces them); return them."""
    path = log_path or f"{shared_dir(spark)}/welltide/exception_log"
    rows = exception_log_rows(spark, WellData(spark, base_dir, batch_id), batch_id)
    write_batch(rows, path, batch_id)
    return read_batch(spark, path, EXCEPTION_LOG_SCHEMA, batch_id).select(
        "batch_id", "logged_at", "module", "well_id", "exception_type", "severity", "message")


def exception_summary_job(spark: SparkSession, base_dir: str, batch_id: str = "manual") -> DataFrame:
    return validation.exception_summary(exception_log_rows(spark, WellData(spark, base_dir, batch_id), batch_id))


def audit_frames(w: WellData) -> dict[str, DataFrame]:
    frames = {n: w.raw(n) for n in FEEDS}
    frames.update({"stage_production": w.stage_production, "stage_scada": w.stage_scada,
                   "fact_production_daily": w.fact_production, "scada_daily": w.scada_daily})
    return frames


def table_audit_job(spark: SparkSession, base_dir: str, batch_id: str = "manual",
                    history_path: str | None = None) -> DataFrame:
    """Row counts of the inputs and staged tables, kept per batch in a run history."""
    path = history_path or f"{shared_dir(spark)}/welltide/table_audit"
    counts = reports.table_counts(batch_id, audit_frames(WellData(spark, base_dir, batch_id)))
    write_batch(counts, path, batch_id)
    return read_batch(spark, path, AUDIT_SCHEMA, batch_id).select("batch_id", "table_name", "row_count")


# ---------------------------------------------------------------- warehouse build

def _month_partitioned(df: DataFrame) -> DataFrame:
    return df.withColumn("month_key", F.date_format("date", "yyyy-MM"))


def published_tables(w: WellData):
    """(name, builder, partition column) of every table the nightly run publishes, in order."""
    return [
        ("stage_well_master", lambda: w.stage_well_master, None),
        ("stage_production", lambda: w.stage_production, None),
        ("stage_chemical_rates", lambda: w.stage_chemical_rates, None),
        ("stage_chemical_cost", lambda: w.stage_chemical_cost, None),
        ("stage_failures", lambda: w.stage_failures, None),
        ("stage_workovers", lambda: w.stage_workovers, None),
        ("stage_scada", lambda: w.stage_scada, None),
        ("dim_date", lambda: dims.dim_date(w.raw("daily_production"), w.raw("chem_rate_changes"),
                                           w.raw("failure_events")), None),
        ("dim_well", lambda: w.dim_well, None),
        ("dim_chemical", lambda: w.dim_chemical, None),
        ("fact_production_daily", lambda: _month_partitioned(w.fact_production), "month_key"),
        ("fact_failure_event", lambda: w.fact_failures, None),
        ("fact_workover_event", lambda: w.fact_workovers, None),
        ("chem_target_daily_v1", lambda: w.targets_v1, None),
        ("expected_chem_daily_v1", lambda: w.expected_v1, None),
        ("chem_actual_daily_v1", lambda: w.actual_v1, None),
        ("chem_recon_daily_v1", lambda: w.recon_v1, None),
        ("scada_daily", lambda: _month_partitioned(w.scada_daily), "month_key"),
        ("month_close_status", lambda: facts.month_close_status(
            w.fact_production, w.stage_failures, w.stage_scada, w.stage_chemical_cost,
            w.raw("month_locks"), w.as_of), None),
        # Work table: the reconciliation behind the features and the bad-actor
        # ranking, written once so neither rebuilds it from the raw feeds.
        (WORK_RECON, lambda: w.recon_coded, None),
        ("ml_feature_well_daily", lambda: w.ml_features, None),
        ("failure_labels", lambda: w.labels, None),
        ("chemistry_report_v1", lambda: recon.chemistry_report_v1(w.recon_v1, w.well_attributes,
                                                                  w.dim_chemical), None),
        ("scada_report", lambda: telemetry.scada_report(w.scada_daily, w.well_attributes), None),
        ("bad_actor_wells", lambda: reports.bad_actor_wells(
            w.fact_failures, w.recon_coded, w.scada_daily, w.fact_workovers, w.well_attributes), None),
        ("workover_report", lambda: reports.workover_report(w.fact_workovers, w.well_attributes), None),
        ("ml_readiness", lambda: reports.ml_readiness(w.fact_production, w.labels), None),
    ]


WORK_RECON = "_work/chem_recon_coded"

# Tables re-read after publishing, so later tables build on the written copy
# instead of re-deriving it from the raw feeds.
_REUSED = {WORK_RECON: "recon_coded", "stage_scada": "stage_scada", "dim_well": "dim_well", "dim_chemical": "dim_chemical",
           "fact_failure_event": "fact_failures", "fact_workover_event": "fact_workovers",
           "chem_target_daily_v1": "targets_v1", "expected_chem_daily_v1": "expected_v1",
           "chem_actual_daily_v1": "actual_v1", "chem_recon_daily_v1": "recon_v1"}
_REUSED_MONTHLY = {"fact_production_daily": "fact_production", "scada_daily": "scada_daily"}

# Published but not listed in the run's returned row counts.
_NOT_REPORTED = {"chem_recon_daily_v1", "chemistry_report_v1", WORK_RECON}


def warehouse_build_job(spark: SparkSession, base_dir: str, batch_id: str = "manual",
                        as_of: str = "2024-12-15", out_dir: str | None = None) -> DataFrame:
    """The nightly run: validate, stage, model, reconcile, score, report; record the run.

    Every published table is overwritten under ``out_dir`` (default: the
    shared folder's ``welltide/warehouse``). The exception log and the run
    history are partitioned by batch, so a rerun of a batch replaces its
    rows. A missing feed publishes empty dependants with a warning. The run
    history is written on success and on failure; a failure is re-raised.
    """
    out = (out_dir or f"{shared_dir(spark)}/welltide/warehouse").rstrip("/")
    w = WellData(spark, base_dir, batch_id=batch_id, as_of=as_of, allow_missing=True)
    history: list[tuple] = []
    try:
        write_batch(exception_log_rows(spark, w, batch_id), f"{out}/exception_log", batch_id)
        for name, build, part in published_tables(w):
            path = f"{out}/{name}"
            # The row count is observed while the table is written: no second pass.
            rows = Observation(name)
            table = build()
            replace_table(table.observe(rows, F.count(F.lit(1)).alias("n")), path, part)
            count = int(rows.get["n"])
            if part and count == 0:
                # An empty partitioned table leaves no file that carries its
                # schema; written whole, it keeps one empty file with it.
                replace_table(table, path)
            written = spark.read.schema(table.schema).parquet(path)
            if name in ("fact_production_daily", "ml_feature_well_daily"):
                facts.require_unique(written, KEYS)
            if name == "stage_scada":
                w.__dict__["readings"] = written.drop("ingest_ts")
            if name in _REUSED:
                w.__dict__[_REUSED[name]] = written
            elif name in _REUSED_MONTHLY:
                w.__dict__[_REUSED_MONTHLY[name]] = written.drop("month_key")
            history.append((name, count, "SUCCESS"))
    except Exception:
        log.exception("warehouse build failed for batch %s", batch_id)
        history.append(("warehouse_build", 0, "FAILED"))
        raise
    finally:
        finished = _now()
        hist = spark.createDataFrame([(n, c, s, finished, batch_id) for n, c, s in history],
                                     RUN_HISTORY_SCHEMA)
        write_batch(hist, f"{out}/run_history", batch_id)
        if w.feeds.missing:
            log.warning("batch %s ran without feeds: %s", batch_id, w.feeds.missing)
    rows = [(batch_id, n, c, s) for n, c, s in history if n not in _NOT_REPORTED]
    return spark.createDataFrame(rows, "batch_id string, table_name string, row_count bigint, status string")




# ---------------------------------------------------------------- incremental and streaming facts

def production_fact_incremental_job(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                                    files_per_run: int | None = None, waves: int = 4) -> DataFrame:
    """Keep the production fact current file by file; return the fact after all files.

    With ``state_dir`` naming an existing state, the run resumes from its last
    commit. Without ``files_per_run``, the delivered files are applied in
    ``waves`` runs of equal file counts, in file name order.
    """
    from welltide.streaming.production import production_fact_incremental
    state = state_dir or run_dir(spark, "production_fact_incremental")
    raw = WellData(spark, base_dir).raw("daily_production")
    if files_per_run is None:
        files = raw.select("source_file").distinct().count()
        files_per_run = max(1, -(-files // max(1, waves)))
    return production_fact_incremental(spark, raw, state, files_per_run)


def scada_daily_stream_job(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the telemetry feed into the daily fact; return the fact once all is read.

    The feed is read with Structured Streaming (``availableNow``), late
    readings go to ``out_dir/late`` and the checkpoint to
    ``out_dir/_checkpoint``, so a rerun on the same ``out_dir`` resumes.
    """
    from welltide.sources.feeds import feed_stream
    from welltide.streaming.scada import scada_daily_from_stream, start_scada_daily_stream
    out = (out_dir or run_dir(spark, "scada_daily_stream")).rstrip("/")
    stream = feed_stream(spark, base_dir, "scada_readings", max_files_per_trigger)
    start_scada_daily_stream(stream, out, f"{out}/_checkpoint").awaitTermination()
    return scada_daily_from_stream(spark, out)


def scada_late_backfill_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring the streamed telemetry fact up to date, then fold its late readings in; returns the changed well-days.

    On the same ``out_dir`` a second run finds nothing new and returns no rows.
    """
    from welltide.streaming.scada import backfill_late_readings
    out = out_dir or run_dir(spark, "scada_late_backfill")
    scada_daily_stream_job(spark, base_dir, out)
    return backfill_late_readings(spark, out)
