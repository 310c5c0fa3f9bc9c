"""Run-level jobs: reruns replace their own batch, a missing feed publishes empty
dependants, and the warehouse run is repeatable."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from welltide.plans import runs


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="welltide-test-", dir="/tmp")


def test_exception_log_rerun_replaces_its_batch(spark, odd_dir):
    log = f"{_scratch()}/exception_log"
    first = runs.exception_log_job(spark, odd_dir, batch_id="b1", log_path=log).count()
    again = runs.exception_log_job(spark, odd_dir, batch_id="b1", log_path=log).count()
    runs.exception_log_job(spark, odd_dir, batch_id="b2", log_path=log)
    per_batch = {r.batch_id: r["count"] for r in spark.read.parquet(log).groupBy("batch_id").count().collect()}
    assert first == again > 0
    assert per_batch == {"b1": first, "b2": first}


def test_table_audit_rerun_replaces_its_batch(spark, sf_small):
    history = f"{_scratch()}/audit"
    runs.table_audit_job(spark, sf_small, batch_id="b1", history_path=history)
    rows = runs.table_audit_job(spark, sf_small, batch_id="b1", history_path=history).collect()
    assert spark.read.parquet(history).count() == len(rows) == 12
    counts = {r.table_name: r.row_count for r in rows}
    assert counts["daily_production"] == spark.read.parquet(f"{sf_small}/daily_production.parquet").count()


def test_warehouse_rerun_is_repeatable_and_missing_feed_empties_dependants(spark, sf_small):
    out = _scratch()
    first = {r.table_name: r.row_count for r in runs.warehouse_build_job(spark, sf_small, out_dir=out).collect()}
    again = {r.table_name: r.row_count for r in runs.warehouse_build_job(spark, sf_small, out_dir=out).collect()}
    assert first == again
    assert "chem_recon_daily_v1" not in first and len(first) == 24
    assert spark.read.parquet(f"{out}/run_history").select("batch_id").distinct().count() == 1

    # A feed folder without the telemetry feed (links to the other tables).
    partial = _scratch()
    for name in os.listdir(sf_small):
        if name.endswith(".parquet") and name != "scada_readings.parquet":
            os.symlink(f"{sf_small}/{name}", f"{partial}/{name}")
    out2 = _scratch()
    counts = {r.table_name: r.row_count for r in runs.warehouse_build_job(spark, partial, out_dir=out2).collect()}
    assert counts["stage_scada"] == 0 and counts["scada_daily"] == 0 and counts["scada_report"] == 0
    assert counts["fact_production_daily"] == first["fact_production_daily"]
    assert spark.read.parquet(f"{out2}/scada_daily").count() == 0


def test_warehouse_failure_is_recorded_then_raised(spark, sf_small):
    broken = _scratch()
    for name in os.listdir(sf_small):
        if name.endswith(".parquet") and name != "daily_production.parquet":
            os.symlink(f"{sf_small}/{name}", f"{broken}/{name}")
    # Made-up damage for the test: a production feed whose date column is text.
    (spark.read.parquet(f"{sf_small}/daily_production.parquet")
     .withColumn("date", F.lit("not a date")).write.parquet(f"{broken}/daily_production.parquet"))
    out = _scratch()
    try:
        runs.warehouse_build_job(spark, broken, out_dir=out)
        raised = False
    except Exception:
        raised = True
    assert raised
    statuses = {r.status for r in spark.read.parquet(f"{out}/run_history").collect()}
    assert "FAILED" in statuses
