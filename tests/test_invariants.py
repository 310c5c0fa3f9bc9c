"""Invariants: features never read the future, and results do not depend on how
the input is split into files and partitions."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tests.frames import differences
from welltide.plans import jobs

CUT = "2024-06-30"


def _folder_with(spark, source: str, replaced: dict) -> str:
    """A feed folder linking to ``source`` except the tables in ``replaced``."""
    folder = tempfile.mkdtemp(prefix="welltide-test-", dir="/tmp")
    for name in os.listdir(source):
        table = name[:-8]
        if not name.endswith(".parquet"):
            continue
        if table in replaced:
            replaced[table].write.parquet(f"{folder}/{name}")
        else:
            os.symlink(f"{source}/{name}", f"{folder}/{name}")
    return folder


def test_features_up_to_a_day_ignore_later_data(spark, odd_dir):
    prod = spark.read.parquet(f"{odd_dir}/daily_production.parquet")
    fails = spark.read.parquet(f"{odd_dir}/failure_events.parquet")
    cut = F.lit(CUT).cast("date")
    early = _folder_with(spark, odd_dir, {
        "daily_production": prod.filter(F.col("date") <= cut),
        "failure_events": fails.filter(F.col("fail_date") <= cut)})
    for name in ("production_trend_features", "sparse_test_features", "failure_recency_features"):
        job = getattr(jobs, f"{name}_job")
        full = job(spark, odd_dir).filter(F.col("date") <= cut).toPandas()
        partial = job(spark, early).toPandas()
        assert not differences(full, partial), name


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    readings = spark.read.parquet(f"{odd_dir}/scada_readings.parquet")
    lines = spark.read.parquet(f"{odd_dir}/chem_invoice_lines.parquet")
    # The same rows in another order, split over more files.
    shuffled = _folder_with(spark, odd_dir, {
        "scada_readings": readings.repartition(7, F.rand(3)),
        "chem_invoice_lines": lines.repartition(5, F.rand(5))})
    for name in ("scada_daily", "esp_daily_summary", "rod_pump_daily_summary", "chem_actual_daily",
                 "chem_recon_daily", "chem_rolling_feed_gap", "bad_actor_wells"):
        job = getattr(jobs, f"{name}_job")
        assert not differences(job(spark, odd_dir).toPandas(), job(spark, shuffled).toPandas()), name
