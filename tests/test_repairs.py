"""Rules that only show on particular inputs: ties, reruns, arrival order, many distinct scores."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from welltide.plans import features, recon, reports, runs
from welltide.streaming.scada import late_readings, scada_daily_from_stream, start_scada_daily_stream


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="welltide-test-", dir="/tmp")


def test_next_failure_type_ties_go_to_the_smallest(spark):
    days = spark.sql("""select 'w' well_id, date'2024-01-01' date, 1D oil_bbl, 1D gas_mcf, 1D water_bbl,
                        1D total_fluid_bbl, 1D boe, 1D gfflap""")
    for types in (["B", "A"], ["A", "B"]):
        fails = spark.createDataFrame([("e", "w", t) for t in types], "failure_event_id string, well_id string, failure_type string")
        fails = fails.coalesce(1).withColumn("fail_date", F.lit("2024-01-08").cast("date"))
        row = features.failure_labels(days, fails).first()
        assert row.failure_type_future == "A" and row.failure_within_7d


def test_bad_actors_keep_wells_whose_rows_are_all_fine(spark):
    def empty(schema):
        return spark.createDataFrame([], schema)
    codes = spark.createDataFrame([("w1", "OK"), ("w2", "GAP")], "well_id string, exception_code string")
    out = reports.bad_actor_wells(
        empty("well_id string, failure_cost double, run_life_days int"), codes,
        empty("well_id string, pre_failure_flag boolean, deterioration_score double"),
        empty("well_id string, cost double"), empty("well_id string, well_name string"))
    assert {r.well_id: r.chem_exception_days for r in out.collect()} == {"w1": 0, "w2": 1}


def test_a_batch_that_became_clean_leaves_no_rows(spark):
    path, schema = _scratch(), "name string, batch_id string"
    for batch in ("2024/12:15", "other"):
        runs.write_batch(spark.createDataFrame([("old", batch)], schema), path, batch)
    runs.write_batch(spark.createDataFrame([], schema), path, "2024/12:15")
    assert runs.read_batch(spark, path, schema, "2024/12:15").count() == 0
    assert runs.read_batch(spark, path, schema, "other").count() == 1


def test_a_month_that_disappeared_is_replaced(spark):
    path = f"{_scratch()}/table"
    runs.replace_table(spark.createDataFrame([(1, "a"), (2, "b")], "x int, month string"), path, "month")
    runs.replace_table(spark.createDataFrame([(3, "b")], "x int, month string"), path, "month")
    assert [r.x for r in spark.read.parquet(path).collect()] == [3]


def test_stream_keeps_on_time_readings_in_any_arrival_order(spark):
    columns = "well_id string, timestamp string, tag_name string, tag_value string, ingest_ts timestamp_ntz, load_seq long"
    rows = [("w", f"2024-0{month}-01 00:00:00", "amps", str(month), f"2024-0{month}-01 01:00:00", month) for month in (6, 3, 1)]
    rows += [rows[0], ("w", "2024-01-01 00:00:00", "amps", "99", "2024-02-01 00:00:00", 9)]
    landing, out = _scratch(), _scratch()
    for i, row in enumerate(rows):
        frame = spark.createDataFrame([row], columns.replace("timestamp_ntz", "string"))
        frame.withColumn("ingest_ts", F.col("ingest_ts").cast("timestamp_ntz")).coalesce(1).write.parquet(f"{landing}/part_{i}")
    stream = spark.readStream.schema(columns).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*")
    start_scada_daily_stream(stream, out, f"{out}/_checkpoint").awaitTermination()
    assert sorted(r.amps for r in scada_daily_from_stream(spark, out).collect()) == [1.0, 3.0, 6.0]
    assert [r.load_seq for r in late_readings(spark, out).collect()] == [9]


def test_first_generation_codes_tell_what_to_act_on(spark):
    keys = "well_id string, date string, chemical_key string"
    day = "2024-01-01"
    expected = spark.createDataFrame([("w", day, "NO_RATE", None, None), ("w", day, "MISSED", 5.0, "WATER")],
                                     f"{keys}, expected_rate double, expected_basis string")
    targets = spark.createDataFrame([("w", day, "LOW", 10.0, "WATER"), ("w", day, "FINE", 10.0, "WATER")],
                                    f"{keys}, target_rate double, target_basis string")
    actual = spark.createDataFrame(
        [("w", day, "LOW", 2.0, 5.0, "CHEMICAL"), ("w", day, "FINE", 10.0, 5.0, "CHEMICAL"), ("w", day, "EXTRA", 1.0, 5.0, "CHEMICAL"),
         ("w", day, None, 1.0, 5.0, "CHEMICAL"), ("w2", day, None, None, 9.0, "EQUIPMENT"), ("w2", day, None, None, -9.0, "DISCOUNT")],
        f"{keys}, actual_qty double, actual_cost double, cost_category string")
    production = spark.createDataFrame([("w", day, 100.0, 100.0, 1.0)], "well_id string, date string, oil_bbl double, water_bbl double, gas_mcf double")
    dim = spark.createDataFrame([("LOW", "scale", "WATER")], "chemical_key string, chem_type string, dose_basis string")
    tolerance = spark.createDataFrame([("default", 10.0)], "chem_type string, low_variance_pct double")
    out = recon.chem_recon_daily_v1(expected, targets, actual, production, dim, tolerance)
    assert out.where("well_id = 'w2'").count() == 0, "equipment and credits are no treatment"
    assert {r.chemical_key: r.exception_code for r in out.collect()} == {
        "NO_RATE": "RATE_NOT_SET", "MISSED": "TREATMENT_MISSED", "LOW": "UNDER_TREATED", "FINE": "OK",
        "EXTRA": "OUTSIDE_PLAN", None: "UNKNOWN_PRODUCT"}


def test_a_feed_without_required_columns_is_logged(spark, odd_dir):
    """Also without the columns that other checks and the staging of workovers read."""
    feeds = _scratch()
    for name, lost in {"well_master": ["route"], "daily_production": ["date"], "chem_rate_changes": ["target_gpd"], "chem_invoice_lines": [],
                       "failure_events": [], "workover_jobs": ["event_date"], "scada_readings": ["well_id"]}.items():
        spark.read.parquet(f"{odd_dir}/{name}.parquet").drop(*lost).write.parquet(f"{feeds}/{name}.parquet")
    log = runs.exception_log_job(spark, feeds, log_path=f"{_scratch()}/log")
    missing = log.where("exception_type = 'MISSING_REQUIRED_COLUMN'").collect()
    assert {(r.module, r.message.split()[-1], r.severity) for r in missing} == {
        (t, c, "CRITICAL") for t, c in [("well_master", "route"), ("daily_production", "date"), ("chem_rate_changes", "target_gpd"),
                                        ("workover_jobs", "event_date"), ("scada_readings", "well_id")]}
    assert log.where("exception_type = 'NEGATIVE_VALUE'").count() > 0
