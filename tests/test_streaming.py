"""Incremental production fact and the telemetry stream: equal to the batch facts,
whatever the batch boundaries, stops and restarts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tests.frames import differences
from welltide.plans.facts import fact_production_daily
from welltide.plans.staging import stage_scada
from welltide.plans.telemetry import scada_daily
from welltide.streaming.production import apply_next_run, committed, production_fact_incremental
from welltide.streaming import scada
from welltide.streaming.scada import classify_readings, scada_daily_from_stream, start_scada_daily_stream


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="welltide-test-", dir="/tmp")


def test_incremental_fact_equals_batch_fact_after_stops(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/daily_production.parquet")
    state = _scratch()
    n_files = raw.select("source_file").distinct().count()
    per_run = max(1, n_files // 5)
    apply_next_run(spark, raw, state, per_run)
    apply_next_run(spark, raw, state, per_run, stop_after="received")
    apply_next_run(spark, raw, state, per_run, stop_after="fact")
    apply_next_run(spark, raw, state, per_run * 2)
    got = production_fact_incremental(spark, raw, state, per_run)
    assert not differences(got.toPandas(), fact_production_daily(raw).toPandas())
    files = committed(spark, state)
    assert files.count() == n_files
    assert files.select("source_file").distinct().count() == n_files


def test_incremental_fact_rerun_changes_nothing(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/daily_production.parquet")
    state = _scratch()
    first = production_fact_incremental(spark, raw, state).toPandas()
    assert apply_next_run(spark, raw, state) == []
    again = production_fact_incremental(spark, raw, state).toPandas()
    assert not differences(first, again)


def _land_by_arrival_day(spark, readings, folder: str) -> int:
    """Write the readings as one file per arrival day, oldest first (a delivery replay)."""
    days = [r["d"] for r in readings.select(F.to_date("ingest_ts").alias("d")).distinct().orderBy("d").collect()]
    for i, day in enumerate(days):
        (readings.filter(F.to_date("ingest_ts") == F.lit(day)).coalesce(1)
         .write.mode("overwrite").parquet(f"{folder}/part_{i:05d}"))
    return len(days)


def test_stream_equals_batch_over_on_time_readings_with_restart(spark, odd_dir):
    readings = spark.read.parquet(f"{odd_dir}/scada_readings.parquet")
    # Keep one month of arrivals so the replay stays small.
    readings = readings.filter(F.col("ingest_ts") < F.lit("2023-02-01").cast("timestamp_ntz"))
    scratch = _scratch()
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    _land_by_arrival_day(spark, readings, landing)

    def run():
        stream = (spark.readStream.schema(readings.schema).option("maxFilesPerTrigger", 4)
                  .parquet(f"{landing}/*"))
        start_scada_daily_stream(stream, out, ckpt).awaitTermination()

    run()
    # Forget the last committed batch, as a crash before its commit would:
    # the restart replays it and must not count its readings twice.
    commits = sorted(int(n) for n in os.listdir(f"{ckpt}/commits") if n.isdigit())
    os.remove(f"{ckpt}/commits/{commits[-1]}")
    crc = f"{ckpt}/commits/.{commits[-1]}.crc"
    if os.path.exists(crc):
        os.remove(crc)
    run()

    on_time = classify_readings(readings).filter(~F.col("is_late")).select("load_seq")
    want = scada_daily(stage_scada(readings.join(on_time, "load_seq", "left_semi")))
    got = scada_daily_from_stream(spark, out)
    assert not differences(got.toPandas(), want.toPandas())
    late = spark.read.parquet(f"{out}/late")
    assert late.select("load_seq").distinct().count() == (
        classify_readings(readings).filter("is_late").select("load_seq").distinct().count())


def test_received_readings_are_shuffled_once(spark):
    """Also when a later batch has brought a reading again."""
    out = _scratch()
    rows = [(k, f"w{k % 3}", "2023-03-01T06:00:00", "trip_count", str(k), "2023-03-01T07:00:00") for k in range(9)]
    raw = spark.createDataFrame(rows, "load_seq long, well_id string, timestamp string, tag_name string, tag_value string, ingest_ts string")
    on_time = classify_readings(raw).drop("is_late", "ingest_ts")
    added = on_time.withColumn("batch", F.lit(0)).unionByName(on_time.withColumn("batch", F.lit(1)))
    added.write.partitionBy("date", "batch").parquet(f"{out}/received")
    daily = scada._recomputed(added, out)
    assert daily._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert not differences(daily.toPandas(), scada_daily(stage_scada(raw)).toPandas())


def test_a_run_replaces_only_the_months_of_its_files(spark, odd_dir):
    """A late file for one month leaves the stored copies of all other months in place."""
    raw = spark.read.parquet(f"{odd_dir}/daily_production.parquet").where("date < '2023-05-01'")
    late = raw.where("date between '2023-02-01' and '2023-02-05'").withColumn("bopd", F.lit(1.5)).withColumn(
        "load_seq", F.col("load_seq") + 10_000_000).withColumn("source_file", F.lit("production_99991231.csv"))
    state = tempfile.mkdtemp(prefix="welltide-test-", dir="/tmp")
    apply_next_run(spark, raw, state)
    both = raw.unionByName(late)
    assert apply_next_run(spark, both, state) == ["production_99991231.csv"]
    assert [f for f in os.listdir(f"{state}/fact/run=2") if f.startswith("month")] == ["month=202302"]
    assert not differences(production_fact_incremental(spark, both, state).toPandas(), fact_production_daily(both).toPandas())
