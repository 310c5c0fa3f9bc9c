"""Monthly spend, alarm episodes and the rows that jobs set aside, on small feeds made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile
from itertools import groupby

from pyspark.sql import functions as F

from welltide.plans import chemistry, jobs, telemetry


def test_alarm_episodes_match_a_plain_walk_over_the_readings(spark):
    start = dt.datetime(2024, 1, 1)
    values = [1, 1, 5, 9, 9, 1, 5, 5, 5, 9, 9, 9, 9, 9, 9, 9, 1, 9]
    rows = [("w", "amps", start + dt.timedelta(hours=7 * i), i, float(v), 2.0, 8.0) for i, v in enumerate(values)]
    rows.append(("w", None, start, 99, 1.0, 2.0, 8.0))
    mapped = spark.createDataFrame(rows, "well_id string, metric_name string, ts timestamp_ntz, load_seq long, "
                                         "value_num double, low_threshold double, high_threshold double")
    got = telemetry.scada_alarm_episodes(mapped.withColumn("date", F.to_date("ts"))).orderBy("first_load_seq").collect()
    expected = []
    for side, run in groupby(enumerate(values), lambda x: "LOW" if x[1] < 2 else "HIGH" if x[1] > 8 else ""):
        run = list(run)
        if side:
            expected.append((run[0][0], side, len(run), run[-1][0] == len(values) - 1))
    assert [(r.first_load_seq, r.breach_side, r.reading_count, r.is_open) for r in got] == expected


def test_credits_without_a_product_net_in_the_asset_row(spark):
    day = dt.date(2024, 3, 5)
    rows = [(1, day, "A", "X 1", "chem", 10.0), (1, day, "A", "X 1", "chem", 10.0), (2, day, "A", "X 1", "CHEMICAL", None),
            (3, day, "A", None, "credit", -4.0), (4, day, None, "X 1", "CHEM", 1.0), (5, None, "A", "X 1", "CHEM", 7.0), (6, day, "A", None, "TAX", 7.0)]
    lines = spark.createDataFrame(rows, "load_seq long, date date, asset string, chem_name string, line_category string, actual_cost double")
    names = spark.createDataFrame([("X 1", "K1", "scale", "WATER", "WATER")],
                                  "chem_name string, chemical_key string, chem_type string, dose_basis string, default_basis string")
    dim = spark.createDataFrame([("x1", "K1")], "normalized_name string, chemical_key string")
    got = {(r.asset, r.row_level, r.chemical_key): (r.gross_spend, r.credits, r.net_spend, r.line_count, r.uncosted_lines)
           for r in chemistry.chem_spend_by_month(lines, names, dim).collect()}
    assert got == {("A", "CHEMICAL", "K1"): (10.0, 0.0, 10.0, 2, 1), ("A", "CHEMICAL", None): (0.0, -4.0, -4.0, 1, 0),
                   ("A", "ASSET", None): (10.0, -4.0, 6.0, 3, 1), ("UNKNOWN", "CHEMICAL", "K1"): (1.0, 0.0, 1.0, 1, 0),
                   ("UNKNOWN", "ASSET", None): (1.0, 0.0, 1.0, 1, 0)}


def test_jobs_write_what_they_set_aside(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="welltide-test-", dir="/tmp")
    mapped = jobs.map_chemical_names_job(spark, odd_dir, exceptions_path=f"{out}/names")
    assert spark.read.parquet(f"{out}/names").count() == mapped.filter("not mapped_flag").count() > 0
    jobs.chem_program_daily_job(spark, odd_dir, exceptions_path=f"{out}/programs")
    programs = spark.read.parquet(f"{odd_dir}/chem_programs.parquet")
    assert spark.read.parquet(f"{out}/programs").count() == programs.filter("program_end_date < program_start_date").count()
    jobs.chem_target_daily_v1_job(spark, odd_dir, rejects_path=f"{out}/rates")
    assert {r.reason for r in spark.read.parquet(f"{out}/rates").collect()} <= {"NO_DATE", "NO_CHEMICAL_KEY"}
