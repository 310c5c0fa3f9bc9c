"""Hand-built feeds for the business rules: merges, as-of targets, feed status,
telemetry score, labels and ranking metrics. All rows are invented for the tests."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest

from welltide.functions import parse_reading_ts
from welltide.plans import jobs
from welltide.sources.feeds import RAW_SCHEMAS

D = dt.date


def write_feeds(spark, **tables) -> str:
    """A scratch feed folder: the given tables, every other table empty."""
    folder = tempfile.mkdtemp(prefix="welltide-feeds-", dir="/tmp")
    for name, schema in RAW_SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def prod(well, date, bopd, mcfd, bwpd, seq, gfflap=None, file="production_20240101.csv"):
    return (well, "W", "A", "R", date, bopd, mcfd, bwpd, gfflap, file, seq)


MAP = [("Scale X", "SI_1", "SCALE X", "SCALE_INHIBITOR", "tbd", "WATER")]
TOL = [("default", 10.0, 20.0, 30.0, 0.10)]


def test_stage_production_merges_column_by_column(spark):
    folder = write_feeds(spark, daily_production=[
        prod(" 0001", D(2024, 1, 1), 10.0, None, 5.0, 1),
        prod("0001 ", D(2024, 1, 1), None, 60.0, None, 2),
        prod("0001", D(2024, 1, 1), None, 60.0, None, 2),     # exact redelivery
        prod("0001", None, 1.0, 1.0, 1.0, 3),                 # no date: dropped
    ])
    row = jobs.stage_production_job(spark, folder).collect()
    assert len(row) == 1
    r = row[0]
    assert (r.well_id, r.oil_bbl, r.gas_mcf, r.water_bbl, r.source_rows) == ("0001", 10.0, 60.0, 5.0, 2)


def test_fact_production_keeps_one_whole_row(spark):
    folder = write_feeds(spark, daily_production=[
        prod("0001", D(2024, 1, 1), 10.0, None, 5.0, 1),
        prod("0001", D(2024, 1, 1), None, 60.0, None, 2),
        prod("0001", D(2024, 1, 2), float("nan"), 12.0, None, 3),
    ])
    rows = {r.date: r for r in jobs.fact_production_daily_job(spark, folder).collect()}
    first = rows[D(2024, 1, 1)]
    assert (first.oil_bbl, first.gas_mcf, first.water_bbl, first.boe, first.load_seq) == (10.0, None, 5.0, 10.0, 1)
    second = rows[D(2024, 1, 2)]
    assert second.oil_bbl is None and second.boe == pytest.approx(2.0)


def test_name_normalization_example(spark):
    rate = (D(2024, 1, 1), "A", "R", "0001", "W", " ab-12/x_y ", "SI", 1.0, 1)
    folder = write_feeds(spark, chem_rate_changes=[rate])
    r = jobs.chem_name_normalization_job(spark, folder).collect()[0]
    assert (r.normalized_name, r.fallback_key) == ("AB 12 XY", "AB_12_XY")


def _days(start: dt.date, n: int):
    return [start + dt.timedelta(days=i) for i in range(n)]


def test_asof_target_age_and_staleness(spark):
    days = [D(2023, 12, 31), D(2024, 1, 31), D(2024, 2, 1)]
    folder = write_feeds(
        spark, chem_name_map=MAP,
        daily_production=[prod("0001", d, 100.0, 0.0, 0.0, i) for i, d in enumerate(days)],
        chem_rate_changes=[(D(2024, 1, 1), "A", "R", "0001", "W", "Scale X", "SI", 4.2, 1)])
    out = {r.date: r for r in jobs.chem_target_asof_daily_job(spark, folder).collect()}
    assert D(2023, 12, 31) not in out
    assert (out[D(2024, 1, 31)].target_age_days, out[D(2024, 1, 31)].stale_flag) == (30, False)
    assert (out[D(2024, 2, 1)].target_age_days, out[D(2024, 2, 1)].stale_flag) == (31, True)
    assert out[D(2024, 2, 1)].target_ppm == pytest.approx(1000.0)


def test_feed_status_against_tolerance(spark):
    days = _days(D(2024, 1, 1), 5)
    actual = [89.0, 90.0, 110.0, 111.0, None]
    invoices = [(d, "A", "R", "0001", "W", "V", "CHEM", q, 1.0, 10.0, "Scale X", "SI", None, "N", "GAL", i)
                for i, (d, q) in enumerate(zip(days, actual)) if q is not None]
    folder = write_feeds(
        spark, chem_name_map=MAP, chem_tolerance=TOL,
        daily_production=[prod("0001", d, 100.0, 0.0, 100.0, i) for i, d in enumerate(days)],
        chem_rate_changes=[(days[0], "A", "R", "0001", "W", "Scale X", "SI", 100.0, 1)],
        chem_invoice_lines=invoices)
    got = {r.date: r.feed_status for r in jobs.chem_recon_daily_job(spark, folder).collect()}
    assert [got[d] for d in days] == ["UNDERFEED", "ON_TARGET", "ON_TARGET", "OVERFEED", "MISSING_ACTUAL"]
    report = {r.date: r for r in jobs.chem_priority_report_job(spark, folder).collect()}
    assert report[days[0]].priority_score == 50 + 11
    streak = {r.date: r.missing_streak for r in jobs.missing_actual_streak_job(spark, folder).collect()}
    assert [streak[d] for d in days] == [0, 0, 0, 0, 1]


def test_deterioration_score_example(spark):
    ts = "2024-01-01 10:00:00"
    tags = [("shutdown_count", "1"), ("trip_count", "1"), ("fillage_pct", "75"), ("motor_temp", "200"),
            ("RUNTIME_HR", "5"), ("amps", "#ERR"), ("amps", "1,024.5")]
    readings = [("0001", ts, t, v, dt.datetime(2024, 1, 1, 11), i) for i, (t, v) in enumerate(tags)]
    readings.append(("0001", "2024-13-01 10:00:00", "spm", "5", dt.datetime(2024, 1, 1, 11), 99))
    folder = write_feeds(spark, scada_readings=readings)
    r = jobs.scada_daily_job(spark, folder).collect()
    assert len(r) == 1
    assert (r[0].deterioration_score, r[0].pre_failure_flag) == (4.0, True)
    assert r[0].runtime_hr is None and r[0].amps is None and r[0].spm is None


def test_labels_and_recency_around_a_failure(spark):
    failure = ("0001", "A", "R", "W", D(2023, 6, 1), D(2024, 1, 8), "ROD", "Rod Part", "Wear", "wellhead",
               "V", 1000.0, 500.0, "made up")
    folder = write_feeds(spark, failure_events=[failure, failure],
                         daily_production=[prod("0001", D(2024, 1, 1), 1.0, 0.0, 0.0, 1),
                                           prod("0001", D(2024, 1, 8), 1.0, 0.0, 0.0, 2)])
    labels = {r.date: r for r in jobs.failure_labels_job(spark, folder).collect()}
    assert labels[D(2024, 1, 1)].failure_within_7d and not labels[D(2024, 1, 8)].failure_within_7d
    assert labels[D(2024, 1, 1)].failure_type_future == "Rod Part"
    rec = {r.date: r for r in jobs.failure_recency_features_job(spark, folder).collect()}
    assert rec[D(2024, 1, 1)].days_since_failure is None and rec[D(2024, 1, 8)].days_since_failure == 0
    assert rec[D(2024, 1, 8)].failures_90 == 1


def test_programs_stand_in_only_when_no_target_exists(spark):
    program = ("0001", "SI_1", D(2024, 12, 30), D(2099, 12, 31), "Y", None, None, None, "made up")
    reversed_range = ("0002", "SI_1", D(2024, 5, 2), D(2024, 5, 1), "yes", None, None, None, None)
    folder = write_feeds(spark, chem_programs=[program, reversed_range], chem_name_map=MAP,
                         daily_production=[prod("0001", D(2024, 12, 30), 1.0, 0.0, 1.0, 1)])
    rows = jobs.expected_chem_daily_v1_job(spark, folder).collect()
    assert sorted(r.date for r in rows) == [D(2024, 12, 30), D(2024, 12, 31)]
    assert {(r.expected_source, r.confidence) for r in rows} == {("PROGRAM", "MEDIUM")}
    v2 = {r.date: r for r in jobs.expected_chem_daily_job(spark, folder).collect()}
    assert v2[D(2024, 12, 30)].missing_target_flag and not v2[D(2024, 12, 30)].missing_production_flag
    assert v2[D(2024, 12, 31)].missing_production_flag
    with_target = write_feeds(
        spark, chem_programs=[program], chem_name_map=MAP,
        daily_production=[prod("0001", D(2024, 12, 30), 1.0, 0.0, 1.0, 1)],
        chem_rate_changes=[(D(2024, 12, 30), "A", "R", "0009", "W", "Scale X", "SI", 1.0, 1)])
    sources = {r.expected_source for r in jobs.expected_chem_daily_v1_job(spark, with_target).collect()}
    assert sources == {"TARGET"}


def test_reading_times(spark):
    times = {"2023-01-31 23:59:59": dt.datetime(2023, 1, 31, 23, 59, 59), "\t2024-02-29T00:00:00 ": D(2024, 2, 29),
             "2023-12-31 23:59:60": D(2024, 1, 1), "2023-02-29 00:00:00": None, "2023-01-01 24:00:00": None,
             "2023-01-01 00:00:61": None, "2023-1-1 00:00:00": None, "2023-01-01 00:00:00.5": None, "2023-01-01": None, " ": None}
    rows = spark.createDataFrame([(t,) for t in times], "t string").select("t", parse_reading_ts("t").alias("ts")).collect()
    assert {r.t: r.ts for r in rows} == {t: v and dt.datetime(*v.timetuple()[:6]) for t, v in times.items()}
