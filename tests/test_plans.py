"""Plan checks: no Python in the row path, no pair-generating joins, and scans
that read only the columns and rows a job needs."""

from __future__ import annotations

import re

import pytest

from welltide.plans import jobs
from welltide.plans.context import WellData

JOB_NAMES = sorted(n[:-4] for n in dir(jobs) if n.endswith("_job"))
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan: str, table: str) -> list[str]:
    """The text of every scan of ``table`` (a scan's text can span lines)."""
    chunks = plan.split("FileScan parquet [")[1:]
    return [c.split("+-")[0] for c in chunks if f"{table}.parquet" in c.split("+-")[0]]


def _read_columns(plan: str, table: str) -> set[str]:
    """Columns read by the first scan of ``table`` in the plan."""
    scans = _scans(plan, table)
    assert scans, f"no scan of {table}"
    return {re.sub(r"#\d+L?$", "", c) for c in scans[0].split("]")[0].split(",")}


@pytest.mark.parametrize("name", JOB_NAMES)
def test_no_python_and_no_pair_joins(spark, sf_small, name):
    plan = _plan(getattr(jobs, f"{name}_job")(spark, sf_small))
    assert not [op for op in FORBIDDEN if op in plan], plan[:2000]


def test_daily_telemetry_reads_only_needed_columns(spark, sf_small):
    cols = _read_columns(_plan(jobs.scada_daily_job(spark, sf_small)), "scada_readings")
    assert cols == {"well_id", "timestamp", "tag_name", "tag_value", "load_seq"}
    cols = _read_columns(_plan(jobs.month_close_status_job(spark, sf_small)), "scada_readings")
    assert cols == {"well_id", "timestamp"}


def test_reading_times_are_cast_whole(spark, sf_small):
    plan = _plan(jobs.scada_daily_job(spark, sf_small))
    assert "make_timestamp" not in plan and "as decimal" not in plan


@pytest.mark.parametrize("table", ["fact_production", "ml_features"])
def test_tables_that_jobs_write_first_have_the_same_plans(spark, sf_small, table):
    plan = _plan(getattr(WellData(spark, sf_small), table))
    assert not [f for f in FORBIDDEN if f in plan]


def test_daily_telemetry_is_shuffled_once(spark, sf_small):
    assert _plan(jobs.scada_daily_job(spark, sf_small)).count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("name", ["top_risk_wells", "prediction_summary"])
def test_risk_reports_read_what_was_written_once(spark, sf_small, name):
    assert not _scans(_plan(getattr(jobs, f"{name}_job")(spark, sf_small)), "scada_readings")


def test_production_fact_prunes_columns_and_pushes_the_date_filter(spark, sf_small):
    plan = _plan(WellData(spark, sf_small).fact_production)
    cols = _read_columns(plan, "daily_production")
    assert "source_file" not in cols and "well_name" not in cols
    assert "IsNotNull(date)" in _scans(plan, "daily_production")[0]
