"""Landing CSV deliveries: odd text survives, misfits are set aside, and jobs run on the result."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.frames import differences
from welltide.plans import jobs
from welltide.sources.landing import column_profile, land_csv_feed

# Rows made up for the test: line breaks, doubled quotes, blanks and two lines that do not fit.
WORKOVERS = ''' Well ID ,Event Date,Work-Type,repair_detail,Cost,comment,load_seq
0000000001,2024-01-02,"PUMP, ROD"," said ""tight""\r\nthen\nlet go ",12.5,NaN,1
0000000002,,"",\\n stays,NaN,,2
0000000003,2024-01-03,PUMP,x,cheap,,3
0000000004,2024-01-04,PUMP
'''


def test_text_lineage_and_misfits(spark, tmp_path):
    (tmp_path / "jobs_0105.csv").write_text(WORKOVERS, newline="")
    out = str(tmp_path / "landed")
    for _ in range(2):
        landed = land_csv_feed(spark, str(tmp_path / "jobs_0105.csv"), "workover_jobs", out, "b1", "field")
    rows = {r.load_seq: r for r in landed.collect()}
    assert set(rows) == {1, 2}
    assert rows[1].well_id == "0000000001"
    assert rows[1].repair_detail == ' said "tight"\r\nthen\nlet go '
    assert rows[1].comment == "NaN"
    assert rows[1].work_type is None, "work-type is spelled without the underscore once it is cleaned"
    assert rows[2].event_date is None and rows[2].repair_detail == "\\n stays" and rows[2].cost != rows[2].cost
    assert {(r.source_file_name, r.batch_id, r.source_system) for r in rows.values()} == {("jobs_0105.csv", "b1", "field")}
    aside = spark.read.parquet(f"{out}/_quarantine/workover_jobs").orderBy("line").collect()
    assert sorted(r.problem for r in aside) == ["cost is no double", "number of fields differs from the header"]
    assert all("000000000" in r.line and r.source_file_name == "jobs_0105.csv" for r in aside)


def test_profile_counts_repeats_and_blanks(spark):
    df = spark.createDataFrame([("a", 0.0, "f"), ("a ", -0.0, "f"), (None, float("nan"), "f"), ("a", None, "f")],
                               "name string, size double, source_file_name string")
    got = {r.column_name: tuple(r)[2:] for r in column_profile({"t": df}).collect()}
    assert got == {"name": (4, 3, 2), "size": (4, 3, 2)}


@pytest.fixture(scope="module")
def landed_dir(spark, sf_small, tmp_path_factory):
    """The feeds of the small tables, delivered as CSV and landed."""
    root = tmp_path_factory.mktemp("feeds")
    for name in ["daily_production", "chem_invoice_lines", "workover_jobs", "scada_readings"]:
        df = spark.read.parquet(f"{sf_small}/{name}.parquet")
        df.select(*[F.col(c).cast("string") for c in df.columns]).write.csv(
            f"{root}/csv/{name}", header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        land_csv_feed(spark, f"{root}/csv/{name}", name, f"{root}/landed", dt.date.today().isoformat(), "field")
    return f"{root}/landed"


@pytest.mark.parametrize("job", [jobs.stage_production_job, jobs.stage_chemical_cost_job, jobs.stage_workovers_job,
                                 jobs.stage_scada_job, jobs.fact_production_daily_job])
def test_jobs_give_equal_results_on_landed_feeds(spark, sf_small, landed_dir, job):
    """Empty text counts as null, since a CSV field cannot tell them apart."""
    landed, direct = (job(spark, folder).toPandas().replace({"": None}) for folder in (landed_dir, sf_small))
    assert not differences(landed, direct)
