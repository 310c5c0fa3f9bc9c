"""Late readings folded into the streamed telemetry fact: complete, once, and safe to stop."""

from __future__ import annotations

import tempfile

import pytest

from tests.frames import differences
from welltide.plans import jobs, runs
from welltide.streaming import scada


@pytest.fixture(scope="module")
def feeds(spark, odd_dir):
    """Three weeks of readings."""
    folder = tempfile.mkdtemp(prefix="welltide-test-", dir="/tmp")
    readings = spark.read.parquet(f"{odd_dir}/scada_readings.parquet")
    readings.where("timestamp between '2023-03-01' and '2023-03-22'").coalesce(1).write.parquet(f"{folder}/scada_readings.parquet")
    return folder


@pytest.fixture
def out_dir():
    return tempfile.mkdtemp(prefix="welltide-test-", dir="/tmp")


@pytest.mark.parametrize("stop_at", [None, "fact", "applied"])
def test_the_fact_becomes_the_batch_result(spark, feeds, out_dir, monkeypatch, stop_at):
    """Also when the first run stops before it replaces the fact, or before it marks the readings as applied."""
    runs.scada_daily_stream_job(spark, feeds, out_dir)
    before = scada.scada_daily_from_stream(spark, out_dir).toPandas()
    if stop_at:
        def stop(*args):
            if stop_at == "applied" or args[1].endswith("/fact"):
                raise KeyboardInterrupt
            return replace(*args)
        replace = scada._replace_parts
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            if stop_at == "fact":
                patch.setattr(scada, "_replace_parts", stop)
            else:
                add = scada.Marks.add
                patch.setattr(scada.Marks, "add", lambda self, n: stop() if self.folder.endswith("late_applied") else add(self, n))
            scada.backfill_late_readings(spark, out_dir)
    changes = runs.scada_late_backfill_job(spark, feeds, out_dir).toPandas()
    after = scada.scada_daily_from_stream(spark, out_dir).toPandas()
    assert not differences(after, jobs.scada_daily_job(spark, feeds).toPandas())

    keys = ["well_id", "date"]
    merged = after.merge(before, on=keys, how="left", suffixes=("", "_old"), indicator=True)
    rows = {(r.well_id, r.date): r for r in changes.itertuples()}
    added = {(r.well_id, r.date) for r in merged[merged["_merge"] == "left_only"].itertuples()}
    assert added == {k for k, r in rows.items() if r.change_type == "ADDED"}
    other = merged[merged["_merge"] == "both"]
    values = [c for c in after.columns if c not in keys]
    moved = {(r["well_id"], r["date"]) for _, r in other.iterrows()
             if any(str(r[c]) != str(r[f"{c}_old"]) for c in values)}
    assert moved == {k for k, r in rows.items() if r.change_type == "CHANGED"} and moved
    assert all(r.late_readings > 0 for r in rows.values())
    assert runs.scada_late_backfill_job(spark, feeds, out_dir).count() == 0
    assert not differences(scada.scada_daily_from_stream(spark, out_dir).toPandas(), after)
