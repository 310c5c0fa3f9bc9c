"""Production reports against direct calculations on small made-up wells."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from welltide.plans.production import production_decline_forecast, production_summary, workover_uplift

FACT = "well_id string, date date, oil_bbl double, gas_mcf double, water_bbl double, boe double"
DAY = dt.date(2024, 1, 30)


def fact(spark, rows):
    return spark.createDataFrame([(w, DAY + dt.timedelta(t), oil, gas, 1.0, (oil or 0.0) + (gas or 0.0) / 6) for w, t, oil, gas in rows], FACT)


def test_decline_equals_a_direct_fit(spark):
    draw = random.Random(3)
    rows = [("a", t, 90 * math.exp(-0.01 * t + draw.gauss(0, 0.1)), None) for t in range(0, 200, 3)]
    rows += [("a", 1, 0.0, None), ("a", 2, None, None), ("a", 4, -5.0, None)]
    rows += [("flat", t, 7.0, None) for t in range(30)] + [("short", t, 5.0 + t, None) for t in range(29)] + [("dry", 0, 0.0, 1.0)]
    got = {r.well_id: r for r in production_decline_forecast(fact(spark, rows)).collect()}
    t, y = np.array([(t, math.log(oil)) for w, t, oil, _ in rows if w == "a" and (oil or 0) > 0]).T
    slope, start = np.polyfit(t, y, 1)
    assert set(got) == {"a", "flat", "short"}
    assert got["a"].initial_rate == pytest.approx(math.exp(start)) and got["a"].decline_per_day == pytest.approx(-slope)
    assert got["a"].r_squared == pytest.approx(np.corrcoef(t, y)[0, 1] ** 2)
    assert got["a"].forecast_oil_365 == pytest.approx(sum(math.exp(start + slope * (t[-1] + k)) for k in range(1, 366)))
    assert (got["flat"].decline_per_day, got["flat"].r_squared) == (0, None) and got["flat"].forecast_oil_365 == pytest.approx(7 * 365)
    assert (got["short"].producing_days, got["short"].initial_rate, got["short"].forecast_oil_365) == (29, None, None)


def test_uplift_equals_a_walk_over_the_days(spark):
    draw = random.Random(4)
    days = [(w, t, float(draw.randint(1, 99)), None) for w in "ab" for t in range(0, 150) if draw.random() < 0.4]
    events = [(i, f"e{i}", draw.choice("abc"), None if i == 3 else DAY + dt.timedelta(draw.randint(-40, 180)), "PUMP", draw.choice([None, 100.0]))
              for i in range(40)]
    out = workover_uplift(spark.createDataFrame(events, "load_seq long, workover_event_id string, well_id string, event_date date, work_type string, cost double"),
                          fact(spark, days)).collect()
    assert len(out) == 39
    for r in out:
        sides = [[oil for w, t, oil, _ in days if w == r.well_id and 1 <= sign * ((DAY + dt.timedelta(t)) - r.event_date).days <= 30] for sign in (-1, 1)]
        before, after = (sum(s) / len(s) if s else None for s in sides)
        assert (r.days_before, r.days_after) == tuple(map(len, sides))
        assert r.boe_before == pytest.approx(before) and r.boe_after == pytest.approx(after)
        gain = after - before if before and after else None
        assert r.uplift_boe == pytest.approx(gain)
        assert r.cost_per_boe == pytest.approx(r.cost / gain if r.cost and gain and gain > 0 else None)
        assert r.other_workovers == sum(e[2] == r.well_id and e[3] is not None and abs((e[3] - r.event_date).days) <= 30 for e in events) - 1


def test_summary_levels_add_up(spark):
    """January 30 and 31, February 1 to 4; routes of one name under two assets stay apart."""
    rows = [("a", t, 10.0, 6.0) for t in range(6)] + [("b", 0, 0.0, None), ("b", 40, 5.0, 0.0), ("c", 2, None, None)]
    attrs = spark.createDataFrame([("a", "N", "R1"), ("b", "S", "R1")], "well_id string, asset string, route string")
    got = {(r.month_key, r.row_level, r.asset, r.route): r for r in production_summary(fact(spark, rows), attrs).collect()}
    for month in ("2024-01", "2024-02", "2024-03"):
        for value in ("boe", "oil_bbl", "well_count", "reported_days", "down_days"):
            sums = {level: sum(r[value] for k, r in got.items() if k[:2] == (month, level)) for level in ("ROUTE", "ASSET", "FIELD")}
            assert len(set(sums.values())) == 1
    assert got["2024-02", "ROUTE", "UNKNOWN", "UNKNOWN"].down_days == 0 and got["2024-01", "ASSET", "S", None].down_days == 1
    assert got["2024-02", "ROUTE", "N", "R1"].boe_change == 22.0
    assert got["2024-03", "ROUTE", "S", "R1"].boe_change is None and got["2024-03", "FIELD", None, None].boe_change == -39.0
