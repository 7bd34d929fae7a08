"""Planning figures against values worked out by hand."""

from __future__ import annotations

import datetime as dt

from millwatch.functions.columns import canonical_unit
from millwatch.operators import calibration, trends
from millwatch.session import new_run_dir
from tests.util import readings, source


def test_gap_suggestion_is_twice_the_ninetieth_percentile(spark):
    # Eight intervals of 2 s, one of 3 s and one of 100 s; a repeated and a tied reading change nothing.
    df = readings(spark, "0:1 2:1 4:1 6:1 8:1 10:1 12:1 14:1 16:1 16:1 16:5 19:1 119:1")
    row = trends.gap_threshold_suggestion(df).first()
    assert (row.intervals, row.p90_seconds, row.suggested_gap_seconds) == (10, 3.0, 6.0)
    assert abs(row.blind_percent - 100 * 100 / 119) < 1e-9


def test_trend_counts_unobserved_days_as_distance(spark):
    day = lambda n: dt.date(2026, 6, n)
    daily = spark.createDataFrame(
        [("a", day(1), 90.0, 1, 1), ("a", day(2), 10.0, 0, 0), ("a", day(3), 80.0, 1, 1), ("b", day(1), 50.0, 1, 0)],
        "tag string, date date, availability_percent double, running_us long, stopped_us long",
    )
    assert [tuple(r) for r in trends.availability_trend(daily).collect()] == [("a", 2, day(1), day(3), -5.0)]


def test_late_readings_are_those_the_source_lacks(spark):
    stored = source(spark, "0:1 10:1 20:1 30:1")
    increment = source(spark, "10:1 10:1 15:1 30:2 31:1")
    row = trends.late_readings(stored, increment).first()
    assert (row.late_readings, row.overlap_seconds) == (3, 20.0)


def test_canonical_units(spark):
    units = [" degC ", "°c", "BAR", "rpm ", "a", "MM/S", " psi ", "", "K"]
    df = spark.createDataFrame([(u,) for u in units], "unit string").select(canonical_unit())
    assert [r[0] for r in df.collect()] == ["C", "C", "bar", "rpm", "A", "mm/s", " psi ", "", "K"]


def test_threshold_learning_goes_on_until_no_reading_moves(spark):
    # Each round moves few of these values, so the split needs many rounds.
    values = [round(1.07**i, 3) for i in range(140)]
    df = source(spark, " ".join(f"{i}:{v}" for i, v in enumerate(values)))
    row = calibration.learn_running_threshold(spark, df, new_run_dir(spark, "learn")).first()
    low, high, before = min(values), max(values), None
    while True:
        idle = [v for v in values if abs(v - low) <= abs(v - high)]
        running = [v for v in values if abs(v - low) > abs(v - high)]
        low, high = sum(idle) / len(idle), sum(running) / len(running)
        if len(idle) == before:
            break
        before = len(idle)
    assert row.idle_readings == len(idle) and abs(row.threshold - (low + high) / 2) < 1e-6


def test_gap_suggestion_finds_the_intervals_once(spark):
    df = trends.gap_threshold_suggestion(readings(spark, "0:1 2:1 4:1 7:1 60:1"))
    assert df.count() == 1
    # What is left to do reads stored intervals: readings are neither sorted nor linked again.
    assert "Window" not in df._jdf.queryExecution().executedPlan().toString()
