"""Shift figures and line standstills against values worked out by hand."""

from __future__ import annotations

from millwatch.operators.production import equipment_effectiveness, line_standstills
from tests.util import at, readings

COUNTS = "tag string, period_start timestamp, period_end timestamp, produced_pieces long, rejected_pieces long, ideal_cycle_seconds double"


def test_effectiveness_counts_only_time_inside_the_shift(spark):
    # Running 0-20, stopped 20-40, blind 40-100, stopped 100-110.
    df = readings(spark, "0:50 20:10 40:50 100:10 110:10")
    shifts = [
        ("M1", at(10), at(60), 4, 1, 2.0),  # 10 s running, 20 s stopped, 20 s blind
        ("M1", at(40), at(100), 4, 0, 2.0),  # blind all the time
        ("M1", at(0), at(20), 0, 0, 2.0),
        ("M1", at(0), at(40), 5, None, 2.0),
        ("M2", at(0), at(40), 5, 5, 2.0),
    ]
    got = {(r.tag, r.period_start, r.period_end): tuple(r)[3:] for r in equipment_effectiveness(df, spark.createDataFrame(shifts, COUNTS)).collect()}
    third = 10 / 30 * 100
    want = [
        (10.0, 20.0, 20.0, third, 80.0, 75.0, third * 80 * 75 / 10000),
        (0.0, 0.0, 60.0, 0.0, 0.0, 100.0, 0.0),
        (20.0, 0.0, 0.0, 100.0, 0.0, 0.0, 0.0),
        (20.0, 20.0, 0.0, 50.0, 50.0, None, None),
        (0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
    ]
    assert [got[s[:3]] for s in shifts] == want


def test_line_stands_still_while_one_machine_is_stopped_and_none_runs(spark):
    # A stops at 10 and runs again at 40; B runs 0-20, is stopped 20-30 and then
    # silent for longer than its own threshold of 15 s; C is not registered.
    df = readings(spark, ("A", "0:50 10:1 10:1 25:1 40:50 60:1"), ("B", "0:9 10:9 20:1 30:9 50:1 60:1"), ("C", "0:50 60:50"))
    registry = [("A", "s", "l", None, None), ("B", "s", "l", 5.0, 15.0), ("D", "s", "m", None, None)]
    machines = spark.createDataFrame(registry, "tag string, site string, line string, running_above_value double, gap_seconds double")
    got = [tuple(r) for r in line_standstills(df, machines).collect()]
    assert got == [("s", "l", at(20), at(40), 20.0)]
