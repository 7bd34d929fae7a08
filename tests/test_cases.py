"""Hand-worked cases: each input is a few readings, each expectation follows
from the rules (strict thresholds, forward spans, gap time left out)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from millwatch.functions.columns import classify_status, flag_gap
from millwatch.model import GOLD_COLUMNS, Thresholds
from millwatch.operators import views
from millwatch.operators.availability import availability
from millwatch.operators.enrich import silver
from millwatch.plans import pipeline
from millwatch.sources import layers
from tests.util import BASE, at, gold_dict, readings, source

T = Thresholds(40.0, 30.0)


def approx(x, rel=1e-9):
    return pytest.approx(x, rel=rel, abs=1e-9)


def test_thresholds_are_strict(spark):
    df = spark.createDataFrame([(55.0, 299.0), (24.0, 13.0), (40.0, 30.0), (None, None)], "value double, iv double")
    out = df.select(classify_status("value", 40.0).alias("s"), flag_gap("iv", 30.0).alias("g")).collect()
    assert [r["s"] for r in out] == ["running", "stopped", "stopped", "stopped"]
    assert [r["g"] for r in out] == [True, False, False, False]


def test_silver_flags_the_reading_after_a_hole(spark):
    s = silver(readings(spark, "0:25 2:55 302:30"), T).orderBy("time").collect()
    assert [r["status"] for r in s] == ["stopped", "running", "stopped"]
    assert [r["is_gap"] for r in s] == [False, False, True]
    assert [r["interval_seconds"] for r in s] == [None, 2.0, 300.0]


@pytest.mark.parametrize(
    "spec, expected",
    [
        ("0:55 10:25 20:55 320:55", (10.0, 10.0, 300.0, 50.0)),
        ("0:55 300:55", (0.0, 0.0, 300.0, 0.0)),
        ("0:25 10:25 20:25", (0.0, 20.0, 0.0, 0.0)),
        ("0:55 30:40 60:55 90.000001:55", (30.0, 30.0, 30.000001, 50.0)),
        ("0:55 0.25:25 1:25", (0.25, 0.75, 0.0, 25.0)),
        ("0:55 10:25 30:55", (10.0, 20.0, 0.0, 100 * 10 / 30)),
        ("43190:55 43210:25 43220:25", (20.0, 10.0, 0.0, 100 * 20 / 30)),
    ],
)
def test_gold(spark, spec, expected):
    got = gold_dict(availability(readings(spark, spec), T))["M1"]
    assert got == tuple(approx(x) for x in expected)


def test_single_reading_has_no_gold_row(spark):
    assert availability(readings(spark, "0:55"), T).count() == 0


def test_two_copies_make_a_zero_row(spark):
    assert gold_dict(availability(readings(spark, "0:55 0:55"), T)) == {"M1": (0.0, 0.0, 0.0, 0.0)}


def test_machines_stay_separate(spark):
    g = gold_dict(
        availability(readings(spark, ("M1", "0:55 10:55 20:55 30:55"), ("M2", "1:55 11:25 21:55 31:25")), T)
    )
    assert g["M1"] == (30.0, 0.0, 0.0, 100.0)
    assert g["M2"][:3] == (20.0, 10.0, 0.0)
    assert g["M2"][3] == pytest.approx(66.667, abs=0.001)


@pytest.mark.parametrize("order", [[0, 1, 2, 3], [3, 2, 1, 0], [2, 0, 3, 1]])
def test_tied_timestamps_in_any_order(spark, order):
    items = "0:55 10:55 10:25 20:25".split()
    spec = " ".join(items[i] for i in order)
    assert gold_dict(availability(readings(spark, spec), T))["M1"] == (20.0, 0.0, 0.0, 100.0)


def test_exact_thresholds_through_silver(spark):
    s = silver(readings(spark, "0:55 30:40 60:55 90.000001:55"), T).orderBy("time").collect()
    assert [r["is_gap"] for r in s] == [False, False, False, True]
    assert [r["status"] for r in s] == ["running", "stopped", "running", "running"]


def test_midnight_dates_and_intervals(spark):
    s = silver(readings(spark, "43190:55 43210:25 43220:25"), T).orderBy("time").collect()
    assert [r["date"] for r in s] == [dt.date(2026, 6, 8), dt.date(2026, 6, 9), dt.date(2026, 6, 9)]
    assert [r["interval_seconds"] for r in s] == [None, 20.0, 10.0]


def test_copies_in_silver(spark):
    s = silver(readings(spark, "0:55 0:55 5:55 5:55 5:55"), T).collect()
    assert len(s) == 5
    assert sorted((r["interval_seconds"] is None, r["interval_seconds"] or 0.0) for r in s) == [
        (False, 0.0),
        (False, 0.0),
        (False, 0.0),
        (False, 5.0),
        (True, 0.0),
    ]


def test_end_to_end_through_layers(spark, work_dir):
    src = source(spark, "0:55 10:55 20:25 30:55 330:55 340:25")
    result = pipeline.run_pipeline(spark, src, work_dir, T)
    assert (result.bronze_count, result.silver_count, result.gold_count) == (6, 6, 1)
    assert gold_dict(result.gold)["M1"] == (30.0, 10.0, 300.0, 75.0)


def test_serving_queries_one_machine(spark):
    src = source(spark, "0:55 10:55 20:25 30:55 330:55 340:25")
    minutes = views.minute_average(src).collect()
    assert [(r["minute"], r["avg_value"]) for r in minutes] == [
        (BASE, 47.5),
        (BASE + dt.timedelta(minutes=5), 40.0),
    ]


def test_serving_queries_two_machines(spark):
    src = source(spark, ("M1", "0:55 10:55 20:55 30:55"), ("M2", "1:55 11:25 21:55 31:25"))
    assert [(r["minute"], r["avg_value"]) for r in views.minute_average(src).collect()] == [(BASE, 47.5)]
    r = readings(spark, ("M1", "0:55 10:55 20:55 30:55"), ("M2", "1:55 11:25 21:55 31:25"))
    cur = views.current_status(r, T).collect()
    assert [tuple(x) for x in cur] == [("M2", 25.0, "C", "stopped")]
    newest = views.newest_per_tag(r)
    assert availability(r, T).join(newest, "tag").count() == 2


def test_latest_readings_flags_from_whole_series(spark):
    r = readings(spark, "0:55 10:55 20:25 30:55 330:55 340:25")
    got = views.latest_readings(r, 3, T).collect()
    assert [(r["time"], r["is_gap"], r["status"]) for r in got] == [
        (at(340), False, "stopped"),
        (at(330), True, "running"),
        (at(30), False, "running"),
    ]


def test_rerun_replaces_only_its_dates(spark, work_dir):
    paths = pipeline.LayerPaths(work_dir)
    spec = "43190:55 43210:25 43220:25"
    pipeline.write_bronze(source(spark, spec), paths.bronze)
    pipeline.write_bronze(source(spark, spec), paths.bronze)
    assert layers.read_bronze(spark, paths.bronze).count() == 3
    pipeline.write_bronze(source(spark, "43210:25"), paths.bronze)
    back = layers.read_bronze(spark, paths.bronze)
    assert back.count() == 2
    assert back.where(F.col("date") == dt.date(2026, 6, 8)).count() == 1


def test_empty_source_keeps_layers(spark, work_dir):
    src = source(spark, "0:55 10:55 20:25 30:55 330:55 340:25")
    pipeline.run_pipeline(spark, src, work_dir, T)
    paths = pipeline.LayerPaths(work_dir)
    before = sorted(layers.read_silver(spark, paths.silver).collect())
    empty = spark.createDataFrame([], src.schema)
    result = pipeline.run_pipeline(spark, empty, work_dir, T)
    assert result.bronze_count == 0
    assert result.gold.count() == 0
    assert result.gold.columns == GOLD_COLUMNS
    assert sorted(layers.read_silver(spark, paths.silver).collect()) == before
    assert layers.read_bronze(spark, paths.bronze).count() == 6


def test_gold_reads_status_as_stored(spark):
    # Silver classified with threshold 50: the value 45 is stopped there, and
    # gold keeps it stopped although the global threshold would say running.
    s = silver(readings(spark, "0:45 10:45 20:45"), Thresholds(50.0, 30.0))
    g = gold_dict(availability(s, T, status="status"))
    assert g["M1"] == (0.0, 20.0, 0.0, 0.0)
