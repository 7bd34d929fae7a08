"""Runs with thresholds of each machine's own, against hand-worked rows and a plain loop."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from millwatch import jobs
from millwatch.operators.totals import exact_percentiles
from millwatch.plans import machine_runs
from millwatch.sources import layers
from tests.util import source

MACHINES = "tag string, running_above_value double, gap_seconds double"


def dirty(spark):
    """Made-up readings: two spellings of one tag, copies, fault codes and a blank tag."""
    return source(spark, ("a/b", "0:50 10:50 10:50 20:-999"), (" A\\B", "10:50 30:5 200:50"), ("", "0:1"), ("c", "0:9999.99 5:50"))


def test_cleaned_run(spark, work_dir):
    machines = spark.createDataFrame([("a/b", 4.0, 60.0), (" A\\B", 90.0, 1.0)], MACHINES)
    run = machine_runs.cleaned_run(spark, dirty(spark), machines, work_dir)
    # 0 to 10, 10 to 30 running; 30 to 200 is longer than 60 s.  "c" has one clean reading.
    assert [tuple(r) for r in run.gold.collect()] == [("a/b", 4, 1, 2, 30.0, 0.0, 170.0, 100.0)]
    assert (run.read, run.quarantined, run.repeated, run.clean) == (10, 3, 2, 5)
    held = spark.read.parquet(layers.current_snapshot(spark, f"{work_dir}/quarantine/sensor_readings"))
    assert sorted(r.reason for r in held.collect()) == ["blank_tag", "fault_code", "fault_code"]
    assert layers.read_bronze(spark, f"{work_dir}/bronze/sensor_readings").count() == 10


def test_cleaned_rerun_gives_the_same(spark, work_dir):
    machines = spark.createDataFrame([], MACHINES)
    runs = [machine_runs.cleaned_run(spark, dirty(spark), machines, work_dir) for _ in range(2)]
    assert runs[0].gold.collect() == runs[1].gold.collect() and runs[0].clean == runs[1].clean


def test_cleaned_run_without_usable_readings(spark, work_dir):
    run = machine_runs.cleaned_run(spark, source(spark, ("", "0:1 1:1")), spark.createDataFrame([], MACHINES), work_dir)
    assert run.gold.collect() == [] and (run.read, run.quarantined, run.clean) == (2, 2, 0)


def two_groups(values: np.ndarray) -> float:
    ordered = np.sort(values)
    low, high = (ordered[-(-percent * len(ordered) // 100) - 1] for percent in (5, 95))
    if low == high:
        return 40.0
    kept, before, centres = values[(values >= low) & (values <= high)], None, (low, high)
    while True:
        idle = np.abs(kept - centres[0]) <= np.abs(kept - centres[1])
        if before is not None and (idle == before).all():
            return sum(centres) / 2
        before, centres = idle, (kept[idle].mean(), kept[~idle].mean())


def percent(us: np.ndarray, values: np.ndarray, running_above: float, gap: float) -> float:
    spans = np.diff(us) / 1e6
    seen, running = spans <= gap, values[:-1] > running_above
    total = spans[seen].sum()
    return spans[seen & running].sum() / total * 100 if total else 0.0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_recalibration_equals_a_plain_loop(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    got = {r.tag: r for r in jobs.recalibration_run(spark, path).collect()}
    frame = pd.read_parquet(f"{path}/sensor_readings.parquet").astype({"value": float})
    frame["us"] = frame["time"].astype("datetime64[us, UTC]").astype("int64")
    sizes = frame.groupby("tag").size()
    assert set(got) == set(sizes[sizes >= 2].index)
    for tag, rows in frame.groupby("tag"):
        if tag not in got:
            continue
        rows = rows.sort_values(["us", "value", "unit"])
        us, values = rows["us"].to_numpy(), rows["value"].to_numpy()
        steps = np.sort(np.diff(np.unique(us)))
        gap = 2 * steps[-(-90 * len(steps) // 100) - 1] / 1e6 if len(steps) else 30.0
        running = two_groups(values)
        want = (running, gap, percent(us, values, 40.0, 30.0), percent(us, values, running, gap))
        assert tuple(got[tag])[1:] == pytest.approx(want, rel=1e-9), tag


def test_thresholds_without_differences(spark, work_dir):
    learned = machine_runs.learn_thresholds(spark, source(spark, "0:7 0:7").withColumn("value", F.col("value").cast("double")), work_dir)
    assert [tuple(r) for r in learned.collect()] == [("M1", 40.0, 30.0)]


@pytest.mark.parametrize("stretches", [2, 256])
def test_exact_percentiles(spark, stretches):
    rows = [("a", float(v), 1 + v % 3) for v in range(-40, 60)] + [("b", 1.0, 5)]
    found = exact_percentiles(spark.createDataFrame(rows, "k string, v double, n long"), "k", "v", {"p5": 5, "p95": 95, "all": 100}, stretches)
    spread = np.sort(np.repeat([v for k, v, _ in rows if k == "a"], [n for k, _, n in rows if k == "a"]))
    want = [spread[-(-p * len(spread) // 100) - 1] for p in (5, 95, 100)]
    assert {r.k: list(r)[1:] for r in found.collect()} == {"a": want, "b": [1.0] * 3}


def test_percentiles_order_only_the_values_near_them(spark):
    counted = spark.createDataFrame([("a", float(v), 1) for v in range(100)], "k string, v double, n long")
    found = exact_percentiles(counted, "k", "v", {"p5": 5, "p95": 95})
    assert [tuple(r) for r in found.collect()] == [("a", 4.0, 94.0)]
    assert "percentile_approx" not in found._jdf.queryExecution().optimizedPlan().toString()
