"""Plan shape: no Python in any job, top-k reads as take-ordered or per-tag
limits, filters and column pruning reaching the Parquet scan."""

from __future__ import annotations

import pytest

from millwatch import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

READ_ONLY_JOBS = [
    "availability",
    "time_series",
    "latest_readings",
    "current_status",
    "minute_average",
    "status_overview",
    "duplicate_readings",
    "tied_timestamps",
    "distinct_readings",
    "unit_changes",
    "tag_variants",
    "orphan_tags",
    "silent_machines",
    "unit_mismatch",
    "canonical_tag_availability",
    "daily_availability",
    "hourly_availability",
    "weekly_availability",
    "availability_drop_alerts",
    "fleet_availability",
    "line_availability",
    "availability_ranking",
    "state_episodes",
    "outage_episodes",
    "longest_gaps",
    "mtbf",
    "mttr",
    "status_label",
    "availability_report",
    "reading_spans",
    "threshold_availability",
    "per_tag_minute_average",
    "per_tag_latest_readings",
    "machine_current_status",
    "availability_window",
    "tag_profile",
    "gap_threshold_sweep",
    "source_snapshot_scan",
    "interval_quantiles",
    "value_quantiles",
    "active_tags_per_day",
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_in_plan(spark, small, name):
    p = plan(getattr(jobs, name)(spark, small))
    assert not any(node in p for node in PYTHON_NODES), name


def test_latest_readings_take_ordered(spark, small):
    assert "TakeOrderedAndProject" in plan(jobs.latest_readings(spark, small))
    assert "TakeOrderedAndProject" in plan(jobs.current_status(spark, small))


def test_per_tag_top_is_limited_before_the_shuffle(spark, small):
    assert "WindowGroupLimit" in plan(jobs.per_tag_latest_readings(spark, small))


def test_cutoff_reaches_the_scan(spark, small):
    p = plan(jobs.source_snapshot_scan(spark, small))
    assert "PushedFilters: [IsNotNull(time), LessThan(time," in p


def test_scan_reads_only_needed_columns(spark, small):
    p = plan(jobs.orphan_tags(spark, small))
    assert "ReadSchema: struct<time:timestamp,tag:string>" in p


def test_range_scans_the_readings_once(spark, small):
    assert plan(jobs.availability_window(spark, small)).count("sensor_readings.parquet") <= 2  # the two branches share an exchange


def test_overview_scans_the_readings_once(spark, small):
    df = jobs.status_overview(spark, small)
    df.collect()
    assert plan(df).split("== Initial Plan ==")[0].count("FileScan parquet") == 1


@pytest.mark.parametrize("name", ["availability", "mtbf"])
def test_readings_are_shuffled_once(spark, small, name):
    df = getattr(jobs, name)(spark, small)
    df.collect()
    p = plan(df).split("== Initial Plan ==")[0]
    assert "SortAggregate" not in p
    dealt = [line for line in p.splitlines() if "Exchange hashpartitioning(tag" in line and "ReusedExchange" not in line]
    # All rows by tag and chunk; then only chunk edges and totals by tag.
    assert sum("_chunk" in line for line in dealt) == 1
    assert p.count("FileScan parquet") == 1
