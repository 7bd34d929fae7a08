"""Charts, percentiles of date ranges, level shifts and similar days against plain versions."""

from __future__ import annotations

import datetime as dt
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from millwatch import jobs
from millwatch.operators import curves
from millwatch.operators.totals import with_running_totals
from millwatch.sources import tables
from tests.util import at, readings


def test_running_totals_cross_stretches(spark):
    rows = [(key, i, i % 7) for key in "ab" for i in range(0, 200, 3)]
    df = spark.createDataFrame(rows, "key string, at long, n long")
    got = with_running_totals(df, ["key"], "at", F.floor(F.col("at") / 10), {"so_far": "n"}).collect()
    assert len(got) == len(rows) and all(r.so_far == sum(n for k, i, n in rows if k == r.key and i <= r["at"]) for r in got)


def plain_shift(series):
    """The best split of ``(time, value)`` pairs, by comparing every pair at every split."""
    best = None
    for split in sorted({t for t, _ in series})[1:]:
        before, after = [v for t, v in series if t < split], [v for t, v in series if t >= split]
        score = sum((b > a) - (b < a) for a, b in product(before, after))
        if score and (best is None or abs(score) > abs(best[1])):
            level = lambda part: sorted(part)[-(-len(part) // 2) - 1]
            best = split, score, score / len(before) / len(after), level(before), level(after)
    return best


def test_level_shifts_equal_the_best_of_all_splits(spark):
    random = np.random.default_rng(3)
    series = {}
    for k in range(8):
        times = np.sort(random.integers(0, 40 if k % 2 else 900_000, 60))
        series[f"T{k}"] = [(int(t), float(v)) for t, v in zip(times, np.round(random.normal(20, 3, 60) + 4 * (np.arange(60) > 10 * k), 1))]
    series["steady"] = [(t, 5.0) for t in range(9)]
    df = readings(spark, *[(tag, " ".join(f"{t}:{v}" for t, v in rows)) for tag, rows in series.items()])
    got = {r.tag: (r.shift_time, r.score, r.strength, r.level_before, r.level_after) for r in curves.level_shifts(df).collect()}
    want = {tag: (at(best[0]), *best[1:]) for tag, rows in series.items() if (best := plain_shift(rows))}
    assert set(got) == set(want) and "steady" not in got
    assert all(got[tag] == pytest.approx(want[tag]) if isinstance(want[tag], float) else got[tag][:2] == want[tag][:2] and got[tag][2:] == pytest.approx(want[tag][2:]) for tag in want)


def test_percentiles_of_ranges_come_from_daily_summaries(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    values = {}
    for r in tables.readings(spark, data_dir).select("tag", F.to_date("time").alias("date"), "value").collect():
        values.setdefault(r.tag, []).append((r.date, r.value))
    got = jobs.date_range_percentiles(spark, data_dir).collect()
    day = dt.date.fromisoformat
    inside = {(tag, day(a), day(b)): sorted(v for d, v in rows if day(a) <= d <= day(b)) for tag, rows in values.items() for a, b in jobs.REPORT_RANGES}
    assert {(r.tag, r.from_date, r.to_date) for r in got} == {k for k, v in inside.items() if v}
    for r in got:
        held = inside[r.tag, r.from_date, r.to_date]
        n = len(held)
        assert r.readings == n and r.p05 <= r.p50 <= r.p95
        for share, value in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            low, high = np.searchsorted(held, value) + 1, np.searchsorted(held, value, "right")
            assert value in held and max(low - share * n, share * n - high, 0) <= max(0.01 * n, 1)


def test_similar_days_are_found(spark, work_dir):
    random = np.random.default_rng(5)
    patterns = random.integers(0, 2, (40, 24)) * 3_600_000_000
    hours = np.clip(patterns[random.integers(0, 40, 3000)] + random.integers(-900_000_000, 900_000_000, (3000, 24)), 0, 3_600_000_000)
    hours[:500] = hours[0]  # one day like many others
    first = dt.date(2026, 1, 1)
    rows = [(f"M{i % 30}", first + dt.timedelta(days=i // 30), h.tolist()) for i, h in enumerate(hours)]
    days = spark.createDataFrame(rows, "tag string, date date, hours array<bigint>")
    place, exact = {(tag, date): i for i, (tag, date, _) in enumerate(rows)}, 0
    got = curves.similar_days(days, f"{work_dir}/similar").collect()
    assert len(got) == len(rows)
    for r in got:
        me, other = place[r.tag, r.date], place[r.similar_tag, r.similar_date]
        apart = np.abs(hours - hours[me]).sum(1)
        assert me != other and r.difference_seconds == pytest.approx(apart[other] / 1e6) and r.running_seconds == pytest.approx(hours[me].sum() / 1e6)
        apart[me] = np.iinfo(np.int64).max
        exact += apart[other] == apart.min()
    assert exact >= 0.9 * len(rows)


def test_a_lone_day_has_no_other(spark, work_dir):
    days = spark.createDataFrame([("M", dt.date(2026, 1, 1), [5_000_000] + [0] * 23)], "tag string, date date, hours array<bigint>")
    assert [tuple(r) for r in curves.similar_days(days, f"{work_dir}/similar").collect()] == [("M", dt.date(2026, 1, 1), 5.0, None, None, None)]


def test_chart_keeps_every_peak(spark):
    df = readings(spark, "0:5 1:9 2:-999 2:7 3:7 10:1 10:1", ("alone", "4:2 4:3"))
    got = {(r.tag, r.chart_column): r for r in curves.chart_series(df, columns=2).collect()}
    assert set(got) == {("M1", 0), ("M1", 1), ("alone", 0)}
    r = got["M1", 0]
    assert (r.first_value, r.last_value, r.min_value, r.min_time, r.max_value, r.max_time) == (5.0, 7.0, -999.0, at(2), 9.0, at(1))
    assert (got["alone", 0].first_value, got["alone", 0].last_value) == (2.0, 3.0)


def test_level_shifts_deal_out_the_readings_few_times(spark):
    df = curves.level_shifts(readings(spark, "0:5 1:9 2:3 3:30 4:31 5:30"))
    assert df.count() == 1
    # Twice for the splits, which are stored by now; what is left is for the medians alone.
    assert df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].count("Exchange hashpartitioning") <= 12
