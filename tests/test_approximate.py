"""Jobs without an exact SQL statement, checked against brute force in
pandas on the same rows: quantiles within their rank tolerance, distinct
counts within 5%, and the two-group threshold against a direct loop."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from millwatch import jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def frame(request, data_root):
    path = f"{data_root}/{request.param}"
    df = pd.read_parquet(f"{path}/sensor_readings.parquet")
    df["value"] = df["value"].astype(float)
    df["us"] = df["time"].astype("int64") // 1000 if str(df["time"].dtype).endswith("[ns, UTC]") else df["time"].astype("int64")
    return path, df


def rank_ok(sorted_vals: np.ndarray, got: float, p: float) -> bool:
    """``got`` is a data value whose rank lies within 0.01 n of p * n."""
    n = len(sorted_vals)
    lo = np.searchsorted(sorted_vals, got, side="left")
    hi = np.searchsorted(sorted_vals, got, side="right")
    if lo == hi:
        return False
    target = p * n
    tol = 0.01 * n + 1
    return lo - tol <= target <= hi + tol


def test_value_quantiles(spark, frame):
    path, df = frame
    got = {r["tag"]: r for r in jobs.value_quantiles(spark, path).collect()}
    assert set(got) == set(df["tag"].unique())
    for tag, g in df.groupby("tag"):
        vals = np.sort(g["value"].to_numpy())
        r = got[tag]
        assert r["readings"] == len(vals)
        for p, name in [(0.05, "p05"), (0.5, "p50"), (0.95, "p95")]:
            assert rank_ok(vals, r[name], p), (tag, name)


def test_interval_quantiles(spark, frame):
    path, df = frame
    got = {r["tag"]: r for r in jobs.interval_quantiles(spark, path).collect()}
    expected_tags = 0
    for tag, g in df.groupby("tag"):
        g = g.sort_values(["us", "value", "unit"])
        iv = np.sort(np.diff(g["us"].to_numpy()) / 1e6)
        if len(iv) == 0:
            assert tag not in got
            continue
        expected_tags += 1
        r = got[tag]
        assert r["intervals"] == len(iv)
        for p, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert rank_ok(iv, r[name], p), (tag, name, r[name])
    assert len(got) == expected_tags


def test_active_tags_per_day(spark, frame):
    path, df = frame
    df["date"] = pd.to_datetime(df["us"], unit="us").dt.date
    exact = df.groupby("date").agg(readings=("tag", "size"), active=("tag", "nunique"))
    got = {r["date"]: r for r in jobs.active_tags_per_day(spark, path).collect()}
    assert set(got) == set(exact.index)
    for d, row in exact.iterrows():
        assert got[d]["readings"] == row["readings"]
        assert abs(got[d]["active_tags"] - row["active"]) <= max(1, round(0.05 * row["active"]))


def two_means(values: np.ndarray):
    c0, c1 = values.min(), values.max()
    prev = None
    while True:
        idle = np.abs(values - c0) <= np.abs(values - c1)
        if prev is not None and np.array_equal(idle, prev):
            return c0, c1, int(idle.sum())
        c0, c1 = values[idle].mean(), values[~idle].mean()
        prev = idle


def test_running_threshold_learning(spark, frame):
    path, df = frame
    got = {r["tag"]: r for r in jobs.running_threshold_learning(spark, path).collect()}
    for tag, g in df.groupby("tag"):
        vals = g["value"].to_numpy()
        if len(np.unique(vals)) < 2:
            assert tag not in got
            continue
        c0, c1, n_idle = two_means(vals)
        r = got[tag]
        assert r["idle_readings"] == n_idle
        assert r["idle_centre"] == pytest.approx(c0, rel=1e-9)
        assert r["running_centre"] == pytest.approx(c1, rel=1e-9)
        assert r["threshold"] == pytest.approx((c0 + c1) / 2, rel=1e-9)
