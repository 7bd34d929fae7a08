"""Every job runs on a source without readings."""

from __future__ import annotations

import pytest

from millwatch import jobs
from millwatch.model import SOURCE_SCHEMA
from millwatch.plans import incremental_jobs
from millwatch.session import new_run_dir
from millwatch.streaming import jobs as streaming_jobs
from tests.util import source

MODULES = {m.__name__: m for m in (jobs, incremental_jobs, streaming_jobs)}
NAMES = [(m, n) for m, module in MODULES.items() for n, f in vars(module).items() if getattr(f, "__module__", "") == m and callable(f) and n[0] != "_"]


@pytest.fixture(scope="module")
def empty_dir(spark, data_root):
    folder = new_run_dir(spark, "empty-tables")
    for name in ("sensor_readings", "readings_increment"):
        spark.createDataFrame([], SOURCE_SCHEMA).write.parquet(f"{folder}/{name}.parquet")
    for name in ("machines", "status_labels", "production_counts"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame([], "time timestamp, tag string, stored_at timestamp").write.parquet(f"{folder}/reading_arrivals.parquet")
    return folder


@pytest.mark.parametrize("module, name", NAMES)
def test_job_runs_without_readings(spark, empty_dir, module, name):
    rows = getattr(MODULES[module], name)(spark, empty_dir).collect()
    if name == "layer_counts":
        assert {r.layer: r.row_count for r in rows} == {"bronze": 0, "silver": 0, "gold": 0}
    elif name in ("line_availability", "line_mtbf"):
        assert [(r.level, r.machines) for r in rows] == [("total", 0)]
    elif name == "equipment_effectiveness":  # pieces counted by hand while nothing was observed
        assert rows and all(r.availability_percent == 0.0 for r in rows)
    elif name not in ("fleet_availability", "silent_machines"):
        assert rows == []
