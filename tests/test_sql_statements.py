"""Every job with an SQL statement returns the rows the statement gives in DuckDB,
on the smallest data folder and on the folder of odd rows (nulls, repeated
rows, repeated keys)."""

from __future__ import annotations

import pytest

from millwatch import jobs, sql_statements
from millwatch.plans import incremental_jobs
from millwatch.streaming import jobs as streaming_jobs
from tests.oracle import diff, duck, rows_of_spark, rows_of_sql

ORDERED = {"time_series", "latest_readings", "minute_average", "longest_gaps", "availability_ranking"}


def job(name):
    for module in (jobs, incremental_jobs, streaming_jobs):
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    return None


NAMES = sorted(n for n in sql_statements.QUERIES if job(n) is not None)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    return path, duck(path)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, folder, name):
    path, con = folder
    got = rows_of_spark(job(name)(spark, path))
    want = rows_of_sql(con, sql_statements.QUERIES[name])
    assert diff(got, want, ordered=name in ORDERED) is None
