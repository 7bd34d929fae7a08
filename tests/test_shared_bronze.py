"""A stream and batch jobs take turns writing one bronze layer."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from millwatch.plans import pipeline
from millwatch.sources import layers
from tests.util import source

DAY = 86400


def held(spark, path) -> Counter:
    rows = layers.read_bronze(spark, path).select(F.unix_timestamp("time") - F.unix_timestamp(F.lit("2026-06-08 12:00:00")), "value")
    return Counter(tuple(r) for r in rows.collect())


def test_repeated_append_adds_nothing(spark, work_dir):
    rows = pipeline.bronze_rows(source(spark, f"0:1 {DAY}:3"))
    for _ in range(2):
        layers.append_once(spark, rows, f"{work_dir}/bronze", f"{work_dir}/staged")
    assert held(spark, f"{work_dir}/bronze") == {(0, 1.0): 1, (DAY, 3.0): 1}
