"""Writing layers by date: what one task holds does not depend on how many rows
a date has, nor on the order in which the rows arrive."""

from __future__ import annotations

from pyspark.sql import functions as F

from millwatch.operators import sequence
from millwatch.plans import pipeline
from millwatch.sources import layers
from tests.util import source


def rows_per_file(df) -> list[int]:
    return [r["count"] for r in df.groupBy(F.input_file_name()).count().collect()]


def days(spark, busy: int):
    """``busy`` readings of one day in order of time, 50 on each of ten other days, 3 without a date."""
    n = F.col("id")
    day = F.when(n < busy, 0).when(n < busy + 500, 1 + n % 10)
    return spark.range(0, busy + 503, 1, 1).select(
        F.timestamp_seconds(1_780_000_000 + n).alias("time"), F.lit("M1").alias("tag"), n.cast("double").alias("value"),
        F.date_add(F.lit("2026-06-01").cast("date"), day.cast("int")).alias("date"),
    )


def test_busy_date_is_shared_by_tasks(spark, work_dir, monkeypatch):
    monkeypatch.setattr(layers, "ROWS_PER_TASK", 1000, raising=False)
    df = days(spark, 20_000)
    assert layers.write_by_date(df, work_dir) == 20_500  # a row without a date is not counted
    stored = spark.read.schema(df.schema).parquet(work_dir)
    assert stored.exceptAll(df).count() == df.exceptAll(stored).count() == 0
    files = rows_per_file(stored)
    assert max(files) < 1300
    assert len(files) <= 21 + 12  # small dates are not scattered over tasks


def test_copies_of_one_reading_are_shared_by_tasks(spark, work_dir, monkeypatch):
    monkeypatch.setattr(layers, "ROWS_PER_TASK", 1000, raising=False)
    df = days(spark, 1).limit(1).crossJoin(spark.range(0, 8000, 1, 64).select()).select("*")
    assert layers.write_by_date(df, work_dir) == 8000
    assert max(rows_per_file(spark.read.schema(df.schema).parquet(work_dir))) < 4000


def test_layers_are_dealt_out_by_the_rows_they_derive_from(spark, work_dir, monkeypatch):
    monkeypatch.setattr(layers, "ROWS_PER_TASK", 100, raising=False)
    paths = pipeline.LayerPaths(work_dir)
    pipeline.write_bronze(source(spark, " ".join(f"{i}:55" for i in range(1000))), paths.bronze)
    assert pipeline.write_silver(spark, paths.bronze, paths.silver) == 1000
    for path in (paths.bronze, paths.silver):
        assert max(rows_per_file(spark.read.parquet(path))) < 170
