"""Jobs of incremental ingestion, each on one data folder.

Each job first lays down the layers from ``sensor_readings`` (the snapshot),
then merges ``readings_increment`` (the next extraction) and returns the
updated layer or figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwatch.model import DEFAULT_THRESHOLDS
from millwatch.operators.availability import availability
from millwatch.plans import incremental, pipeline
from millwatch.session import new_run_dir
from millwatch.sources import layers, tables


def _merged(spark: SparkSession, data_dir: str, with_silver: bool):
    root = new_run_dir(spark, "increment")
    paths = pipeline.LayerPaths(root)
    pipeline.write_bronze(tables.source(spark, data_dir), paths.bronze)
    if with_silver:
        pipeline.write_silver(spark, paths.bronze, paths.silver, DEFAULT_THRESHOLDS)
    result = incremental.merge_increment(
        spark, paths.bronze, tables.source(spark, data_dir, "readings_increment"), f"{root}/work"
    )
    return root, paths, result


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged bronze after the next extraction."""
    _, paths, _ = _merged(spark, data_dir, with_silver=False)
    return layers.read_bronze(spark, paths.bronze)


def late_silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver after the next extraction is merged and the affected dates refreshed."""
    root, paths, result = _merged(spark, data_dir, with_silver=True)
    incremental.refresh_silver(
        spark, paths.bronze, paths.silver, result.gained_dates, f"{root}/work", DEFAULT_THRESHOLDS
    )
    return layers.read_silver(spark, paths.silver)


def availability_after_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-tag availability over merged bronze."""
    _, paths, _ = _merged(spark, data_dir, with_silver=False)
    return availability(layers.read_bronze(spark, paths.bronze), DEFAULT_THRESHOLDS)


def incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole incremental run over layers that hold the snapshot: per date, what it changed."""
    root = new_run_dir(spark, "incremental-run")
    paths = pipeline.LayerPaths(root)
    pipeline.write_bronze(tables.source(spark, data_dir), paths.bronze)
    if layers.layer_exists(spark, paths.bronze):
        pipeline.write_silver(spark, paths.bronze, paths.silver, DEFAULT_THRESHOLDS)
    return incremental.run_increment(spark, root, tables.source(spark, data_dir, "readings_increment"), f"{root}/work").changes
