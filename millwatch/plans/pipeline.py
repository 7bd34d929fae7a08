"""The batch run: source to bronze to silver to gold, with layer counts.

Bronze is an uninterpreted copy of the source plus the UTC ``date``; it is
the recovery point.  Silver is rebuilt from bronze alone, so a run that
stopped after bronze resumes without touching the source.  Gold is stored as
an immutable snapshot that a dashboard reads instead of recomputing it.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from millwatch.functions.columns import utc_date
from millwatch.model import DEFAULT_THRESHOLDS, GOLD_SCHEMA, READING_COLUMNS, Thresholds
from millwatch.operators.availability import availability
from millwatch.operators.enrich import silver
from millwatch.operators.sequence import DEFAULT_CHUNK_SECONDS
from millwatch.sources import layers
from millwatch.sources.tables import normalize_readings
from millwatch.model import SILVER_SCHEMA

log = logging.getLogger(__name__)


@dataclass
class RunResult:
    """Outcome of a run: the gold rows and the row count of each layer
    (None for a layer the run did not reach)."""

    gold: DataFrame
    bronze_count: int
    silver_count: int | None = None
    gold_count: int | None = None


@dataclass(frozen=True)
class LayerPaths:
    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze/sensor_readings"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver/sensor_readings"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold/availability"


def bronze_rows(source: DataFrame) -> DataFrame:
    """Readings unchanged (value as double) plus their UTC ``date``."""
    return normalize_readings(source).select(*READING_COLUMNS, utc_date("time").alias("date"))


def write_bronze(source: DataFrame, bronze_path: str) -> int:
    """Copy the source into bronze, by date; returns the number of readings.

    An empty source writes nothing and returns 0; a rerun replaces the
    dates it contains and keeps the others.
    """
    if source.isEmpty():
        return 0
    return layers.write_by_date(bronze_rows(source), bronze_path)


def write_silver(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    chunk_seconds: float = DEFAULT_CHUNK_SECONDS,
) -> int:
    """Enrich all of bronze into silver, by date; returns the row count of the
    whole destination (dates from earlier runs included)."""
    bronze = layers.read_bronze(spark, bronze_path)
    layers.write_by_date(silver(bronze, thresholds, chunk_seconds), silver_path, like=bronze)
    return layers.count_rows(spark, silver_path, SILVER_SCHEMA)


def gold_from_silver(
    spark: SparkSession,
    silver_path: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    chunk_seconds: float = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Availability from stored silver: status as stored, the gap threshold
    applied to forward spans (never the stored gap flag)."""
    return availability(
        layers.read_silver(spark, silver_path), thresholds, status="status", chunk_seconds=chunk_seconds
    )


def write_gold(spark: SparkSession, gold: DataFrame, gold_dir: str) -> int:
    """Store gold as a new snapshot and return its row count."""
    version = layers.write_snapshot(spark, gold, gold_dir)
    return spark.read.schema(GOLD_SCHEMA).parquet(version).count()


def build_from_bronze(
    spark: SparkSession,
    paths: LayerPaths,
    bronze_count: int,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    chunk_seconds: float = DEFAULT_CHUNK_SECONDS,
) -> RunResult:
    """Silver and gold from stored bronze; used by a full run and a restart."""
    silver_count = write_silver(spark, paths.bronze, paths.silver, thresholds, chunk_seconds)
    gold = gold_from_silver(spark, paths.silver, thresholds, chunk_seconds)
    gold_count = write_gold(spark, gold, paths.gold)
    log.info("run: bronze %d, silver %d, gold %d rows", bronze_count, silver_count, gold_count)
    return RunResult(layers.read_gold(spark, paths.gold), bronze_count, silver_count, gold_count)


def run_pipeline(
    spark: SparkSession,
    source: DataFrame,
    root: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    chunk_seconds: float = DEFAULT_CHUNK_SECONDS,
) -> RunResult:
    """Full run into the layers under ``root``.

    Stops after bronze when the source is empty: existing layers stay as
    they were and gold is empty, with its full schema.
    """
    paths = LayerPaths(root)
    bronze_count = write_bronze(source, paths.bronze)
    if bronze_count == 0:
        return RunResult(spark.createDataFrame([], GOLD_SCHEMA), 0)
    return build_from_bronze(spark, paths, bronze_count, thresholds, chunk_seconds)


def resume_from_bronze(
    spark: SparkSession,
    root: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    chunk_seconds: float = DEFAULT_CHUNK_SECONDS,
) -> RunResult:
    """Restart a stopped run from bronze alone.

    Silver may be missing or hold partly written dates; every date of bronze
    is rewritten whole, which yields the silver of an uninterrupted run.
    """
    paths = LayerPaths(root)
    bronze_count = layers.read_bronze(spark, paths.bronze).count()
    if bronze_count == 0:
        return RunResult(spark.createDataFrame([], GOLD_SCHEMA), 0)
    return build_from_bronze(spark, paths, bronze_count, thresholds, chunk_seconds)


def layer_counts(spark: SparkSession, result: RunResult) -> DataFrame:
    """The counts of a run as rows ``layer, row_count``; a layer the run did not reach gained 0."""
    rows = [("bronze", result.bronze_count), ("silver", result.silver_count or 0), ("gold", result.gold_count or 0)]
    return spark.createDataFrame(rows, "layer string, row_count bigint")
