"""Readers for the source extract, the machine registry and the display labels.

Every reader declares its schema, so no job depends on inference and the
Parquet scan reads only the columns a query projects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwatch.model import READING_COLUMNS, SOURCE_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def normalize_readings(source: DataFrame) -> DataFrame:
    """The four reading columns, with the NUMERIC value turned into a double."""
    # A column that has its type already stays untouched: a renamed copy of it
    # would keep Spark from reusing one shuffle for two branches of a plan.
    has = dict(source.dtypes)
    wanted = {"time": "timestamp", "tag": "string", "value": "double", "unit": "string"}
    return source.select(*[F.col(c) if has[c] == t else F.col(c).cast(t).alias(c) for c, t in wanted.items()])


def read_source(spark: SparkSession, path: str) -> DataFrame:
    """The source extract with its declared four-column schema (value stays decimal)."""
    return spark.read.schema(SOURCE_SCHEMA).parquet(path).select(*READING_COLUMNS)


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """Readings ``time, tag, value double, unit`` from a source extract."""
    return normalize_readings(read_source(spark, path))


def readings(spark: SparkSession, data_dir: str, name: str = "sensor_readings") -> DataFrame:
    return read_readings(spark, table_path(data_dir, name))


def source(spark: SparkSession, data_dir: str, name: str = "sensor_readings") -> DataFrame:
    return read_source(spark, table_path(data_dir, name))


def machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The machine registry: one row per registered tag."""
    return spark.read.parquet(table_path(data_dir, "machines"))


def production_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece counts: one row per machine and shift."""
    return spark.read.parquet(table_path(data_dir, "production_counts"))


def status_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display labels: one row per status and locale."""
    return spark.read.parquet(table_path(data_dir, "status_labels"))


def reading_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each reading was stored: ``time, tag, stored_at``."""
    return spark.read.parquet(table_path(data_dir, "reading_arrivals"))
