"""Parallel extraction of the readings taken before a cutoff.

A fixed cutoff applied as a filter (not only as slice bounds) keeps newer
readings out of every slice.  Slice bounds only spread the work; rows outside
them still land in the first or last slice, so each reading is read once.

Parallel slices of a live table are separate reads, not one snapshot: a reading
from before the cutoff that is inserted late, while slices are being read, may
or may not be among them.  The next incremental run brings it in.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwatch.functions.columns import epoch_us
from millwatch.sources.tables import normalize_readings


def snapshot_before(source: DataFrame, cutoff_us: int) -> DataFrame:
    """Readings of ``source`` taken strictly before the cutoff (epoch micros).

    On Parquet the filter reaches the scan as a pushed predicate; on JDBC it
    becomes part of every slice's WHERE clause.
    """
    cutoff = F.timestamp_micros(F.lit(cutoff_us))
    return normalize_readings(source.where(F.col("time") < cutoff))


def read_jdbc_snapshot(
    spark: SparkSession,
    url: str,
    table: str,
    cutoff: datetime,
    lower: datetime,
    num_partitions: int,
    properties: dict[str, str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """The readings of a database table taken before ``cutoff``, read in
    ``num_partitions`` parallel slices of ``time`` between ``lower`` and
    ``cutoff``, with the declared four columns and the value as a double.

    ``fetch_size`` streams rows in batches instead of holding a slice in
    memory.  Readings inserted late, while slices are read, may be missing.
    """
    if cutoff.tzinfo is None:
        cutoff = cutoff.replace(tzinfo=timezone.utc)
    if lower.tzinfo is None:
        lower = lower.replace(tzinfo=timezone.utc)
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", f"(SELECT time, tag, value, unit FROM {table}) AS src")
        .option("partitionColumn", "time")
        .option("lowerBound", lower.strftime("%Y-%m-%d %H:%M:%S.%f"))
        .option("upperBound", cutoff.strftime("%Y-%m-%d %H:%M:%S.%f"))
        .option("numPartitions", str(num_partitions))
        .option("fetchsize", str(fetch_size))
    )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    src = reader.load()
    cutoff_us = int(cutoff.timestamp()) * 1_000_000 + cutoff.microsecond
    return snapshot_before(src, cutoff_us).where(epoch_us("time").isNotNull())
