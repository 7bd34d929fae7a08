"""Streaming jobs on one data folder: the table file is read as a stream.

Each job streams ``sensor_readings`` (or ``readings_increment``) from the
data folder until every row has arrived, with a checkpoint under a fresh
folder of the session's work folder, and returns the final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwatch.model import GOLD_SCHEMA
from millwatch.plans import pipeline
from millwatch.session import new_run_dir
from millwatch.sources import layers, tables
from millwatch.streaming import live, silence


# Files per micro-batch when a table is a folder of files.
MAX_FILES_PER_BATCH = 1000


def _stream(spark: SparkSession, data_dir: str, name: str = "sensor_readings") -> DataFrame:
    """The table as a stream: a folder of Parquet files is read in batches of
    files; a single file is one batch."""
    path = tables.table_path(data_dir, name)
    if layers.is_directory(spark, path):
        return live.file_stream(spark, path, max_files=MAX_FILES_PER_BATCH)
    return live.file_stream(spark, data_dir.rstrip("/"), pattern=f"{name}.parquet")


def streaming_minute_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute mean value over all machines, kept by a streaming aggregation."""
    root = new_run_dir(spark, "live-minute")
    live.minute_average(spark, _stream(spark, data_dir), f"{root}/result", f"{root}/checkpoint").awaitTermination()
    return live.read_snapshot(spark, f"{root}/result", "minute timestamp, avg_value double")


def streaming_current_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every machine's newest reading and status, kept by a streaming aggregation."""
    root = new_run_dir(spark, "live-status")
    live.current_status(spark, _stream(spark, data_dir), f"{root}/result", f"{root}/checkpoint").awaitTermination()
    return live.read_snapshot(
        spark, f"{root}/result", "time timestamp, tag string, value double, unit string, status string"
    )


def streaming_gap_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collection gaps of the complete series, maintained batch by batch."""
    root = new_run_dir(spark, "live-gaps")
    live.live_silver(spark, _stream(spark, data_dir), root).awaitTermination()
    return live.gap_alerts_from_silver(layers.read_silver(spark, f"{root}/silver"))


def streaming_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-machine availability, maintained batch by batch."""
    root = new_run_dir(spark, "live-gold")
    live.live_silver(spark, _stream(spark, data_dir), root, with_gold=True).awaitTermination()
    return live.read_snapshot(spark, f"{root}/gold", GOLD_SCHEMA)


def streaming_increment_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze from the snapshot, then the extraction stream merged into it."""
    root = new_run_dir(spark, "live-merge")
    paths = pipeline.LayerPaths(root)
    pipeline.write_bronze(tables.source(spark, data_dir), paths.bronze)
    live.merge_increments(spark, _stream(spark, data_dir, "readings_increment"), paths.bronze, root).awaitTermination()
    return layers.read_bronze(spark, paths.bronze)


def streaming_silence_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The machines that are silent once both extractions have arrived."""
    root = new_run_dir(spark, "live-silence")
    stream = _stream(spark, data_dir).unionByName(_stream(spark, data_dir, "readings_increment"))
    silence.silence_alarms(spark, stream, f"{root}/result", f"{root}/checkpoint").awaitTermination()
    return live.read_snapshot(spark, f"{root}/result", silence.ALARMS_SCHEMA)
