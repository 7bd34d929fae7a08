"""Schemas, thresholds and status names shared by every layer.

A reading is one sensor sample ``(time, tag, value, unit)``; a tag is one
sensor on one machine.  The layers add columns to readings:

* bronze: readings plus the UTC ``date`` they were taken on (partition key);
* silver: bronze plus ``interval_seconds``, ``is_gap`` and ``status``;
* gold:   one row per tag with running, stopped and gap seconds and the
  availability percentage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

RUNNING = "running"
STOPPED = "stopped"
NO_DATA = "no_data"

# The source table: four NOT NULL columns and no key.  ``value`` is NUMERIC
# in the database; Parquet extracts carry it as decimal(38,18).
SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("time", T.TimestampType(), True),
        T.StructField("tag", T.StringType(), True),
        T.StructField("value", T.DecimalType(38, 18), True),
        T.StructField("unit", T.StringType(), True),
    ]
)

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("time", T.TimestampType(), True),
        T.StructField("tag", T.StringType(), True),
        T.StructField("value", T.DoubleType(), True),
        T.StructField("unit", T.StringType(), True),
    ]
)

BRONZE_SCHEMA = T.StructType(READINGS_SCHEMA.fields + [T.StructField("date", T.DateType(), True)])

SILVER_SCHEMA = T.StructType(
    READINGS_SCHEMA.fields
    + [
        T.StructField("interval_seconds", T.DoubleType(), True),
        T.StructField("is_gap", T.BooleanType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("date", T.DateType(), True),
    ]
)

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("tag", T.StringType(), True),
        T.StructField("running_seconds", T.DoubleType(), True),
        T.StructField("stopped_seconds", T.DoubleType(), True),
        T.StructField("gap_seconds", T.DoubleType(), True),
        T.StructField("availability_percent", T.DoubleType(), True),
    ]
)

READING_COLUMNS = ["time", "tag", "value", "unit"]
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]
GOLD_COLUMNS = [f.name for f in GOLD_SCHEMA.fields]


@dataclass(frozen=True)
class Thresholds:
    """Classification settings.

    ``running_above_value``: a reading is running when its value is strictly
    greater.  ``gap_seconds``: a span between consecutive readings of a tag
    that is strictly longer is blind time, neither running nor stopped.
    """

    running_above_value: float = 40.0
    gap_seconds: float = 30.0



DEFAULT_THRESHOLDS = Thresholds()
