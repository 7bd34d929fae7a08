"""Data quality: copies, ties, blank fields, tag spellings, units and the registry.

All checks are aggregations, partial on the map side, followed where needed
by joins of small per-tag results with the registry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwatch.functions.columns import canonical_tag, epoch_us, is_blank, micros_to_seconds

FOUR = ["time", "tag", "value", "unit"]


def duplicate_readings(source: DataFrame) -> DataFrame:
    """Readings stored more than once as identical rows, with their number of
    ``copies`` (value compared as the stored decimal)."""
    groups = source.groupBy(*FOUR).agg(F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") > 1).select(
        "time", "tag", F.col("value").cast("double").alias("value"), "unit", "copies"
    )


def distinct_readings(source: DataFrame) -> DataFrame:
    """Readings with exact copies collapsed to one (value compared as stored)."""
    return source.select(*FOUR).distinct().select(
        "time", "tag", F.col("value").cast("double").alias("value"), "unit"
    )


def tied_timestamps(source: DataFrame) -> DataFrame:
    """Tag and time pairs holding at least two distinct ``(value, unit)``
    pairs: ``rows`` (copies counted), ``distinct_readings``, ``min_value``,
    ``max_value``.  Copies are folded first, then pairs are counted."""
    distinct = source.groupBy(*FOUR).agg(F.count(F.lit(1)).alias("n"))
    per_time = distinct.groupBy("tag", "time").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_readings"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return per_time.where(F.col("distinct_readings") >= 2).select(
        "tag",
        "time",
        F.col("rows").cast("long"),
        F.col("distinct_readings").cast("long"),
        F.col("min_value").cast("double"),
        F.col("max_value").cast("double"),
    )


def quarantine_flags(readings: DataFrame) -> DataFrame:
    """Each reading with ``quarantined`` and ``reason``: a blank tag or unit
    (empty or only white space) cannot be attributed and is held back."""
    blank_tag = is_blank("tag")
    blank_unit = is_blank("unit")
    reason = F.when(blank_tag, F.lit("blank_tag")).when(blank_unit, F.lit("blank_unit"))
    return readings.select(*FOUR, (blank_tag | blank_unit).alias("quarantined"), reason.alias("reason"))


def unit_changes(readings: DataFrame) -> DataFrame:
    """For tags reporting more than one unit spelling: each spelling's first and
    last time and number of readings."""
    per_unit = readings.groupBy("tag", "unit").agg(
        F.min("time").alias("first_time"), F.max("time").alias("last_time"), F.count(F.lit(1)).alias("readings")
    )
    # One row per tag and unit here, so this window holds a tag's units only.
    units = F.count(F.lit(1)).over(Window.partitionBy("tag"))
    return per_unit.withColumn("_units", units).where(F.col("_units") >= 2).drop("_units")


def tag_variants(readings: DataFrame) -> DataFrame:
    """Canonical tags written in two or more raw spellings: the sorted
    ``spellings`` and the number of ``readings`` under all of them."""
    spellings = readings.groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    canon = spellings.withColumn("canonical_tag", canonical_tag("tag")).where(F.col("canonical_tag") != "")
    grouped = canon.groupBy("canonical_tag").agg(
        F.sort_array(F.collect_list("tag")).alias("spellings"), F.sum("n").alias("readings")
    )
    return grouped.where(F.size("spellings") >= 2).select("canonical_tag", "spellings", F.col("readings").cast("long"))


def tag_summary(readings: DataFrame) -> DataFrame:
    """Per tag: ``readings``, ``first_time``, ``last_time``."""
    return readings.groupBy("tag").agg(
        F.count(F.lit(1)).alias("readings"), F.min("time").alias("first_time"), F.max("time").alias("last_time")
    )


def orphan_tags(readings: DataFrame, machines: DataFrame) -> DataFrame:
    """Tags reporting readings with no registry row of exactly the same text."""
    return tag_summary(readings).join(machines.select("tag"), "tag", "left_anti")


def silent_machines(readings: DataFrame, machines: DataFrame, max_silence_seconds: float = 86400.0) -> DataFrame:
    """Registered machines that never reported, or whose newest reading lies
    more than ``max_silence_seconds`` behind the fleet's newest reading."""
    last = readings.groupBy("tag").agg(F.max("time").alias("last_time"))
    latest_us = readings.select(F.max(epoch_us("time"))).scalar()
    joined = machines.select("tag", "machine_id").join(last, "tag", "left")
    silent = micros_to_seconds(latest_us - epoch_us("last_time"))
    return joined.select("tag", "machine_id", "last_time", silent.alias("silent_seconds")).where(
        F.col("last_time").isNull() | (F.col("silent_seconds") > F.lit(float(max_silence_seconds)))
    )


def unit_mismatch(readings: DataFrame, machines: DataFrame) -> DataFrame:
    """Readings whose unit differs from the registered unit, per tag and unit."""
    per_unit = readings.groupBy("tag", "unit").agg(F.count(F.lit(1)).alias("readings"))
    reg = machines.select("tag", F.col("unit").alias("registered_unit"))
    joined = per_unit.join(reg, "tag", "inner")
    return joined.where(~F.col("unit").eqNullSafe(F.col("registered_unit"))).select(
        "tag", "unit", "registered_unit", "readings"
    )


def layer_reconciliation(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Per date: bronze and silver row counts (0 where a layer lacks the date)
    and whether they match."""
    b = bronze.groupBy("date").agg(F.count(F.lit(1)).alias("bronze_rows"))
    s = silver.groupBy("date").agg(F.count(F.lit(1)).alias("silver_rows"))
    j = b.join(s, "date", "full_outer")
    br = F.coalesce("bronze_rows", F.lit(0)).cast("long")
    sr = F.coalesce("silver_rows", F.lit(0)).cast("long")
    return j.select("date", br.alias("bronze_rows"), sr.alias("silver_rows"), (br == sr).alias("matches"))
