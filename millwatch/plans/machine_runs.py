"""Whole runs that judge every machine by thresholds of its own.

``cleaned_run`` takes dirty readings and thresholds from the registry;
``recalibrate`` learns the thresholds from stored readings.  Both write silver
with the value that held during each interval, so that gold is one aggregation
over silver: no reading has to meet its neighbours a second time.

Each run writes silver as a new version, and replaces gold whole.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwatch.functions.columns import MICROS_PER_SECOND, canonical_tag, classify_status, is_blank, utc_date
from millwatch.model import DEFAULT_THRESHOLDS, GOLD_COLUMNS, READING_COLUMNS, RUNNING, Thresholds
from millwatch.operators.availability import gold_columns
from millwatch.operators.calibration import learn_running_threshold
from millwatch.operators.enrich import silver
from millwatch.operators.thresholds import join_small, with_machine_thresholds
from millwatch.operators.totals import exact_percentiles
from millwatch.operators.trends import gap_threshold_suggestion
from millwatch.plans.pipeline import LayerPaths, write_bronze
from millwatch.sources import layers

log = logging.getLogger(__name__)

#: Values that collectors store in place of a measurement they could not take.
FAULT_CODES = (-999.0, 9999.99)

CLEANED_SCHEMA = (
    "canonical_tag string, clean_readings long, quarantined_readings long, repeated_readings long, "
    "running_seconds double, stopped_seconds double, gap_seconds double, availability_percent double"
)


@dataclass
class CleanedRun:
    """Gold of a cleaned run and its row counts: ``read`` is the sum of the others."""

    gold: DataFrame
    read: int
    quarantined: int
    repeated: int
    clean: int


def quarantine_reason() -> Column:
    """Why a reading cannot be used, or null: its tag or unit is blank, or its value is a fault code."""
    return (
        F.when(is_blank("tag"), "blank_tag")
        .when(is_blank("unit"), "blank_unit")
        .when(F.col("value").isin(*FAULT_CODES), "fault_code")
    )


def ended_spans(running_above: float | Column, gap_seconds: float | Column, prefix: str = "") -> list[Column]:
    """Sums of running, stopped and gap micros over silver with ``previous_value``.

    Each row stands for the span that ends with it.
    """
    length = F.round(F.col("interval_seconds") * MICROS_PER_SECOND).cast("long")
    gap = F.col("interval_seconds") > (gap_seconds if isinstance(gap_seconds, Column) else F.lit(float(gap_seconds)))
    running = classify_status("previous_value", running_above) == RUNNING
    kinds = {"running_us": ~gap & running, "stopped_us": ~gap & ~running, "gap_us": gap}
    return [F.sum(F.when(kind, length).otherwise(0)).alias(prefix + name) for name, kind in kinds.items()]


def _write_version(df: DataFrame, table_dir: str, like: DataFrame | None = None) -> DataFrame:
    """Write ``df`` by date as a new version of a layer and read that version back."""
    version = f"{table_dir}/{layers.version_name()}"
    layers.write_dates(df, version, like=like)
    return df.sparkSession.read.schema(df.schema).parquet(version)


def _replace(df: DataFrame, table_dir: str) -> DataFrame:
    """Replace a stored table whole and read it back."""
    return df.sparkSession.read.schema(df.schema).parquet(layers.write_snapshot(df.sparkSession, df, table_dir))


def cleaned_run(
    spark: SparkSession, source: DataFrame, machines: DataFrame, root: str, defaults: Thresholds = DEFAULT_THRESHOLDS
) -> CleanedRun:
    """Whole run over dirty readings into the layers under ``root``.

    Bronze takes every reading unchanged.  Unusable ones are written apart with
    their ``reason``; the others take the canonical spelling of their tag, count
    once however often they are stored, and are judged by the thresholds that the
    registry names for exactly that spelling (``defaults`` where it has none).

    Gold has a row per canonical tag with at least two clean readings.  Layers
    stay as they are when the source is empty.
    """
    paths = LayerPaths(root)
    if write_bronze(source, paths.bronze) == 0:
        return CleanedRun(spark.createDataFrame([], CLEANED_SCHEMA), 0, 0, 0, 0)
    bronze = layers.read_bronze(spark, paths.bronze)
    judged = bronze.select(*READING_COLUMNS, quarantine_reason().alias("reason"))
    bad = judged.where("reason is not null").select("*", canonical_tag("tag").alias("canonical_tag"), utc_date("time").alias("date"))
    bad = _write_version(bad, f"{root}/quarantine/sensor_readings")

    good = judged.where("reason is null").select("time", canonical_tag("tag").alias("tag"), "value", "unit")
    good = with_machine_thresholds(spark, good, machines, defaults)
    own = ("running_threshold", "gap_threshold")
    rows = silver(good, running_above=F.col(own[0]), gap_seconds=F.col(own[1]), extra=own, spans=True, fold_copies=True)
    stored = _write_version(rows, paths.silver, like=bronze)

    totals = with_machine_thresholds(spark, stored, machines, defaults).groupBy("tag").agg(
        F.count(F.lit(1)).alias("clean_readings"),
        F.sum(F.col("copies") - 1).alias("repeated_readings"),
        *ended_spans(F.col(own[0]), F.col(own[1])),
    )
    held_back = bad.groupBy(F.col("canonical_tag").alias("tag")).agg(F.count(F.lit(1)).alias("_bad"))
    totals = totals.where("clean_readings >= 2").join(held_back, "tag", "left")
    totals = totals.withColumn("quarantined_readings", F.coalesce("_bad", F.lit(0).cast("long")))
    counts = ["clean_readings", "quarantined_readings", "repeated_readings"]
    gold = gold_columns(totals.withColumnRenamed("tag", "canonical_tag"), ["canonical_tag", *counts])

    clean, copies = stored.agg(F.count(F.lit(1)), F.coalesce(F.sum("copies"), F.lit(0))).first()
    run = CleanedRun(_replace(gold, paths.gold), bronze.count(), bad.count(), copies - clean, clean)
    log.info("cleaned run: %d read = %d quarantined + %d repeated + %d clean", run.read, run.quarantined, run.repeated, run.clean)
    if run.read != run.quarantined + run.repeated + run.clean:
        raise RuntimeError(f"readings were lost between bronze and silver: {run}")
    return run


def learn_thresholds(spark: SparkSession, readings: DataFrame, work_dir: str, defaults: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """``tag, running_threshold, gap_threshold`` learned from each tag's readings.

    The running threshold lies between an idle and an operating group of values,
    the lowest and highest twentieth left aside; the gap threshold is twice the
    90th percentile of the intervals.  A tag whose values or times do not differ
    gets that of ``defaults``.
    """
    counted = readings.groupBy("tag", "value").agg(F.count(F.lit(1)).alias("n"))
    counted.write.parquet(f"{work_dir}/counted")
    counted = spark.read.parquet(f"{work_dir}/counted")
    ends = exact_percentiles(counted, "tag", "value", {"_low": 5, "_high": 95})
    ends.write.parquet(f"{work_dir}/ends")
    ends = spark.read.parquet(f"{work_dir}/ends")
    middle = join_small(readings, ends, "tag", "inner").where("value between _low and _high").select("tag", "value")
    running = learn_running_threshold(spark, middle, f"{work_dir}/groups").select("tag", F.col("threshold").alias("_running"))
    gaps = gap_threshold_suggestion(readings).select("tag", F.col("suggested_gap_seconds").alias("_gap"))
    return ends.join(running, "tag", "left").join(gaps, "tag", "left").select(
        "tag",
        F.coalesce("_running", F.lit(defaults.running_above_value)).alias("running_threshold"),
        F.coalesce("_gap", F.lit(defaults.gap_seconds)).alias("gap_threshold"),
    )


def recalibrate(spark: SparkSession, root: str, work_dir: str, defaults: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Learn every machine's thresholds from bronze under ``root`` and rebuild silver and gold with them.

    Stores the thresholds as a table of their own.  Returns, per tag with at least
    two readings, both thresholds and the availability with ``defaults``
    (``old_percent``) and with the learned ones (``new_percent``).
    """
    paths = LayerPaths(root)
    readings = layers.read_bronze(spark, paths.bronze).select(*READING_COLUMNS)
    learned = _replace(learn_thresholds(spark, readings, work_dir, defaults), f"{root}/thresholds")
    own = ("running_threshold", "gap_threshold")
    rows = silver(join_small(readings, learned, "tag", "inner"), running_above=F.col(own[0]), gap_seconds=F.col(own[1]), extra=own, spans=True)
    stored = _write_version(rows, paths.silver, like=layers.read_bronze(spark, paths.bronze))

    totals = join_small(stored, learned, "tag", "inner").groupBy("tag", *own).agg(
        F.count(F.lit(1)).alias("readings"),
        *ended_spans(F.col(own[0]), F.col(own[1])),
        *ended_spans(defaults.running_above_value, defaults.gap_seconds, "old_"),
    )
    observed = F.col("old_running_us") + F.col("old_stopped_us")
    old = F.when(observed > 0, F.col("old_running_us") / observed * 100).otherwise(0.0)
    totals = totals.where("readings >= 2").withColumn("old_percent", old)
    gold = _replace(gold_columns(totals, ["tag"], extra=(*own, "old_percent")).select(*GOLD_COLUMNS, *own, "old_percent"), paths.gold)
    return gold.select("tag", *own, "old_percent", F.col("availability_percent").alias("new_percent"))
