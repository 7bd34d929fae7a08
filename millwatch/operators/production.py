"""Figures for production: effectiveness per shift and standstills per line.

Both start from the linked readings of each machine and never gather the
history of a machine or a line in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwatch.functions.columns import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    availability_percent,
    classify_status,
    epoch_us,
    floor_us,
    from_epoch_us,
    micros_to_seconds,
)
from millwatch.model import DEFAULT_THRESHOLDS, RUNNING, STOPPED, Thresholds
from millwatch.operators.availability import classified_spans
from millwatch.operators.sequence import DEFAULT_CHUNK_SECONDS, distinct_sequence, link_neighbours
from millwatch.operators.thresholds import join_small
from millwatch.session import new_run_dir

# Spans and shifts meet in time slots of this length.
SLOT_US = 8 * MICROS_PER_HOUR


def _slots(start_us: Column, end_us: Column) -> Column:
    """One row for each time slot that ``[start_us, end_us)`` touches."""
    return F.explode(F.sequence(floor_us(start_us, SLOT_US), floor_us(end_us - 1, SLOT_US), F.lit(SLOT_US)))


def time_in_periods(spans: DataFrame, periods: DataFrame) -> DataFrame:
    """Running, stopped and gap micros of each tag inside each of its periods.

    ``periods`` holds distinct ``tag, period_start, period_end``; periods may
    have any length and overlap.  Spans and periods are matched on tag and time
    slot, and each match counts the time that span, period and slot share.
    """
    start, end = epoch_us("period_start"), epoch_us("period_end")
    slotted = periods.where(end > start).select("tag", "period_start", "period_end", _slots(start, end).alias("slot"))
    pieces = spans.where("duration_us > 0").select(
        "tag", "us", "next_us", "running_us", "stopped_us", "gap_us", _slots(F.col("us"), F.col("next_us")).alias("slot")
    )
    shared = F.least("next_us", end, F.col("slot") + SLOT_US) - F.greatest("us", start, "slot")
    matched = join_small(pieces, slotted, ["tag", "slot"], "inner").withColumn("shared", shared).where("shared > 0")
    return matched.groupBy("tag", "period_start", "period_end").agg(
        *[F.sum(F.when(F.col(c) > 0, F.col("shared")).otherwise(0)).alias(c) for c in ("running_us", "stopped_us", "gap_us")]
    )


def equipment_effectiveness(
    readings: DataFrame,
    counts: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    chunk_seconds: float = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Availability, performance and quality of each row of ``counts``, and their product.

    ``counts`` holds ``tag, period_start, period_end, produced_pieces,
    rejected_pieces, ideal_cycle_seconds``.  Performance compares the time the
    pieces need at best with the running time, and may exceed 100.  A figure
    whose divisor is 0 is 0.0; without a count of rejected pieces, quality and
    the product are null.
    """
    spans = classified_spans(readings, thresholds.running_above_value, thresholds.gap_seconds, chunk_seconds=chunk_seconds)
    period = ["tag", "period_start", "period_end"]
    times = time_in_periods(spans, counts.select(*period).distinct())
    seconds = {s: F.coalesce(micros_to_seconds(f"{s}_us"), F.lit(0.0)) for s in ("running", "stopped", "gap")}
    rows = counts.join(times, period, "left").select(
        *period, "produced_pieces", "rejected_pieces", "ideal_cycle_seconds",
        *[c.alias(f"{s}_seconds") for s, c in seconds.items()],
    )

    def percent(part: Column, whole: str) -> Column:
        return F.when(F.col(whole) == 0, F.lit(0.0)).otherwise(part / F.col(whole) * 100.0)

    good = F.col("produced_pieces") - F.col("rejected_pieces")
    rows = rows.select(
        *period, "running_seconds", "stopped_seconds", "gap_seconds",
        availability_percent("running_seconds", "stopped_seconds").alias("availability_percent"),
        percent(F.col("produced_pieces") * F.col("ideal_cycle_seconds"), "running_seconds").alias("performance_percent"),
        F.when(F.col("rejected_pieces").isNotNull(), percent(good, "produced_pieces")).alias("quality_percent"),
    )
    product = F.col("availability_percent") * F.col("performance_percent") * F.col("quality_percent") / 10000.0
    return rows.withColumn("oee_percent", product)


def _machine_changes(
    readings: DataFrame, machines: DataFrame, defaults: Thresholds, chunk_seconds: float
) -> DataFrame:
    """Per line and moment: by how much the numbers of its running and of its
    stopped machines change.  Moments without a change have no row."""
    registry = machines.select(
        "tag",
        F.struct("site", "line").alias("place"),
        F.coalesce(F.col("running_above_value").cast("double"), F.lit(float(defaults.running_above_value))).alias("running_above"),
        F.coalesce(F.col("gap_seconds").cast("double"), F.lit(float(defaults.gap_seconds))).alias("gap_after"),
    )
    linked = join_small(distinct_sequence(readings, chunk_seconds, carry=("value",)), registry, "tag", "inner")

    def state(value: str, length: Column) -> Column:
        seen = micros_to_seconds(length) <= F.col("gap_after")
        return F.when(seen, classify_status(value, F.col("running_above"))).otherwise(F.lit(""))

    before = F.coalesce(state("prev_value", F.col("us") - F.col("prev_us")), F.lit(""))
    after = F.coalesce(state("value", F.col("next_us") - F.col("us")), F.lit(""))
    changes = linked.select("place", "us", before.alias("before"), after.alias("after")).where("before != after")

    def change(status: str) -> Column:
        return F.sum((F.col("after") == status).cast("int") - (F.col("before") == status).cast("int"))

    return (
        changes.groupBy("place", "us")
        .agg(change(RUNNING).alias("running"), change(STOPPED).alias("stopped"))
        .where("running != 0 or stopped != 0")
    )


def line_standstills(
    readings: DataFrame,
    machines: DataFrame,
    defaults: Thresholds = DEFAULT_THRESHOLDS,
    chunk_seconds: float = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """``site, line, start_time, end_time, seconds``: the longest unbroken periods
    in which at least one machine of a line was stopped and none was running.

    Each machine has the thresholds of its registry row.  Machines without
    readings for longer than their gap threshold count as neither.  The numbers
    of running and stopped machines are running sums of their changes, taken
    per day and offset by the sums of the days before.
    """
    spark = readings.sparkSession
    path = new_run_dir(spark, "machine-changes")
    _machine_changes(readings, machines, defaults, chunk_seconds).withColumn("day", floor_us("us", MICROS_PER_DAY)).write.parquet(path)
    changes = spark.read.parquet(path)
    counted = ("running", "stopped")

    days = changes.groupBy("place", "day").agg(*[F.sum(c).alias(c) for c in counted])
    earlier = Window.partitionBy("place").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = days.select("place", "day", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in counted])
    so_far = Window.partitionBy("place", "day").orderBy("us").rowsBetween(Window.unboundedPreceding, 0)
    sums = changes.select("*", *[F.sum(c).over(so_far).alias(f"{c}_sum") for c in counted]).join(offsets, ["place", "day"])
    now = {c: F.col(f"{c}_before") + F.col(f"{c}_sum") for c in counted}
    still = (now["running"] == 0) & (now["stopped"] > 0)
    was_still = (now["running"] == F.col("running")) & (now["stopped"] > F.col("stopped"))

    # Starts and ends of standstills take turns, so each start ends at the next row.
    turns = sums.select("place", from_epoch_us("us").alias("time"), still.alias("value"), was_still.alias("was"), F.lit("").alias("unit"))
    turns = turns.where("value != was").drop("was")
    return link_neighbours(turns, MICROS_PER_DAY / 1e6, "place").where("value").select(
        "place.site",
        "place.line",
        F.col("time").alias("start_time"),
        from_epoch_us("next_us").alias("end_time"),
        micros_to_seconds(F.col("next_us") - F.col("us")).alias("seconds"),
    )
