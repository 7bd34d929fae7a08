"""Reads for an operations dashboard: series, latest readings, current status.

Top-k reads are planned as take-ordered (each task keeps its own best k) or
as a per-tag row limit applied before the shuffle, so neither a global sort
nor a whole tag's history reaches one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwatch.functions.columns import (
    classify_status,
    epoch_us,
    flag_gap,
    micros_to_seconds,
    round_half_even,
    utc_minute,
)
from millwatch.model import DEFAULT_THRESHOLDS, Thresholds
from millwatch.operators.sequence import edge_reading

def newest_first() -> list[Column]:
    """Within a tag: time, then value, then unit, all descending."""
    return [F.col("time").desc(), F.col("value").desc(), F.col("unit").desc()]


def time_series(readings: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """All readings with status, ordered by time, tag, value, unit (a range-partitioned sort)."""
    return readings.select(
        "time", "tag", "value", "unit", classify_status("value", thresholds.running_above_value).alias("status")
    ).orderBy("time", "tag", "value", "unit")


def exact_mean(c: str | Column) -> Column:
    """Mean of a decimal column computed exactly, then rounded once to double.

    Decimal sums do not depend on the order in which partial sums meet, so
    the figure is the same for any partitioning of the input.
    """
    return F.avg(c).cast("double")


def minute_average(source: DataFrame, key: str | None = None) -> DataFrame:
    """Mean value per UTC minute over all tags and units (``minute, avg_value``),
    oldest first; with ``key="tag"`` per tag and minute with a ``readings`` count,
    in any order.

    ``source`` carries the stored decimal ``value``.
    """
    keys = ([key] if key else []) + [utc_minute("time").alias("minute")]
    aggs = [exact_mean("value").alias("avg_value")]
    if key:
        aggs.append(F.count(F.lit(1)).alias("readings"))
    out = source.groupBy(*keys).agg(*aggs)
    return out if key else out.orderBy("minute")


def top_per_tag(
    readings: DataFrame,
    k: int,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """The newest ``k`` readings of every tag, newest first, with status and gap flag.

    Columns ``time, tag, value, unit, rank, status, is_gap``.  The gap flag
    needs each reading's predecessor, so ``k + 1`` rows per tag are kept; the
    row-number filter is applied on the map side before the shuffle, which
    bounds what one tag sends to a task by ``k + 1`` rows per input task.
    """
    w = Window.partitionBy("tag").orderBy(*newest_first())
    ranked = readings.select("time", "tag", "value", "unit").withColumn("rank", F.row_number().over(w))
    kept = ranked.where(F.col("rank") <= k + 1)
    # The predecessor in time order is the next row in newest-first order.
    prev_us = F.lead(epoch_us("time")).over(Window.partitionBy("tag").orderBy("rank"))
    interval = micros_to_seconds(epoch_us("time") - prev_us)
    return kept.select(
        "time",
        "tag",
        "value",
        "unit",
        F.col("rank").cast("int").alias("rank"),
        classify_status("value", thresholds.running_above_value).alias("status"),
        flag_gap(interval, thresholds.gap_seconds).alias("is_gap"),
    ).where(F.col("rank") <= k)


def latest_readings(
    readings: DataFrame,
    limit: int = 10,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """The newest ``limit`` readings over all tags, newest first, with status
    and gap flag (flags computed over each tag's whole series).

    The global top ``limit`` rows name at most ``limit`` tags; only those tags'
    newest ``limit + 1`` readings are needed to flag the winners.  The tag list
    is bounded by ``limit``, so it is broadcast to filter the scan.
    """
    order = [F.col("time").desc(), F.col("tag").asc(), F.col("value").desc(), F.col("unit").desc()]
    top_tags = readings.orderBy(*order).limit(limit).select("tag").distinct()
    candidates = readings.join(F.broadcast(top_tags), "tag", "left_semi")
    flagged = top_per_tag(candidates, limit, thresholds)
    return (
        flagged.orderBy(F.col("time").desc(), F.col("tag").asc(), F.col("value").desc(), F.col("unit").desc(), F.col("rank").asc())
        .limit(limit)
        .select("time", "tag", "value", "unit", "status", "is_gap")
    )


def current_status(readings: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """The single newest reading over all tags: ``tag, value, unit, status``; no row when empty."""
    order = [F.col("time").desc(), F.col("tag").asc(), F.col("value").desc(), F.col("unit").desc()]
    return readings.orderBy(*order).limit(1).select(
        "tag", "value", "unit", classify_status("value", thresholds.running_above_value).alias("status")
    )


def newest_per_tag(readings: DataFrame) -> DataFrame:
    """Each tag's newest reading (largest time, then value, then unit), found
    by hash aggregation (see ``edge_reading``), never by sorting a tag."""
    return edge_reading(readings, "tag", last=True)


def machine_current_status(readings: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Per tag: newest reading, status and ``seconds_behind`` the fleet's newest reading.

    The fleet's newest time is a scalar subquery, evaluated once.
    """
    newest = newest_per_tag(readings)
    fleet_latest = readings.select(F.max(epoch_us("time"))).scalar()
    return newest.select(
        "time",
        "tag",
        "value",
        "unit",
        classify_status("value", thresholds.running_above_value).alias("status"),
        micros_to_seconds(fleet_latest - epoch_us("time")).alias("seconds_behind"),
    )


def availability_report(gold: DataFrame) -> DataFrame:
    """Display figures: percentage to one decimal, totals in whole seconds and
    whole minutes, all rounded half to even."""
    return gold.select(
        "tag",
        round_half_even("availability_percent", 1).alias("availability_percent"),
        round_half_even("running_seconds").alias("running_seconds"),
        round_half_even("stopped_seconds").alias("stopped_seconds"),
        round_half_even("gap_seconds").alias("gap_seconds"),
        round_half_even(F.col("running_seconds") / 60.0).alias("running_minutes"),
        round_half_even(F.col("stopped_seconds") / 60.0).alias("stopped_minutes"),
        round_half_even(F.col("gap_seconds") / 60.0).alias("gap_minutes"),
    )


def rank_lowest(gold: DataFrame, top: int = 10, min_observed_seconds: float = 3600.0) -> DataFrame:
    """The ``top`` tags with the lowest availability among those with at least
    ``min_observed_seconds`` of running plus stopped time; ties by tag."""
    order = [F.col("availability_percent").asc(), F.col("tag").asc()]
    observed = gold.where((F.col("running_seconds") + F.col("stopped_seconds")) >= F.lit(float(min_observed_seconds)))
    best = observed.orderBy(*order).limit(top).coalesce(1)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)))
    return ranked.select(
        F.col("rank").cast("int"), "tag", "availability_percent", "running_seconds", "stopped_seconds"
    )
