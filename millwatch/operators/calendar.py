"""Availability per calendar period and inside a time range.

A span is classified by its whole length and its starting reading, then cut
at period boundaries (UTC midnight, UTC full hours, or the edges of a
range); each piece counts in its own period.  Only pieces of positive length
make a row, so a long outage yields a gap row for every period it covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwatch.functions.columns import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    availability_percent,
    epoch_us,
    from_epoch_us,
    micros_to_seconds,
)
from millwatch.model import DEFAULT_THRESHOLDS, RUNNING, STOPPED, Thresholds
from millwatch.operators.availability import classified_spans
from millwatch.operators.sequence import DEFAULT_CHUNK_SECONDS
from millwatch.operators.thresholds import BROADCAST_MAX_ROWS
from millwatch.session import new_run_dir


def _state(spans: DataFrame) -> DataFrame:
    state = (
        F.when(F.col("gap_us") > 0, F.lit("gap"))
        .when(F.col("running_us") > 0, F.lit(RUNNING))
        .when(F.col("stopped_us") > 0, F.lit(STOPPED))
    )
    return spans.where(F.col("duration_us") > 0).select(
        "tag", "us", "next_us", state.alias("state")
    )


def _sum_pieces(pieces: DataFrame, keys: list[str]) -> DataFrame:
    length = F.col("piece_us")
    agg = pieces.groupBy(*keys).agg(
        F.sum(F.when(F.col("state") == RUNNING, length).otherwise(0)).alias("running_us"),
        F.sum(F.when(F.col("state") == STOPPED, length).otherwise(0)).alias("stopped_us"),
        F.sum(F.when(F.col("state") == "gap", length).otherwise(0)).alias("gap_us"),
    )
    running = micros_to_seconds("running_us")
    stopped = micros_to_seconds("stopped_us")
    return agg.select(
        *keys,
        running.alias("running_seconds"),
        stopped.alias("stopped_seconds"),
        micros_to_seconds("gap_us").alias("gap_seconds"),
        availability_percent(running, stopped).alias("availability_percent"),
        "running_us",
        "stopped_us",
    )


def cut_by_period(spans: DataFrame, period_us: int, origin_us: int = 0) -> DataFrame:
    """Cut each positive span at ``origin_us + k * period_us`` (epoch micros).

    Output: ``tag, state, period_us`` (start of the period) and ``piece_us``.
    A span that stays inside one period yields one piece; only spans that
    cross boundaries are expanded, one row per period touched.
    """
    s = _state(spans)
    first = F.floor((F.col("us") - F.lit(origin_us)) / F.lit(period_us)).cast("long")
    last = F.floor((F.col("next_us") - 1 - F.lit(origin_us)) / F.lit(period_us)).cast("long")
    s = s.withColumn("_p", F.explode(F.sequence(first, last)))
    start = F.col("_p") * F.lit(period_us) + F.lit(origin_us)
    piece = F.least(F.col("next_us"), start + F.lit(period_us)) - F.greatest(F.col("us"), start)
    return s.select("tag", "state", start.alias("period_us"), piece.alias("piece_us"))


def periodic_availability(
    readings: DataFrame,
    period: str = "day",
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    chunk_seconds: float = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Availability per tag and UTC day (``date``), UTC hour (``hour``) or
    ISO week starting Monday 00:00 UTC (``week_start``, a date)."""
    period_us = {"day": MICROS_PER_DAY, "hour": MICROS_PER_HOUR, "week": 7 * MICROS_PER_DAY}[period]
    # 1970-01-01 was a Thursday; weeks start on the Monday three days before.
    origin_us = -3 * MICROS_PER_DAY if period == "week" else 0
    spans = classified_spans(
        readings, thresholds.running_above_value, thresholds.gap_seconds, chunk_seconds=chunk_seconds
    )
    out = _sum_pieces(cut_by_period(spans, period_us, origin_us), ["tag", "period_us"])
    day_of = F.date_from_unix_date(F.floor(F.col("period_us") / F.lit(MICROS_PER_DAY)).cast("int"))
    if period == "day":
        label = day_of.alias("date")
    elif period == "week":
        label = day_of.alias("week_start")
    else:
        label = from_epoch_us("period_us").alias("hour")
    return out.select(
        "tag", "running_seconds", "stopped_seconds", "gap_seconds", "availability_percent", label,
        "running_us", "stopped_us",
    )


def availability_drops(daily: DataFrame, min_drop_points: float = 10.0) -> DataFrame:
    """Tag-days whose availability fell by more than ``min_drop_points`` from
    the tag's previous observed day (a day with running plus stopped time).

    The daily table holds one row per tag and day, so the per-tag window
    here holds at most one row per day of history.
    """
    observed = daily.where((F.col("running_us") + F.col("stopped_us")) > 0).select(
        "tag", "date", "availability_percent"
    )
    w = Window.partitionBy("tag").orderBy("date")
    prev = observed.withColumn("previous_date", F.lag("date").over(w)).withColumn(
        "previous_percent", F.lag("availability_percent").over(w)
    )
    drop = F.col("previous_percent") - F.col("availability_percent")
    return prev.where(drop > F.lit(float(min_drop_points))).select(
        "tag", "date", "previous_date", "previous_percent", "availability_percent", drop.alias("drop_points")
    )


def range_rows(readings: DataFrame, start_us: int, end_us: int) -> DataFrame:
    """The readings a range needs: those inside ``[start, end)`` plus, per tag,
    those at the last time before it and at the first time from its end on.

    Both times come from one aggregation over ``tag`` and ``time``, stored with
    a row per tag, so that the readings themselves are scanned once.
    """
    spark, us = readings.sparkSession, epoch_us("time")
    edges = readings.groupBy(F.col("tag").alias("_tag")).agg(
        F.max(F.when(us < F.lit(start_us), us)).alias("_before"), F.min(F.when(us >= F.lit(end_us), us)).alias("_after")
    )
    folder = new_run_dir(spark, "range-edges")
    edges.write.parquet(folder)
    edges = spark.read.schema(edges.schema).parquet(folder)
    right = F.broadcast(edges) if edges.count() <= BROADCAST_MAX_ROWS else edges
    inside = (us >= F.lit(start_us)) & (us < F.lit(end_us))
    joined = readings.join(right, readings["tag"].eqNullSafe(F.col("_tag")))
    return joined.where(inside | (us == F.col("_before")) | (us == F.col("_after"))).select("time", "tag", "value", "unit")


def window_availability(
    readings: DataFrame,
    start_us: int,
    end_us: int,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    chunk_seconds: float = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Availability per tag over ``[start, end)``: the part of each span inside
    the range counts, classified by the span's whole length."""
    rows = range_rows(readings, start_us, end_us)
    spans = _state(
        classified_spans(rows, thresholds.running_above_value, thresholds.gap_seconds, chunk_seconds=chunk_seconds)
    )
    lo = F.greatest(F.col("us"), F.lit(start_us))
    hi = F.least(F.col("next_us"), F.lit(end_us))
    pieces = spans.select("tag", "state", (hi - lo).alias("piece_us")).where(F.col("piece_us") > 0)
    return _sum_pieces(pieces, ["tag"]).drop("running_us", "stopped_us")
