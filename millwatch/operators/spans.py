"""Forward spans: the time from each reading to its tag's next reading.

The detail behind availability (one row per reading that has a successor),
the collection gaps (spans longer than the gap threshold) and the fleet's
longest gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwatch.functions.columns import from_epoch_us, micros_to_seconds
from millwatch.model import DEFAULT_THRESHOLDS, Thresholds
from millwatch.operators.availability import classified_spans
from millwatch.operators.enrich import expand_copies
from millwatch.operators.sequence import DEFAULT_CHUNK_SECONDS


def reading_spans(
    readings: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    chunk_seconds: float = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """One row per reading with a successor in its tag.

    Columns ``tag, time, value, status, duration_seconds, running_seconds,
    stopped_seconds, gap_seconds``.  All copies of a reading but the last
    span 0 s; the last copy spans to the next distinct reading, and the tag's
    very last reading has no row.
    """
    spans = classified_spans(
        readings, thresholds.running_above_value, thresholds.gap_seconds, chunk_seconds=chunk_seconds
    )
    # Copies with a successor: every copy of a reading that is not the tag's
    # last, and all but one copy of the tag's last reading.
    rows = spans.withColumn("_rows", F.when(F.col("next_us").isNull(), F.col("n") - 1).otherwise(F.col("n")))
    rows = expand_copies(rows.where(F.col("_rows") > 0), "_rows")
    forward = F.col("copy") == F.col("n")
    zero = F.lit(0.0)

    def part(c):
        return F.when(forward, micros_to_seconds(c)).otherwise(zero)

    return rows.select(
        "tag",
        "time",
        "value",
        "status",
        part("duration_us").alias("duration_seconds"),
        part("running_us").alias("running_seconds"),
        part("stopped_us").alias("stopped_seconds"),
        part("gap_us").alias("gap_seconds"),
    )


def outage_episodes(
    readings: DataFrame,
    gap_seconds: float = DEFAULT_THRESHOLDS.gap_seconds,
    chunk_seconds: float = DEFAULT_CHUNK_SECONDS,
    key: str = "tag",
) -> DataFrame:
    """Every blind span: ``tag, start_time, end_time, seconds`` for each pair of
    consecutive readings of a tag more than ``gap_seconds`` apart."""
    spans = classified_spans(readings, 0.0, gap_seconds, key=key, chunk_seconds=chunk_seconds)
    return spans.where(F.col("gap_us") > 0).select(
        key,
        F.col("time").alias("start_time"),
        from_epoch_us("next_us").alias("end_time"),
        micros_to_seconds("duration_us").alias("seconds"),
    )


def longest_gaps(outages: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` longest gaps of the fleet, ranked by length, then tag, then start.

    ``orderBy().limit()`` plans as a take-ordered: each task keeps its own
    best ``top`` rows and only those reach the final merge.
    """
    order = [F.col("seconds").desc(), F.col("tag").asc(), F.col("start_time").asc()]
    best = outages.orderBy(*order).limit(top).coalesce(1)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)))
    return ranked.select(F.col("rank").cast("int"), "tag", "start_time", "end_time", "seconds")
