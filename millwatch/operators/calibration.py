"""Figures for choosing thresholds: per-tag profiles, quantiles, coverage and
a learned running threshold.

Quantiles use Spark's mergeable percentile sketch (``percentile_approx``),
which aggregates partially on the map side; it returns values that occur in
the data with a rank error below ``1 / accuracy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwatch.functions.columns import micros_to_seconds, utc_date
from millwatch.operators.sequence import DEFAULT_CHUNK_SECONDS, distinct_sequence

SKETCH_ACCURACY = 10_000
# Grid of ranks at which the interval sketch is read; see interval_quantiles.
GRID_STEP = 0.002


def tag_profile(source: DataFrame) -> DataFrame:
    """Per tag: readings, first and last time, value range and exact mean, and
    the distinct unit texts sorted by code point."""
    value = F.col("value")
    return source.groupBy("tag").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.min(value).cast("double").alias("min_value"),
        F.max(value).cast("double").alias("max_value"),
        F.avg(value).cast("double").alias("mean_value"),
        F.sort_array(F.collect_set("unit")).alias("units"),
    )


def value_quantiles(readings: DataFrame, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Per tag: ``readings`` (exact count) and approximate ``p05, p50, p95`` of value."""
    q = F.percentile_approx("value", [0.05, 0.5, 0.95], accuracy)
    agg = readings.groupBy("tag").agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
    return agg.select("tag", "readings", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"))


def interval_quantiles(
    readings: DataFrame,
    probabilities=(0.5, 0.9, 0.99),
    accuracy: int = SKETCH_ACCURACY,
    chunk_seconds: float = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Per tag: ``intervals`` (exact count) and approximate ``p50, p90, p99``
    of the seconds between consecutive readings.

    Copies are folded into one row, so the ``n - 1`` zero intervals of a
    reading stored ``n`` times are counted, not materialised: with ``z``
    such zeros among ``N`` intervals, the p-quantile is 0 when ``p * N <= z``
    and otherwise the quantile at ``(p * N - z) / (N - z)`` of the remaining
    intervals.  That quantile is read from a sketch over a fixed grid of
    ranks (step ``GRID_STEP``), well inside the allowed rank error of 1%.
    """
    seq = distinct_sequence(readings, chunk_seconds)
    interval = F.when(F.col("prev_us").isNotNull(), micros_to_seconds(F.col("us") - F.col("prev_us")))
    steps = int(round(1 / GRID_STEP))
    grid = [i / steps for i in range(steps + 1)]
    # One aggregation: the sketch skips the null interval of a tag's first
    # reading, and the extra zeros of copies are counted beside it.
    joined = seq.groupBy("tag").agg(
        (F.sum("n") - F.count(F.lit(1))).alias("z"),
        F.count(interval).alias("m"),
        F.percentile_approx(interval, grid, accuracy).alias("g"),
    )
    total = F.col("m") + F.col("z")
    outs = []
    for p in probabilities:
        target = F.lit(float(p)) * total
        rel = (target - F.col("z")) / F.col("m")
        idx = F.least(F.greatest(F.round(rel * steps).cast("int"), F.lit(0)), F.lit(steps))
        q = F.when(target <= F.col("z"), F.lit(0.0)).otherwise(F.col("g")[idx])
        outs.append(q.alias(f"p{int(round(p * 100)):02d}"))
    return joined.where(total >= 1).select("tag", total.cast("long").alias("intervals"), *outs)


def active_tags_per_day(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC date: exact ``readings`` and approximate distinct ``active_tags``
    (HyperLogLog++, relative standard deviation ``rsd``)."""
    return readings.groupBy(utc_date("time").alias("date")).agg(
        F.count(F.lit(1)).alias("readings"), F.approx_count_distinct("tag", rsd).alias("active_tags")
    )


def learn_running_threshold(
    spark: SparkSession,
    source: DataFrame,
    work_dir: str,
) -> DataFrame:
    """Split each tag's values into an idle and an operating group (1-D
    two-means) and return ``tag, idle_centre, running_centre, threshold,
    idle_readings``.

    Start from the minimum and maximum; assign every reading to the nearer
    centre (ties to idle), move each centre to its group's mean, and stop
    when no assignment changes.  Readings are first folded to distinct
    values with counts and stored once in ``work_dir``; every round then
    reads that table and a one-row-per-tag table of centres, and only tags
    whose split still moved go into the next round.
    """
    values = source.groupBy("tag", "value").agg(F.count(F.lit(1)).alias("n"))
    values.write.mode("overwrite").parquet(f"{work_dir}/values")
    values = spark.read.parquet(f"{work_dir}/values")

    def stats(centres: DataFrame) -> DataFrame:
        j = values.join(centres, "tag", "inner")
        v = F.col("value").cast("double")
        idle = F.abs(v - F.col("c0")) <= F.abs(v - F.col("c1"))
        n = F.col("n").cast("decimal(18,0)")
        # Whole and fractional parts apart: a product with the count then keeps every decimal.
        whole = F.floor("value")
        fraction = F.pmod("value", F.lit(1)).cast("decimal(19,18)")
        total = lambda kept: F.sum(F.when(kept, whole * n)).cast("double") + F.sum(F.when(kept, fraction * n)).cast("double")
        return j.groupBy("tag").agg(
            F.sum(F.when(idle, n).otherwise(0)).alias("idle_n"),
            total(idle).alias("idle_sum"),
            F.sum(F.when(~idle, n).otherwise(0)).alias("run_n"),
            total(~idle).alias("run_sum"),
        )

    start = values.groupBy("tag").agg(
        F.min("value").cast("double").alias("c0"),
        F.max("value").cast("double").alias("c1"),
        F.count(F.lit(1)).alias("distinct_values"),
    ).where(F.col("distinct_values") >= 2).select("tag", "c0", "c1", F.lit(-1).cast("long").alias("idle_n"))
    centres, settled, turn = start, [], 0
    while True:
        new = stats(centres.select("tag", "c0", "c1")).join(centres.select("tag", F.col("idle_n").alias("before")), "tag").select(
            "tag",
            (F.col("idle_sum") / F.col("idle_n")).alias("c0"),
            (F.col("run_sum") / F.col("run_n")).alias("c1"),
            F.col("idle_n").cast("long").alias("idle_n"),
            (F.col("idle_n") != F.col("before")).alias("moved"),
        )
        path = f"{work_dir}/centres-{turn}"
        new.write.mode("overwrite").parquet(path)
        settled.append(path)
        centres, turn = spark.read.parquet(path).where("moved"), turn + 1
        if centres.isEmpty():
            break
    centres = spark.read.parquet(*settled).where("not moved")
    return centres.select(
        "tag",
        F.col("c0").alias("idle_centre"),
        F.col("c1").alias("running_centre"),
        ((F.col("c0") + F.col("c1")) / 2).alias("threshold"),
        F.col("idle_n").alias("idle_readings"),
    )
