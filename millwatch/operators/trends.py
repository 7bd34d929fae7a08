"""Figures for planning: availability trends, failures by line, gap thresholds
that fit each machine, and how late readings arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwatch.functions.columns import MICROS_PER_SECOND, floor_us, micros_to_seconds, utc_date
from millwatch.model import DEFAULT_THRESHOLDS, READING_COLUMNS
from millwatch.operators.sequence import DEFAULT_CHUNK_SECONDS, distinct_sequence
from millwatch.operators.thresholds import join_small
from millwatch.session import new_run_dir


def availability_trend(daily: DataFrame) -> DataFrame:
    """The slope of availability over time, per tag with at least two observed days.

    ``daily`` holds ``tag, date, availability_percent, running_us, stopped_us``.
    Every day with observed time weighs the same in a least-squares line.
    """
    observed = daily.where(F.col("running_us") + F.col("stopped_us") > 0)
    return (
        observed.groupBy("tag")
        .agg(
            F.count(F.lit(1)).alias("observed_days"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.regr_slope("availability_percent", F.unix_date("date").cast("double")).alias("points_per_day"),
        )
        .where("observed_days >= 2")
    )


def line_mtbf(per_tag: DataFrame, machines: DataFrame) -> DataFrame:
    """Mean time between failures by site and line, with site subtotals and a total.

    ``per_tag`` holds ``tag, running_seconds, failures``; tags missing from the
    registry are left out.  The total is there even when no tag counts.
    """
    joined = per_tag.join(machines.select("tag", "site", "line"), "tag").select(
        "site", "line", "running_seconds", "failures", F.lit(1).cast("long").alias("counted")
    )
    none = joined.sparkSession.createDataFrame([(None, None, 0.0, 0, 0)], joined.schema)
    rolled = joined.unionByName(none).rollup("site", "line").agg(
        F.sum("counted").alias("machines"),
        F.sum("running_seconds").alias("running_seconds"),
        F.sum("failures").alias("failures"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "line").when(F.col("_gid") == 1, "site").otherwise("total")
    mean = F.when(F.col("failures") > 0, F.col("running_seconds") / F.col("failures"))
    return rolled.where("machines > 0 or _gid = 3").select(
        level.alias("level"), "site", "line", "machines", "running_seconds", "failures", mean.alias("mtbf_seconds")
    )


def gap_threshold_suggestion(readings: DataFrame, chunk_seconds: float = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Twice the 90th percentile of each tag's intervals, and the share of time that it would call blind.

    Intervals lie between distinct times.  They are found once and stored.  Their
    counts by tenths of a second tell which tenth holds the percentile, and only
    intervals of that tenth are told apart: at most 100,000 lengths for a tag.
    """
    spark = readings.sparkSession
    times = readings.select("time", "tag", F.lit(0.0).alias("value"), F.lit("").alias("unit"))
    found = distinct_sequence(times, chunk_seconds).where("prev_us is not null").select("tag", (F.col("us") - F.col("prev_us")).alias("length"))
    folder = new_run_dir(spark, "intervals")
    found.write.parquet(f"{folder}/steps")
    steps = spark.read.schema(found.schema).parquet(f"{folder}/steps").withColumn("_tenth", floor_us("length", MICROS_PER_SECOND // 10))

    whole = Window.partitionBy("tag")
    tenths = steps.groupBy("tag", "_tenth").agg(F.count(F.lit(1)).alias("n"), F.sum("length").alias("us"))
    tenths = tenths.select("tag", "_tenth", "n", F.sum("n").over(whole.orderBy("_tenth")).alias("up_to"), F.sum("n").over(whole).alias("intervals"), F.sum("us").over(whole).alias("total_us"))
    holds = tenths.where("up_to * 10 >= intervals * 9 and (up_to - n) * 10 < intervals * 9").select("tag", "_tenth", (F.col("up_to") - F.col("n")).alias("below"), "intervals", "total_us")
    totals = ["tag", "intervals", "total_us"]
    lengths = join_small(steps, holds, ["tag", "_tenth"], "inner").groupBy(*totals, "below", "length").agg(F.count(F.lit(1)).alias("n"))
    reached = lengths.withColumn("reached", F.col("below") + F.sum("n").over(whole.orderBy("length")))
    p90 = reached.where("reached * 10 >= intervals * 9").groupBy(*totals).agg(F.min("length").alias("p90_us"))
    p90.write.parquet(f"{folder}/p90")
    p90 = spark.read.schema(p90.schema).parquet(f"{folder}/p90")

    blind = F.sum(F.when(F.col("length") > 2 * F.col("p90_us"), F.col("length")).otherwise(0))
    found = join_small(steps, p90, "tag", "inner").groupBy(*totals, "p90_us").agg(blind.alias("blind_us"))
    return found.select(
        "tag",
        "intervals",
        micros_to_seconds("p90_us").alias("p90_seconds"),
        micros_to_seconds(2 * F.col("p90_us")).alias("suggested_gap_seconds"),
        (F.col("blind_us") / F.col("total_us") * 100).alias("blind_percent"),
    )


def late_readings(source: DataFrame, increment: DataFrame) -> DataFrame:
    """Readings of ``increment`` from before the end of ``source`` that ``source`` lacks, per tag.

    Equal rows are compared by their counts, with stored decimals.
    ``overlap_seconds`` is how far behind that end an extraction must begin to
    get them all.
    """
    mark = source.agg(F.max("time")).first()[0]
    behind = increment.where(F.col("time") <= F.lit(mark).cast("timestamp"))
    first = behind.agg(F.min("time")).first()[0]
    stored = source.where(F.col("time") >= F.lit(first).cast("timestamp"))
    sides = behind.select(*READING_COLUMNS, F.lit(1).alias("late")).unionByName(stored.select(*READING_COLUMNS, F.lit(-1).alias("late")))
    missing = sides.groupBy(*READING_COLUMNS).agg(F.sum("late").alias("late")).where("late > 0")
    return missing.groupBy("tag").agg(
        F.sum("late").alias("late_readings"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        micros_to_seconds(F.unix_micros(F.lit(mark).cast("timestamp")) - F.unix_micros(F.min("time"))).alias("overlap_seconds"),
    )


def daily_late_readings(arrivals: DataFrame, late_seconds: float = DEFAULT_THRESHOLDS.gap_seconds) -> DataFrame:
    """How late each tag's readings of each UTC date were stored, next to the date before.

    ``arrivals`` holds ``time, tag, stored_at``.  A reading is late if its machine
    looked blind until it came.
    """
    delay = F.unix_micros("stored_at") - F.unix_micros("time")
    late = micros_to_seconds(delay) > F.lit(float(late_seconds))
    days = arrivals.groupBy("tag", utc_date("time").alias("date")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(late, 1)).alias("late_readings"),
        (micros_to_seconds(F.sum(delay)) / F.count(F.lit(1))).alias("mean_delay_seconds"),
        micros_to_seconds(F.max(delay)).alias("max_delay_seconds"),
    )
    before = F.lag("mean_delay_seconds").over(Window.partitionBy("tag").orderBy("date"))
    return days.withColumn("previous_mean_seconds", before)
