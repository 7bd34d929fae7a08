"""Running, stopped and blind time per machine, and the availability figure.

A reading's status holds until the same tag's next reading.  That forward
span is blind time (gap) when it is longer than the gap threshold, whatever
the status; otherwise it counts as running or stopped by the status of the
reading that starts it.  Availability leaves blind time out:
``running / (running + stopped) * 100``, or 0.0 when nothing was observed.
A tag's last reading starts no span, so a tag needs two readings for a row.

Totals are summed in whole microseconds and divided once at the end, which
keeps them exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwatch.functions.columns import availability_percent, classify_status, col, micros_to_seconds
from millwatch.model import DEFAULT_THRESHOLDS, RUNNING, STOPPED, Thresholds
from millwatch.operators.sequence import DEFAULT_CHUNK_SECONDS, link_neighbours


def _lit(x: float | Column) -> Column:
    return x if isinstance(x, Column) else F.lit(float(x))


def classified_spans(
    readings: DataFrame,
    running_above: float | Column = DEFAULT_THRESHOLDS.running_above_value,
    gap_seconds: float | Column = DEFAULT_THRESHOLDS.gap_seconds,
    key: str = "tag",
    status: str | None = None,
    chunk_seconds: float = DEFAULT_CHUNK_SECONDS,
    extra: tuple[str, ...] = (),
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Distinct readings with their forward span split three ways.

    Output: ``key, time, value, unit, n, us, prev_us, next_us, duration_us,
    status, running_us, stopped_us, gap_us`` (plus ``extra`` columns, which
    must be constant per tag, e.g. per-machine thresholds).  ``n`` copies of
    a reading stand for ``n - 1`` zero-length spans and the span to the next
    distinct reading (``duration_us``, null on the tag's last reading).

    ``status`` names a stored status column to use instead of classifying
    ``value`` (gold reads status as stored in silver).  Columns named in
    ``carry`` are copied from the neighbouring readings as ``prev_<c>`` and
    ``next_<c>``.
    """
    cols = [key, "time", "value", "unit"] + ([status] if status else []) + list(extra)
    seq = link_neighbours(readings.select(*cols), chunk_seconds, key, carry)
    duration = F.col("next_us") - F.col("us")
    st = F.col(status) if status else classify_status("value", running_above)
    is_gap = micros_to_seconds(duration) > _lit(gap_seconds)
    zero = F.lit(0).cast("long")
    out = seq.withColumn("duration_us", duration)
    if status:
        out = out.withColumn("_status", st).drop(status).withColumnRenamed("_status", "status")
    else:
        out = out.withColumn("status", st)
    return (
        out.withColumn("gap_us", F.when(is_gap, F.col("duration_us")).otherwise(zero))
        .withColumn(
            "running_us",
            F.when(~is_gap & (F.col("status") == RUNNING), F.col("duration_us")).otherwise(zero),
        )
        .withColumn(
            "stopped_us",
            F.when(~is_gap & (F.col("status") == STOPPED), F.col("duration_us")).otherwise(zero),
        )
    )


def state_totals(spans: DataFrame, keys: list[str] | tuple[str, ...] = ("tag",)) -> DataFrame:
    """Per key: ``readings`` (copies counted) and running, stopped and gap micros."""
    return spans.groupBy(*keys).agg(
        F.sum("n").alias("readings"),
        F.sum("running_us").alias("running_us"),
        F.sum("stopped_us").alias("stopped_us"),
        F.sum("gap_us").alias("gap_us"),
    )


def gold_columns(totals: DataFrame, keys: list[str] | tuple[str, ...] = ("tag",), extra=()) -> DataFrame:
    """Micro totals to the gold figures (seconds and the percentage)."""
    running = micros_to_seconds(F.coalesce("running_us", F.lit(0)))
    stopped = micros_to_seconds(F.coalesce("stopped_us", F.lit(0)))
    gap = micros_to_seconds(F.coalesce("gap_us", F.lit(0)))
    return totals.select(
        *[col(k) for k in keys],
        running.alias("running_seconds"),
        stopped.alias("stopped_seconds"),
        gap.alias("gap_seconds"),
        availability_percent(running, stopped).alias("availability_percent"),
        *[col(e) for e in extra],
    )


def availability(
    readings: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    key: str = "tag",
    status: str | None = None,
    chunk_seconds: float = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Gold: one row per tag with at least two readings.

    Columns ``tag, running_seconds, stopped_seconds, gap_seconds,
    availability_percent``.  Pass ``status="status"`` to take the status as
    stored (silver) rather than classify ``value`` again; the gap threshold
    always applies to forward spans, never to a stored gap flag.
    """
    spans = classified_spans(
        readings, thresholds.running_above_value, thresholds.gap_seconds, key, status, chunk_seconds
    )
    totals = state_totals(spans, [key]).where(F.col("readings") >= 2)
    return gold_columns(totals, [key])


def fleet_availability(gold_micros: DataFrame) -> DataFrame:
    """One row for the whole fleet from per-tag micro totals (tags with two or
    more readings): machines, the three totals and the time-weighted figure."""
    agg = gold_micros.agg(
        F.count(F.lit(1)).alias("machines"),
        F.sum("running_us").alias("running_us"),
        F.sum("stopped_us").alias("stopped_us"),
        F.sum("gap_us").alias("gap_us"),
    )
    return gold_columns(agg, ["machines"])


def gold_micros(
    readings: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    key: str = "tag",
    chunk_seconds: float = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Per-tag micro totals of tags with two or more readings."""
    spans = classified_spans(readings, thresholds.running_above_value, thresholds.gap_seconds, key, None, chunk_seconds)
    return state_totals(spans, [key]).where(F.col("readings") >= 2)


def line_rollup(gold_micros_df: DataFrame, machines: DataFrame) -> DataFrame:
    """Availability by site and line, with site subtotals and a grand total.

    Per-tag totals join the registry on exactly equal tag (the registry has
    one row per tag); ``rollup`` then yields the three levels in one
    aggregation.
    """
    reg = machines.select("tag", "site", "line")
    sums = ["running_us", "stopped_us", "gap_us"]
    joined = gold_micros_df.join(reg, "tag", "inner").select("site", "line", *sums, F.lit(1).alias("counted"))
    # A row that counts nothing, so that there is a total without any machine.
    none = joined.sparkSession.range(1).select(*[F.lit(None).cast("string").alias(c) for c in ("site", "line")], *[F.lit(0).cast("long").alias(c) for c in sums], F.lit(0).alias("counted"))
    rolled = joined.unionByName(none).rollup("site", "line").agg(
        F.sum("counted").alias("machines"),
        F.sum("running_us").alias("running_us"),
        F.sum("stopped_us").alias("stopped_us"),
        F.sum("gap_us").alias("gap_us"),
        F.grouping_id().alias("_gid"),
    ).where("machines > 0 or _gid = 3")
    level = F.when(F.col("_gid") == 0, "line").when(F.col("_gid") == 1, "site").otherwise("total")
    return gold_columns(rolled.withColumn("level", level), ["level", "site", "line", "machines"])


def threshold_sweep(
    readings: DataFrame,
    gap_thresholds=(10.0, 30.0, 60.0, 300.0, 86400.0),
    running_above: float = DEFAULT_THRESHOLDS.running_above_value,
    chunk_seconds: float = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Gold under each gap threshold, with a ``gap_threshold`` column.

    The spans are computed once; each is then classified under every
    threshold (a constant list, expanded per span) and summed per tag and
    threshold.
    """
    spans = classified_spans(readings, running_above, 0.0, chunk_seconds=chunk_seconds)
    g = F.explode(F.array(*[F.lit(float(x)) for x in gap_thresholds])).alias("gap_threshold")
    per = spans.select("tag", "n", "duration_us", "status", g)
    is_gap = micros_to_seconds("duration_us") > F.col("gap_threshold")
    zero = F.lit(0).cast("long")
    dur = F.col("duration_us")
    totals = per.groupBy("tag", "gap_threshold").agg(
        F.sum("n").alias("readings"),
        F.sum(F.when(~is_gap & (F.col("status") == RUNNING), dur).otherwise(zero)).alias("running_us"),
        F.sum(F.when(~is_gap & (F.col("status") == STOPPED), dur).otherwise(zero)).alias("stopped_us"),
        F.sum(F.when(is_gap, dur).otherwise(zero)).alias("gap_us"),
    )
    return gold_columns(totals.where(F.col("readings") >= 2), ["tag"], extra=("gap_threshold",))
