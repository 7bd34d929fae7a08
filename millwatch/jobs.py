"""Ready-to-run jobs: each reads the tables of one data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the tables as
``<name>.parquet``: ``sensor_readings`` (the source extract),
``readings_increment`` (the next extraction), ``machines`` (the registry),
``production_counts``, ``reading_arrivals`` and ``status_labels``.  Jobs that store layers write under a fresh folder of the
session's shared work folder (see ``millwatch.session``) and return what they
read back.  The global thresholds are 40.0 (running above) and 30.0 s (gap).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwatch.functions.columns import canonical_tag, canonical_unit, classify_status, utc_date
from millwatch.functions.labels import label_columns, locale_labels
from millwatch.model import DEFAULT_THRESHOLDS, GOLD_COLUMNS
from millwatch.operators import availability as avail
from millwatch.operators import calendar, calibration, curves, episodes, production, quality, reliability, spans, trends, views
from millwatch.operators.enrich import silver as build_silver
from millwatch.operators.thresholds import with_machine_thresholds
from millwatch.plans import machine_runs, pipeline
from millwatch.session import new_run_dir
from millwatch.sources import layers, tables
from millwatch.sources.snapshot import snapshot_before

T = DEFAULT_THRESHOLDS


def _us(text: str) -> int:
    dt = datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    return int(dt.timestamp()) * 1_000_000 + dt.microsecond


# --- gold and its variants -------------------------------------------------


def availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-tag running, stopped and gap seconds and availability."""
    return avail.availability(tables.readings(spark, data_dir), T)


def fleet_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for the whole fleet, weighted by observed time."""
    return avail.fleet_availability(avail.gold_micros(tables.readings(spark, data_dir), T))


def line_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Availability by registry site and line, with site subtotals and a grand total."""
    gm = avail.gold_micros(tables.readings(spark, data_dir), T)
    return avail.line_rollup(gm, tables.machines(spark, data_dir))


def availability_ranking(spark: SparkSession, data_dir: str, top: int = 10, min_observed_seconds: float = 3600.0) -> DataFrame:
    """The ``top`` machines with the lowest availability among those observed
    for at least ``min_observed_seconds``."""
    gold = avail.availability(tables.readings(spark, data_dir), T)
    return views.rank_lowest(gold, top, min_observed_seconds)


def availability_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold rounded for display: percentage to one decimal, whole seconds and minutes."""
    return views.availability_report(avail.availability(tables.readings(spark, data_dir), T))


def canonical_tag_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Availability per sensor with its variant tag spellings merged."""
    r = tables.readings(spark, data_dir)
    r = r.withColumn("canonical_tag", canonical_tag("tag")).where(F.col("canonical_tag") != "")
    return avail.availability(r, T, key="canonical_tag")


def threshold_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Availability with each machine's own thresholds (global ones where missing)."""
    r = with_machine_thresholds(spark, tables.readings(spark, data_dir), tables.machines(spark, data_dir), T)
    sp = avail.classified_spans(
        r,
        F.col("running_threshold"),
        F.col("gap_threshold"),
        extra=("running_threshold", "gap_threshold"),
    )
    totals = sp.groupBy("tag", "running_threshold", "gap_threshold").agg(
        F.sum("n").alias("readings"),
        F.sum("running_us").alias("running_us"),
        F.sum("stopped_us").alias("stopped_us"),
        F.sum("gap_us").alias("gap_us"),
    )
    return avail.gold_columns(totals.where(F.col("readings") >= 2), ["tag"], extra=("running_threshold", "gap_threshold"))


def gap_threshold_sweep(spark: SparkSession, data_dir: str, gap_thresholds=(10.0, 30.0, 60.0, 300.0, 86400.0)) -> DataFrame:
    """Availability of every machine under several gap thresholds."""
    return avail.threshold_sweep(tables.readings(spark, data_dir), gap_thresholds, T.running_above_value)


def daily_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Availability per machine per UTC day, spans cut at midnight."""
    d = calendar.periodic_availability(tables.readings(spark, data_dir), "day", T)
    return d.drop("running_us", "stopped_us")


def hourly_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Availability per machine per UTC hour, spans cut at full hours."""
    h = calendar.periodic_availability(tables.readings(spark, data_dir), "hour", T)
    return h.drop("running_us", "stopped_us")


def weekly_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Availability per machine per ISO week (Monday 00:00 UTC), spans cut at
    week boundaries, for trend reports longer than the daily view."""
    w = calendar.periodic_availability(tables.readings(spark, data_dir), "week", T)
    return w.drop("running_us", "stopped_us")


def availability_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machine-days whose availability fell by more than ten points from the
    machine's previous observed day."""
    daily = calendar.periodic_availability(tables.readings(spark, data_dir), "day", T)
    return calendar.availability_drops(daily, 10.0)


def availability_window(
    spark: SparkSession, data_dir: str, start: str = "2026-05-01T00:00:00", end: str = "2026-06-01T00:00:00"
) -> DataFrame:
    """Availability per machine inside ``[start, end)`` UTC, spans cut at the edges."""
    return calendar.window_availability(tables.readings(spark, data_dir), _us(start), _us(end), T)


def reading_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's forward span split into running, stopped or gap seconds."""
    return spans.reading_spans(tables.readings(spark, data_dir), T)


# --- episodes and gaps -----------------------------------------------------


def state_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contiguous running, stopped or no_data episodes per machine."""
    return episodes.state_episodes(tables.readings(spark, data_dir), T)


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every collection gap longer than the gap threshold."""
    return spans.outage_episodes(tables.readings(spark, data_dir), T.gap_seconds)


def longest_gaps(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` longest collection gaps of the fleet."""
    return spans.longest_gaps(spans.outage_episodes(tables.readings(spark, data_dir), T.gap_seconds), top)


def mtbf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean time between failures per machine."""
    return episodes.mtbf(tables.readings(spark, data_dir), T)


def mttr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean time to restore: observed stops between two running episodes."""
    return episodes.closed_stops(episodes.state_episodes(tables.readings(spark, data_dir), T))


# --- dashboard reads ---------------------------------------------------------


def time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """All readings with status, oldest first."""
    return views.time_series(tables.readings(spark, data_dir), T)


def latest_readings(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """The newest ``limit`` readings over all tags, with status and gap flag."""
    return views.latest_readings(tables.readings(spark, data_dir), limit, T)


def current_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single newest reading over all tags with its status."""
    return views.current_status(tables.readings(spark, data_dir), T)


def minute_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean value per UTC minute over all tags and units."""
    return views.minute_average(tables.source(spark, data_dir))


def per_tag_minute_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean value per tag and UTC minute, with the number of readings."""
    return views.minute_average(tables.source(spark, data_dir), key="tag")


def per_tag_latest_readings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The newest ``k`` readings of every machine with status and gap flag."""
    return views.top_per_tag(tables.readings(spark, data_dir), k, T)


def machine_current_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per machine: newest reading, status, and seconds behind the fleet."""
    return views.machine_current_status(tables.readings(spark, data_dir), T)


def status_label(spark: SparkSession, data_dir: str, locale: str = "en") -> DataFrame:
    """Each reading's status with its display label and icon for ``locale``."""
    r = tables.readings(spark, data_dir)
    mapping = locale_labels(tables.status_labels(spark, data_dir), locale)
    status = classify_status("value", T.running_above_value)
    label, icon = label_columns(status, mapping)
    return r.select("tag", "time", status.alias("status"), label.alias("label"), icon.alias("icon"))


def status_overview(spark: SparkSession, data_dir: str, locale: str = "en") -> DataFrame:
    """Per machine: availability figures next to its newest reading, status and label."""
    spans = avail.classified_spans(tables.readings(spark, data_dir), T.running_above_value, T.gap_seconds)
    gold = avail.gold_columns(avail.state_totals(spans).where("readings >= 2"))
    newest = spans.where("next_us is null").select("tag", "time", "value", "unit")
    mapping = locale_labels(tables.status_labels(spark, data_dir), locale)
    status = classify_status("value", T.running_above_value)
    label, _ = label_columns(status, mapping, fallback_label=None, fallback_icon=None)
    return gold.join(newest, "tag", "inner").select(
        *GOLD_COLUMNS, "time", "value", "unit", status.alias("status"), label.alias("label")
    )


# --- data quality -----------------------------------------------------------


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings stored more than once as identical rows."""
    return quality.duplicate_readings(tables.source(spark, data_dir))


def tied_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag and time pairs carrying more than one distinct reading."""
    return quality.tied_timestamps(tables.source(spark, data_dir))


def distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings with exact copies collapsed to one."""
    return quality.distinct_readings(tables.source(spark, data_dir))


def reading_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings split into accepted and quarantined (blank tag or unit) rows,
    written apart and read back together."""
    flagged = quality.quarantine_flags(tables.readings(spark, data_dir))
    out = new_run_dir(spark, "quarantine")
    flagged.write.partitionBy("quarantined").parquet(out)
    schema = "time timestamp, tag string, value double, unit string, reason string, quarantined boolean"
    back = spark.read.schema(schema).parquet(out)
    return back.select("time", "tag", "value", "unit", "quarantined", "reason")


def unit_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unit spelling of machines that report more than one."""
    return quality.unit_changes(tables.readings(spark, data_dir))


def tag_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag spellings that name the same sensor."""
    return quality.tag_variants(tables.readings(spark, data_dir))


def orphan_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting tags with no registry entry of exactly the same text."""
    return quality.orphan_tags(tables.readings(spark, data_dir), tables.machines(spark, data_dir))


def silent_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered machines silent for more than a day, or never heard from."""
    return quality.silent_machines(tables.readings(spark, data_dir), tables.machines(spark, data_dir))


def unit_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose unit differs from the registered unit."""
    return quality.unit_mismatch(tables.readings(spark, data_dir), tables.machines(spark, data_dir))


# --- calibration ------------------------------------------------------------


def tag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-tag counts, time range, value range and mean, and units."""
    return calibration.tag_profile(tables.source(spark, data_dir))


def interval_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate per-tag percentiles of the time between readings."""
    return calibration.interval_quantiles(tables.readings(spark, data_dir))


def value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate per-tag percentiles of reading values."""
    return calibration.value_quantiles(tables.readings(spark, data_dir))


def active_tags_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and approximate distinct reporting tags per UTC day."""
    return calibration.active_tags_per_day(tables.readings(spark, data_dir))


def running_threshold_learning(spark: SparkSession, data_dir: str) -> DataFrame:
    """A running threshold per machine from a two-group split of its values."""
    return calibration.learn_running_threshold(spark, tables.source(spark, data_dir), new_run_dir(spark, "threshold"))


# --- layers and runs --------------------------------------------------------


def full_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole batch run; returns the stored gold."""
    return pipeline.run_pipeline(spark, tables.source(spark, data_dir), new_run_dir(spark, "run"), T).gold


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of bronze, silver and gold after a full run."""
    result = pipeline.run_pipeline(spark, tables.source(spark, data_dir), new_run_dir(spark, "run"), T)
    return pipeline.layer_counts(spark, result)


def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the source into date-partitioned bronze; returns bronze read back."""
    paths = pipeline.LayerPaths(new_run_dir(spark, "bronze"))
    pipeline.write_bronze(tables.source(spark, data_dir), paths.bronze)
    return layers.read_bronze(spark, paths.bronze)


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze, then silver from bronze; returns silver read back."""
    paths = pipeline.LayerPaths(new_run_dir(spark, "silver"))
    pipeline.write_bronze(tables.source(spark, data_dir), paths.bronze)
    pipeline.write_silver(spark, paths.bronze, paths.silver, T)
    return layers.read_silver(spark, paths.silver)


def gold_layer_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store gold as a snapshot table and return the table read back."""
    gold_dir = new_run_dir(spark, "gold")
    layers.write_snapshot(spark, avail.availability(tables.readings(spark, data_dir), T), gold_dir)
    return layers.read_gold(spark, gold_dir)


def machine_threshold_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver with each machine's own thresholds, written by date and read back."""
    r = with_machine_thresholds(spark, tables.readings(spark, data_dir), tables.machines(spark, data_dir), T)
    s = build_silver(
        r,
        T,
        running_above=F.col("running_threshold"),
        gap_seconds=F.col("gap_threshold"),
        extra=("running_threshold", "gap_threshold"),
    )
    out = new_run_dir(spark, "silver-thresholds")
    layers.write_by_date(s, out, like=r.select(utc_date("time").alias("date")))
    return layers.read_silver(spark, out)


def cleaned_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole run over dirty readings: unusable rows apart, tag spellings joined, copies
    dropped, availability with each machine's own thresholds; returns the stored gold."""
    root = new_run_dir(spark, "cleaned-run")
    return machine_runs.cleaned_run(spark, tables.source(spark, data_dir), tables.machines(spark, data_dir), root, T).gold


def recalibration_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn both thresholds of every machine from bronze, rebuild silver and gold with
    them, and show how each availability changes."""
    root = new_run_dir(spark, "recalibration")
    pipeline.write_bronze(tables.source(spark, data_dir), pipeline.LayerPaths(root).bronze)
    return machine_runs.recalibrate(spark, root, f"{root}/work", T)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, bronze and silver row counts after a build, and whether they match."""
    paths = pipeline.LayerPaths(new_run_dir(spark, "reconcile"))
    pipeline.write_bronze(tables.source(spark, data_dir), paths.bronze)
    pipeline.write_silver(spark, paths.bronze, paths.silver, T)
    return quality.layer_reconciliation(
        layers.read_bronze(spark, paths.bronze), layers.read_silver(spark, paths.silver)
    )


def source_snapshot_scan(spark: SparkSession, data_dir: str, cutoff: str = "2026-06-15T00:00:00") -> DataFrame:
    """Every source reading taken before ``cutoff`` (UTC), each exactly once."""
    return snapshot_before(tables.source(spark, data_dir), _us(cutoff))


# --- planning ---------------------------------------------------------------


def availability_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each machine's daily availability rises or falls, in points per day."""
    return trends.availability_trend(calendar.periodic_availability(tables.readings(spark, data_dir), "day", T))


def line_mtbf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean time between failures by site and production line."""
    return trends.line_mtbf(episodes.mtbf(tables.readings(spark, data_dir), T), tables.machines(spark, data_dir))


def gap_threshold_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """A gap threshold per machine from its own reading intervals."""
    return trends.gap_threshold_suggestion(tables.readings(spark, data_dir))


def late_readings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that an extraction starting at the end of the last one would lose."""
    return trends.late_readings(tables.source(spark, data_dir), tables.source(spark, data_dir, "readings_increment"))


def unit_normalized_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All readings with one spelling for each metric's unit beside the stored one."""
    return tables.readings(spark, data_dir).withColumn("canonical_unit", canonical_unit())


def equipment_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Availability, performance, quality and their product per machine and shift."""
    return production.equipment_effectiveness(tables.readings(spark, data_dir), tables.production_counts(spark, data_dir), T)


def line_standstills(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each production line stood still: a machine stopped and none running."""
    return production.line_standstills(tables.readings(spark, data_dir), tables.machines(spark, data_dir), T)


def daily_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late each machine's readings were stored, day by day."""
    return trends.daily_late_readings(tables.reading_arrivals(spark, data_dir), T.gap_seconds)


def running_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each machine is to keep running for a given time."""
    return reliability.running_survival(reliability.running_runs(tables.readings(spark, data_dir), T))


def stop_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which machines of a line stop within a quarter of an hour after another one, against chance."""
    return reliability.stop_followers(tables.readings(spark, data_dir), tables.machines(spark, data_dir))


# --- long series ------------------------------------------------------------


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each machine's whole history for a chart 1000 columns wide, every peak kept."""
    return curves.chart_series(tables.readings(spark, data_dir))


#: Date ranges of the percentile report, both ends included.
REPORT_RANGES = [("2026-04-01", "2026-04-30"), ("2026-05-01", "2026-05-31"), ("2026-06-01", "2026-06-30"), ("2026-04-15", "2026-06-14")]


def date_range_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles of each machine's values by month and over a longer range, from stored daily summaries."""
    folder = new_run_dir(spark, "daily-summaries")
    curves.daily_summaries(tables.readings(spark, data_dir)).write.partitionBy("date").parquet(folder)
    stored = spark.read.schema("tag string, readings long, sketch binary, date date").parquet(folder)
    return curves.range_percentiles(stored, REPORT_RANGES, {"p05": 0.05, "p50": 0.5, "p95": 0.95})


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each sensor's values moved to another level, and how clearly."""
    return curves.level_shifts(tables.readings(spark, data_dir))


def similar_machine_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every machine-day, another one with the most similar hours of operation."""
    folder = new_run_dir(spark, "machine-days")
    curves.machine_days(tables.readings(spark, data_dir), T).write.parquet(f"{folder}/days")
    return curves.similar_days(spark.read.parquet(f"{folder}/days"), folder)
