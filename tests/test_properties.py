"""Properties over random small inputs, each checked against a plain
whole-series computation in DuckDB: the chunk width, the input order and the
partition count never change a result, and the laws of the layers hold."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millwatch import sql_statements
from millwatch.model import SOURCE_SCHEMA, Thresholds
from millwatch.operators.availability import availability
from millwatch.operators.enrich import silver
from millwatch.operators.episodes import state_episodes
from millwatch.sources.tables import normalize_readings
from tests.oracle import diff, norm
from tests.util import readings

T = Thresholds(40.0, 30.0)
BASE = dt.datetime(2026, 6, 8, 23, 59, 0)

reading = st.tuples(
    st.sampled_from(["a", "b", "B ", ""]),
    st.integers(min_value=0, max_value=400_000_000),  # microseconds after BASE, crosses midnight
    st.sampled_from([Decimal("25"), Decimal("40"), Decimal("40.001"), Decimal("55"), Decimal("-999")]),
    st.sampled_from(["C", "°C"]),
)
tables = st.lists(reading, min_size=0, max_size=40).flatmap(
    # Repeat some rows exactly, as double inserts do.
    lambda rows: st.lists(st.sampled_from(rows), max_size=5).map(lambda extra: rows + extra) if rows else st.just(rows)
)


def to_source(spark, rows, parts=3):
    data = [(BASE + dt.timedelta(microseconds=us), tag, v, u) for tag, us, v, u in rows]
    return spark.createDataFrame(data, SOURCE_SCHEMA).repartition(parts)


def sql_rows(rows, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute("CREATE TABLE sensor_readings (time TIMESTAMPTZ, tag VARCHAR, value DECIMAL(38,18), unit VARCHAR)")
    if rows:
        con.executemany(
            "INSERT INTO sensor_readings VALUES (?, ?, ?, ?)",
            [((BASE + dt.timedelta(microseconds=us)).replace(tzinfo=dt.timezone.utc), t, v, u) for t, us, v, u in rows],
        )
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(tables, st.sampled_from([1.0, 7.0, 3600.0, 10**7]))
def test_availability_any_chunk_width(spark, rows, chunk):
    r = normalize_readings(to_source(spark, rows))
    got = spark_rows(availability(r, T, chunk_seconds=chunk))
    assert diff(got, sql_rows(rows, sql_statements.AVAILABILITY)) is None


@SETTINGS
@given(tables, st.sampled_from([1.0, 60.0, 3600.0]))
def test_silver_any_chunk_width(spark, rows, chunk):
    r = normalize_readings(to_source(spark, rows, parts=2))
    s = silver(r, T, chunk_seconds=chunk)
    got = spark_rows(s)
    assert diff(got, sql_rows(rows, sql_statements.SILVER)) is None
    # Laws: as many rows as bronze; per tag the intervals add up to last - first.
    assert s.count() == len(rows)
    per_tag = s.groupBy("tag").agg(
        F.sum("interval_seconds").alias("iv"),
        ((F.max(F.unix_micros("time")) - F.min(F.unix_micros("time"))) / 1e6).alias("span"),
    )
    for row in per_tag.collect():
        assert abs((row["iv"] or 0.0) - row["span"]) < 1e-6


@SETTINGS
@given(tables, st.sampled_from([1.0, 3600.0]))
def test_episodes_any_chunk_width(spark, rows, chunk):
    r = normalize_readings(to_source(spark, rows))
    got = spark_rows(state_episodes(r, T, chunk_seconds=chunk))
    assert diff(got, sql_rows(rows, sql_statements.STATE_EPISODES)) is None


@SETTINGS
@given(tables)
def test_gold_laws(spark, rows):
    r = normalize_readings(to_source(spark, rows, parts=5))
    for g in availability(r, T).collect():
        assert 0.0 <= g["availability_percent"] <= 100.0
    totals = {
        row["tag"]: row
        for row in availability(r, T)
        .join(r.groupBy("tag").agg(((F.max(F.unix_micros("time")) - F.min(F.unix_micros("time"))) / 1e6).alias("span")), "tag")
        .collect()
    }
    for row in totals.values():
        assert abs(row["running_seconds"] + row["stopped_seconds"] + row["gap_seconds"] - row["span"]) < 1e-6


@SETTINGS
@given(tables)
def test_hot_chunks_are_cut_finer(spark, rows):
    # With a limit of three readings per chunk nearly every chunk is hot and
    # cut finer; results must not change.
    from millwatch.operators import sequence

    old = sequence.MAX_ROWS_PER_CHUNK
    sequence.MAX_ROWS_PER_CHUNK = 3
    try:
        r = normalize_readings(to_source(spark, rows))
        assert diff(spark_rows(availability(r, T)), sql_rows(rows, sql_statements.AVAILABILITY)) is None
        assert diff(spark_rows(silver(r, T)), sql_rows(rows, sql_statements.SILVER)) is None
        assert diff(spark_rows(state_episodes(r, T)), sql_rows(rows, sql_statements.STATE_EPISODES)) is None
    finally:
        sequence.MAX_ROWS_PER_CHUNK = old


def test_more_readings_are_shared_by_more_tasks(spark, monkeypatch):
    from millwatch.operators import sequence

    monkeypatch.setattr(sequence, "READINGS_PER_TASK", 1)
    linked = sequence.link_neighbours(readings(spark, " ".join(f"{7200 * i}:55" for i in range(40))))
    plan = linked._jdf.queryExecution().executedPlan().toString()
    assert any("Exchange hashpartitioning(tag" in line and "_chunk" in line and ", 40)" in line for line in plan.splitlines())
    assert [r.us - r.prev_us for r in linked.collect() if r.prev_us is not None] == [7_200_000_000] * 39
