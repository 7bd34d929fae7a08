"""Episodes: runs of consecutive spans of a tag in the same state.

A span's state is ``no_data`` when it is longer than the gap threshold, else
the status of the reading that starts it.  Consecutive spans with equal state
form one episode; zero-length spans between copies or tied readings count.

Episode numbers are a running count of state changes per tag.  The running
count is taken per time chunk and offset by the counts of earlier chunks (a
prefix sum over the small per-chunk table), so no task holds a whole tag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwatch.functions.columns import classify_status, from_epoch_us, micros_to_seconds, span_state
from millwatch.model import DEFAULT_THRESHOLDS, RUNNING, STOPPED, Thresholds
from millwatch.operators.availability import classified_spans
from millwatch.operators.sequence import DEFAULT_CHUNK_SECONDS, link_neighbours
from millwatch.session import new_run_dir


def span_pieces(
    readings: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    chunk_seconds: float = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Spans grouped into pieces, up to two per distinct reading, in order.

    Piece 0 holds the ``n - 1`` zero-length spans between the copies of a
    reading (state: its status); piece 1 the span to the next distinct
    reading.  Each piece carries ``pred``, the state of the piece before it
    in the tag (null for the tag's first piece), and ``_chunk``, the time
    chunk it starts in.
    """
    linked = link_neighbours(readings.select("tag", "time", "value", "unit"), chunk_seconds, carry=("value",), keep_chunk=True)
    # Inside a struct a null tag equals itself, so a plain join can match it.
    linked = linked.withColumn("_k", F.struct(F.col("tag").alias("k")))
    status = classify_status("value", thresholds.running_above_value)
    a_state = F.when(F.col("n") > 1, status)
    b_state = F.when(F.col("next_us").isNotNull(), span_state(F.col("next_us") - F.col("us"), "value", thresholds))
    # The previous distinct reading always spans to this one, so its last
    # piece is its forward span.
    prev_last = F.when(
        F.col("prev_us").isNotNull(), span_state(F.col("us") - F.col("prev_us"), "prev_value", thresholds)
    )
    piece_a = F.struct(
        F.lit(0).alias("slot"),
        a_state.alias("state"),
        prev_last.alias("pred"),
        F.col("us").alias("start_us"),
        F.col("us").alias("end_us"),
        (F.col("n") - 1).alias("spans"),
    )
    piece_b = F.struct(
        F.lit(1).alias("slot"),
        b_state.alias("state"),
        F.coalesce(a_state, prev_last).alias("pred"),
        F.col("us").alias("start_us"),
        F.col("next_us").alias("end_us"),
        F.lit(1).cast("long").alias("spans"),
    )
    pieces = linked.select(
        "tag",
        "_k",
        "_chunk",
        "us",
        "value",
        "unit",
        F.explode(F.filter(F.array(piece_a, piece_b), lambda p: p["state"].isNotNull())).alias("p"),
    )
    return pieces.select("tag", "_k", "_chunk", "us", "value", "unit", "p.*")


def number_runs(pieces: DataFrame, key: str = "tag") -> DataFrame:
    """Add ``episode``: 1 + the number of state changes before each piece.

    Local running counts per ``(_k, _chunk)`` plus the changes of all earlier
    chunks of the key.
    """
    starts = F.when(F.col("pred").isNull() | (F.col("pred") != F.col("state")), 1).otherwise(0)
    flagged = pieces.withColumn("_start", starts)
    w = (
        Window.partitionBy("_k", "_chunk")
        .orderBy("us", "value", "unit", "slot")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = flagged.withColumn("_local", F.sum("_start").over(w))
    per_chunk = flagged.groupBy("_k", "_chunk").agg(F.sum("_start").alias("_chunk_starts"))
    cw = Window.partitionBy("_k").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_chunk.select(
        "_k", "_chunk", F.coalesce(F.sum("_chunk_starts").over(cw), F.lit(0)).alias("_offset")
    )
    joined = local.join(offsets, ["_k", "_chunk"], "inner")
    return joined.withColumn("episode", F.col("_offset") + F.col("_local")).drop("_offset", "_local", "_start")


def state_episodes(
    readings: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    chunk_seconds: float = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """One row per episode: ``tag, episode, state, start_time, end_time, seconds, spans``.

    Episodes are numbered from 1 in time order per tag and tile the tag's
    first to last reading without overlap.
    """
    # The pieces feed two consumers (the running count and the per-chunk
    # totals); storing them in the session's work folder computes them once
    # instead of linking the readings twice.
    path = new_run_dir(readings.sparkSession, "episode-pieces")
    span_pieces(readings, thresholds, chunk_seconds).write.parquet(path)
    pieces = readings.sparkSession.read.parquet(path)
    numbered = number_runs(pieces)
    # An episode has one state, so grouping by it too keeps every buffer
    # fixed-width (hash aggregation).
    folded = numbered.groupBy("tag", "episode", "state").agg(
        F.min("start_us").alias("start_us"),
        F.max("end_us").alias("end_us"),
        F.sum("spans").alias("spans"),
    )
    return folded.select(
        "tag",
        F.col("episode").cast("int").alias("episode"),
        "state",
        from_epoch_us("start_us").alias("start_time"),
        from_epoch_us("end_us").alias("end_time"),
        micros_to_seconds(F.col("end_us") - F.col("start_us")).alias("seconds"),
        F.col("spans").cast("long").alias("spans"),
    )


def closed_stops(episodes: DataFrame) -> DataFrame:
    """Mean time to restore: per tag, the stopped episodes directly preceded
    and followed by a running episode.

    Episode numbers are consecutive, so each episode tells its neighbours its
    state: it is sent to ``episode - 1`` as their successor and to
    ``episode + 1`` as their predecessor, and one hash aggregation per
    ``(tag, episode)`` gathers the three.  No window spans a tag's history.
    """
    code = F.when(F.col("state") == RUNNING, 2).when(F.col("state") == STOPPED, 1).otherwise(0)
    roles = F.array(
        F.struct(F.lit(0).alias("shift"), F.lit("self").alias("role")),
        F.struct(F.lit(1).alias("shift"), F.lit("prev").alias("role")),
        F.struct(F.lit(-1).alias("shift"), F.lit("next").alias("role")),
    )
    sent = episodes.select("tag", "episode", "seconds", code.alias("code"), F.explode(roles).alias("r")).select(
        "tag",
        (F.col("episode") + F.col("r.shift")).alias("episode"),
        "r.role",
        "code",
        "seconds",
    )
    gathered = sent.groupBy("tag", "episode").agg(
        F.max(F.when(F.col("role") == "self", F.col("code"))).alias("self"),
        F.max(F.when(F.col("role") == "prev", F.col("code"))).alias("prev"),
        F.max(F.when(F.col("role") == "next", F.col("code"))).alias("next"),
        F.max(F.when(F.col("role") == "self", F.col("seconds"))).alias("seconds"),
    )
    closed = gathered.where((F.col("self") == 1) & (F.col("prev") == 2) & (F.col("next") == 2))
    return closed.groupBy("tag").agg(
        F.count(F.lit(1)).alias("stops"),
        F.avg("seconds").alias("mean_stop_seconds"),
        F.max("seconds").alias("max_stop_seconds"),
    )


def mtbf(
    readings: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    chunk_seconds: float = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Mean time between failures: ``tag, running_seconds, failures, mtbf_seconds``.

    A failure is a pair of consecutive readings, no more than the gap
    threshold apart, going from above the running threshold to at most it.
    Readings that share a time are ordered by value, so copies and ties
    never form such a pair; only a distinct reading and the next can.
    """
    spans = classified_spans(
        readings,
        thresholds.running_above_value,
        thresholds.gap_seconds,
        chunk_seconds=chunk_seconds,
        carry=("value",),
    )
    r = F.lit(float(thresholds.running_above_value))
    failure = (
        (F.col("value") > r)
        & (F.col("next_value") <= r)
        & (micros_to_seconds("duration_us") <= F.lit(float(thresholds.gap_seconds)))
    )
    totals = spans.groupBy("tag").agg(
        F.sum("n").alias("readings"),
        F.sum("running_us").alias("running_us"),
        F.count(F.when(failure, 1)).alias("failures"),
    )
    running = micros_to_seconds("running_us")
    return totals.where(F.col("readings") >= 2).select(
        "tag",
        running.alias("running_seconds"),
        F.col("failures").cast("long"),
        F.when(F.col("failures") > 0, running / F.col("failures")).alias("mtbf_seconds"),
    )
