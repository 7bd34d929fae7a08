"""Neighbouring readings of a tag, computed without sending a tag to one task.

Every rule of the domain looks at a reading and the previous or next reading
of the same tag, in the order ``time, value, unit``.  The plain way is one
window partitioned by ``tag``, but then a tag's whole history is sorted by a
single task, and one tag may carry a large share of all rows.

Here the series is cut into chunks of fixed time width per tag.  The rows are
dealt out by ``(tag, chunk)`` once; exact copies are folded into one row with
a count ``n`` and neighbours are found inside each chunk, which bounds the
rows a task must sort by the chunk width.  Only the first and last row of
each chunk then go through a window over the whole tag.

A chunk that holds more than ``MAX_ROWS_PER_CHUNK`` readings (found by a
counting pass over the time column, aggregated on the map side) is cut into
finer chunks of its own width, so no single tag-hour can overload a task.
The same pass counts all readings, and the more there are, the more tasks share
them: what a task holds in memory does not grow with the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwatch.functions.columns import MICROS_PER_SECOND, epoch_us, floor_us

# Width of the time chunks that bound one window task.  At a 2 s sampling
# rate an hour holds 1,800 readings of a tag, two of which link the hour to
# its neighbours.
DEFAULT_CHUNK_SECONDS = 3600

# A chunk holding more readings than this is cut into finer chunks, so even a
# flood of distinct readings in one tag and hour spreads over several tasks.
MAX_ROWS_PER_CHUNK = 2_000_000

# Readings dealt to one task on average, each taking about half a kilobyte of its
# memory while copies are folded and neighbours looked up.
READINGS_PER_TASK = 500_000

# Hot chunks are listed on the driver and broadcast when there are at most
# this many (a few dozen bytes each); beyond it they join through a shuffle.
MAX_LISTED_HOT_CHUNKS = 100_000

ORDER_TAIL = ("value", "unit")


def link_neighbours(
    readings: DataFrame,
    chunk_seconds: float = DEFAULT_CHUNK_SECONDS,
    key: str = "tag",
    carry: tuple[str, ...] = (),
    keep_chunk: bool = False,
    max_rows_per_chunk: int | None = None,
) -> DataFrame:
    """Distinct rows of ``readings``, each linked to its neighbours.

    Adds ``n`` (identical rows folded into this one), ``us`` (the row's time
    in epoch microseconds) and ``prev_us`` and ``next_us``, the times of the
    previous and next distinct row of the same ``key`` in the order ``time,
    value, unit``, null at either end of the series.  Each column named in
    ``carry`` is copied from the neighbours as well, as ``prev_<c>`` and
    ``next_<c>``.  With ``keep_chunk`` the chunk id stays as ``_chunk``.

    A row with ``n`` copies stands for ``n`` consecutive readings: ``n - 1``
    spans of zero length between the copies, then one span from the last copy
    to the next distinct row.

    One hash exchange on ``(key, chunk)`` carries the rows; copies are folded
    and neighbours looked up behind it.  Only the first and last row of each
    chunk travel again, to meet those of the adjacent chunks.

    ``max_rows_per_chunk`` (default ``MAX_ROWS_PER_CHUNK``; 0 turns it off)
    bounds the readings of one chunk: busier chunks are cut finer.
    """
    chunk_us = max(1, int(chunk_seconds * MICROS_PER_SECOND))
    limit = MAX_ROWS_PER_CHUNK if max_rows_per_chunk is None else max_rows_per_chunk
    hot, total = _hot_chunks(readings.sparkSession, readings, key, chunk_us, limit) if limit > 0 else (None, 0)
    dealt = deal_out(_chunked(readings, key, chunk_us, hot), total, key, "_chunk")
    folded = dealt.groupBy("_chunk", *readings.columns).agg(F.count(F.lit(1)).alias("n"))

    within = Window.partitionBy(key, "_chunk").orderBy("us", *ORDER_TAIL)
    linked = folded.withColumn("us", epoch_us("time"))
    neighbours = [(f"{side}_{c}", c, step) for c in ("us", *carry) for side, step in (("prev", F.lag), ("next", F.lead))]
    linked = linked.select("*", *[step(c).over(within).alias(name) for name, c, step in neighbours])

    # Rows at a chunk's edge find the missing neighbour among the edge rows of
    # the whole series: at most two for each chunk.
    first, last = F.col("prev_us").isNull(), F.col("next_us").isNull()
    across = Window.partitionBy(key).orderBy("_chunk", ~first)
    kept = [*readings.columns, "n", "us"] + (["_chunk"] if keep_chunk else [])
    edges = linked.where(first | last).select(
        *kept,
        *[
            F.when(first if step is F.lag else last, step(c).over(across)).otherwise(F.col(name)).alias(name)
            for name, c, step in neighbours
        ],
    )
    return linked.where(~first & ~last).select(*kept, *[name for name, _, _ in neighbours]).unionByName(edges)


def deal_out(rows: DataFrame, total: int, *keys: str) -> DataFrame:
    """``rows`` (``total`` in number) dealt out by ``keys``, about ``READINGS_PER_TASK`` to a task at most.

    Few rows are left to Spark, which may merge small partitions.
    """
    tasks = -(-total // READINGS_PER_TASK)
    if tasks <= 1:
        return rows.repartition(*keys)
    return rows.repartition(max(tasks, rows.sparkSession.sparkContext.defaultParallelism), *keys)


def _chunked(rows: DataFrame, key: str, chunk_us: int, hot: tuple | None) -> DataFrame:
    """Add the time chunk ``_chunk``: the epoch micros of the chunk's start.

    A null time falls in a chunk of its own.  Rows of a hot chunk (listed in
    ``hot`` with a finer ``_width``) fall in finer chunks; as ids are start
    times, chunks of both widths order correctly.
    """
    us = epoch_us("time")
    coarse = F.coalesce(floor_us(us, chunk_us), F.lit(-(2**63)))
    if hot is None:
        return rows.withColumn("_chunk", coarse)
    table, listed = hot
    right = table.select(F.col(key).alias("_hkey"), F.col("_chunk").alias("_hchunk"), "_width")
    joined = rows.join(
        F.broadcast(right) if listed else right,
        rows[key].eqNullSafe(F.col("_hkey")) & (coarse == F.col("_hchunk")),
        "left",
    )
    fine = coarse + F.floor((us - coarse) / F.col("_width")).cast("long") * F.col("_width")
    return joined.select(*rows.columns, F.when(F.col("_width").isNull(), coarse).otherwise(fine).alias("_chunk"))


def _hot_chunks(spark, readings: DataFrame, key: str, chunk_us: int, max_rows: int) -> tuple[tuple | None, int]:
    """``key, _chunk, _width`` for the chunks holding more than ``max_rows``
    readings, each with a finer width that splits it into pieces of about
    ``max_rows``, as ``(table, listed)``, or None when there is none (the usual
    case); and the number of all readings.

    The count per chunk reads only ``key`` and ``time`` and aggregates on
    the map side.  At most ``total rows / max_rows`` chunks can be hot; a
    list up to ``MAX_LISTED_HOT_CHUNKS`` is brought to the driver and
    broadcast, a longer one stays distributed.
    """
    counts = (
        readings.select(key, floor_us(epoch_us("time"), chunk_us).alias("_chunk"))
        .groupBy(key, "_chunk")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    # In double: chunk width times row limit can exceed the long range.
    share = F.lit(float(max_rows)) / F.col("_rows").cast("double")
    width = F.greatest(F.lit(1).cast("long"), F.floor(F.lit(float(chunk_us)) * share).cast("long"))
    hot = F.when(F.col("_rows") > F.lit(max_rows), F.struct(key, "_chunk", width.alias("_width")))
    # One row for each hot chunk, and one for all others together.
    summed = counts.groupBy(hot.alias("hot")).agg(F.sum("_rows").alias("_rows"))
    found = summed.limit(MAX_LISTED_HOT_CHUNKS + 2).collect()
    listed = [row["hot"] for row in found if row["hot"] is not None]
    table = summed.where("hot is not null").select("hot.*")
    if len(listed) > MAX_LISTED_HOT_CHUNKS:
        return (table, False), readings.count()
    total = sum(row["_rows"] for row in found)
    return ((spark.createDataFrame(listed, table.schema), True) if listed else None), total


def distinct_sequence(
    readings: DataFrame,
    chunk_seconds: float = DEFAULT_CHUNK_SECONDS,
    key: str = "tag",
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Distinct readings ``(key, time, value, unit, n)`` linked to their neighbours."""
    return link_neighbours(readings.select(key, "time", "value", "unit"), chunk_seconds, key, carry)


def edge_reading(
    readings: DataFrame, key: str | list[str] = "tag", last: bool = True, max_broadcast_rows: int = 2_000_000
) -> DataFrame:
    """Each key's last (or first) reading in the order ``time, value, unit``:
    ``*key, time, value, unit``.

    Two hash aggregations instead of a sort: the largest (smallest) time per
    key, then, among the few rows at that time, the largest (smallest) value
    and unit.  The per-key times are broadcast to filter the scan when their
    row count, checked first, is under ``max_broadcast_rows``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    us = epoch_us("time")
    extreme = F.max(us) if last else F.min(us)
    tops = readings.groupBy(*keys).agg(extreme.alias("_edge_us"))
    tops = tops.select(*[F.col(k).alias(f"_edge_{k}") for k in keys], "_edge_us")
    small = tops.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows
    right = F.broadcast(tops) if small else tops
    cond = epoch_us(readings["time"]) == right["_edge_us"]
    for k in keys:
        cond = cond & readings[k].eqNullSafe(right[f"_edge_{k}"])
    at_edge = readings.join(right, cond, "left_semi")
    order = F.struct("time", "value", "unit")
    pick = F.max(order) if last else F.min(order)
    return at_edge.groupBy(*keys).agg(pick.alias("_r")).select(*keys, "_r.time", "_r.value", "_r.unit")
