"""Silver: each reading with the interval since the previous one, a gap flag
and a running or stopped status.

Silver keeps every reading, copies included.  The interval is measured in
the order ``time, value, unit`` per tag, so a copy or a reading that shares
its time with an earlier one gets 0; a tag's first reading gets null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwatch.functions.columns import classify_status, flag_gap, micros_to_seconds, utc_date
from millwatch.model import DEFAULT_THRESHOLDS, Thresholds
from millwatch.operators.sequence import DEFAULT_CHUNK_SECONDS, link_neighbours

# Copies of one reading are emitted in blocks of at most this many rows, so
# no single array built while expanding a heavily repeated reading is large.
EXPAND_BLOCK = 4096


def expand_copies(df: DataFrame, n: str = "n") -> DataFrame:
    """One row per copy: adds ``copy`` (1-based) to a row that stands for ``n``.

    Blocks of ``EXPAND_BLOCK`` copies are generated first, then the copies in
    each block, so the arrays stay small however large ``n`` is.
    """
    blocks = df.withColumn(
        "_block", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col(n) - 1) / EXPAND_BLOCK).cast("long")))
    )
    size = F.least(F.lit(EXPAND_BLOCK).cast("long"), F.col(n) - F.col("_block") * EXPAND_BLOCK)
    return blocks.withColumn("_k", F.explode(F.sequence(F.lit(1).cast("long"), size))).select(
        *[F.col(c) for c in df.columns],
        (F.col("_block") * EXPAND_BLOCK + F.col("_k")).alias("copy"),
    )


def _lit(x: float | Column) -> Column:
    return x if isinstance(x, Column) else F.lit(float(x))


def silver(
    readings: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    chunk_seconds: float = DEFAULT_CHUNK_SECONDS,
    running_above: float | Column | None = None,
    gap_seconds: float | Column | None = None,
    extra: tuple[str, ...] = (),
    spans: bool = False,
    fold_copies: bool = False,
) -> DataFrame:
    """Silver rows ``time, tag, value, unit, interval_seconds, is_gap, status, date``.

    Copies are folded while neighbours are linked and expanded again at the end: the
    first copy carries the interval since the previous distinct reading, the
    others 0.  ``running_above`` and ``gap_seconds`` may be columns (per-tag
    thresholds carried in ``extra`` columns of ``readings``).

    With ``spans`` each row also has ``previous_value``, the value that held
    during its interval, so that totals need no second look at neighbours.
    With ``fold_copies`` copies stay one row, with their number as ``copies``.
    """
    run_t = thresholds.running_above_value if running_above is None else running_above
    gap_t = thresholds.gap_seconds if gap_seconds is None else gap_seconds
    cols = ["tag", "time", "value", "unit", *extra]
    seq = link_neighbours(readings.select(*cols), chunk_seconds, carry=("value",) if spans else ())
    rows = seq.withColumn("copy", F.lit(1)) if fold_copies else expand_copies(seq)
    interval = (
        F.when(F.col("copy") > 1, F.lit(0.0))
        .otherwise(micros_to_seconds(F.col("us") - F.col("prev_us")))
    )
    return rows.select(
        "time",
        "tag",
        "value",
        "unit",
        interval.alias("interval_seconds"),
        flag_gap(interval, _lit(gap_t)).alias("is_gap"),
        classify_status("value", _lit(run_t)).alias("status"),
        utc_date("time").alias("date"),
        *([F.when(F.col("copy") > 1, F.col("value")).otherwise(F.col("prev_value")).alias("previous_value")] if spans else []),
        *([F.col("n").alias("copies")] if fold_copies else []),
    )
