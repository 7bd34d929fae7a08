"""Consecutive numbers for the rows of each key, however many rows one key has.

Rows are stored with their place in the partition that wrote them.  Only one
row for each key and partition is then added up, so no task ever holds all rows
of a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A row's place holds the number of its partition above so many bits.
PLACE_BITS = 33


def store_numbered(rows: DataFrame, key: str, folder: str) -> DataFrame:
    """``rows``, stored in ``folder``, with ``number`` (from 0, in their order) and ``total`` within each value of ``key``.

    Within each partition the rows of a key must follow one another.  No key may be null.
    """
    rows.withColumn("_place", F.monotonically_increasing_id()).write.parquet(folder)
    stored = rows.sparkSession.read.parquet(folder)
    part = F.shiftright("_place", PLACE_BITS)
    counts = stored.groupBy(key, part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"), F.min("_place").alias("_first"))
    earlier, all_rows = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(key)
    shifts = counts.select(
        key, "_part", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_rows").over(all_rows).alias("total")
    )
    numbered = stored.withColumn("_part", part).join(shifts, [key, "_part"])
    return numbered.withColumn("number", F.col("_place") + F.col("_shift")).drop("_place", "_part", "_shift")
