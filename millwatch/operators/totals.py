"""Running totals over a key's rows in order, without one task per key.

A key may hold a large share of all rows.  Its rows are dealt out by stretches
of the value they are ordered by; each stretch is summed up on its own, and the
sums of the stretches before it are added.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwatch.operators.thresholds import join_small


def with_running_totals(rows: DataFrame, keys: list[str], order: str, stretch: Column, totals: dict[str, str]) -> DataFrame:
    """``rows`` with a column for each of ``totals`` (name to summed column): the
    sum over the rows of the same ``keys`` up to and including this one.

    Rows are ordered by ``order``, which no two rows of a key may share, and
    ``stretch`` must not fall as it rises.  Keys are never null.
    """
    rows = rows.withColumn("_stretch", stretch)
    sums = rows.groupBy(*keys, "_stretch").agg(*[F.sum(c).alias(f"_{name}") for name, c in totals.items()])
    earlier = Window.partitionBy(*keys).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*keys, "_stretch", *[F.coalesce(F.sum(f"_{name}").over(earlier), F.lit(0)).alias(f"_{name}") for name in totals])
    within = Window.partitionBy(*keys, "_stretch").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.select("*", *[F.sum(c).over(within).alias(name) for name, c in totals.items()])
    joined = summed.join(before, [*keys, "_stretch"])
    return joined.select(*[c for c in rows.columns if c != "_stretch"], *[(F.col(name) + F.col(f"_{name}")).alias(name) for name in totals])


def exact_percentiles(counted: DataFrame, key: str, order: str, percents: dict[str, int], stretches: int = 1000) -> DataFrame:
    """``key`` and a column for each of ``percents``: the smallest value of ``order``
    that at least so many percent of the key's rows do not exceed.

    ``counted`` holds each distinct value of a key once, with its rows as ``n``.
    Counts by whole numbers tell between which two of them a percentile lies;
    only the values there are put in order, ``stretches`` to each whole number.
    """
    rows = counted.select(key, order, "n", F.floor(order).alias("_whole"))
    all_rows = Window.partitionBy(key)
    held = rows.groupBy(key, "_whole").agg(F.sum("n").alias("_held"))
    held = held.select(key, "_whole", "_held", F.sum("_held").over(all_rows.orderBy("_whole")).alias("_up_to"), F.sum("_held").over(all_rows).alias("_rows"))
    below = F.col("_up_to") - F.col("_held")
    holds = [(F.col("_up_to") * 100 >= F.col("_rows") * p) & (below * 100 < F.col("_rows") * p) for p in percents.values()]
    near = held.where(reduce(or_, holds)).select(key, "_whole", below.alias("_below"), "_rows")
    values = join_small(rows, near, [key, "_whole"], "inner")
    reached = with_running_totals(values, [key, "_whole"], order, F.floor(F.col(order) * stretches), {"_reached": "n"})
    up_to = (F.col("_below") + F.col("_reached")) * 100
    return reached.groupBy(key).agg(*[F.min(F.when(up_to >= F.col("_rows") * percent, F.col(order))).alias(name) for name, percent in percents.items()])
