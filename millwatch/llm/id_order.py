"""Documents in ascending ``doc_id`` order over many tasks.

The order is cut at existing ids into slices of about equal size.  Each slice
is one sorted partition, and slice numbers follow the order, so work that
needs neighbours or running totals never has to pass through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIRST = -(1 << 63)


def order_key(column: str = "doc_id") -> Column:
    """The id as a number to sort by; rows without one come first."""
    return F.coalesce(F.col(column).cast("bigint"), F.lit(FIRST))


def slice_starts(docs: DataFrame, slice_rows: int) -> list[int]:
    """Ids, in order, at which slices after the first begin; reads nothing but ids."""
    ids = docs.select(order_key().alias("k"))
    cuts = ids.count() // slice_rows
    if not cuts:
        return []
    shares = [i / (cuts + 1) for i in range(1, cuts + 1)]
    found = ids.agg(F.percentile_approx("k", shares, max(10_000, 20 * cuts)), F.min("k")).first()
    return sorted(set(found[0]) - {found[1]})


def slice_number(key: Column, starts: list[int]) -> Column:
    """In which slice an id lies: how many ``starts`` it has reached.

    Looks at every root-th start and then at those between two of them.
    """
    if not starts:
        return F.lit(0)
    width = int(len(starts) ** 0.5) + 1
    groups = [starts[i : i + width] for i in range(0, len(starts), width)]
    reached = lambda values: F.size(F.filter(values, lambda start: start <= key))
    group = reached(F.array(*[F.lit(g[0]) for g in groups]))
    inner = F.element_at(F.array(*[F.array(*map(F.lit, g)) for g in groups]), F.greatest(group, F.lit(1)))
    return F.when(group == 0, 0).otherwise((group - 1) * width + reached(inner)).cast("int")
