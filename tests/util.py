"""Build small reading tables from the compact ``offset:value`` notation.

Offsets are seconds after 2026-06-08 12:00:00 UTC; the unit is ``C``.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from millwatch.model import SOURCE_SCHEMA

BASE = dt.datetime(2026, 6, 8, 12, 0, 0)


def at(offset: float) -> dt.datetime:
    whole = int(offset)
    micros = round((offset - whole) * 1_000_000)
    return BASE + dt.timedelta(seconds=whole, microseconds=micros)


def rows(spec: str, tag: str = "M1", unit: str = "C") -> list[tuple]:
    out = []
    for item in spec.split():
        off, val = item.split(":")
        out.append((at(float(off)), tag, Decimal(val), unit))
    return out


def source(spark, *specs: tuple[str, str] | str):
    """A source table (decimal value) from specs; a spec is a string for tag
    M1 or a ``(tag, spec)`` pair."""
    data = []
    for s in specs:
        if isinstance(s, str):
            data += rows(s)
        else:
            data += rows(s[1], tag=s[0])
    return spark.createDataFrame(data, SOURCE_SCHEMA)


def readings(spark, *specs):
    from millwatch.sources.tables import normalize_readings

    return normalize_readings(source(spark, *specs))


def gold_dict(df) -> dict:
    return {
        r["tag"]: (r["running_seconds"], r["stopped_seconds"], r["gap_seconds"], r["availability_percent"])
        for r in df.collect()
    }
