"""Column expressions for the domain rules.

Every rule is one JVM-side ``Column`` expression, so it stays inside
whole-stage code generation.  Time arithmetic goes through epoch
microseconds, which is exact and independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millwatch.model import NO_DATA, RUNNING, STOPPED

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# One white-space character in Java regex syntax: the Unicode White_Space
# property plus the four ASCII separators (file, group, record, unit) that
# Python's str.isspace also counts.
_SPACE = r"(?U)[\s\x{1C}-\x{1F}]"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_us(c: str | Column = "time") -> Column:
    """Microseconds since 1970-01-01 UTC."""
    return F.unix_micros(col(c))


def from_epoch_us(c: str | Column) -> Column:
    return F.timestamp_micros(col(c))


def micros_to_seconds(c: str | Column) -> Column:
    """Whole microseconds to fractional seconds, divided once at the end."""
    return col(c).cast("double") / F.lit(float(MICROS_PER_SECOND))


def floor_us(c: str | Column, width_us: int) -> Column:
    """Start of the ``width_us`` bucket holding ``c`` (both in epoch micros)."""
    us = col(c)
    return us - F.pmod(us, F.lit(width_us))


def utc_date(c: str | Column = "time") -> Column:
    """Calendar date of a timestamp in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(epoch_us(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_minute(c: str | Column = "time") -> Column:
    """Timestamp truncated to its UTC minute."""
    return from_epoch_us(floor_us(epoch_us(c), MICROS_PER_MINUTE))


def utc_hour(c: str | Column = "time") -> Column:
    """Timestamp truncated to its UTC hour."""
    return from_epoch_us(floor_us(epoch_us(c), MICROS_PER_HOUR))


def date_start_us(d: str | Column) -> Column:
    """Epoch micros of 00:00 UTC on date ``d``."""
    return F.unix_date(col(d)).cast("long") * F.lit(MICROS_PER_DAY)


def classify_status(value: str | Column = "value", running_above: float | Column = 40.0) -> Column:
    """'running' when value is strictly above the threshold, otherwise 'stopped'.

    A null or NaN comparison falls to 'stopped' or 'running' exactly as SQL
    does: null is not above anything, NaN is above every number.
    """
    threshold = running_above if isinstance(running_above, Column) else F.lit(float(running_above))
    return F.when(col(value) > threshold, F.lit(RUNNING)).otherwise(F.lit(STOPPED))


def flag_gap(interval_seconds: str | Column = "interval_seconds", gap_seconds: float | Column = 30.0) -> Column:
    """True when the interval is strictly longer than the gap threshold; false when null."""
    threshold = gap_seconds if isinstance(gap_seconds, Column) else F.lit(float(gap_seconds))
    return F.coalesce(col(interval_seconds) > threshold, F.lit(False))


def span_state(duration_us: str | Column, value: str | Column, thresholds) -> Column:
    """State of a forward span: 'no_data' when longer than the gap threshold,
    else the status of the reading that starts it."""
    return (
        F.when(micros_to_seconds(duration_us) > F.lit(float(thresholds.gap_seconds)), F.lit(NO_DATA))
        .otherwise(classify_status(value, thresholds.running_above_value))
    )


def canonical_tag(tag: str | Column = "tag") -> Column:
    """Tag spelling with surrounding white space removed, lower-cased and
    backslashes turned into '/'."""
    trimmed = F.regexp_replace(col(tag), rf"^{_SPACE}+|{_SPACE}+$", "")
    return F.replace(F.lower(trimmed), F.lit("\\"), F.lit("/"))


def is_blank(c: str | Column) -> Column:
    """Empty or only white space, Unicode white space included."""
    return F.coalesce(F.regexp_like(col(c), F.lit(rf"^{_SPACE}*$")), F.lit(True))


def round_half_even(c: str | Column, digits: int = 0) -> Column:
    """Banker's rounding, as Python prints floats."""
    return F.bround(col(c), digits)


def availability_percent(running: str | Column, stopped: str | Column) -> Column:
    """running / (running + stopped) * 100, or 0.0 when nothing was observed.

    Divide first, then multiply, so the figure equals the plain formula.
    """
    r, s = col(running), col(stopped)
    observed = r + s
    return F.when(observed > 0, r / observed * F.lit(100.0)).otherwise(F.lit(0.0))


CANONICAL_UNITS = {"c": "C", "°c": "C", "degc": "C", "bar": "bar", "rpm": "rpm", "a": "A", "mm/s": "mm/s"}


def canonical_unit(unit: str | Column = "unit") -> Column:
    """One spelling for the units of each metric, whatever the case of A to Z
    and the white space around them; any other unit as it is stored."""
    trimmed = F.regexp_replace(col(unit), rf"^{_SPACE}+|{_SPACE}+$", "")
    plain = F.translate(trimmed, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    known = F.create_map(*[F.lit(x) for pair in CANONICAL_UNITS.items() for x in pair])
    return F.coalesce(F.try_element_at(known, plain), col(unit))
