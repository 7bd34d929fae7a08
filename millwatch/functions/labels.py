"""Display labels for statuses.

The label table holds one row per status and locale, a handful of rows that
does not grow with the readings.  Its rows for one locale are read once
(those of the known statuses) and turned into a map literal, so the
lookup is a JVM-side expression and no join touches the readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwatch.functions.columns import col
from millwatch.model import NO_DATA, RUNNING, STOPPED

STATUSES = (RUNNING, STOPPED, NO_DATA)

# Shown when a status has no label in the chosen locale.
FALLBACK_LABEL = "unknown"
FALLBACK_ICON = "⚪"  # medium white circle


def locale_labels(labels: DataFrame, locale: str) -> dict[str, tuple[str | None, str | None]]:
    """``status -> (label, icon)`` for one locale; rows equal in status and
    locale are copies, so any one of them stands for all."""
    rows = (
        labels.where((F.col("locale") == F.lit(locale)) & F.col("status").isin(*STATUSES))
        .dropDuplicates(["status"])
        .select("status", "label", "icon")
        .collect()
    )
    return {r["status"]: (r["label"], r["icon"]) for r in rows}


def _map(entries: dict[str, str | None]) -> Column:
    if not entries:
        return F.create_map().cast("map<string,string>")
    parts = []
    for k, v in entries.items():
        parts += [F.lit(k), F.lit(v).cast("string")]
    return F.create_map(*parts)


def label_columns(
    status: str | Column,
    mapping: dict[str, tuple[str | None, str | None]],
    fallback_label: str | None = FALLBACK_LABEL,
    fallback_icon: str | None = FALLBACK_ICON,
) -> tuple[Column, Column]:
    """``(label, icon)`` columns for a status column.

    A status present in ``mapping`` gets its label and icon exactly as stored
    (an icon may be null); any other status gets the fallbacks.
    """
    s = col(status)
    known = F.array_contains(F.array(*[F.lit(k) for k in mapping]) if mapping else F.array().cast("array<string>"), s)
    labels = _map({k: v[0] for k, v in mapping.items()})
    icons = _map({k: v[1] for k, v in mapping.items()})
    label = F.when(F.coalesce(known, F.lit(False)), F.element_at(labels, s)).otherwise(F.lit(fallback_label))
    icon = F.when(F.coalesce(known, F.lit(False)), F.element_at(icons, s)).otherwise(F.lit(fallback_icon))
    return label, icon
