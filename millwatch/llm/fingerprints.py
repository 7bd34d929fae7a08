"""Digests of documents made of their most improbable byte windows.

Every window of 64 bytes has an entropy.  How seldom that entropy occurs in the
corpus ranks the window, and a window that ranks rarest among its neighbours in
enough positions is a feature.  Features go into Bloom filters, 160 to a filter,
chained as a text grows.  Two digests are alike as far as their filters share
more bits than chance would set in both.

Short texts and short common passages have no whole such window.  So the chain of
every text begins with one more filter, for windows of 8 bytes: all of them, or of
a longer text about a hundred, picked by their hashes alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwatch.llm.texts import SLICE_BYTES, buffers, map_texts, slices

WINDOW = 64
#: A feature is the rarest window in at least so many of the neighbourhoods that it lies in.
POPULARITY = 16
LEVELS = 1000
FILTER_BYTES, FILTER_FEATURES, HASHES = 256, 160, 5
#: About half to all of so many short windows of a text are kept.
SHORT_WINDOWS = 128
CHUNK = 1 << 18
#: c * log2(c) for the count of a byte in a window, in whole units, so that sums are exact.
_CONTENT = np.array([0, *(round(c * np.log2(c) * 4096) for c in range(1, WINDOW + 1))], np.int32)
_MIX = np.random.default_rng(3).integers(1, 1 << 63, WINDOW // 8, np.uint64) * np.uint64(2) + np.uint64(1)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """The entropy of each window of ``data`` in ``LEVELS`` steps (none if it is shorter than a window)."""
    n = len(data) - WINDOW + 1
    if n < 1:
        return np.zeros(0, np.int16)
    after, before = np.ones(len(data), np.uint8), np.ones(len(data), np.uint8)
    for k in range(1, WINDOW):  # how often a byte occurs among the 63 after it and before it, itself included
        same = (data[k:] == data[:-k]).view(np.uint8)
        after[:-k] += same
        before[k:] += same
    gain = np.diff(_CONTENT)
    first = _CONTENT[np.bincount(data[:WINDOW], minlength=256)].sum()
    # From one window to the next its first byte leaves and one byte enters.
    enters = before[WINDOW:] - 1
    moved = gain[enters] - gain[after[: n - 1] - 1]
    content = np.cumsum(np.concatenate([[first], moved]))
    return ((WINDOW * 6 * 4096 - content) * (LEVELS - 1) // (WINDOW * 6 * 4096)).astype(np.int16)


def _all_levels(data: np.ndarray) -> np.ndarray:
    """``entropy_levels`` in chunks that fit into a processor's cache."""
    parts = [entropy_levels(data[i : i + CHUNK + WINDOW - 1]) for i in range(0, max(len(data) - WINDOW + 1, 0), CHUNK)]
    return np.concatenate(parts) if parts else np.zeros(0, np.int16)


def entropy_ranks(docs: DataFrame) -> np.ndarray:
    """How seldom each entropy level occurs over all windows of ``docs``: 0 for the rarest that occurs.

    Digests can be compared if they were made with the same ranks, so keep them
    with the digests.
    """

    def counted(part: pa.RecordBatch) -> dict:
        data, offsets = buffers(part.column("text"))
        levels = _all_levels(data)
        counts = [np.zeros(0, np.int64)] * len(part)
        counts[0] = np.bincount(levels[_own(offsets, len(levels))], minlength=LEVELS)
        return {"counts": pa.array([c.tolist() for c in counts], pa.list_(pa.int64()))}

    rows = map_texts(docs, counted, "counts array<bigint>").select(F.posexplode("counts").alias("level", "n"))
    found = rows.groupBy("level").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(LEVELS, np.int64)
    for level, n in found:
        counts[level] = n
    order = np.lexsort([np.arange(LEVELS), np.where(counts > 0, counts, counts.max(initial=0) + 1)])
    ranks = np.empty(LEVELS, np.int16)
    ranks[order] = np.arange(LEVELS)
    return ranks


def _own(offsets: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` windows lie in one text whole."""
    own = np.ones(n, bool)
    for back in range(1, WINDOW):
        at = offsets[1:-1] - back
        own[at[(at >= 0) & (at < n)]] = False
    return own


def _short_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of windows of 8 bytes (fewer at the end of a text), one of all windows of a text, and the texts that they lie in."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    value = np.lib.stride_tricks.sliding_window_view(np.append(data, np.zeros(7, np.uint8)), 8).copy().view(np.uint64).ravel()
    for left in range(1, 8):
        at = (offsets[1:] - left)[np.diff(offsets) >= left]
        value[at] &= np.uint64((1 << 8 * left) - 1)
    value = (value ^ (value >> np.uint64(32))) * _MIX[0]
    value = (value ^ (value >> np.uint64(29))) * _MIX[1]
    # Texts of about the same length keep the same hashes.
    thinned = np.maximum(np.ceil(np.log2(np.maximum(np.diff(offsets), 1) / SHORT_WINDOWS)), 0).astype(np.uint64)
    kept = np.flatnonzero((value >> np.uint64(32)) < np.repeat(np.uint64(1 << 32) >> thinned, np.diff(offsets)))
    texts = np.flatnonzero(np.diff(offsets))
    whole = np.add.reduceat(value, offsets[texts]) * _MIX[2]
    return np.append(value[kept], whole), np.append(np.searchsorted(offsets, kept, "right") - 1, texts)


def _set_bits(bits: np.ndarray, filters: np.ndarray, value: np.ndarray) -> None:
    """Enters hashed features into filters by number."""
    value = value * np.uint64(0x9E3779B97F4A7C15)
    value ^= value >> np.uint64(7)
    for k in range(HASHES):
        bits[filters * FILTER_BYTES * 8 + ((value >> np.uint64(11 * k)) & np.uint64(2047)).astype(np.int64)] = 1


def _popular_windows(data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the windows that are rarest in enough neighbourhoods, and the texts that they lie in."""
    levels = _all_levels(data)
    n = len(levels)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    # Rarest first, and of equals the first: one number orders the windows of a neighbourhood.
    rank = np.where(_own(offsets, n), ranks[levels], LEVELS).astype(np.int64)
    order = (rank << 40) + np.arange(n)
    least, width = np.concatenate([order, np.full(WINDOW - 1, np.iinfo(np.int64).max)]), 1
    while width < WINDOW:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    wins = np.bincount(least[rank < LEVELS] & ((1 << 40) - 1), minlength=n)
    chosen = np.flatnonzero((wins >= POPULARITY) & (rank < LEVELS))
    pieces = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[chosen].copy().view(np.uint64)
    mixed = (pieces ^ (pieces >> np.uint64(32))) * _MIX
    return (mixed ^ (mixed >> np.uint64(29))).sum(1, dtype=np.uint64), np.searchsorted(offsets, chosen, "right") - 1


def digests(texts: pa.Array, ranks: np.ndarray) -> list[bytes]:
    """The chained Bloom filters of each text; none for an empty text."""
    data, offsets = buffers(texts)
    short, short_owner = _short_windows(data, offsets)
    value, owner = _popular_windows(data, offsets, ranks)
    number = np.arange(len(owner)) - np.searchsorted(owner, owner)
    filters = (np.diff(offsets) > 0) + (np.bincount(owner, minlength=len(texts)) + FILTER_FEATURES - 1) // FILTER_FEATURES
    begin = np.append(0, np.cumsum(filters))
    bits = np.zeros(int(begin[-1]) * FILTER_BYTES * 8, np.uint8)
    _set_bits(bits, begin[short_owner], short)
    _set_bits(bits, begin[owner] + 1 + number // FILTER_FEATURES, value)
    packed = np.packbits(bits).tobytes()
    return [packed[a * FILTER_BYTES : b * FILTER_BYTES] for a, b in zip(begin.tolist(), begin[1:].tolist())]


def likeness(a: bytes, b: bytes) -> float:
    """0 to 1: how much of the shorter digest's filters is found in the longer one's.

    For each filter the bits set in both are counted beyond what chance gives,
    as a share of the most there could be.  The filters of short windows are
    compared with each other; of the rest the best partner counts.
    """
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    few, many = sorted((np.frombuffer(x, np.uint64).reshape(-1, FILTER_BYTES // 8) for x in (a, b)), key=len)
    set_few, set_many = (np.bitwise_count(x).sum(1, dtype=np.int64) for x in (few, many))
    total = 0.0
    for number, (row, own) in enumerate(zip(few, set_few.tolist())):
        partners = slice(1, None) if number else slice(0, 1)
        both = np.bitwise_count(many[partners] & row).sum(1, dtype=np.int64)
        chance = own * set_many[partners] / (FILTER_BYTES * 8)
        most = np.minimum(own, set_many[partners])
        total += float(np.clip((both - chance) / np.maximum(most - chance, 1), 0, 1).max()) * own
    return total / max(int(set_few.sum()), 1)


def with_digests(df: DataFrame, ranks: np.ndarray, digest_of: dict[str, str]) -> DataFrame:
    """``df`` with each text column in ``digest_of`` replaced by its digest (binary) under the given name.

    Null texts count as empty; only empty texts have an empty digest.  A digest
    takes the place of any other column that has its name.
    """
    kept = [c for c in df.columns if c not in digest_of and c not in digest_of.values()]
    schema = ", ".join([f"`{c}` {df.schema[c].dataType.simpleString()}" for c in kept] + [f"`{c}` binary" for c in digest_of.values()])
    first = next(iter(digest_of))

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, SLICE_BYTES // 2, first):
            made = {name: pa.array(digests(pc.fill_null(part.column(text), ""), ranks), pa.binary()) for text, name in digest_of.items()}
            yield pa.RecordBatch.from_pydict({c: part.column(c) for c in kept} | made)

    return df.mapInArrow(digested, schema)


def likeness_of(a: str, b: str) -> Column:
    """``likeness`` of two digest columns; nulls count as digests of empty texts."""

    @F.pandas_udf("double")
    def alike(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([likeness(p or b"", q or b"") for p, q in zip(x, y)], dtype="float64")

    return alike(F.col(a), F.col(b))
