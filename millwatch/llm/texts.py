"""Whole texts in bounded pieces, and their words as arrays.

Spark hands a task its documents as Arrow batches.  The operators here work on
slices of a few megabytes of text, so a task's memory does not depend on how
many documents it holds, and treat all words of a slice with array operations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20
SLICE_ROWS = 1 << 15


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of ``texts`` (no nulls) and the offsets at which each text begins, and the end."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], most_bytes: int = SLICE_BYTES, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``most_bytes`` of text, or one row; null texts become empty."""
    for batch in batches:
        at = batch.schema.get_field_index(column)
        batch = batch.set_column(at, column, pc.fill_null(batch.column(at), ""))
        ends = buffers(batch.column(at))[1][1:]
        begin = 0
        while begin < len(ends):
            before = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
            end = min(end, begin + SLICE_ROWS)
            yield batch.slice(begin, end - begin)
            begin = end


def share(docs: DataFrame, value: object) -> Callable[[], object]:
    """``value`` sent once to each worker, which need not be able to import the classes it is made of."""
    sent, opened = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(value)), []

    def get() -> object:
        if not opened:
            opened.append(cloudpickle.loads(sent.value))
        return opened[0]

    return get


def id_type(docs: DataFrame) -> str:
    """The SQL type of column ``doc_id``."""
    return docs.schema["doc_id"].dataType.simpleString()


def map_texts(docs: DataFrame, function: Callable[[pa.RecordBatch], dict], columns: str) -> DataFrame:
    """``doc_id`` and ``columns`` (a schema), made by ``function`` for each slice of ``doc_id, text``."""
    schema = f"doc_id {id_type(docs)}, {columns}"

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id")} | function(part))

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(mapped, schema)


# --- words -----------------------------------------------------------------

#: 1 for the bytes of words: ASCII letters and digits, and all of other characters.
WORD_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_VALUE = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words of several texts, in order: 64-bit hashes, first bytes, ends, and each text's first word (and the end)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The words of texts, A-Z lower-cased, with equal hashes for equal words."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = WORD_BYTES[data]
    edge = np.diff(inside)
    begins, stops = edge == 1, edge == -1
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    joined = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]  # a word ends with its text
    begins[joined] = stops[joined] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    firsts = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), starts, ends, firsts)
    lengths = ends - starts
    kept = np.flatnonzero(inside[1:-1])
    begins_at = np.cumsum(lengths) - lengths
    place = np.arange(len(kept)) - np.repeat(begins_at, lengths)
    powers = np.full(int(lengths.max()), _FACTOR)
    powers[0] = 1
    hashes = np.add.reduceat(_VALUE[LOWER[data[kept]]] * np.cumprod(powers)[place], begins_at)
    return Words(hashes ^ (hashes >> np.uint64(29)), starts, ends, firsts)


def map_rows(docs: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch]) -> DataFrame:
    """``docs`` with whole rows dropped or changed by ``function``, slice by slice; columns stay as they are."""

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield function(part)

    return docs.mapInArrow(mapped, docs.schema)


def word_beginnings(data: np.ndarray, words: Words, length: int = 4) -> np.ndarray:
    """64-bit hashes of the first ``length`` bytes of each word, A-Z lower-cased, unlike those of whole words."""
    found = np.full(len(words.starts), length, np.uint64)
    for k in range(length):
        at = np.minimum(words.starts + k, words.ends - 1)
        found = found * _FACTOR + np.where(words.starts + k < words.ends, _VALUE[LOWER[data[at]]], np.uint64(0))
    return found ^ (found >> np.uint64(29))
