"""Linear models and factorisation machines over hashed features.

Features of a text: which words occur, hashed, and what the text looks like.
Training reads a bounded sample on the driver; scoring runs in the tasks.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwatch.llm.texts import buffers, map_texts, split_words, word_beginnings

WORD_SPACE = 1 << 16
#: Structure statistics: each is cut into steps, and each step is a feature.
STEPS, STATISTICS = 32, 7
SPACE = WORD_SPACE + STEPS * STATISTICS
#: After the text's own features there is room for others and for the steps of a few metadata columns.
OTHERS, METADATA = 16, 4
WIDTH = SPACE + OTHERS + METADATA * STEPS
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"|*#$%&=+/\\_~^@<>{}[]", np.uint8))
DIGITS = np.isin(np.arange(256), np.frombuffer(b"0123456789", np.uint8))
CAPITALS = (np.arange(256) >= 65) & (np.arange(256) <= 90)


class Rows(NamedTuple):
    """Sparse rows: features and values of all rows, and each row's first entry (and the end)."""

    features: np.ndarray
    values: np.ndarray
    firsts: np.ndarray

    def take(self, rows: np.ndarray) -> Rows:
        counts = np.diff(self.firsts)[rows]
        firsts = np.concatenate([[0], np.cumsum(counts)])
        at = np.arange(firsts[-1]) + np.repeat(self.firsts[rows] - firsts[:-1], counts)
        return Rows(self.features[at], self.values[at], firsts)


def text_rows(texts: pa.Array, presence: bool = False) -> Rows:
    """Features of each text: its distinct words, scaled to length 1 together, and one step per statistic.

    The statistics are length, shares of symbols, digits and capitals, shares
    of distinct words and of words that repeat the one before, and mean word
    length.  No row is empty, as every text has its statistics.  With
    ``presence`` words are not scaled, and the first four bytes of each word,
    which many inflected forms share, are features too.
    """
    data, offsets = buffers(texts)
    words = split_words(data, offsets)
    n, counts = len(texts), np.diff(words.firsts)
    owner = np.repeat(np.arange(n, dtype=np.uint32), counts)
    keys = owner * np.uint32(WORD_SPACE) + (words.hashes % WORD_SPACE).astype(np.uint32)
    if presence:
        keys = np.concatenate([keys, owner * np.uint32(WORD_SPACE) + (word_beginnings(data, words) % WORD_SPACE).astype(np.uint32)])
    keys.sort()
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    distinct = np.bincount(keys // WORD_SPACE, minlength=n)

    size = np.maximum(np.diff(offsets), 1)
    share = lambda table: np.diff(np.concatenate([[0], np.cumsum(table[data], dtype=np.int64)])[offsets]) / size
    again = np.zeros(len(words.hashes) + 1, np.int64)
    again[2:] = np.cumsum(words.hashes[1:] == words.hashes[:-1])
    some = np.maximum(counts, 1)
    repeats = np.diff(again[words.firsts]) / some
    statistics = [np.log10(size) / 8, share(SYMBOLS) * 2, share(DIGITS) * 2, share(CAPITALS) * 2, distinct / some, repeats, size / some / 40]
    steps = np.stack([np.clip(x * STEPS, 0, STEPS - 1).astype(np.int64) + STEPS * i for i, x in enumerate(statistics)], 1)

    firsts = np.concatenate([[0], np.cumsum(distinct + STATISTICS)])
    features, values = np.empty(firsts[-1], np.int64), np.empty(firsts[-1], np.float32)
    is_word = np.ones(firsts[-1], bool)
    places = (firsts[1:, None] - STATISTICS + np.arange(STATISTICS)).ravel()
    is_word[places] = False
    features[places], values[places] = steps.ravel() + WORD_SPACE, 0.5
    features[is_word] = keys % WORD_SPACE
    values[is_word] = 1 if presence else np.repeat(1 / np.sqrt(np.maximum(distinct, 1)), distinct)
    return Rows(features, values, firsts)


def with_metadata(rows: Rows, columns: list[pa.Array]) -> Rows:
    """``rows`` with a feature for each of a few numeric columns: its magnitude in steps of a factor 1.8, or that it is null."""
    ends = rows.firsts[1:]
    for number, column in enumerate(columns):
        value = pc.fill_null(column.cast(pa.float64()), -1.0).to_numpy(zero_copy_only=False)
        step = np.where(value < 0, 0, np.clip(np.log(np.maximum(value, 0) + 1) / np.log(1.8) + 1, 1, STEPS - 1)).astype(np.int64)
        rows = Rows(np.insert(rows.features, ends, SPACE + OTHERS + number * STEPS + step), np.insert(rows.values, ends, np.float32(0.5)), rows.firsts + np.arange(len(rows.firsts)))
        ends = rows.firsts[1:]
    return rows


class Model(NamedTuple):
    """``weights``: of the features; ``vectors``: one low-rank vector a feature (rank 0: a linear model)."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def raw(self, rows: Rows) -> np.ndarray:
        """Bias, weights and all pairwise interactions: half of (squared sum - sum of squares) by factor."""
        out = self.bias + np.add.reduceat(self.weights[rows.features] * rows.values, rows.firsts[:-1])
        if self.vectors.shape[1]:
            scaled = self.vectors[rows.features] * rows.values[:, None]
            total = np.add.reduceat(scaled, rows.firsts[:-1])
            out = out + (total**2 - np.add.reduceat(scaled**2, rows.firsts[:-1])).sum(1) / 2
        return out

    def probability(self, rows: Rows) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(rows), -30, 30).astype(np.float64)))


def fit(rows: Rows, labels: np.ndarray, rank: int, epochs: int = 8, batch: int = 128, rate: float = 0.08, decay: float = 1e-5) -> Model:
    """A model of ``labels`` (0 or 1, both present) by adaptive gradient steps; both classes weigh the same."""
    random = np.random.default_rng(5)
    table = np.zeros((WIDTH, rank + 1), np.float32)
    table[:, 1:] = random.normal(0, 0.05, (WIDTH, rank))
    seen = np.full_like(table, 1e-6)
    bias, seen_bias = 0.0, 1e-6
    importance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    for _ in range(epochs):
        order = random.permutation(len(labels))
        for at in np.split(order, range(batch, len(order), batch)):
            part = rows.take(at)
            model = Model(bias, table[:, 0], table[:, 1:])
            error = ((model.probability(part) - labels[at]) * importance[at] / len(at)).astype(np.float32)
            used, place = np.unique(part.features, return_inverse=True)
            pull = np.repeat(error, np.diff(part.firsts)) * part.values
            slope = np.empty((len(used), rank + 1), np.float32)
            slope[:, 0] = np.bincount(place, pull, len(used))
            if rank:
                vectors = model.vectors[part.features]
                total = np.repeat(np.add.reduceat(vectors * part.values[:, None], part.firsts[:-1]), np.diff(part.firsts), 0)
                moves = pull[:, None] * (total - vectors * part.values[:, None])
                for k in range(rank):
                    slope[:, k + 1] = np.bincount(place, moves[:, k], len(used))
            slope += decay * table[used]
            seen[used] += slope**2
            table[used] -= rate * slope / np.sqrt(seen[used])
            seen_bias += float(error.sum()) ** 2
            bias -= rate * float(error.sum()) / seen_bias**0.5
    return Model(bias, table[:, 0].copy(), table[:, 1:].copy())


def fit_linear(rows: Rows, labels: np.ndarray) -> Model:
    """A linear model that weighs each feature by the evidence that it matters.

    Evidence is how many standard deviations above 3 a feature's count among
    the rows labelled 1 lies from what chance gives.  This keeps the many words
    that occur in a few rows from explaining the labels.  Features after the
    text's own ones are taken as they are.
    """
    expected = np.bincount(rows.features, minlength=WIDTH) * labels.mean()
    seen = np.bincount(rows.features, np.repeat(labels, np.diff(rows.firsts)), WIDTH)
    scale = np.clip((np.abs(seen - expected) / np.sqrt(expected + 1) - 3) / 5, 0, 1).astype(np.float32)
    scale[SPACE:] = 1
    model = fit(Rows(rows.features, rows.values * scale[rows.features], rows.firsts), labels, 0, epochs=10, rate=0.3)
    return model._replace(weights=model.weights * scale)


def sample(labelled: DataFrame, columns: list[str], most: int, presence: bool = False, metadata: list[str] = ()) -> tuple[Rows, np.ndarray]:
    """Features and label columns of about ``most`` rows at most of ``doc_id, text``, ``columns`` and ``metadata``.

    The share is even over all rows, picked by the hash of ``doc_id``.
    """
    known = labelled.where(" and ".join(f"{c} in (0, 1)" for c in columns))
    count = known.count()
    if count > most:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * most / count))
    known = known.select(F.struct("doc_id", *columns, *metadata).alias("doc_id"), "text")

    def featured(part: pa.RecordBatch) -> dict:
        rows = with_metadata(text_rows(part.column("text"), presence), [pc.struct_field(part.column("doc_id"), m) for m in metadata])
        lists = lambda x, kind: pa.array([x[a:b].astype(kind).tobytes() for a, b in zip(rows.firsts, rows.firsts[1:])], pa.binary())
        return {"features": lists(rows.features, np.uint32), "values": lists(rows.values, np.float32)}

    got = map_texts(known, featured, "features binary, values binary").orderBy("doc_id").toArrow()
    joined = lambda name, kind: np.frombuffer(b"".join(got[name].to_pylist()), kind)
    lengths = np.array([len(x) // 4 for x in got["features"].to_pylist()], np.int64)
    labels = np.array([[x[c] for c in columns] for x in got["doc_id"].to_pylist()], np.float32).reshape(-1, len(columns))
    return Rows(joined("features", np.uint32).astype(np.int64), joined("values", np.float32), np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)), labels
