"""Embeddings whitened: their main directions, each scaled to a variance of 1.

Entries become whole numbers first, so counts, sums and deviations are exact
and do not depend on the order in which rows are added up.  Tasks add up the
products of centred vectors; only a matrix with a row and a column for each
dimension comes to the driver.  Its Cholesky factor, with pivoting, is rotated
until its columns stand at right angles: their squared lengths are the variances
and their directions the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwatch.llm.texts import share

#: An entry c becomes floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 1024, 100_000
ROWS_AT_ONCE = 4096
#: Pivots below this share of the largest variance count as 0.
LEAST_PIVOT = 1e-13


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` without the vectors that are null or empty, or hold null, NaN or infinite entries.

    Only vectors of one length can be compared: the most frequent one stays.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < F.lit(float("inf"))))
    found = vectors.select("vec_id", "embedding").where(finite & (F.size("embedding") > 0))
    length = found.groupBy(F.size("embedding").alias("length")).count().agg(F.max_by("length", F.struct("count", "length"))).first()[0]
    return found.where(F.size("embedding") == F.lit(length))


def _parts(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Some rows at a time, and their vectors as whole numbers."""
    for batch in batches:
        for part in (batch.slice(i, ROWS_AT_ONCE) for i in range(0, len(batch), ROWS_AT_ONCE)):
            entries = part.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            yield part, (np.floor(SCALE * entries).astype(np.int64) + SHIFT).reshape(-1, width)


def _summed(vectors: DataFrame, width: int, rows: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all vectors of the matrices, of ``rows`` rows, that ``part`` makes of some of them.

    Each task adds up its own; the rows of these sums are then added up apart from each other.
    """

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, x in _parts(batches, width):
            total = part(x) if total is None else total + part(x)
        if total is not None:
            at = np.repeat(np.arange(total.shape[0]), total.shape[1])
            yield pa.RecordBatch.from_pydict({"i": at, "j": np.tile(np.arange(total.shape[1]), total.shape[0]), "value": total.ravel()})

    value = F.col("value").cast("decimal(38,0)" if kind == "bigint" else kind)
    cells = vectors.mapInArrow(added, f"i bigint, j bigint, value {kind}").groupBy("i", "j").agg(F.sum(value).alias("value")).toArrow()
    found = np.zeros((rows, int(pc.max(cells["j"]).as_py() or 0) + 1), np.float64 if kind == "double" else object)
    found[cells["i"].to_numpy(), cells["j"].to_numpy()] = cells["value"].to_pylist()
    return found


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor L, with a column for each pivot that is not 0, so that L times its transpose is ``matrix``.

    With its rows in the order of the pivots it is triangular.
    """
    rest, columns = matrix.astype(np.float64).copy(), []
    least = LEAST_PIVOT * max(rest.diagonal().max(initial=0), 0)
    for _ in range(len(rest)):
        pivot = int(rest.diagonal().argmax())
        if not rest[pivot, pivot] > least:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(column, column)
        rest[pivot, :] = rest[:, pivot] = 0
        columns.append(column)
    return np.stack(columns, 1) if columns else np.zeros((len(rest), 0))


def rotated(factor: np.ndarray, rounds: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of ``factor`` times its transpose, by one-sided Jacobi rotations."""
    columns = factor.T.copy()
    for _ in range(rounds):
        largest = 0.0
        for i in range(len(columns) - 1):
            for j in range(i + 1, len(columns)):
                a, b, c = columns[i] @ columns[i], columns[j] @ columns[j], columns[i] @ columns[j]
                if abs(c) <= 1e-16 * np.sqrt(a * b):
                    continue
                largest = max(largest, abs(c) / np.sqrt(a * b))
                slope = (b - a) / (2 * c)
                tangent = (1.0 if slope >= 0 else -1.0) / (abs(slope) + np.hypot(1, slope))
                cosine = 1 / np.hypot(1, tangent)
                columns[i], columns[j] = cosine * (columns[i] - tangent * columns[j]), cosine * (columns[j] + tangent * columns[i])
        if largest < 1e-15:
            break
    lengths = np.sqrt((columns**2).sum(1))
    order = np.argsort(-lengths, kind="stable")
    return lengths[order] ** 2, (columns[order] / lengths[order, None]).T


class Whitening(NamedTuple):
    """What was learned from ``n`` vectors: sums by dimension, variances and components (columns), and the variance of all dimensions."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total: float

    def project(self, x: np.ndarray) -> np.ndarray:
        """The whitened coordinates of whole-number vectors."""
        return self.centred(x) @ (self.components / np.sqrt(self.variances))

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Vectors less their mean; the whole numbers are taken apart first, so nothing is rounded away."""
        whole = np.array([int(s) // self.n for s in self.sums], np.int64)
        return (x - whole) - np.array([int(s) % self.n / self.n for s in self.sums])


def fit(vectors: DataFrame, most: int) -> Whitening | None:
    """Up to ``most`` components of all ``vectors`` (see ``usable``), which have one length; None if there are none."""
    first = vectors.first()
    if first is None:
        return None
    width = len(first["embedding"])
    ones = lambda x: np.vstack([x.sum(0), np.full(width, len(x))])
    sums, counts = _summed(vectors, width, 2, ones, "bigint")
    start = Whitening(int(counts[0]), sums, np.zeros(0), np.zeros((width, 0)), 0.0)

    def products(x: np.ndarray) -> np.ndarray:
        away = start.centred(x)
        return away.T @ away

    scatter = _summed(vectors, width, width, products, "double")
    values, components = rotated(pivoted_cholesky(scatter / start.n))
    return start._replace(variances=values[:most], components=components[:, :most], total=float(scatter.trace()) / start.n)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity: its largest absolute difference."""
    k = len(model.variances)
    if not k:
        return 0.0

    def products(x: np.ndarray) -> np.ndarray:
        y = model.project(x)
        return np.vstack([y.T @ y, y.sum(0)])

    found = _summed(vectors, len(model.sums), k + 1, products, "double") / model.n
    return float(np.abs(found[:k] - np.outer(found[k], found[k]) - np.eye(k)).max())


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id, deviation, whitened``: how far each vector is from the mean, and its coordinates.

    The deviation is the sum over dimensions of (n * x - sum) squared, exact.
    """
    shared, width = share(vectors, model), len(model.sums)

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared()
        sums = np.array([int(s) for s in model.sums], np.int64)
        for part, x in _parts(batches, width):
            away = np.abs(model.n * x - sums)
            high, low = away >> 24, away & 0xFFFFFF  # so that no sum of products leaves 64 bits
            squares = [(a * b).sum(1).tolist() for a, b in ((high, high), (high, low), (low, low))]
            exact = [(h << 48) + (m << 25) + l for h, m, l in zip(*squares)]
            yield pa.RecordBatch.from_pydict({
                "vec_id": part.column("vec_id"), "deviation": pa.array(exact, pa.decimal128(38, 0)),
                "whitened": pa.array(list(model.project(x)), pa.list_(pa.float64())),
            })

    return vectors.mapInArrow(mapped, f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, deviation decimal(38,0), whitened array<double>")
