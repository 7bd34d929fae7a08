"""Toxicity categories by a chain of linear models.

The categories are predicted one after another, and each model also sees the
probabilities of those before it.  In training these come from models that
have not seen the text in question, as they will when new texts are scored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millwatch.llm import sparse_models
from millwatch.llm.sparse_models import Model, Rows
from millwatch.llm.texts import map_texts, share

FOLDS = 3
#: Kinds of toxic texts are told apart by the words that are most typical of toxic texts.
TELLING_WORDS = 300


def with_feature(rows: Rows, number: int, values: np.ndarray) -> Rows:
    """``rows`` with the feature after the text's own ones by ``number``, one value a row."""
    ends = rows.firsts[1:]
    return Rows(np.insert(rows.features, ends, sparse_models.SPACE + number), np.insert(rows.values, ends, values.astype(np.float32)), rows.firsts + np.arange(len(rows.firsts)))


def _fit(rows: Rows, labels: np.ndarray) -> Model:
    """A linear model; labels that are all alike give that label whatever the text."""
    if 0 < labels.sum() < len(labels):
        return sparse_models.fit_linear(rows, labels)
    width = sparse_models.WIDTH
    return Model(30.0 if labels.sum() else -30.0, np.zeros(width, np.float32), np.zeros((width, 0), np.float32))


def kinds(rows: Rows, labels: np.ndarray, number: int) -> np.ndarray:
    """Parts the rows labelled 1 into ``number`` kinds by the words that tell them from the others; a column of 0 and 1 for each.

    Each kind gathers around a row unlike those of the kinds before it.  Where
    rows have no such words in common, later kinds may be empty.
    """
    found = np.zeros((len(labels), number), np.float32)
    mine = np.flatnonzero(labels == 1)
    if not 0 < len(mine) < len(labels):
        return found
    words = np.where(rows.features < sparse_models.WORD_SPACE, rows.features, sparse_models.WORD_SPACE)
    seen = np.bincount(words, np.repeat(labels, np.diff(rows.firsts)), sparse_models.WORD_SPACE + 1)
    expected = np.bincount(words, minlength=sparse_models.WORD_SPACE + 1) * labels.mean()
    evidence = ((seen - expected) / np.sqrt(expected + 1))[:-1]
    telling = np.argsort(-evidence, kind="stable")[:TELLING_WORDS]
    place = np.full(sparse_models.WORD_SPACE + 1, len(telling))
    place[telling] = np.arange(len(telling))
    part = rows.take(mine)
    table = np.zeros((len(mine), len(telling) + 1), np.float32)
    table[np.repeat(np.arange(len(mine)), np.diff(part.firsts)), place[np.where(part.features < sparse_models.WORD_SPACE, part.features, sparse_models.WORD_SPACE)]] = 1
    table = table[:, :-1] / np.maximum(np.sqrt(table[:, :-1].sum(1, keepdims=True)), 1)
    centres = table[[int(table.sum(1).argmax())]]
    while len(centres) < number:
        centres = np.vstack([centres, table[[int((table @ centres.T).max(1).argmin())]]])
    for _ in range(20):
        kind = (table @ centres.T).argmax(1)
        sums = np.stack([table[kind == k].sum(0) for k in range(number)])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    found[mine, kind] = 1
    return found


def fit(labelled: DataFrame, categories: list[str], training_rows: int = 20_000, more: int = 0) -> list[Model]:
    """One model for each of ``categories``, columns of 0 or 1 beside ``doc_id, text``, in that order.

    ``more`` categories come before these: kinds of texts of the last category,
    found in the texts themselves.  Learns from about ``training_rows`` rows at most.
    """
    rows, labels = sparse_models.sample(labelled, categories, training_rows, presence=True)
    labels = np.hstack([kinds(rows, labels[:, -1], more), labels]) if more else labels
    fold, models = np.arange(len(labels)) % FOLDS, []
    for number in range(labels.shape[1]):
        models.append(_fit(rows, labels[:, number]))
        if number + 1 < labels.shape[1]:
            unseen = np.zeros(len(labels))
            for k in range(FOLDS if len(labels) else 0):
                mine, others = np.flatnonzero(fold == k), np.flatnonzero(fold != k)
                if len(mine):
                    unseen[mine] = _fit(rows.take(others), labels[others, number]).probability(rows.take(mine))
            rows = with_feature(rows, number, unseen) if len(labels) else rows
    return models


def score(docs: DataFrame, models: list[Model], categories: list[str]) -> DataFrame:
    """``doc_id`` and the probability of each category, one row per row of ``docs``; null texts count as empty."""
    shared = share(docs, models)

    def scored(part: pa.RecordBatch) -> dict:
        rows, out = sparse_models.text_rows(part.column("text"), presence=True), {}
        for number, (name, model) in enumerate(zip(categories, shared())):
            out[name] = pa.array(model.probability(rows), pa.float64())
            rows = with_feature(rows, number, out[name].to_numpy())
        return out

    return map_texts(docs, scored, ", ".join(f"{name} double" for name in categories))
