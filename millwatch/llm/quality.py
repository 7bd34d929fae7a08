"""Text quality by a factorisation machine.

The machine weighs each feature of a text and, through a low-rank vector per
feature, each pair of features that occur together.  A text is scored in time
linear in its features: the sum over all pairs is half the difference between
the squared sum and the sum of squares.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwatch.llm import sparse_models
from millwatch.llm.texts import map_texts, share


def fit(labelled: DataFrame, training_rows: int = 20_000, rank: int = 6, metadata: list[str] = ()) -> sparse_models.Model | None:
    """A machine for rows ``doc_id, text, label`` (1: good, 0: bad; others are left out).

    It learns from about ``training_rows`` rows at most and sees nothing but
    the text and the numeric columns ``metadata``, four at most.  Returns None
    when a class has no row.
    """
    rows, labels = sparse_models.sample(labelled, ["label"], training_rows, metadata=metadata)
    labels = labels[:, 0]
    return sparse_models.fit(rows, labels, rank) if 0 < labels.sum() < len(labels) else None


def probability(model: sparse_models.Model, texts: pa.Array, metadata: list[pa.Array] = ()) -> np.ndarray:
    """How likely each text is good, given the columns that the model was fitted with."""
    return model.probability(sparse_models.with_metadata(sparse_models.text_rows(texts), metadata))


def score(docs: DataFrame, model: sparse_models.Model | None, metadata: list[str] = ()) -> DataFrame:
    """``doc_id, score``: how likely each whole text is good, 0 to 1; one row per row of ``docs``.

    Null texts count as empty.  Without a model every score is 0.5.
    """
    if model is None:
        return docs.select("doc_id", F.lit(0.5).alias("score"))
    shared = share(docs, model)

    def scored(part: pa.RecordBatch) -> dict:
        return {"score": pa.array(probability(shared(), part.column("text"), [pc.struct_field(part.column("doc_id"), m) for m in metadata]), pa.float64())}

    rows = docs.select(F.struct("doc_id", *metadata).alias("doc_id"), "text")
    return map_texts(rows, scored, "score double").select("doc_id.doc_id", "score")
