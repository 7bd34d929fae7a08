"""From raw documents to token ids for training, stage by stage.

Each stage takes ``(spark, docs, sf_dir)``, works on all documents that the one
before it kept, and returns documents with the columns it was given; the last
returns token ids.  ``sf_dir`` holds the tables ``labels`` and ``benchmark``.
Rows are told apart by ``doc_id``; rows that share one share their fate where a
stage drops documents, and rows without one are judged by themselves or kept.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from millwatch.llm import decontamination, near_duplicates, personal_data, pieces, quality, queries, sentencepiece_lattice
from millwatch.llm.texts import map_rows, share
from millwatch.session import new_run_dir
from millwatch.sources.tables import table_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text the quality classifier accepts; all of them if there is nothing to learn from."""
    known = docs.select("doc_id", "text", *queries.METADATA)
    model = quality.fit(queries.training_labels(spark, sf_dir, known, "quality").withColumnRenamed("quality", "label"), metadata=queries.METADATA)
    if model is None:
        return docs
    shared = share(docs, model)

    def accepted(part: pa.RecordBatch) -> pa.RecordBatch:
        scores = quality.probability(shared(), part.column("text"), [part.column(name) for name in queries.METADATA])
        return part.filter(pc.greater_equal(pa.array(scores), queries.ACCEPTED_QUALITY))

    return map_rows(docs, accepted)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest ``doc_id``."""
    groups = near_duplicates.near_duplicate_groups(docs)
    copies = groups.where("doc_id > component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth repeats passages of the benchmark."""
    folder = new_run_dir(spark, "positional-index")
    decontamination.build_index(docs).write.parquet(folder)
    found = decontamination.contamination(spark.read.parquet(folder), spark.read.parquet(table_path(sf_dir, "benchmark")))
    return docs.join(found.where(decontamination.is_contaminated()).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.redacted(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, ids``: the piece ids of each document."""
    return sentencepiece_lattice.encode(docs, pieces.load(queries.vocabulary("piece_bpe_32k.model")))


STAGES = [
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal data", redact_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each stored before the next one reads it."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(path := f"{folder}/{number}")
        docs = spark.read.parquet(path)
    return docs
