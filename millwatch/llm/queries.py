"""Ready-to-run jobs over ``documents``, ``labels`` and ``benchmark``.

Each takes ``(spark, data_dir)``, where ``data_dir`` holds the tables as
``<name>.parquet``, and returns a DataFrame with a row for every document.
Vocabulary files of tokenizers are read from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwatch.llm import decontamination, licenses, near_duplicates, packing, personal_data, pieces, quality, sentencepiece_lattice, token_counts, token_files, toxicity, whitening
from millwatch.session import new_run_dir
from millwatch.sources.tables import table_path

END_OF_DOCUMENT = 2
SEQUENCE_LENGTH, SEQUENCE_END = 4096, 1
COMPONENTS = 8
ACCEPTED_QUALITY = 0.7
#: What the quality classifier sees besides the text.
METADATA = ["n_chars"]


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")


def vocabulary(name: str) -> str:
    """Path of a tokenizer's vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Whether a document is kept from training, so that a model can be judged on it."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def training_labels(spark: SparkSession, data_dir: str, docs: DataFrame, label: str) -> DataFrame:
    """``docs`` with column ``label``: the labelled documents that are not held out."""
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~held_out()).select("doc_id", label)
    return docs.join(labels, "doc_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each text is of good quality, and whether it is accepted."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text", *METADATA)
    model = quality.fit(training_labels(spark, data_dir, docs, "quality").withColumnRenamed("quality", "label"), metadata=METADATA)
    return quality.score(docs, model, METADATA).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPTED_QUALITY).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash and the smallest id among the documents it is linked with."""
    groups = near_duplicates.near_duplicate_groups(documents(spark, data_dir))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts for budgets and sampling, without tokenizing."""
    return token_counts.token_counts(documents(spark, data_dir), pieces.load(vocabulary("piece_bpe_32k.model")))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data, for audits of what redaction removes."""
    found = personal_data.personal_data(documents(spark, data_dir))
    place = lambda kind: F.transform(F.coalesce(F.element_at("found", kind), F.array()), lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))
    count = lambda kind: F.coalesce(F.size(F.element_at("found", kind)), F.lit(0)).cast("bigint").alias(f"n_{kind}")
    listed = lambda kinds: F.concat_ws(",", F.concat(*map(place, kinds)))
    base = personal_data.KINDS[:4]
    return found.select("doc_id", *map(count, base), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(personal_data.KINDS).alias("spans"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licence notices each document carries."""
    return licenses.license_notices(documents(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats passages of the benchmark, and of which items."""
    folder = new_run_dir(spark, "positional-index")
    decontamination.build_index(documents(spark, data_dir)).write.parquet(folder)
    found = decontamination.contamination(spark.read.parquet(folder), spark.read.parquet(table_path(data_dir, "benchmark")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), decontamination.is_contaminated().alias("contaminated"),
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the token ids of all documents and reads them back: each document's place, length and checksum."""
    folder = new_run_dir(spark, "token-files")
    token_files.write(documents(spark, data_dir), folder, vocabulary("word_bpe_49k.json"), END_OF_DOCUMENT)

    def checksums(ids: np.ndarray, firsts: np.ndarray) -> dict:
        data = ids.astype("<u4")
        return {"ids_crc32": pa.array([zlib.crc32(data[a:b]) for a, b in zip(firsts.tolist(), firsts[1:].tolist())], pa.int64())}

    stored = token_files.read(spark, folder)
    return token_files.with_starts(token_files.map_ids(stored, checksums, "ids_crc32 bigint"), stored).select("doc_id", "start", "n_tokens", "ids_crc32")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities of two kinds of toxic text and of toxicity as a whole, and whether a text counts as toxic."""
    docs, categories = documents(spark, data_dir), ["kind_1", "kind_2", "toxic"]
    models = toxicity.fit(training_labels(spark, data_dir, docs, "toxic"), ["toxic"], more=2)
    return toxicity.score(docs, models, categories).withColumn("predicted", (F.col("toxic") >= 0.5).cast("int"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of each document, with the checksum of the text that they decode to."""
    table = pieces.load(vocabulary("piece_bpe_32k.model"))
    encoded = sentencepiece_lattice.encode(documents(spark, data_dir), table)
    return sentencepiece_lattice.with_decoded(encoded, table).select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids", F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """In which training sequence each piece of each document lies, and where."""
    cut = packing.token_pieces(documents(spark, data_dir), vocabulary("word_bpe_49k.json"), SEQUENCE_END, SEQUENCE_LENGTH)
    packed = packing.pack(cut.withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_LENGTH, new_run_dir(spark, "packed"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main components of each embedding, scaled to a variance of 1; one row for each vector and component."""
    vectors = whitening.usable(spark.read.parquet(table_path(data_dir, "embeddings")))
    model = whitening.fit(vectors, COMPONENTS)
    columns = "vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"
    if model is None or not len(model.variances):
        return spark.createDataFrame([], "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")
    rows = whitening.whiten(vectors, model).select("vec_id", F.col("deviation").cast("bigint"), F.posexplode("whitened").alias("at", "whitened"))
    explained = F.array(*[F.lit(float(v / model.total)) for v in model.variances])
    return rows.select(
        "*", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), explained[F.col("at")].alias("explained"),
        F.lit(whitening.identity_error(vectors, model)).alias("identity_error"),
    ).select(*columns)
