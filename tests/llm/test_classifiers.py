"""Classifiers, by their accuracy on documents that they have not seen."""

import numpy as np
import pyarrow as pa
import pytest

from millwatch.llm import quality, queries, sparse_models, toxicity


@pytest.fixture(scope="module")
def judged(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return data_dir, labels.where(queries.held_out())


def test_quality_of_unseen_documents(spark, judged):
    data_dir, labels = judged
    scored = queries.quality_scores(spark, data_dir).where("held_out").join(labels, "doc_id").toPandas()
    right = scored.predicted == scored.quality
    assert right.mean() > 0.98 and right[scored.quality == 0].mean() > 0.9


def test_toxicity_of_unseen_documents(spark, judged):
    data_dir, labels = judged
    scored = queries.toxicity_scores(spark, data_dir).withColumnRenamed("toxic", "p").join(labels, "doc_id").toPandas()
    right = scored.predicted == scored.toxic
    assert right[scored.toxic == 1].mean() > 0.8 and right[scored.toxic == 0].mean() > 0.98


def test_pairwise_terms_equal_the_sum_over_all_pairs():
    random = np.random.default_rng(0)
    model = sparse_models.Model(0.3, random.normal(size=20), random.normal(size=(20, 3)))
    rows = sparse_models.Rows(np.array([1, 4, 7, 2, 9]), np.array([0.5, 1.0, 2.0, 1.0, 3.0]), np.array([0, 3, 5]))
    for row, got in enumerate(model.raw(rows)):
        at = range(rows.firsts[row], rows.firsts[row + 1])
        want = model.bias + sum(model.weights[rows.features[i]] * rows.values[i] for i in at)
        want += sum(model.vectors[rows.features[i]] @ model.vectors[rows.features[j]] * rows.values[i] * rows.values[j] for i in at for j in at if i < j)
        assert got == pytest.approx(want)


def test_machine_learns_that_two_words_matter_only_together():
    texts = [f"{a} {b} filler" for a in ("red", "blue") for b in ("car", "sky")] * 60
    labels = np.array([(("red" in t) == ("car" in t)) for t in texts], np.float32)
    rows = sparse_models.text_rows(pa.array(texts))
    machine = sparse_models.fit(rows, labels, rank=4, epochs=60)
    assert ((machine.probability(rows) > 0.5) == labels).all()


def test_metadata_decides_where_texts_are_alike():
    values = pa.array([1, 1000, None] * 40)
    rows = sparse_models.with_metadata(sparse_models.text_rows(pa.array(["same text"] * 120)), [values])
    labels = np.array([0, 1, 1] * 40, np.float32)
    assert ((sparse_models.fit(rows, labels, rank=2, epochs=30).probability(rows) > 0.5) == labels).all()


def test_kinds_part_toxic_texts_by_their_words():
    # Made-up stand-ins for two vocabularies of abuse among harmless words.
    texts = [f"grub snark w{i} plain" for i in range(60)] + [f"zorp blat w{i} plain" for i in range(60)] + [f"w{i} plain words" for i in range(400)]
    labels = np.array([1.0] * 120 + [0.0] * 400, np.float32)
    found = toxicity.kinds(sparse_models.text_rows(pa.array(texts), presence=True), labels, 2)
    assert not found[120:].any() and {tuple(found[:60].sum(0)), tuple(found[60:120].sum(0))} == {(60, 0), (0, 60)}


def test_odd_rows_have_scores(odd_docs, no_docs):
    for docs in (odd_docs, no_docs):
        model = quality.fit(docs)
        assert model is None
        assert quality.score(docs, model).where("score = 0.5").count() == docs.count()
    labelled = odd_docs.selectExpr("doc_id", "text", "cast(length(text) > 20 as int) label", "cast(doc_id % 2 as int) a", "0 b")
    scored = quality.score(odd_docs, quality.fit(labelled))
    assert scored.where("score between 0 and 1").count() == odd_docs.count()
    for training in (labelled, labelled.limit(0)):
        models = toxicity.fit(training, ["a", "b"])
        assert toxicity.score(odd_docs, models, ["a", "b"]).where("a between 0 and 1 and b < 0.001").count() == odd_docs.count()
        assert toxicity.score(no_docs, models, ["a", "b"]).count() == 0
