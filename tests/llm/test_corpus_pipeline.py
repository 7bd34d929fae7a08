"""The stages of the corpus pipeline, each by what it drops, changes and keeps."""

import corpus_pipeline
from millwatch.llm import queries


def run_stages(spark, docs, data_dir):
    """What each stage returns, by name."""
    found = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, data_dir).persist()
        found[name] = docs
    return found


def test_each_stage_keeps_clean_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = run_stages(spark, docs, data_dir)
    names = [name for name, _ in corpus_pipeline.STAGES]
    assert all(found[n].schema == docs.schema for n in names[:-1])
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    good = labels.where("quality = 1").join(docs, "doc_id")
    assert found["quality"].join(good.select("doc_id"), "doc_id").count() > 0.95 * good.count()
    groups = queries.near_duplicate_documents(spark, data_dir)
    kept = found["near duplicates"].join(groups, "doc_id")
    assert kept.select("component_id").distinct().count() == kept.count() == found["near duplicates"].count()
    assert found["personal data"].count() == found["decontamination"].count() == found["encoding"].count()
    flagged = queries.benchmark_contamination(spark, data_dir).where("contaminated")
    assert flagged.count() > 0 and found["decontamination"].join(flagged, "doc_id").count() == 0
    assert found["near duplicates"].join(flagged, "doc_id", "left_anti").count() == found["decontamination"].count()


def test_odd_and_missing_documents(spark, odd_docs, no_docs, data_root):
    for docs in (odd_docs, no_docs):
        found = run_stages(spark, docs.drop("label"), f"{data_root}/sf0.001")
        assert found["encoding"].count() <= docs.count()
    assert found["encoding"].columns == ["doc_id", "ids"]
