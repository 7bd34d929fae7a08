"""The manifest against a plain tree over all rows."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from millwatch.llm import manifest
from millwatch.session import new_run_dir


def hashed(parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_path(leaves, place):
    """Siblings of a leaf by level, before and after it, and the root."""
    path = []
    while len(leaves) > 1:
        first = place // 8 * 8
        path.append(("".join(leaves[first:place]), "".join(leaves[place + 1 : first + 8])))
        leaves, place = [hashed(leaves[i : i + 8]) for i in range(0, len(leaves), 8)], place // 8
    return path, leaves[0]


def test_leaf_tells_nulls_from_texts(spark):
    rows = [(1, None, "de", 4, "ä:-b"), (None, "", "-", None, None)]
    df = spark.createDataFrame(rows, "doc_id bigint, source string, lang string, n_chars bigint, text string")
    found = df.select(manifest.leaf("doc_id", "source", "lang", "n_chars", "text")).collect()
    assert [r[0] for r in found] == [hashed(["1:1-2:de1:45:ä:-b"]), hashed(["-0:1:---"])]


@pytest.mark.parametrize("sizes", [{"de": 1}, {None: 3, "": 1, "en": 9, "fr": 64, "pt": 65}, {"a": 9000, "b": 700}, {f"l{i}": 2 for i in range(20)}, {}])
def test_versions_equal_those_of_a_plain_tree(spark, sizes):
    rows = [(i, lang, hashed([f"{lang}{i}"]), hashed([f"{lang}{i}{'x' * (i % 3 == 0)}"])) for lang, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows, "doc_id bigint, lang string, leaf string, found string").orderBy(F.rand(1))
    got = {r.leaf: r for r in manifest.versions(df.withColumn("tree", F.lit(1)), new_run_dir(spark, "manifest")).collect()}
    assert len(got) == len(rows)
    languages = sorted(sizes, key=lambda lang: (lang is not None, lang or ""))
    leaves = {lang: [r[2] for r in rows if r[1] == lang] for lang in languages}
    tops = [plain_path(leaves[lang], 0)[1] for lang in languages]
    for place, lang, leaf, found in rows if len(rows) < 500 else rows[::97]:
        (low, subroot), (high, root) = plain_path(leaves[lang], place), plain_path(tops, languages.index(lang))
        r = got[leaf]
        assert (r.doc_id, r.subroot, r.root, r.siblings) == (place, subroot, root, [x for level in low + high for x in level])
        own = found
        for before, after in low + high:
            own = hashed([before, own, after])
        assert r.copied[-1] == own and r.copied[0] == found and (own == root) == (place % 3 != 0)


def test_repeated_and_missing_ids(spark, odd_docs):
    leaves = odd_docs.select("doc_id", "lang", manifest.leaf("doc_id", "source", "lang", "n_chars", "text").alias("leaf")).withColumn("found", F.col("leaf"))
    rows = manifest.versions(leaves, new_run_dir(spark, "manifest")).collect()
    assert len(rows) == odd_docs.count() and all(r.copied[-1] == r.root for r in rows)
