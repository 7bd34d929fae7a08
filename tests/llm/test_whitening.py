"""Whitening against the eigenvectors of numpy."""

import numpy as np
import pytest

from millwatch.llm import queries, whitening

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def test_factor_and_rotation_give_the_eigenvectors():
    random = np.random.default_rng(1)
    for rank in (0, 1, 5, 12):
        x = random.normal(size=(12, rank)) * 10.0 ** -np.arange(rank)
        matrix = x @ x.T
        factor = whitening.pivoted_cholesky(matrix)
        assert np.allclose(factor @ factor.T, matrix, atol=1e-12 * max(matrix.max(initial=0), 1))
        values, vectors = whitening.rotated(factor)
        assert np.allclose(matrix @ vectors, vectors * values) and np.allclose(vectors.T @ vectors, np.eye(len(values)))
        assert (np.diff(values) <= 0).all()


def test_unusable_vectors_are_left_out(spark):
    good = [[1.0, 2.0], [0.5, -1.0], [3.0, 0.25]]
    bad = [None, [], [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0], [1.0]]
    df = spark.createDataFrame([(i, v, None) for i, v in enumerate([*good, *bad, good[0]])], SCHEMA)
    vectors = whitening.usable(df)
    assert sorted(r.vec_id for r in vectors.collect()) == [0, 1, 2, 9]
    model = whitening.fit(vectors, 8)
    assert model.n == 4 and len(model.variances) == 2 and whitening.identity_error(vectors, model) < 1e-12


@pytest.mark.parametrize("rows", [[], [(1, None, None)], [(1, [1.0, 2.0], 0)], [(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)]])
def test_without_variance_there_are_no_components(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_whitened_embeddings(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    given = {r.vec_id: r.embedding for r in spark.read.parquet(f"{data_dir}/embeddings.parquet").collect()}
    x = np.floor(1024 * np.array(list(given.values()), np.float64)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(0)
    away = x - sums / n
    values, vectors = np.linalg.eigh(away.T @ away / n)
    want = (away @ vectors[:, ::-1] / np.sqrt(values[::-1]))[:, :8]
    place, got = {i: k for k, i in enumerate(given)}, np.full((n, 8), np.nan)
    for r in queries.whitened_embeddings(spark, data_dir).collect():
        got[place[r.vec_id], r.component - 1] = r.whitened
        assert r.n == n and r.deviation == ((n * x[place[r.vec_id]] - sums) ** 2).sum() and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)
    assert np.allclose(got * np.sign((got * want).sum(0)), want, atol=1e-8)
