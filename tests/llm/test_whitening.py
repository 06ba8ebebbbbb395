"""Whitening against NumPy's eigenvectors and plain determinants, on made-up vectors."""

from __future__ import annotations

from decimal import localcontext

import numpy as np
import pytest

from pyroframe.llm import whitening

KIND = "vec_id bigint, embedding array<double>, id string, vector int"


def matrices() -> list[np.ndarray]:
    draw = np.random.default_rng(3)
    out = [np.diag([5, 5, 0, 2]), np.array([[0]]), np.array([[7]]), np.kron(np.eye(3, dtype=int), [[2, 1], [1, 2]])]
    for size, rank in ((3, 3), (6, 4), (12, 12)):
        half = draw.integers(-9, 10, (rank, size)) * (draw.random((rank, size)) < 0.5)
        out.append(half.T @ half)
    return [m.astype(object) for m in out]


@pytest.mark.parametrize("matrix", matrices(), ids=lambda m: f"{len(m)}")
def test_polynomial_roots_and_components(spark, matrix):
    coefficients = whitening.characteristic_polynomial(spark, matrix)
    assert np.allclose(np.array(coefficients[::-1], float), np.poly(matrix.astype(float)), rtol=1e-6, atol=1e-3 * max(1, float(max(map(abs, coefficients))) * 1e-6))
    values = np.sort(np.linalg.eigvalsh(matrix.astype(float)))[::-1]
    positive = values[values > 1e-9 * max(1, values[0])]
    with localcontext(prec=whitening.DIGITS):
        roots = whitening.largest_roots(coefficients, 99)
        components = whitening.unit_components(matrix, roots)
    assert len(roots) == len(positive) and np.allclose(np.array(roots, float), positive, rtol=1e-12)
    assert np.allclose(components.T @ components, np.eye(len(roots)), atol=1e-14)
    assert np.allclose(matrix.astype(float) @ components, components * np.array(roots, float), atol=1e-12 * max(1, values[0]))


def test_roots_above_counts_repeated_roots():
    coefficients = [int(c) for c in np.poly([0, 0, 3, 3, 8])[::-1].round()]
    assert [whitening.roots_above(coefficients, p) for p in (0, 2, 3, 7, 8)] == [3, 3, 1, 1, 0]


def test_whitened_rows_equal_a_plain_projection(spark, tmp_path):
    draw = np.random.default_rng(4)
    vectors = (draw.normal(size=(300, 5)) * [3, 2, 1, 0.5, 0.2]).tolist()
    bad = [None, [1.0, None], [float("nan")] * 5, [float("inf"), 0.0]]
    rows = [(k, v, "x", 0) for k, v in enumerate([*vectors, *bad, *[vectors[0]] * 50, vectors[1][:3]])]
    spark.createDataFrame(rows, KIND).drop("id", "vector").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whitening.whitened_embeddings(spark, str(tmp_path)).toPandas()
    good = {k: np.floor(np.array([*v, 0, 0][:5]) * 64).astype(int) for k, v, *_ in rows if not 300 <= k < 304}
    distinct = np.unique(list(good.values()), axis=0)
    values, turned = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert set(found.n) == {len(distinct)} and len(found) == 5 * len(good) and found.identity_error.max() < 1e-12
    for component, part in found.groupby("component"):
        plain = [(good[k] - distinct.mean(0)) @ turned[:, -component] / values[-component] ** 0.5 for k in part.vec_id]
        assert np.allclose(np.abs(plain), np.abs(part.whitened), atol=1e-9) and abs(np.dot(plain, part.whitened)) > 0.99 * np.dot(plain, plain)
        assert np.allclose(part.explained, values[-component] / values.sum())
        assert [int(((len(distinct) * good[k] - distinct.sum(0)) ** 2).sum()) for k in part.vec_id] == part.deviation.tolist()


def test_few_or_equal_vectors_have_no_components(spark):
    for rows in ([], [(1, [], "a", 1)], [(1, [1.0, 2.0], "a", 1), (None, [1.0, 2.0], None, None)]):
        vectors = whitening.whole_steps(spark.createDataFrame(rows, KIND), "vec_id", "embedding")
        model = whitening.fit_whitening(vectors.select("vector").distinct())
        assert [r["whitened"] for r in whitening.whiten(vectors, model).collect()] == [[]] * len(rows)
        assert whitening.identity_error(vectors, model) is None


def test_large_numbers_add_up_exactly(spark):
    vectors = whitening.whole_steps(spark.createDataFrame([(k, [2.0**40 + k, -(2.0**40) * k * k], "a", 1) for k in range(4)], KIND), "vec_id", "embedding")
    model = whitening.fit_whitening(vectors)
    assert len(model.deviations) == 2 and whitening.identity_error(vectors, model) < 1e-9
