"""Whitened vectors against numpy's eigenvectors, and the eigenvalue solver on awkward matrices."""

import numpy as np
import pytest

from regstack.llm import whitening


def _symmetric(kind):
    random = np.random.default_rng(3)
    rows = random.normal(size=(200, 12))
    if kind == "repeated":
        q = np.linalg.qr(rows[:12])[0]
        return q @ np.diag([5, 5, 5, 5 - 1e-14, 2, 2, 1, 1, 1, 0, 0, 0]) @ q.T
    if kind == "diagonal":
        return np.diag(np.arange(12.0) % 4)
    if kind == "rank one":
        return np.outer(rows[0], rows[0])
    if kind == "wide":
        return np.cov(rows * 10.0 ** np.arange(-6, 6), rowvar=False)
    return np.cov(rows, rowvar=False)


@pytest.mark.parametrize("kind", ["plain", "repeated", "diagonal", "rank one", "wide"])
def test_leading_components(kind):
    matrix = _symmetric(kind)
    values, vectors = whitening.principal_components(matrix, 6)
    expected = np.linalg.eigvalsh(matrix)[::-1]
    assert len(values) == {"rank one": 1}.get(kind, 6)
    np.testing.assert_allclose(values, expected[: len(values)], rtol=1e-12, atol=1e-14 * expected[0])
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    np.testing.assert_allclose(matrix @ vectors, vectors * values, atol=1e-13 * expected[0])


@pytest.mark.parametrize("matrix", [np.zeros((0, 0)), np.zeros((3, 3))])
def test_no_variance_no_components(matrix):
    assert len(whitening.principal_components(matrix)[0]) == 0


def test_one_and_two_dimensions():
    assert whitening.principal_components(np.array([[2.5]]))[0] == [2.5]
    np.testing.assert_allclose(whitening.principal_components(np.array([[2.0, 1], [1, 2]]))[0], [3, 1])


def _rows():
    random = np.random.default_rng(9)
    rows = (random.normal(size=(300, 7)) * [3, 2, 1.5, 1, 0.2, 0.2, 0.1]).astype(np.float32).tolist()
    return [*enumerate([*rows, *rows[:20], rows[0]]), (5, rows[5]), (None, rows[1])]


ODD = [None, [], [1.0], [None] * 7, [float("nan")] * 7, [float("inf")] * 7, [1e30] * 7]
SCHEMA = "vec_id bigint, embedding array<float>, x string"


def test_all_rows(spark):
    rows = _rows()
    odd = [(10_000 + i, v, "") for i, v in enumerate(ODD)]
    found = whitening.whiten(spark.createDataFrame([(*r, "") for r in rows] + odd, SCHEMA)).collect()
    steps = [(i, np.floor(256 * np.array(v, np.float64)).astype(int)) for i, v in rows]
    fit = np.unique([x for _, x in steps], axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit, rowvar=False, bias=True))
    expected = {}
    for i, x in steps:
        for k in range(1, 5):
            white = (x - sums / n) @ vectors[:, -k] / np.sqrt(values[-k])
            expected.setdefault((i, k), (int(((n * x - sums) ** 2).sum()), white, values[-k] / values.sum()))
    assert len(found) == 4 * len(rows)
    signs = {k: np.sign(next(r.whitened for r in found if (r.vec_id, r.component) == (0, k)) * expected[0, k][1]) for k in range(1, 5)}
    for r in found:
        deviation, white, explained = expected[r.vec_id, r.component]
        assert (r.n, r.deviation) == (n, deviation)
        assert abs(r.whitened * signs[r.component] - white) < 1e-9
        assert abs(r.explained - explained) < 1e-12
        assert r.identity_error < 1e-12


def test_nothing_to_whiten(spark):
    for vectors in ([], ODD[:2], [[1.0, 2.0]] * 3):
        table = spark.createDataFrame([(i, v, "") for i, v in enumerate(vectors)], SCHEMA)
        assert whitening.whiten(table).count() == 0
