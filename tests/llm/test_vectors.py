"""Linked embeddings against the cosines of all pairs."""

import numpy as np

from regstack.llm import vectors


def _brute(rows):
    usable = [(i, np.array(v, np.float64)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    ids = [i for i, _ in usable]
    unit = np.array([v / np.linalg.norm(v) for _, v in usable])
    close = unit @ unit.T >= 0.95
    np.fill_diagonal(close, False)
    label = np.array(ids)
    while True:
        lower = np.array([min(label[i], *label[close[i]]) if close[i].any() else label[i] for i in range(len(ids))])
        if (lower == label).all():
            break
        label = lower
    found = {i: (i, int(n), int(c), i == c) for i, n, c in zip(ids, close.sum(axis=1), label, strict=True)}
    return sorted((found.get(i, (i, 0, i, True)) for i, _ in rows), key=str)


def _rows():
    random = np.random.default_rng(4)
    near = random.normal(size=16) + 0.12 * random.normal(size=(150, 16))
    rows = [*random.normal(size=(300, 16)), *near, *([random.normal(size=16)] * 60), 3 * near[0]]
    rows = [row.astype(np.float32).tolist() for row in rows]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, []]
    order = random.permutation(len(rows) + len(odd))
    return [*((int(i), row) for i, row in zip(order, [*rows, *odd], strict=True)), (None, rows[0])]


def test_links_and_components(spark, monkeypatch):
    monkeypatch.setattr(vectors, "INTERVAL", 64)
    monkeypatch.setattr(vectors, "LEAF", 16)
    rows = _rows()
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id bigint, embedding array<float>, id int")
    found = vectors.near_duplicate_vectors(table).collect()
    assert sorted((tuple(r) for r in found), key=str) == [(*r[:2], *r[2:]) for r in _brute(rows)]


def test_nothing_to_compare(spark):
    empty = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert vectors.near_duplicate_vectors(empty).count() == 0
    zero = spark.createDataFrame([(4, [0.0, 0.0])], "vec_id bigint, embedding array<float>")
    assert [tuple(r) for r in vectors.near_duplicate_vectors(zero).collect()] == [(4, 0, 4, True)]


def test_intervals_meet_without_a_shuffle(spark):
    made = [(i, 1, [float(x) for x in np.random.default_rng(i).normal(size=8)]) for i in range(50)]
    rows = spark.createDataFrame(made, "id bigint, weight bigint, vector array<double>").repartition(3)
    axes = vectors.principal_axes(rows)
    intervals = vectors.grid_order(rows, axes, 0.4).checkpoint()
    plan = vectors.join_intervals(intervals, axes, 0.4)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "Exchange" not in plan
