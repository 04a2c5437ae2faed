"""Approximate and model-based jobs against brute force and stated bounds."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from regstack.operators import analytics, silver
from regstack.plans import jobs
from regstack.plans.registry import Registry
from tests.builders import companies, establishments


def test_pagerank_matches_power_iteration(spark):
    # A small graph with a dangling node (D) and a node with only out-edges (E).
    edges = [("A", "B", 3), ("B", "A", 1), ("B", "C", 2), ("C", "A", 5), ("C", "D", 1), ("E", "A", 2), ("A", "C", 1)]
    df = spark.createDataFrame(edges, "a string, b string, w long")
    got = {r.node: r.score for r in analytics.pagerank(df, "a", "b", "w").collect()}
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    ix = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, x in edges:
        w[ix[a], ix[b]] += x
    out = w.sum(1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    x = np.ones(n) / n
    for _ in range(5000):
        x = 0.15 / n + 0.85 * (x @ p + x[out == 0].sum() / n)
    assert abs(sum(got.values()) - 1) < 1e-9
    for v in nodes:
        assert abs(got[v] - x[ix[v]]) < 1e-8


def test_state_flow_rank_is_a_distribution(spark, sf001):
    rows = jobs.state_flow_rank(spark, sf001).collect()
    assert abs(sum(r.score for r in rows) - 1) < 1e-9
    ordered = sorted(rows, key=lambda r: r["rank"])
    assert [r["rank"] for r in ordered] == list(range(1, len(rows) + 1))
    assert all(a.score >= b.score for a, b in zip(ordered, ordered[1:]))


def test_approx_distinct_within_five_percent(spark, sf01):
    est = Registry(spark, sf01).establishments
    exact = {
        (r.reference, r.uf): r.n
        for r in est.groupBy("reference", "uf").agg(F.countDistinct("cnpj_basico").alias("n")).collect()
    }
    got = jobs.approx_distinct_companies_by_state(spark, sf01).collect()
    assert len(got) == len(exact)
    for r in got:
        assert abs(r.companies_estimate - exact[(r.reference, r.uf)]) <= 0.05 * exact[(r.reference, r.uf)]


def test_heavy_hitters(spark, sf01):
    reg = Registry(spark, sf01)
    newest = reg.establishments.where(F.col("reference") == reg.latest())
    n = newest.count()
    counts = {r[0]: r[1] for r in newest.groupBy("codigo_cnae_primario").count().collect() if r[0] is not None}
    got = {r.codigo_cnae_primario: r.rows_estimate for r in jobs.approx_top_activities(spark, sf01).collect()}
    for code, c in counts.items():
        if c >= 0.01 * n:
            assert code in got
        if c < 0.009 * n:
            assert code not in got
    for code, est in got.items():
        assert abs(est - counts[code]) <= 0.001 * n


def test_capital_quantiles_are_close_in_rank(spark, sf01):
    reg = Registry(spark, sf01)
    typed = reg.typed_companies
    newest = typed.where(F.col("reference") == typed.agg(F.max("reference")).first()[0])
    values = defaultdict(list)
    for r in newest.where(F.col("capital_social").isNotNull()).select("codigo_porte_empresa", "capital_social").collect():
        values[r[0]].append(float(r[1]))
    for r in jobs.capital_quantiles_by_size(spark, sf01).collect():
        vals = sorted(values[r.codigo_porte_empresa])
        n = len(vals)
        assert r.companies == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, "quantile must be a value of the group"
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_closure_examples_need_a_company_row_of_their_own_snapshot(spark):
    row = {"cnpj_ordem": "1", "cnpj_dv": "1", "uf": "SP", "codigo_situacao_cadastral": "02"}
    months = ["2024-01", "2024-02"]
    est = [row | {"cnpj_basico": root, "reference": m} for root in "abc" for m in months]
    est[-1]["codigo_situacao_cadastral"] = "08"
    emp = [("a", "2024-02"), ("b", "2024-01"), ("b", "2024-01"), ("c", "2024-01"), ("c", "2024-02")]
    examples, _, refs = analytics.closure_examples(
        silver.silver_establishments(establishments(spark, est)),
        silver.silver_companies(companies(spark, [{"cnpj_basico": root, "reference": m} for root, m in emp])),
    )
    assert refs == months
    assert sorted((r.cnpj_basico, r.reference, r.label) for r in examples.collect()) == [("b", "2024-01", 0), ("c", "2024-01", 1)]


def test_closure_risk_holdout_auc(spark, sf01):
    reg = Registry(spark, sf01)
    scores, auc = analytics.closure_risk_scores(reg.establishments, reg.companies)
    assert auc is not None and auc >= 0.60
    newest = reg.latest()
    active = (
        reg.establishments.where((F.col("reference") == newest) & (F.col("codigo_situacao_cadastral") == "02"))
        .select("cnpj_basico", "cnpj_ordem", "cnpj_dv")
        .distinct()
        .count()
    )
    rows = scores.collect()
    assert len(rows) == active == len({tuple(r[:3]) for r in rows})
    assert all(0.0 <= r.score <= 1.0 for r in rows)
