"""Seven hand-written establishments pin the NULL-city, orphan and origin-attribute rules."""

from __future__ import annotations

import datetime as dt

import pytest

from regstack.operators import facts, silver
from tests.builders import companies, establishments

A, B = "2023-12", "2024-01"
CNAE = "0000001"


def est(root, branch, ref, uf, city, status):
    return {
        "cnpj_basico": root,
        "cnpj_ordem": branch,
        "cnpj_dv": "01",
        "codigo_cnae_primario": CNAE,
        "data_inicio_atividade_string": "20210315",
        "uf": uf,
        "codigo_municipio": city,
        "codigo_situacao_cadastral": status,
        "reference": ref,
    }


@pytest.fixture(scope="module")
def golden(spark):
    c1, c2 = "00000001", "00000002"
    rows = [
        est(c1, "0001", A, "SP", "0001", "02"), est(c1, "0001", B, "MG", "0003", "08"),
        est(c1, "0002", A, "SP", "0001", "02"), est(c1, "0002", B, "SP", "0002", "02"),
        est(c1, "0003", A, "SP", "0001", "03"), est(c1, "0003", B, "SP", "0001", "04"),
        est(c1, "0004", A, "SP", None, "01"), est(c1, "0004", B, "SP", "0001", "02"),
        est(c1, "0005", A, "SP", "0001", "02"), est(c1, "0005", B, "12", "0001", "02"),
        est(c1, "0006", A, "SP", "0001", "02"), est(c1, "0006", B, "MG", None, "02"),
        est(c2, "0001", A, "SP", "0001", "02"), est(c2, "0001", B, "MG", "0003", "02"),
    ]
    comp = [
        {"cnpj_basico": c1, "codigo_natureza_juridica": "0001", "codigo_porte_empresa": "01", "reference": A},
        {"cnpj_basico": c1, "codigo_natureza_juridica": "0001", "codigo_porte_empresa": "03", "reference": B},
        {"cnpj_basico": c2, "codigo_natureza_juridica": "0002", "codigo_porte_empresa": None, "reference": B},
    ]
    e = silver.silver_establishments(establishments(spark, rows))
    c = silver.silver_companies(companies(spark, comp))
    return e, c


def test_moves(golden):
    e, c = golden
    got = [tuple(r) for r in facts.moves_fact(e, c).collect()]
    base = (A, B, CNAE, "02", "0001", "01")
    assert len(got) == 3
    assert {(r[8], r[9], r[10]) for r in got} == {("MG", "0003", 1), ("SP", "0002", 2), ("MG", None, 1)}
    assert all(r[:6] == base and r[6:8] == ("SP", "0001") and r[11] == 1 for r in got)


def test_moves_for_one_pair_equal_all_pairs(golden):
    e, c = golden
    one = sorted(map(tuple, facts.moves_fact(e, c, pair=(A, B)).collect()), key=str)
    every = sorted(map(tuple, facts.moves_fact(e, c).collect()), key=str)
    assert one == every


def key(r):
    return tuple("" if v is None else str(v) for v in r)


def test_status_and_openings(golden):
    e, c = golden
    status = sorted((tuple(r) for r in facts.status_fact(e, c).collect()), key=key)
    expected = [
        (A, CNAE, "0001", "01", "SP", "0001", 4, 1, 0, 0),
        (A, CNAE, "0001", "01", "SP", None, 0, 0, 0, 0),
        (B, CNAE, "0001", "03", "MG", "0003", 0, 0, 0, 1),
        (B, CNAE, "0001", "03", "MG", None, 1, 0, 0, 0),
        (B, CNAE, "0001", "03", "SP", "0001", 1, 0, 1, 0),
        (B, CNAE, "0001", "03", "SP", "0002", 1, 0, 0, 0),
        (B, CNAE, "0002", None, "MG", "0003", 1, 0, 0, 0),
    ]
    assert status == sorted(expected, key=key)
    openings = sorted((tuple(r) for r in facts.openings_fact(e, c).collect()), key=key)
    opened = dt.date(2021, 3, 15)
    counts = [5, 1, 1, 1, 2, 1, 1]
    assert openings == sorted([(*row[:6], opened, n) for row, n in zip(expected, counts)], key=key)


def test_hot_key_counts_every_pair(spark):
    """One establishment copied hundreds of times on both sides, and a company copied several times."""
    hot_a = [est("00000009", "0001", A, "SP", "0001", "02") for _ in range(200)]
    hot_b = [est("00000009", "0001", B, "MG", "0002", "02") for _ in range(150)]
    comp = [
        {"cnpj_basico": "00000009", "codigo_natureza_juridica": "0001", "codigo_porte_empresa": "01", "reference": A}
        for _ in range(3)
    ] + [{"cnpj_basico": "00000009", "codigo_natureza_juridica": "0001", "codigo_porte_empresa": "03", "reference": A}]
    e = silver.silver_establishments(establishments(spark, hot_a + hot_b))
    c = silver.silver_companies(companies(spark, comp))
    moves = {r.codigo_porte_empresa: r.quantidade_mudancas for r in facts.moves_fact(e, c).collect()}
    assert moves == {"01": 200 * 150 * 3, "03": 200 * 150 * 1}
    status = {r.codigo_porte_empresa: r.quantidade_empresas_ativas for r in facts.status_fact(e, c).collect()}
    assert status == {"01": 200 * 3, "03": 200}
    openings = sum(r.quantidade_empresas_abertas for r in facts.openings_fact(e, c).collect())
    assert openings == 200 * 4


def test_status_totals_equal_summed_fact(golden):
    from regstack.operators import reports

    e, c = golden
    direct = sorted(map(tuple, facts.status_totals(e, c, ["uf"]).collect()), key=key)
    summed = sorted(map(tuple, reports.status_by_snapshot_and_state(facts.status_fact(e, c)).collect()), key=key)
    assert direct == summed
