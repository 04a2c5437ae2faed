"""Reports under every value of their parameters, against sums in Python over the same fact."""

from __future__ import annotations

from collections import Counter

import pytest

from regstack.operators import reports
from regstack.plans.registry import Registry

MEASURES = ["quantidade_empresas_ativas", "quantidade_empresas_suspensas", "quantidade_empresas_inaptas", "quantidade_empresas_baixadas"]


@pytest.fixture(scope="module")
def fact_tables(spark, sf0001):
    """Each fact as a frame and as the list of its rows."""
    registry = Registry(spark, sf0001)
    facts = {"status": registry.status_fact, "openings": registry.openings_fact, "moves": registry.moves_fact}
    rows = {name: fact.collect() for name, fact in facts.items()}
    return {name: (spark.createDataFrame(rows[name], fact.schema), rows[name]) for name, fact in facts.items()}


def newest(rows):
    month = max(r.referencia for r in rows)
    return [r for r in rows if r.referencia == month]


@pytest.mark.parametrize("dim", reports.STATUS_DIMS)
def test_status_and_openings_by_dimension(fact_tables, dim):
    fact, rows = fact_tables["status"]
    expected = {value: [0] * 4 for value in {r[dim] for r in newest(rows)}}
    for r in newest(rows):
        expected[r[dim]] = [total + r[m] for total, m in zip(expected[r[dim]], MEASURES, strict=True)]
    found = reports.status_by_dimension(fact, dim).collect()
    assert len(found) == len(expected)
    assert {r.dim_value: list(r[1:]) for r in found} == expected

    fact, rows = fact_tables["openings"]
    openings = Counter()
    for r in newest(rows):
        openings[r[dim]] += r.quantidade_empresas_abertas
    found = reports.openings_by_dimension(fact, dim).collect()
    assert len(found) == len(openings)
    assert {r.dim_value: r.openings for r in found} == openings


@pytest.mark.parametrize("dim", reports.MOVE_DIMS)
def test_moves_by_dimension(fact_tables, dim):
    fact, rows = fact_tables["moves"]
    expected = Counter()
    for r in rows:
        expected[r[dim], r.codigo_tipo_mudanca] += r.quantidade_mudancas
    found = reports.moves_by_dimension(fact, dim).collect()
    assert expected and len(found) == len(expected)
    assert {(r.dim_value, r.codigo_tipo_mudanca): r.moves for r in found} == expected


@pytest.mark.parametrize("grain", ["year", "quarter", "month"])
def test_openings_by_period(fact_tables, grain):
    fact, rows = fact_tables["openings"]
    expected = Counter()
    for r in newest(rows):
        day = r.data_inicio_atividade
        parts = (None, None, None)
        if day is not None and day.year >= 1900:
            quarter = (day.month + 2) // 3
            parts = (day.year, quarter if grain != "year" else None, day.month if grain == "month" else None)
        expected[parts] += r.quantidade_empresas_abertas
    found = reports.openings_by_period(fact, grain).collect()
    assert len(found) == len(expected)
    assert {(r.ano, r.trimestre, r.mes): r.openings for r in found} == expected


@pytest.mark.parametrize("dim", ["uf", "codigo_cnae_primario"])
def test_peak_year_leaders(fact_tables, dim):
    fact, rows = fact_tables["openings"]
    years, values = Counter(), Counter()
    for r in newest(rows):
        if r.data_inicio_atividade is not None:
            years[r.data_inicio_atividade.year] += r.quantidade_empresas_abertas
            values[r.data_inicio_atividade.year, r[dim]] += r.quantidade_empresas_abertas
    peak = min(years, key=lambda year: (-years[year], year))
    leaders = sorted((-n, value) for (year, value), n in values.items() if year == peak and value is not None)[:4]
    found = sorted(reports.peak_year_leaders(fact, dim, k=4).collect(), key=lambda r: r.rank)
    assert [tuple(r) for r in found] == [(peak, rank, value, -n) for rank, (n, value) in enumerate(leaders, 1)]


def test_unknown_parameters_are_refused(fact_tables):
    with pytest.raises(ValueError):
        reports.status_by_dimension(fact_tables["status"][0], "referencia")
    with pytest.raises(ValueError):
        reports.openings_by_period(fact_tables["openings"][0], "week")


def test_drilldown_into_flows_with_moves(fact_tables):
    fact, rows = fact_tables["moves"]
    flows = Counter()
    for r in rows:
        if r.codigo_tipo_mudanca == 1:
            flows[r.uf_origem, r.uf_destino] += r.quantidade_mudancas
    high = lambda code: (code is None, code or "")
    for (origin, destination), _ in flows.most_common(3):
        pairs, activities = Counter(), Counter()
        for r in rows:
            if (r.uf_origem, r.uf_destino) == (origin, destination):
                pair = r.codigo_municipio_origem, r.codigo_municipio_destino
                pairs[pair] += r.quantidade_mudancas
                activities[pair, r.codigo_cnae_primario] += r.quantidade_mudancas
        lead = min(pairs, key=lambda pair: (-pairs[pair], high(pair[0]), high(pair[1])))
        top = sorted((-n, high(code), code) for (pair, code), n in activities.items() if pair == lead)[:2]
        found = sorted(reports.flow_drilldown(fact, origin, destination, 2).collect(), key=lambda r: r.rank)
        assert found and [tuple(r) for r in found] == [(*lead, pairs[lead], i, code, -n) for i, (n, _, code) in enumerate(top, 1)]
