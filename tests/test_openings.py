"""Late registrations, successors of closed establishments, peers of cities and the directory against written-out or plain results."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest

from regstack.operators import openings, regions, silver
from regstack.plans import jobs
from regstack.plans.loads import DIRECTORY, Warehouse
from tests.builders import establishments, rows

BLANK = dict.fromkeys(silver.schemas.ESTABLISHMENT_FIELDS) | {"uf": "SP", "reference": "2024-06", "cnpj_ordem": "1", "cnpj_dv": "0"}


def _silver(spark, made):
    return silver.silver_establishments(establishments(spark, [BLANK | r for r in made]))


def _successors(made, days):
    """All pairs, one by one."""
    day = lambda r, c: dt.datetime.strptime(r[c], "%Y%m%d").date()
    for old in made:
        if old["codigo_situacao_cadastral"] != "08":
            continue
        closed = day(old, "data_situacao_cadastral_string")
        found = [
            (day(new, "data_inicio_atividade_string"), new["cnpj_basico"], new["cnpj_ordem"])
            for new in made
            if new["cnpj_basico"] != old["cnpj_basico"] and new["email"] == old["email"]
            and 0 <= (day(new, "data_inicio_atividade_string") - closed).days <= days
        ]
        if found:
            yield old["cnpj_basico"], old["cnpj_ordem"], closed, *min(found)


@pytest.mark.parametrize("companies", [2, 40])
def test_successors_are_those_of_all_pairs(spark, companies):
    made = random.Random(companies)
    date = lambda: f"2023{made.randrange(1, 13):02}{made.randrange(1, 29):02}"
    keys = sorted({(str(made.randrange(companies)), str(made.randrange(20))) for _ in range(300)})
    rows = [  # made-up contacts
        {"cnpj_basico": a, "cnpj_ordem": b, "email": made.choice(["a@x.test", "b@x.test", "c@x.test"]), "codigo_situacao_cadastral": made.choice(["02", "08"]),
         "data_situacao_cadastral_string": date(), "data_inicio_atividade_string": date()}
        for a, b in keys
    ]
    found = openings.successors(_silver(spark, rows + rows[:50]), 20).collect()
    found = [(r.cnpj_basico, r.cnpj_ordem, r.closed_on, r.opened_on, r.successor_cnpj_basico, r.successor_cnpj_ordem) for r in found]
    assert found and sorted(found) == sorted(_successors(rows, 20))


def test_recent_months_grow_as_earlier_ones_did(spark):
    """Of April's openings half are known in April; all twelve months are listed."""
    known = {("2024-04", "20240410"): 2, ("2024-05", "20240410"): 4, ("2024-05", "20240502"): 3}
    made = [{"reference": m, "data_inicio_atividade_string": d, "cnpj_basico": f"{d}{i}"} for (m, d), n in known.items() for i in range(n)]
    found = {r.mes_abertura: (r.age, r.reported, r.expected) for r in openings.nowcast(_silver(spark, made + made[:3])).collect()}
    assert len(found) == 12
    assert found["2024-05"] == (0, 3, 6.0) and found["2024-04"] == (1, 4, 4.0) and found["2023-06"] == (11, 0, 0.0)
    assert openings.nowcast(_silver(spark, made).limit(0)).count() == 0


def _peers(profiles, k):
    for city, own in profiles.items():
        found = []
        for other, counts in profiles.items():
            share = sum(min(Fraction(own[a], own.total()), Fraction(counts[a], counts.total())) for a in own)
            share = (Decimal(share.numerator) / share.denominator).quantize(Decimal("1e-9"), ROUND_HALF_UP)
            if other != city and share:
                found.append((-share, other))
        for rank, (share, other) in enumerate(sorted(found)[:k], 1):
            yield city, rank, other, float(-share)


@pytest.mark.parametrize("block", [3, 256])
def test_peers_are_those_of_all_pairs_of_cities(spark, monkeypatch, block):
    monkeypatch.setattr(regions, "BLOCK", block)
    made = random.Random(4)
    rows = [
        {"cnpj_basico": str(i), "codigo_municipio": str(made.randrange(25)), "codigo_cnae_primario": str(int(made.expovariate(0.3))), "codigo_situacao_cadastral": "02"}
        for i in range(300)
    ] + [{"cnpj_basico": "x", "codigo_municipio": "alone", "codigo_cnae_primario": "alone", "codigo_situacao_cadastral": "02"}]
    profiles = {}
    for r in rows:
        profiles.setdefault(r["codigo_municipio"], Counter())[r["codigo_cnae_primario"]] += 1
    names = spark.createDataFrame([("1", "One")], "codigo_municipio string, descricao_municipio string")
    found = regions.peer_cities(_silver(spark, rows + rows[:40]), names, 4).collect()
    assert sorted((r.codigo_municipio, r.rank, r.peer_codigo_municipio, r.overlap) for r in found) == sorted(_peers(profiles, 4))
    assert all(r.peer_descricao_municipio == ("One" if r.peer_codigo_municipio == "1" else None) for r in found)
    assert regions.peer_cities(_silver(spark, rows).limit(0), names).count() == 0


def test_the_parts_of_growth_add_up(spark, sf001):
    found = jobs.growth_decomposition_by_state(spark, sf001).collect()
    assert found
    for r in found:
        assert r.national + r.mix + r["local"] == pytest.approx(r.change) and r.change == r.active_after - r.active_before


def test_withdrawing_the_newest_month_takes_the_directory_back(spark, small, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    jobs.load_warehouse(spark, small, f"{scratch}/wh")
    assert jobs.establishment_directory(spark, small, f"{scratch}/wh").count() == 3
    jobs.withdraw_snapshot(spark, small, "2024-06", f"{scratch}/wh")
    left = wh.lake.read(DIRECTORY)
    assert left.count() == 2
    assert rows(left) == rows(wh.publish_directory("2024-05"))
