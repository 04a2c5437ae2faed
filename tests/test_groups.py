"""Groups of linked companies against a plain union of sets."""

from __future__ import annotations

import random

import pytest

from regstack.operators import groups, silver
from regstack.plans import jobs
from regstack.plans.registry import Registry
from tests.builders import establishments


def _groups(links):
    """The smallest member connected with each member."""
    group = {}
    for a, b in links:
        merged = group.get(a, {a}) | group.get(b, {b})
        group.update(dict.fromkeys(merged, merged))
    return {member: min(found) for member, found in group.items()}


def _made_links(kind):
    made = random.Random(6)
    names = [f"{n:05}" for n in made.sample(range(90_000), 700)]
    if kind == "chain":
        return list(zip(names, names[1:]))
    if kind == "hubs":
        return [(made.choice(names[:3]), name) for name in names[3:]]
    return [tuple(made.sample(names, 2)) for _ in range(400)]


@pytest.mark.parametrize("kind", ["chain", "hubs", "random"])
def test_connected_groups(spark, kind):
    links = _made_links(kind)
    table = spark.createDataFrame([(max(link), min(link)) for link in links], "high string, low string")
    found = groups.connected_groups(table).collect()
    assert dict(map(tuple, found)) == _groups(links) and len(found) == len(_groups(links))


def _contacts(r):
    fields = {k: v.strip(" ") for k, v in r.asDict().items() if isinstance(v, str)}
    trimmed = {k: v if v.strip("0") else None for k, v in fields.items()}
    if trimmed.get("email"):
        yield trimmed["email"].lower()
    for n in "12":
        phone = (trimmed.get(f"ddd_telefone{n}"), trimmed.get(f"telefone{n}"))
        if all(phone):
            yield phone


def _expected(rows):
    owner = {}
    links = [(r.cnpj_basico, owner.setdefault(contact, r.cnpj_basico)) for r in rows for contact in _contacts(r)]
    group = _groups(links)
    sizes = {g: list(group.values()).count(g) for g in set(group.values())}
    return {(company, g, sizes[g]) for company, g in group.items() if sizes[g] > 1}


def test_contact_groups_of_the_newest_snapshot(spark, sf001, odd):
    for folder in (sf001, odd):
        reg = Registry(spark, folder)
        expected = _expected(reg.establishments_of(reg.latest()).collect())
        found = jobs.company_contact_groups(spark, folder).collect()
        assert expected and set(map(tuple, found)) == expected and len(found) == len(expected)


def test_what_makes_a_contact(spark):
    blank = dict.fromkeys(silver.schemas.ESTABLISHMENT_FIELDS) | {"uf": "SP", "reference": "2024-05"}
    phone = lambda n, area, number: {f"ddd_telefone{n}": area, f"telefone{n}": number}
    cases = [  # made-up contacts
        ("a", {"email": " Ána@x.test"}), ("b", {"email": "ána@X.test "}), ("c", {"email": "ana@x.test"}),
        ("d", phone(1, "11", "5")), ("e", phone(2, " 11", "5 ")), ("f", phone(1, "12", "5")), ("g", phone(1, None, "5")),
        ("h", phone(1, "00", "5")), ("i", phone(2, "00", "5")), ("j", {"email": "0"}), ("k", {"email": "0"}), ("b", phone(1, "11", "5")),
    ]
    rows = silver.silver_establishments(establishments(spark, [blank | {"cnpj_basico": c} | fields for c, fields in cases]))
    found = groups.company_contact_groups(rows)
    assert {tuple(r) for r in found.collect()} == {(c, "a", 4) for c in "abde"}
