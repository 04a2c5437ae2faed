"""What changed between snapshots, on rows made up for each case."""

from __future__ import annotations

from regstack.operators import changes, silver
from regstack.plans.loads import Warehouse
from tests.builders import establishments, rows

MAY, JUNE, AUGUST = "2024-05", "2024-06", "2024-08"


def _silver(spark, cases):
    """Rows (root, month, changed fields); the other fields of a root never change."""
    fixed = dict.fromkeys(["cnpj_ordem", "cnpj_dv", "codigo_municipio", "email", "complemento", "data_situacao_cadastral_string"], "1")
    blank = {n: None for n in silver.schemas.ESTABLISHMENT_FIELDS}
    made = [blank | fixed | {"uf": "SP", "cnpj_basico": root, "reference": month} | fields for root, month, fields in cases]
    return silver.silver_establishments(establishments(spark, made))


CASES = [
    ("same", MAY, {}), ("same", JUNE, {}), ("same", JUNE, {}), ("same", AUGUST, {}),
    ("gone", MAY, {}), ("gone", AUGUST, {"email": "x"}),
    ("edited", MAY, {}), ("edited", JUNE, {"email": None, "codigo_municipio": "2"}), ("edited", AUGUST, {"email": "", "codigo_municipio": "2"}),
    # Copies that disagree: the same two values in another combination, then one of them alone.
    ("several", MAY, {"email": "a", "complemento": "b"}), ("several", MAY, {"email": "b", "complemento": "a"}),
    ("several", JUNE, {"email": "a", "complemento": "a"}), ("several", JUNE, {"email": "b", "complemento": "b"}),
    ("several", AUGUST, {"email": "a", "complemento": "a"}), ("several", AUGUST, {"email": "a", "complemento": None}),
    ("dated", MAY, {"data_situacao_cadastral_string": "20240101"}), ("dated", JUNE, {"data_situacao_cadastral_string": "20240102"}),
    ("dated", AUGUST, {"data_situacao_cadastral_string": "20240102"}),
]
EXPECTED = {
    (JUNE, "gone", "delete", ()), (AUGUST, "gone", "insert", ()),
    (JUNE, "edited", "update", ("codigo_municipio", "email")), (AUGUST, "edited", "update", ("email",)),
    (AUGUST, "several", "update", ("complemento", "email")),
    (JUNE, "dated", "update", ("data_situacao_cadastral",)),
}


def _found(feed):
    return {(r.referencia, r.cnpj_basico, r.change, tuple(r.changed_columns)) for r in feed.collect()}


def test_inserts_updates_and_deletes(spark):
    feed = changes.change_feed(_silver(spark, CASES))
    assert _found(feed) == EXPECTED and feed.count() == len(EXPECTED)
    assert {(r.referencia_anterior, r.referencia) for r in feed.collect()} == {(MAY, JUNE), (JUNE, AUGUST)}


def test_only_keys_that_changed_are_compared_by_value(spark, monkeypatch):
    listed = []
    monkeypatch.setattr(changes, "stored", lambda rows: listed.append(rows) or rows)
    moved = [("moved", MAY, {"email": "a", "complemento": None}), ("moved", JUNE, {"email": None, "complemento": "a"})]
    feed = changes.change_feed(_silver(spark, CASES + moved), [JUNE])
    assert _found(feed) == {r for r in EXPECTED if r[0] == JUNE} | {(JUNE, "moved", "update", ("complemento", "email"))}
    found = {(r.cnpj_basico, r.change, bool(r.several)) for r in listed[0].collect()}
    # The copies of `several` differ in rows, though not in any column's values.
    assert found == {("gone", "delete", False), *((k, "update", k == "several") for k in ("edited", "dated", "moved", "several"))}


def test_a_feed_is_replaced_alone(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.publish_changes(est=_silver(spark, CASES))
    corrected = [c for c in CASES if c[0] != "gone"]
    for _ in range(2):
        wh.publish_changes([AUGUST], _silver(spark, corrected))
        assert _found(wh.changes()) == {row for row in EXPECTED if row[0] != AUGUST or row[1] != "gone"}
    wh.publish_changes([AUGUST], _silver(spark, [c for c in CASES if c[0] == "same"]))
    assert rows(wh.changes([AUGUST])) == []
