"""Months that are loaded without being named, and months taken out again."""

from __future__ import annotations

from pathlib import Path

import pytest

from regstack import schemas
from regstack.plans import jobs
from regstack.plans.loads import LOADED, Warehouse, ingest_archives, ingested_bronze
from regstack.plans.registry import Registry
from tests.builders import files, rows

DIMENSIONS = ["gold/dim_municipios", "gold/dim_cnaes", "gold/dim_natureza_juridica", "gold/dim_calendario"]


def contents(spark, folder: str) -> dict[str, list]:
    """All rows of the tables that a load fills."""
    wh = Warehouse(spark, folder)
    tables = {"companies": wh.companies(), "establishments": wh.establishments(), "rejected": wh.rejected(),
              "status": wh.status(), "openings": wh.openings(), "moves": wh.moves(), "changes": wh.changes()}
    tables |= {t: wh.lookup(t) for t in schemas.LOOKUPS} | {d: wh.lake.read(d) for d in DIMENSIONS}
    return {name: rows(table) for name, table in tables.items()}


def bronze_copy(spark, source: str, target: str, condition: str, landed=None) -> str:
    """The bronze tables of `source` where the condition holds, two shards at most, with the rows of some archives."""
    bronze = Registry(spark, source).bronze
    for table in schemas.BRONZE_SCHEMAS:
        kept = bronze.table(table).where(condition)
        kept = kept.where("file_num in ('0', '1')") if "file_num" in kept.columns else kept
        (kept if landed is None else kept.unionByName(ingested_bronze(landed, table))).write.parquet(f"{target}/{table}.parquet")
    return target


def test_only_pending_months_are_loaded_and_only_once(spark, small, scratch):
    jobs.load_warehouse(spark, small, f"{scratch}/wh")
    before = {p: t for p, t in files(Path(scratch, "wh")).items() if "=2024-0" in p}
    found = jobs.load_pending_months(spark, small, f"{scratch}/wh").collect()
    assert {r.reference for r in found if r.pending} == {"2024-07"}
    counts = {(r.table_name, r.reference): (r.rows, r.total) for r in found}
    assert counts["estabelecimentos", "2024-07"] == counts["empresas", "2024-07"] == (5, 5)
    assert counts["fato_situacao_cadastral", "2024-07"] == counts["fato_abertura_empresa", "2024-07"] == (1, 5)
    assert counts["fato_mudanca_endereco", "2024-07"] == (1, 3)
    after = files(Path(scratch, "wh"))
    assert before and before.items() <= after.items()

    bronze = Registry(spark, small).bronze
    july = ingest_archives(spark, bronze.landing(), bronze.manifest(), f"{scratch}/july", ["2024-07"])
    jobs.load_warehouse(spark, bronze_copy(spark, small, f"{scratch}/all", "true", july), f"{scratch}/clean")
    assert contents(spark, f"{scratch}/wh") == contents(spark, f"{scratch}/clean")

    again = jobs.load_pending_months(spark, small, f"{scratch}/wh").collect()
    assert not any(r.pending for r in again) and len(again) == len(found)
    assert files(Path(scratch, "wh")) == after


def test_an_interrupted_load_is_done_again(spark, small, scratch):
    jobs.load_pending_months(spark, small, scratch)
    wh = Warehouse(spark, scratch)
    complete = contents(spark, scratch)
    # As if the run had ended before the facts of July, and its note, were written.
    wh.lake.replace_partition(wh.status().limit(0), "gold/fato_situacao_cadastral", "referencia", "2024-07")
    wh.note("2024-07", "begun")
    assert "2024-07" not in wh.months(LOADED)
    assert {r.reference for r in jobs.load_pending_months(spark, small, scratch).collect() if r.pending} == {"2024-07"}
    assert contents(spark, scratch) == complete


@pytest.mark.parametrize("month", ["2024-06", "2024-09"])
def test_nothing_is_left_of_a_withdrawn_month(spark, sf0001, scratch, month):
    source = bronze_copy(spark, sf0001, f"{scratch}/bronze", "true")
    clean = bronze_copy(spark, sf0001, f"{scratch}/left", f"reference != '{month}'")
    jobs.load_warehouse(spark, clean, f"{scratch}/clean")
    jobs.load_warehouse(spark, source, f"{scratch}/wh")
    jobs.establishment_change_feed(spark, source, warehouse=f"{scratch}/wh")
    jobs.establishment_change_feed(spark, clean, warehouse=f"{scratch}/clean")
    Warehouse(spark, f"{scratch}/wh").rebuild_current()
    Warehouse(spark, f"{scratch}/clean").rebuild_current()
    found = jobs.withdraw_snapshot(spark, source, month, f"{scratch}/wh").collect()
    assert found and month not in {r.reference for r in found}
    assert contents(spark, f"{scratch}/wh") == contents(spark, f"{scratch}/clean")
    current = [rows(Warehouse(spark, f"{scratch}/{w}").current()) for w in ("wh", "clean")]
    assert current[0] == current[1]

    after = files(Path(scratch, "wh"))
    for gone in (month, "2019-01"):
        assert len(jobs.withdraw_snapshot(spark, source, gone, f"{scratch}/wh").collect()) == len(found)
    assert files(Path(scratch, "wh")) == after
    with pytest.raises(ValueError):
        jobs.withdraw_snapshot(spark, source, "2024-13", f"{scratch}/wh")


def test_a_withdrawn_month_stays_out_until_it_is_named(spark, small, scratch):
    jobs.load_pending_months(spark, small, scratch)
    complete = contents(spark, scratch)
    jobs.withdraw_snapshot(spark, small, "2024-07", scratch)
    jobs.load_pending_months(spark, small, scratch)
    assert "2024-07" not in {r.reference for r in Warehouse(spark, scratch).companies().collect()}
    jobs.monthly_load_end_to_end(spark, small, "2024-07", scratch)
    assert contents(spark, scratch) == complete
