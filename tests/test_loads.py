"""Loads replace partitions: reruns, backfills and resumed loads leave one copy."""

from __future__ import annotations

from pyspark.sql import functions as F

from regstack.operators import facts
from regstack.plans import jobs
from regstack.plans.loads import Warehouse, load_shards, silver_shard_counts
from regstack.plans.registry import Registry


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple("" if v is None else str(v) for v in r))


def test_reloading_a_snapshot_keeps_one_copy(spark, sf0001, scratch):
    reg, wh = Registry(spark, sf0001), Warehouse(spark, scratch)
    est, emp = reg.bronze.establishments(), reg.bronze.companies()
    wh.load_companies(emp)
    wh.load_establishments(est)
    first = rows(silver_shard_counts(wh))
    wh.reload_snapshot(est, emp, "2024-06")
    wh.load_companies(emp.where(F.col("reference") == "2024-07"))
    assert rows(silver_shard_counts(wh)) == first
    assert wh.establishments().count() == reg.establishments.count()


def test_interrupted_load_finishes_on_rerun(spark, sf0001, scratch):
    reg, wh = Registry(spark, sf0001), Warehouse(spark, scratch)
    est, emp = reg.bronze.establishments(), reg.bronze.companies()
    load_shards(wh, est, emp, "2024-05", ["7", "3"])
    load_shards(wh, est, emp, "2024-05")
    load_shards(wh, est, emp, "2024-05", ["3"])
    clean = Warehouse(spark, scratch + "/clean")
    clean.load_companies(emp.where(F.col("reference") == "2024-05"))
    clean.load_establishments(est.where(F.col("reference") == "2024-05"))
    assert rows(silver_shard_counts(wh)) == rows(silver_shard_counts(clean))


def test_facts_rebuilt_per_month_equal_full_rebuild(spark, sf0001, scratch):
    reg, wh = Registry(spark, sf0001), Warehouse(spark, scratch)
    wh.load_companies(reg.bronze.companies())
    wh.load_establishments(reg.bronze.establishments())
    wh.build_status()
    full = rows(wh.status())
    wh.build_status(["2024-06"])
    wh.build_status(["2024-06"])
    assert rows(wh.status()) == full
    assert full == rows(facts.status_fact(reg.establishments, reg.companies))


def test_append_moves_empties_a_partition(spark, sf001, scratch):
    reg, wh = Registry(spark, sf001), Warehouse(spark, scratch)
    wh.load_companies(reg.bronze.companies())
    wh.load_establishments(reg.bronze.establishments())
    wh.build_moves()
    everything = rows(wh.moves())
    july = wh.append_moves("2024-07")
    assert july.count() > 0
    assert rows(wh.moves()) == everything
    # Compared with a month that has no establishments, July has no moves: its partition empties.
    assert wh.append_moves("2024-07", origin="2023-01").count() == 0
    others = [r for r in everything if r[1] != "2024-07"]
    assert rows(wh.moves()) == others


def test_backfill_matches_full_rebuild(spark, sf001):
    out = {(r.fact, r.partition_value): (r.rows, r.total) for r in jobs.backfill_snapshot(spark, sf001).collect()}
    reg = Registry(spark, sf001)
    status = reg.status_fact.where(F.col("referencia") == "2024-06")
    s_total = sum(sum(r[6:10]) for r in status.collect())
    assert out[("status", "2024-06")] == (status.count(), s_total)
    moves = reg.moves_fact
    for month in ("2024-06", "2024-07"):
        part = moves.where(F.col("referencia_destino") == month).collect()
        assert out[("moves", month)] == (len(part), sum(r.quantidade_mudancas for r in part))
    assert set(out) == {("status", "2024-06"), ("openings", "2024-06"), ("moves", "2024-06"), ("moves", "2024-07")}


def test_monthly_load_is_repeatable(spark, sf001):
    first = rows(jobs.monthly_load_end_to_end(spark, sf001))
    assert rows(jobs.monthly_load_end_to_end(spark, sf001)) == first
    counts = dict((r[0], r[2]) for r in first)
    assert counts["silver.estabelecimentos"] > 0 and counts["gold.fato_situacao_cadastral"] > 0
    # 2024-10 is compared with 2024-09, which was delivered, so the month has moves.
    assert counts["gold.fato_mudanca_endereco"] > 0


def test_upsert_current_equals_one_shot(spark, sf0001):
    current = {tuple(r[:3]): r for r in jobs.upsert_current_establishments(spark, sf0001).collect()}
    est = Registry(spark, sf0001).establishments
    bounds = est.groupBy("cnpj_basico", "cnpj_ordem", "cnpj_dv").agg(
        F.min("reference").alias("first"), F.max("reference").alias("last")
    ).collect()
    assert len(current) == len(bounds)
    for b in bounds:
        r = current[tuple(b[:3])]
        assert (r.first_reference, r.last_reference) == (b["first"], b["last"])


def test_rebuilt_current_equals_merged(spark, sf0001, scratch):
    reg, wh = Registry(spark, sf0001), Warehouse(spark, scratch)
    wh.load_establishments(reg.bronze.establishments())
    for month in ("2024-06", "2024-05", "2024-09", "2024-07", "2024-09"):
        wh.merge_current(month)
    merged = rows(wh.current())
    wh.rebuild_current()
    assert rows(wh.current()) == merged


def test_nothing_pending_after_the_landed_month_is_ingested(spark, sf001, scratch):
    from regstack.plans.loads import ingest_archives, ingested_bronze
    from regstack.sources import landing

    b = Registry(spark, sf001).bronze
    active = landing.select_active(b.landing(), b.manifest())
    assert [r.reference for r in landing.pending_snapshots(active, b.establishments()).collect()] == ["2024-10"]
    ingested = ingest_archives(spark, b.landing(), b.manifest(), scratch)
    bronze = b.establishments().unionByName(ingested_bronze(ingested, "estabelecimentos_bronze"))
    assert landing.pending_snapshots(active, bronze).count() == 0


def test_facts_built_together_equal_separate_builds(spark, sf0001, scratch):
    reg, wh = Registry(spark, sf0001), Warehouse(spark, scratch)
    wh.load_companies(reg.bronze.companies())
    wh.load_establishments(reg.bronze.establishments())
    wh.build_facts()
    together = (rows(wh.status()), rows(wh.openings()))
    wh.build_facts(["2024-07"])
    assert (rows(wh.status()), rows(wh.openings())) == together
    assert together == (
        rows(facts.status_fact(reg.establishments, reg.companies)),
        rows(facts.openings_fact(reg.establishments, reg.companies)),
    )


def test_tables_are_queryable_by_name(spark, sf0001, scratch):
    reg, wh = Registry(spark, sf0001), Warehouse(spark, scratch)
    jobs.initial_load(reg, wh)
    names = wh.register_tables()
    assert "gold.fato_situacao_cadastral" in names and "silver.estabelecimentos" in names
    by_sql = spark.sql(
        "select referencia, uf, sum(quantidade_empresas_ativas) as ativas from gold.fato_situacao_cadastral "
        "where referencia = '2024-06' group by all"
    )
    expected = reg.status_fact.where("referencia = '2024-06'").groupBy("referencia", "uf").agg(
        F.sum("quantidade_empresas_ativas").alias("ativas")
    )
    assert rows(by_sql) == rows(expected)
    moves = spark.sql("select count(*) from gold.fato_mudanca_endereco").first()[0]
    assert moves == wh.moves().count()
    assert wh.register_tables() == names


def test_interrupted_merge_leaves_the_previous_version_current(spark, sf0001, scratch):
    reg, wh = Registry(spark, sf0001), Warehouse(spark, scratch)
    wh.load_establishments(reg.bronze.establishments())
    wh.merge_current("2024-05")
    wh.merge_current("2024-06")
    before = rows(wh.current())
    # A merge that wrote its version folder but died before recording it:
    from regstack.operators import history

    partial = history.snapshot_state(wh.establishments(), "2024-07").limit(3)
    wh.lake.replace_partition(partial.withColumn("version", F.lit("2")), "gold/estabelecimentos_atuais", "version", "2")
    assert rows(wh.current()) == before
    wh.merge_current("2024-07")
    wh.merge_current("2024-09")
    merged = rows(wh.current())
    wh.rebuild_current()
    assert rows(wh.current()) == merged


def test_reconcile_written_facts(spark, sf0001, scratch):
    reg, wh = Registry(spark, sf0001), Warehouse(spark, scratch)
    wh.load_companies(reg.bronze.companies())
    wh.load_establishments(reg.bronze.establishments())
    wh.build_facts()
    wh.build_moves()
    written = rows(wh.reconcile())
    assert written == rows(jobs.reconcile_facts(spark, sf0001))
    assert all(r[-1] for r in written)
    one = rows(wh.reconcile(["2024-06"]))
    assert one == [r for r in written if r[0] == "2024-06"]
