"""Corrected deliveries, unusual archives and months from either source."""

from __future__ import annotations

import io
import zipfile

from pyspark.sql import functions as F

from regstack import schemas
from regstack.operators import history, profiles
from regstack.plans import jobs
from regstack.plans.loads import Warehouse, ingest_archives, overlong_records
from regstack.plans.registry import Registry


def _one_shard(spark, sf0001):
    est = Registry(spark, sf0001).bronze.establishments()
    first = est.select("reference", "file_num").orderBy("reference", "file_num").first()
    return est.where((F.col("reference") == first.reference) & (F.col("file_num") == first.file_num)).limit(20)


def test_a_corrected_shard_leaves_nothing_behind(spark, sf0001, scratch):
    wh, shard = Warehouse(spark, scratch), _one_shard(spark, sf0001)
    bad, good = shard.withColumn("Prop_19", F.lit("99")), shard.withColumn("Prop_19", F.lit("SP"))
    n = shard.count()
    for rows, expected in ((bad, (0, n)), (good, (n, 0)), (bad, (0, n))):
        wh.load_establishments(rows)
        assert (wh.establishments().count(), wh.rejected().count()) == expected


def test_a_full_rebuild_drops_withdrawn_snapshots(spark, sf0001, scratch):
    wh, bronze = Warehouse(spark, scratch), Registry(spark, sf0001).bronze
    wh.load_establishments(bronze.establishments())
    wh.load_companies(bronze.companies())
    wh.build_moves()
    wh.build_status()
    assert wh.moves().where("referencia_destino = '2024-07'").count() > 0
    left = wh.establishments().where("reference != '2024-06'")
    wh.build_moves(est=left)
    wh.build_status(est=left)
    assert wh.moves().count() == 0
    assert wh.status().where("referencia = '2024-06'").count() == 0


def test_unusual_records_are_kept_whole(spark, scratch):
    long = "x" * 200_000
    text = "\n".join(['"1";"' + long + '"', "", ";".join(f'"{i}"' for i in range(32))]) + "\n"
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as archive:
        archive.writestr("member.csv", text)
    row = ("2024-10/Cnaes.zip", "2024-10", "Cnaes.zip", len(packed.getvalue()), None, packed.getvalue())
    archives = spark.createDataFrame([row], schemas.LANDING)
    manifest = spark.createDataFrame([("2024-10", "Cnaes.zip", "active")], "reference string, file_name string, status string")
    rows = ingest_archives(spark, archives, manifest, scratch).orderBy(F.length("Prop_1").desc()).collect()
    assert [len(r.Prop_1) for r in rows] == [200_000, 1]
    extra = overlong_records(spark, scratch).collect()
    assert [(r.record, r.extra_fields) for r in extra] == [(2, ["30", "31"])]


def test_a_month_counts_once_whatever_its_source(spark, sf0001):
    """July is in bronze only; its counts are those of the bronze rows."""
    found = {r.table_name: r.rows for r in jobs.monthly_load_end_to_end(spark, sf0001, month="2024-07").collect()}
    companies = Registry(spark, sf0001).bronze.companies().where("reference = '2024-07'").count()
    assert found["silver.empresas"] == companies


def test_pairs_without_change_report_zero(spark):
    rows = [("1", "1", "1", month) for month in ("2024-05", "2024-06")] + [("2", "1", "1", "2024-06")]
    table = spark.createDataFrame(rows, "cnpj_basico string, cnpj_ordem string, cnpj_dv string, reference string")
    found = history.new_and_missing(table).collect()
    assert sorted((r.change, r.establishments, r.returned_later) for r in found) == [("missing", 0, 0), ("new", 1, 0)]


def test_an_establishment_delivered_twice_counts_once(spark):
    rows = [("1", "1", "1", "10,20"), ("1", "1", "1", "10,20"), ("2", "1", "1", "10")]
    table = spark.createDataFrame(rows, "cnpj_basico string, cnpj_ordem string, cnpj_dv string, codigo_cnae_secundario string")
    names = spark.createDataFrame([("10", "a")], "codigo_cnae string, descricao_cnae string")
    found = profiles.secondary_activity_counts(table, names).collect()
    assert sorted((r.codigo_cnae, r.establishments) for r in found) == [("10", 2), ("20", 1)]
