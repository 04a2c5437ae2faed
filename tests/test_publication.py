"""Bronze files from zip folders, missing shards, and fact values without a dimension row."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

from pyspark.sql import Row
from pyspark.sql import functions as F

from regstack import schemas
from regstack.operators import silver
from regstack.plans import jobs
from regstack.plans.loads import Warehouse, ingest_archives, ingested_bronze
from regstack.plans.registry import Registry
from tests.builders import rows, zipped


def _folder(spark, small: str, scratch: str, inactive: str = "") -> str:
    """The archives of a registry as zip files, each twice, beside their manifest."""
    bronze = Registry(spark, small).bronze
    lookup = zipped([("4711301", "Ensino")])
    for archive in [*bronze.landing().collect(), Row(reference="2024-07", file_name="Cnaes.zip", content=lookup)]:
        for copy in ("0", "1"):
            target = Path(scratch, "landing", archive.reference, archive.file_name.removesuffix(".zip"), f"{copy}.zip")
            target.parent.mkdir(parents=True, exist_ok=True)
            target.write_bytes(archive.content)
    status = F.when(F.col("file_path") == inactive, "inactive").otherwise(F.col("status"))
    manifest = bronze.manifest().union(spark.createDataFrame([("2024-07/Cnaes.zip", "2024-07", "Cnaes.zip", "active", None)], schemas.MANIFEST))
    manifest.withColumn("status", status).write.mode("overwrite").parquet(f"{scratch}/manifesto_arquivos.parquet")
    return scratch


def test_zip_folders_become_one_file_for_each_shard(spark, small, scratch):
    folder = _folder(spark, small, f"{scratch}/source")
    found = rows(jobs.load_landing_folder(spark, folder, f"{scratch}/wh"))
    bronze = Registry(spark, small).bronze
    ingested = ingest_archives(spark, bronze.landing(), bronze.manifest(), f"{scratch}/ingested")
    once = silver.silver_establishments(ingested_bronze(ingested, "estabelecimentos_bronze"))
    assert found == rows(once.union(once))
    assert rows(Warehouse(spark, f"{scratch}/wh").lookup("cnaes_bronze")) == [("4711301", "Ensino")] * 2
    assert {p.name for p in Path(scratch, "wh/dump/2024-06").iterdir()} == {"Estabelecimentos0.parquet", "Empresas0.parquet"}
    assert spark.read.parquet(f"{scratch}/wh/dump/2024-06/Empresas0.parquet").columns == schemas.positional(7)
    assert rows(jobs.load_landing_folder(spark, folder, f"{scratch}/wh")) == found

    _folder(spark, small, folder, inactive="2024-06/Estabelecimentos0.zip")
    jobs.load_landing_folder(spark, folder, f"{scratch}/wh")
    assert spark.read.parquet(f"{scratch}/wh/dump/2024-06/Estabelecimentos0.parquet").isEmpty()


def test_missing_shards_and_earlier_rows(spark, small):
    found = {(r.reference, r.entity): tuple(r)[2:] for r in jobs.snapshot_completeness(spark, small).collect()}
    others = [str(n) for n in range(1, 10)]
    assert len(found) == 3 * 5
    assert found["2024-05", "Estabelecimentos"] == ("bronze", 2, None, others, False)
    assert found["2024-06", "Estabelecimentos"] == ("bronze", 3, 2, others, False)
    assert found["2024-07", "Estabelecimentos"] == ("landing", 5, 3, others, False)
    assert found["2024-06", "Cnaes"] == ("bronze", 1, 1, [], True)
    assert found["2024-07", "Cnaes"] == ("landing", 0, 1, [], False)


def test_every_unmatched_value_is_listed(spark, odd):
    reg = Registry(spark, odd)
    dims = {n: {str(r[0]) for r in d.collect()} for n, d in reg.dimensions().items()}
    places = {
        "codigo_cnae_primario": "cnaes", "codigo_natureza_juridica": "natureza_juridica", "codigo_porte_empresa": "porte_empresa",
        "codigo_municipio": "municipios", "codigo_municipio_origem": "municipios", "codigo_municipio_destino": "municipios",
        "codigo_situacao_cadastral": "situacao_cadastral", "codigo_tipo_mudanca": "tipo_mudanca",
    }
    count, total = Counter(), Counter()
    for fact, table in (("status", reg.status_fact), ("openings", reg.openings_fact), ("moves", reg.moves_fact)):
        for r in table.collect():
            row = r.asDict()
            measures = sum(v for k, v in row.items() if k.startswith("quantidade_"))
            for column, value in row.items():
                known = value is not None and (
                    str(value) in dims[places[column]] if column in places
                    else "1900-01-01" <= str(value) <= "2027-12-31" if column == "data_inicio_atividade" else True
                )
                if not known and (column in places or column == "data_inicio_atividade"):
                    key = (fact, row.get("referencia") or row["referencia_destino"], column, None if value is None else str(value))
                    count[key] += 1
                    total[key] += measures
    found = {tuple(r)[:4]: tuple(r)[4:] for r in jobs.unmatched_dimension_codes(spark, odd).collect()}
    assert found == {key: (n, total[key]) for key, n in count.items()}
    assert any(key[3] is None for key in found) and any(key[2] == "data_inicio_atividade" for key in found)
