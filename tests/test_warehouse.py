"""A lasting warehouse: months added one by one, stored reports, table names, dump files and zip folders."""

from __future__ import annotations

from pathlib import Path

from regstack import schemas
from regstack.plans import jobs
from regstack.plans.loads import CURRENT_VERSIONS, Warehouse, ingest_archives
from regstack.plans.registry import Registry
from regstack.sources.landing import read_landing_files
from regstack.streaming.landing_stream import landing_to_bronze_stream, read_stream_output
from tests.builders import files, rows


def test_every_count_of_a_month_from_bronze_from_archives_and_from_both(spark, small, scratch):
    wh = f"{scratch}/warehouse"
    # Establishments of a month; those that were there the month before moved to another city.
    for month, delivered, moved in (("2024-05", 2, 0), ("2024-06", 4, 2), ("2024-07", 5, 0)):
        first = {r.table_name: r.rows for r in jobs.monthly_load_end_to_end(spark, small, month, wh).collect()}
        status = Warehouse(spark, wh).status([month])
        assert first["silver.empresas"] == first["silver.estabelecimentos"] == delivered
        assert [r.quantidade_empresas_ativas for r in status.collect()] == [delivered]
        assert sum(r.quantidade_mudancas for r in Warehouse(spark, wh).moves([month]).collect()) == moved
        assert first["gold.fato_situacao_cadastral"] == first["gold.fato_abertura_empresa"] == 1
        assert first["gold.fato_mudanca_endereco"] == min(moved, 1)
        again = jobs.monthly_load_end_to_end(spark, small, month, wh)
        assert {r.table_name: r.rows for r in again.collect()} == first


def test_a_later_month_leaves_the_others_alone_and_reports_read_what_is_stored(spark, sf0001, scratch):
    wh = f"{scratch}/warehouse"
    jobs.monthly_load_end_to_end(spark, sf0001, "2024-06", wh)
    may = [Path(wh, "silver", t, "reference=2024-05") for t in ("empresas", "estabelecimentos")]
    june = Path(wh, "gold", "fato_situacao_cadastral", "referencia=2024-06")
    before = [files(folder) for folder in (*may, june)]
    assert all(before)
    jobs.monthly_load_end_to_end(spark, sf0001, "2024-07", wh)
    assert [files(folder) for folder in (*may, june)] == before
    for month in ("2024-06", "2024-07"):
        given = {"month": month}
        assert rows(jobs.status_by_dimension(spark, sf0001, warehouse=wh, **given)) == rows(
            jobs.status_by_dimension(spark, sf0001, **given)
        )
    assert rows(jobs.move_trend(spark, sf0001, warehouse=wh)) == rows(
        jobs.move_trend(spark, sf0001).where("referencia_destino in ('2024-06', '2024-07')")
    )


def test_a_fact_joins_all_its_dimensions_by_name(spark, sf0001, scratch):
    jobs.load_warehouse(spark, sf0001, scratch)
    wh = Warehouse(spark, scratch)
    wh.register_tables()
    joined = spark.sql("""
        select f.*, d.Ano, m.descricao_municipio, c.descricao_cnae, n.descricao_natureza_juridica, p.descricao_porte_empresa
        from gold.fato_abertura_empresa f
        left join gold.dim_calendario d on d.Date = f.data_inicio_atividade
        left join gold.dim_municipios m using (codigo_municipio)
        left join gold.dim_cnaes c on c.codigo_cnae = f.codigo_cnae_primario
        left join gold.dim_natureza_juridica n using (codigo_natureza_juridica)
        left join gold.dim_porte_empresa p using (codigo_porte_empresa)""")
    assert joined.count() == wh.openings().count()
    assert joined.where("Ano = year(data_inicio_atividade) and descricao_municipio is not null").count() > 0
    moves = spark.sql("select * from gold.fato_mudanca_endereco join gold.dim_tipo_mudanca using (codigo_tipo_mudanca)")
    assert moves.count() == wh.moves().count()
    assert spark.table("silver.situacao_cadastral").count() == len(schemas.STATUSES)


def test_monthly_dump_files_load_like_tables(spark, sf0001, scratch):
    bronze = Registry(spark, sf0001).bronze
    for table, entity in (("estabelecimentos_bronze", "Estabelecimentos"), ("empresas_bronze", "Empresas")):
        delivered = bronze.table(table).where("reference = '2024-06' and file_num in ('0', '1')")
        for n in ("0", "1"):
            part = delivered.where(f"file_num = '{n}'").drop("reference", "file_num")
            part.write.parquet(f"{scratch}/dump/2024-06/{entity}{n}.parquet")
    bronze.activities().where("reference = '2024-06'").drop("reference").write.parquet(f"{scratch}/dump/2024-06/Cnaes.parquet")
    for load in (jobs.load_silver_establishments, jobs.load_silver_companies):
        expected = load(spark, sf0001).where("reference = '2024-06' and file_num in ('0', '1')")
        assert rows(load(spark, f"{scratch}/dump")) == rows(expected)
    assert rows(Registry(spark, f"{scratch}/dump").activities) == rows(
        bronze.activities().where("reference = '2024-06'").drop("reference").distinct()
    )


def test_zip_files_in_folders_are_read_like_a_table_of_archives(spark, small, scratch):
    bronze = Registry(spark, small).bronze
    for archive in bronze.landing().collect():
        target = Path(scratch, "files", "landing", archive.path)
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(archive.content)
    listed = read_landing_files(spark, f"{scratch}/files/landing")
    assert "content" not in listed.columns and listed.count() == 4
    found = ingest_archives(spark, listed, bronze.manifest(), f"{scratch}/from_files")
    assert rows(found) == rows(ingest_archives(spark, bronze.landing(), bronze.manifest(), f"{scratch}/from_table"))
    assert found.count() == 18
    assert Registry(spark, f"{scratch}/files").bronze.landing().count() == 4


def test_the_stream_takes_archives_that_become_active_later(spark, small, scratch):
    bronze, source, out = Registry(spark, small).bronze, f"{scratch}/source", f"{scratch}/out"
    early = bronze.manifest().where("reference = '2024-07'")
    counts = []
    for number, (month, manifest) in enumerate(
        [("2024-06", early), ("2024-07", bronze.manifest()), (None, bronze.manifest())]
    ):
        bronze.landing().where(f"reference = '{month}'").write.parquet(f"{source}/part={number}")
        landing_to_bronze_stream(spark, source, manifest, out, f"{scratch}/checkpoint").awaitTermination()
        counts.append(read_stream_output(spark, out).count())
    assert counts == [0, 18, 18]


def test_old_versions_of_the_current_state_are_replaced(spark, small, scratch):
    wh = Warehouse(spark, f"{scratch}/warehouse")
    wh.load_establishments(Registry(spark, small).bronze.establishments())
    for month in ("2024-05", "2024-06") * 3:
        wh.merge_current(month)
    assert len(list(Path(scratch, "warehouse/gold/estabelecimentos_atuais").glob("version=*"))) == CURRENT_VERSIONS
    assert wh.current().count() == 3


def test_files_of_a_partition_do_not_grow_with_those_of_the_input(spark, sf0001, scratch):
    wh = Warehouse(spark, scratch)
    wh.load_establishments(Registry(spark, sf0001).bronze.establishments().repartition(40))
    shards = list(Path(scratch, "silver/estabelecimentos").glob("reference=*/file_num=*"))
    assert shards and all(len(list(shard.glob("*.parquet"))) == 1 for shard in shards)
