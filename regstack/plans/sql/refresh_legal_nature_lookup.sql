-- refresh legal nature lookup: DuckDB statement of the expected rows.
select Prop_0 as codigo_natureza_juridica, Prop_1 as descricao_natureza_juridica from naturezas_bronze where reference = (select max(reference) from naturezas_bronze)
