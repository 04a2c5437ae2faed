-- refresh city lookup: DuckDB statement of the expected rows.
select Prop_0 as codigo_municipio, Prop_1 as descricao_municipio from municipios_bronze where reference = (select max(reference) from municipios_bronze)
