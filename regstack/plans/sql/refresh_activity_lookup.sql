-- refresh activity lookup: DuckDB statement of the expected rows.
select Prop_0 as codigo_cnae, Prop_1 as descricao_cnae from cnaes_bronze where reference = (select max(reference) from cnaes_bronze)
