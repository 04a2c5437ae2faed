-- move type codes: DuckDB statement of the expected rows.
select * from (values (1, 'Estado'), (2, 'Cidade')) as t(codigo_tipo_mudanca, descricao_tipo_mudanca)
