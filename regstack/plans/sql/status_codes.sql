-- status codes: DuckDB statement of the expected rows.
select * from (values ('01', 'Nula'), ('02', 'Ativa'), ('03', 'Suspensa'), ('04', 'Inapta'), ('08', 'Baixada'))
  as t(codigo_situacao_cadastral, descricao_situacao_cadastral)
