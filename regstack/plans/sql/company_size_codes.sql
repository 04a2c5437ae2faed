-- company size codes: DuckDB statement of the expected rows.
select * from (values ('00', 'Não Informado'), ('01', 'Micro Empresa'), ('03', 'Empresa de Pequeno Porte'), ('05', 'Demais'))
  as t(codigo_porte_empresa, descricao_porte_empresa)
