-- load silver companies: DuckDB statement of the expected rows.
select Prop_0 as cnpj_basico, Prop_1 as razao_social, Prop_2 as codigo_natureza_juridica, Prop_3 as qualificacao_responsavel,
       Prop_4 as capital_social, Prop_5 as codigo_porte_empresa, Prop_6 as ente_federativo, reference, file_num
from empresas_bronze
