-- typed companies: DuckDB statement of the expected rows.
select Prop_0 as cnpj_basico, Prop_1 as razao_social, Prop_2 as codigo_natureza_juridica, Prop_3 as qualificacao_responsavel,
       case when regexp_full_match(Prop_4, '-?[0-9]+(,[0-9]+)?')
            then try_cast(replace(Prop_4, ',', '.') as decimal(18, 2)) end as capital_social,
       Prop_5 as codigo_porte_empresa, Prop_6 as ente_federativo, reference, file_num
from empresas_bronze
