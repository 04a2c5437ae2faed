-- labelled status fact: DuckDB statement of the expected rows.
with est as (
  select Prop_0 as cnpj_basico, Prop_1 as cnpj_ordem, Prop_2 as cnpj_dv, Prop_3 as identificador_matriz_filial,
         Prop_5 as codigo_situacao_cadastral, Prop_11 as codigo_cnae_primario, Prop_19 as uf, Prop_20 as codigo_municipio,
         reference, file_num,
         case when regexp_full_match(Prop_6, '[0-9]{8}') then try_strptime(Prop_6, '%Y%m%d')::date end as data_situacao_cadastral,
         case when regexp_full_match(Prop_10, '[0-9]{8}') then try_strptime(Prop_10, '%Y%m%d')::date end as data_inicio_atividade
  from estabelecimentos_bronze
  where regexp_full_match(Prop_19, '[A-Za-z]+')
),
emp as (
  select Prop_0 as cnpj_basico, Prop_2 as codigo_natureza_juridica, Prop_5 as codigo_porte_empresa, reference
  from empresas_bronze
),
joined as (
  select est.*, emp.codigo_natureza_juridica, emp.codigo_porte_empresa
  from est join emp using (cnpj_basico, reference)
),
status_fact as (
  select reference as referencia, codigo_cnae_primario, codigo_natureza_juridica, codigo_porte_empresa, uf, codigo_municipio,
         (count(*) filter (where codigo_situacao_cadastral = '02'))::bigint as quantidade_empresas_ativas,
         (count(*) filter (where codigo_situacao_cadastral = '03'))::bigint as quantidade_empresas_suspensas,
         (count(*) filter (where codigo_situacao_cadastral = '04'))::bigint as quantidade_empresas_inaptas,
         (count(*) filter (where codigo_situacao_cadastral = '08'))::bigint as quantidade_empresas_baixadas
  from joined
  group by all
)
,
cnaes as (select Prop_0, Prop_1 from cnaes_bronze where reference = (select max(reference) from cnaes_bronze)),
nats as (select Prop_0, Prop_1 from naturezas_bronze where reference = (select max(reference) from naturezas_bronze)),
cities as (select Prop_0, Prop_1 from municipios_bronze where reference = (select max(reference) from municipios_bronze)),
sizes as (select * from (values ('00', 'Não Informado'), ('01', 'Micro Empresa'), ('03', 'Empresa de Pequeno Porte'), ('05', 'Demais')) as t(code, description))
select f.referencia, f.codigo_cnae_primario, c.Prop_1 as descricao_cnae, f.codigo_natureza_juridica,
       n.Prop_1 as descricao_natureza_juridica, f.codigo_porte_empresa, s.description as descricao_porte_empresa,
       f.uf, f.codigo_municipio, m.Prop_1 as descricao_municipio,
       f.quantidade_empresas_ativas, f.quantidade_empresas_suspensas, f.quantidade_empresas_inaptas, f.quantidade_empresas_baixadas
from status_fact f
left join cnaes c on c.Prop_0 = f.codigo_cnae_primario
left join nats n on n.Prop_0 = f.codigo_natureza_juridica
left join sizes s on s.code = f.codigo_porte_empresa
left join cities m on m.Prop_0 = f.codigo_municipio
