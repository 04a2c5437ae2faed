-- status totals long: DuckDB statement of the expected rows.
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
latest as (select * from status_fact where referencia = (select max(referencia) from status_fact))
select '02' as codigo_situacao_cadastral, 'Ativa' as descricao_situacao_cadastral, coalesce(sum(quantidade_empresas_ativas), 0)::bigint as total from latest
union all select '03', 'Suspensa', coalesce(sum(quantidade_empresas_suspensas), 0)::bigint from latest
union all select '04', 'Inapta', coalesce(sum(quantidade_empresas_inaptas), 0)::bigint from latest
union all select '08', 'Baixada', coalesce(sum(quantidade_empresas_baixadas), 0)::bigint from latest
