-- append month of moves (newest month whose previous month was delivered): DuckDB statement of the expected rows.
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
moves_fact as (
  select o.reference as referencia_origem, d.reference as referencia_destino, o.codigo_cnae_primario,
         o.codigo_situacao_cadastral, emp.codigo_natureza_juridica, emp.codigo_porte_empresa,
         o.uf as uf_origem, o.codigo_municipio as codigo_municipio_origem,
         d.uf as uf_destino, d.codigo_municipio as codigo_municipio_destino,
         (case when o.uf <> d.uf then 1 else 2 end)::int as codigo_tipo_mudanca,
         count(*)::bigint as quantidade_mudancas
  from est o
  join est d
    on o.cnpj_basico = d.cnpj_basico and o.cnpj_ordem = d.cnpj_ordem and o.cnpj_dv = d.cnpj_dv
   and d.reference = strftime(strptime(o.reference || '-01', '%Y-%m-%d') + interval 1 month, '%Y-%m')
  join emp on emp.cnpj_basico = o.cnpj_basico and emp.reference = o.reference
  where o.uf <> d.uf or o.codigo_municipio <> d.codigo_municipio
  group by all
),
refs as (select distinct reference from estabelecimentos_bronze),
target as (
  select max(r.reference) as month from refs r
  where strftime(strptime(r.reference || '-01', '%Y-%m-%d') - interval 1 month, '%Y-%m') in (select reference from refs)
)
select * from moves_fact where referencia_destino = (select month from target)
