-- reconcile facts: DuckDB statement of the expected rows.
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
),
openings_fact as (
  select reference as referencia, codigo_cnae_primario, codigo_natureza_juridica, codigo_porte_empresa, uf, codigo_municipio,
         data_inicio_atividade, count(*)::bigint as quantidade_empresas_abertas
  from joined
  group by all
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
)
,
j as (
  select reference as referencia, count(*)::bigint as joined_rows,
         (count(*) filter (where codigo_situacao_cadastral is null
                             or codigo_situacao_cadastral not in ('02', '03', '04', '08')))::bigint as other_status
  from joined group by all
),
o as (select referencia, sum(quantidade_empresas_abertas)::bigint as openings from openings_fact group by all),
s as (
  select referencia, sum(quantidade_empresas_ativas + quantidade_empresas_suspensas + quantidade_empresas_inaptas
                         + quantidade_empresas_baixadas)::bigint as status_total
  from status_fact group by all
),
m as (select referencia_destino as referencia, sum(quantidade_mudancas)::bigint as moves_in from moves_fact group by all)
select j.referencia, j.joined_rows, o.openings, s.status_total, j.other_status, coalesce(m.moves_in, 0)::bigint as moves_in,
       (o.openings = j.joined_rows and s.status_total + j.other_status = j.joined_rows) as balanced
from j join o using (referencia) join s using (referencia) left join m using (referencia)
