-- new and missing establishments: DuckDB statement of the expected rows.
with est as (
  select Prop_0 as cnpj_basico, Prop_1 as cnpj_ordem, Prop_2 as cnpj_dv, Prop_3 as identificador_matriz_filial,
         Prop_5 as codigo_situacao_cadastral, Prop_11 as codigo_cnae_primario, Prop_19 as uf, Prop_20 as codigo_municipio,
         reference, file_num,
         case when regexp_full_match(Prop_6, '[0-9]{8}') then try_strptime(Prop_6, '%Y%m%d')::date end as data_situacao_cadastral,
         case when regexp_full_match(Prop_10, '[0-9]{8}') then try_strptime(Prop_10, '%Y%m%d')::date end as data_inicio_atividade
  from estabelecimentos_bronze
  where regexp_full_match(Prop_19, '[A-Za-z]+')
)
,
keys as (select distinct cnpj_basico, cnpj_ordem, cnpj_dv, reference from est),
refs as (select reference, lag(reference) over (order by reference) as prev from (select distinct reference from keys)),
last_seen as (select cnpj_basico, cnpj_ordem, cnpj_dv, max(reference) as last_ref from keys group by all),
new_keys as (
  select r.prev as referencia_anterior, k.reference as referencia, 'new' as change, 0 as returned
  from keys k join refs r on r.reference = k.reference
  where r.prev is not null and not exists (
    select 1 from keys p where p.reference = r.prev and p.cnpj_basico = k.cnpj_basico
      and p.cnpj_ordem = k.cnpj_ordem and p.cnpj_dv = k.cnpj_dv)
),
missing_keys as (
  select r.prev as referencia_anterior, r.reference as referencia, 'missing' as change,
         (l.last_ref > r.reference)::int as returned
  from keys k join refs r on r.prev = k.reference
  join last_seen l on l.cnpj_basico = k.cnpj_basico and l.cnpj_ordem = k.cnpj_ordem and l.cnpj_dv = k.cnpj_dv
  where not exists (
    select 1 from keys d where d.reference = r.reference and d.cnpj_basico = k.cnpj_basico
      and d.cnpj_ordem = k.cnpj_ordem and d.cnpj_dv = k.cnpj_dv)
)
select referencia_anterior, referencia, change, count(*)::bigint as establishments, sum(returned)::bigint as returned_later
from (select * from new_keys union all select * from missing_keys)
group by all
