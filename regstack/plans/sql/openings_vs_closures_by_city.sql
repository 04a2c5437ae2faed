-- openings against closures per city over the trailing twelve months: DuckDB statement of the expected rows.
with est as (
  select Prop_5 as codigo_situacao_cadastral, Prop_20 as codigo_municipio, reference,
         case when regexp_full_match(Prop_6, '[0-9]{8}') then try_strptime(Prop_6, '%Y%m%d')::date end as data_situacao_cadastral,
         case when regexp_full_match(Prop_10, '[0-9]{8}') then try_strptime(Prop_10, '%Y%m%d')::date end as data_inicio_atividade,
         (try_strptime(reference || '-01', '%Y-%m-%d') - interval 11 month)::date as window_start,
         last_day(try_strptime(reference || '-01', '%Y-%m-%d')::date) as window_end
  from estabelecimentos_bronze
  where regexp_full_match(Prop_19, '[A-Za-z]+')
),
counts as (
  select reference, codigo_municipio,
         (count(*) filter (where data_inicio_atividade between window_start and window_end))::bigint as opened,
         (count(*) filter (where codigo_situacao_cadastral = '08'
                            and data_situacao_cadastral between window_start and window_end))::bigint as closed
  from est group by all
),
names as (
  select Prop_0 as codigo_municipio, min(Prop_1) as descricao_municipio
  from municipios_bronze where reference = (select max(reference) from municipios_bronze)
  group by all
)
select c.reference, c.codigo_municipio, n.descricao_municipio, c.opened, c.closed, (c.opened - c.closed)::bigint as net
from counts c left join names n on c.codigo_municipio = n.codigo_municipio
