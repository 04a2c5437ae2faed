-- late arrivals: DuckDB statement of the expected rows.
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
firsts as (
  select cnpj_basico, cnpj_ordem, cnpj_dv, min(reference) as first_reference from est group by all
),
opening as (
  select f.cnpj_basico, f.cnpj_ordem, f.cnpj_dv, f.first_reference, min(e.data_inicio_atividade) as d
  from firsts f join est e
    on e.cnpj_basico = f.cnpj_basico and e.cnpj_ordem = f.cnpj_ordem and e.cnpj_dv = f.cnpj_dv
   and e.reference = f.first_reference
  group by all
),
refs as (select distinct reference from est),
expected as (
  select o.*, (select min(r.reference) from refs r where r.reference >= strftime(o.d, '%Y-%m')) as expected_reference
  from opening o
  where o.d is not null and strftime(o.d, '%Y-%m') >= (select min(reference) from refs)
)
select cnpj_basico, cnpj_ordem, cnpj_dv, d as data_inicio_atividade, expected_reference, first_reference
from expected where first_reference > expected_reference
