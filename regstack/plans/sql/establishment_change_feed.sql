-- establishment change feed: DuckDB statement of the expected rows.
with est as (
  select reference, Prop_0 as cnpj_basico, Prop_1 as cnpj_ordem, Prop_2 as cnpj_dv,
         Prop_3 as identificador_matriz_filial, Prop_4 as nome_fantasia, Prop_5 as codigo_situacao_cadastral,
         Prop_7 as motivo_situacao_cadastral, Prop_8 as nome_cidade_exterior, Prop_9 as codigo_pais,
         Prop_11 as codigo_cnae_primario, Prop_12 as codigo_cnae_secundario, Prop_13 as tipo_logradouro,
         Prop_14 as logradouro, Prop_15 as numero, Prop_16 as complemento, Prop_17 as bairro, Prop_18 as cep, Prop_19 as uf,
         Prop_20 as codigo_municipio, Prop_21 as ddd_telefone1, Prop_22 as telefone1, Prop_23 as ddd_telefone2,
         Prop_24 as telefone2, Prop_25 as ddd_fax, Prop_26 as fax, Prop_27 as email, Prop_28 as situacao_especial,
         Prop_29 as data_situacao_especial_string,
         case when regexp_full_match(Prop_6, '[0-9]{8}') then try_strptime(Prop_6, '%Y%m%d')::date::varchar end as data_situacao_cadastral,
         case when regexp_full_match(Prop_10, '[0-9]{8}') then try_strptime(Prop_10, '%Y%m%d')::date::varchar end as data_inicio_atividade,
         case when regexp_full_match(Prop_29, '[0-9]{8}') then try_strptime(Prop_29, '%Y%m%d')::date::varchar end as data_situacao_especial
  from estabelecimentos_bronze
  where regexp_full_match(Prop_19, '[A-Za-z]+')
),
cells as (
  select distinct *
  from est unpivot include nulls (value for field in (columns(* exclude (reference, cnpj_basico, cnpj_ordem, cnpj_dv))))
),
pairs as (
  select reference as referencia, lag(reference) over (order by reference) as referencia_anterior
  from (select distinct reference from est)
),
sides as (
  select p.*, c.cnpj_basico, c.cnpj_ordem, c.cnpj_dv, field, value, 1 as side from pairs p join cells c on c.reference = p.referencia
  where referencia_anterior is not null
  union all
  select p.*, c.cnpj_basico, c.cnpj_ordem, c.cnpj_dv, field, value, 0 from pairs p join cells c on c.reference = p.referencia_anterior
),
cell_sides as (
  select referencia_anterior, referencia, cnpj_basico, cnpj_ordem, cnpj_dv, field, value, min(side) as a, max(side) as b
  from sides group by 1, 2, 3, 4, 5, 6, 7
),
keys as (
  select referencia_anterior, referencia, cnpj_basico, cnpj_ordem, cnpj_dv, min(a) as a, max(b) as b,
         list_sort(list(distinct field) filter (where a = b)) as fields
  from cell_sides group by 1, 2, 3, 4, 5
)
select referencia_anterior, referencia, cnpj_basico, cnpj_ordem, cnpj_dv,
       case when a = 1 then 'insert' when b = 0 then 'delete' else 'update' end as change,
       case when a = b then [] else fields end as changed_columns
from keys where fields is not null
