-- establishment directory: DuckDB statement of the expected rows.
with activities as (select Prop_0 as code, Prop_1 as name from cnaes_bronze where reference = (select max(reference) from cnaes_bronze)),
cities as (select Prop_0 as code, Prop_1 as name from municipios_bronze where reference = (select max(reference) from municipios_bronze)),
natures as (select Prop_0 as code, Prop_1 as name from naturezas_bronze where reference = (select max(reference) from naturezas_bronze)),
est as (
  select distinct * exclude (reference, file_num, Prop_7, Prop_8, Prop_9, Prop_23, Prop_24, Prop_25, Prop_26, Prop_28, Prop_29), reference
  from estabelecimentos_bronze
  where regexp_full_match(Prop_19, '[A-Za-z]+')
    and reference = (select max(reference) from estabelecimentos_bronze where regexp_full_match(Prop_19, '[A-Za-z]+'))
),
emp as (
  select Prop_0 as root, Prop_1 as razao_social, Prop_2 as nature, Prop_5 as size, reference,
         case when regexp_full_match(Prop_4, '-?[0-9]+(,[0-9]+)?') then try_cast(replace(Prop_4, ',', '.') as decimal(18, 2)) end as capital
  from empresas_bronze
),
lists as (
  select list, list(struct_pack(codigo := code, descricao := name) order by place) as named
  from (
    select list, code, place, name
    from (select list, unnest(codes) as code, unnest(range(len(codes))) as place
          from (select distinct Prop_12 as list, string_split(Prop_12, ',') as codes from est where Prop_12 is not null))
    left join activities using (code)
    where code <> ''
  )
  group by list
),
rows as (
  select distinct Prop_0 || Prop_1 || Prop_2 as cnpj, razao_social, Prop_4 as nome_fantasia, Prop_3 as identificador_matriz_filial,
         Prop_5 as codigo_situacao_cadastral,
         case when regexp_full_match(Prop_6, '[0-9]{8}') then try_strptime(Prop_6, '%Y%m%d')::date end as data_situacao_cadastral,
         case when regexp_full_match(Prop_10, '[0-9]{8}') then try_strptime(Prop_10, '%Y%m%d')::date end as data_inicio_atividade,
         Prop_11 as codigo_cnae_primario, coalesce(named, []) as cnaes_secundarios,
         nature as codigo_natureza_juridica, size as codigo_porte_empresa, capital as capital_social,
         Prop_13 as tipo_logradouro, Prop_14 as logradouro, Prop_15 as numero, Prop_16 as complemento, Prop_17 as bairro, Prop_18 as cep,
         Prop_20 as codigo_municipio, Prop_19 as uf, Prop_21 as ddd_telefone1, Prop_22 as telefone1, Prop_27 as email
  from est left join emp on root = Prop_0 and emp.reference = est.reference left join lists on list = Prop_12
)
select rows.*, s.name as descricao_situacao_cadastral, a.name as descricao_cnae, n.name as descricao_natureza_juridica,
       p.name as descricao_porte_empresa, c.name as descricao_municipio, count(*) over (partition by cnpj) > 1 as conflicting
from rows
left join (values ('01', 'Nula'), ('02', 'Ativa'), ('03', 'Suspensa'), ('04', 'Inapta'), ('08', 'Baixada')) s(code, name) on s.code = codigo_situacao_cadastral
left join (values ('00', 'Não Informado'), ('01', 'Micro Empresa'), ('03', 'Empresa de Pequeno Porte'), ('05', 'Demais')) p(code, name) on p.code = codigo_porte_empresa
left join activities a on a.code = codigo_cnae_primario
left join natures n on n.code = codigo_natureza_juridica
left join cities c on c.code = codigo_municipio
