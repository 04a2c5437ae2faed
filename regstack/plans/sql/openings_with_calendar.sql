-- openings with calendar: DuckDB statement of the expected rows.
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
openings_fact as (
  select reference as referencia, codigo_cnae_primario, codigo_natureza_juridica, codigo_porte_empresa, uf, codigo_municipio,
         data_inicio_atividade, count(*)::bigint as quantidade_empresas_abertas
  from joined
  group by all
),
calendar as (
  select d as "Date", (year(d) * 10000 + month(d) * 100 + day(d))::int as Data_Inteiro, year(d)::int as Ano,
         quarter(d)::int as Trimestre, month(d)::int as Mes, day(d)::int as Dia, weekofyear(d)::int as Semana,
         quarter(d)::varchar || 'º trimestre' as Trimestre_Nome, 'T' || quarter(d)::varchar as Trimestre_Nome_Abreviado,
         lpad(quarter(d)::varchar, 2, '0') as Trimestre_Numero_2d, strftime(d, '%m') as Numero_Mes_2d,
         strftime(d, '%d') as Dia_Numero_2d, (dayofweek(d) + 1)::int as Dia_Semana_Numero, strftime(d, '%Y/%m') as Ano_Mes,
         ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', 'Outubro', 'Novembro', 'Dezembro'][month(d)] as Nome_Mes_Completo, substr(['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', 'Outubro', 'Novembro', 'Dezembro'][month(d)], 1, 3) as Nome_Mes_Abreviado,
         ['Domingo', 'Segunda-feira', 'Terça-feira', 'Quarta-feira', 'Quinta-feira', 'Sexta-feira', 'Sábado'][dayofweek(d) + 1] as Dia_Semana, substr(['Domingo', 'Segunda-feira', 'Terça-feira', 'Quarta-feira', 'Quinta-feira', 'Sexta-feira', 'Sábado'][dayofweek(d) + 1], 1, 3) as Dia_Semana_Abreviado
  from (select unnest(generate_series(date '1900-01-01', date '2027-12-31', interval 1 day))::date as d)
)
select o.*, c.Ano, c.Trimestre, c.Mes, c.Ano_Mes, c.Nome_Mes_Completo
from openings_fact o left join calendar c on c."Date" = o.data_inicio_atividade
