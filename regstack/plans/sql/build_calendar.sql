-- build calendar: DuckDB statement of the expected rows (as_of 2024-08-15).
with calendar as (
  select d as "Date", (year(d) * 10000 + month(d) * 100 + day(d))::int as Data_Inteiro, year(d)::int as Ano,
         quarter(d)::int as Trimestre, month(d)::int as Mes, day(d)::int as Dia, weekofyear(d)::int as Semana,
         quarter(d)::varchar || 'º trimestre' as Trimestre_Nome, 'T' || quarter(d)::varchar as Trimestre_Nome_Abreviado,
         lpad(quarter(d)::varchar, 2, '0') as Trimestre_Numero_2d, strftime(d, '%m') as Numero_Mes_2d,
         strftime(d, '%d') as Dia_Numero_2d, (dayofweek(d) + 1)::int as Dia_Semana_Numero, strftime(d, '%Y/%m') as Ano_Mes,
         ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', 'Outubro', 'Novembro', 'Dezembro'][month(d)] as Nome_Mes_Completo, substr(['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', 'Outubro', 'Novembro', 'Dezembro'][month(d)], 1, 3) as Nome_Mes_Abreviado,
         ['Domingo', 'Segunda-feira', 'Terça-feira', 'Quarta-feira', 'Quinta-feira', 'Sexta-feira', 'Sábado'][dayofweek(d) + 1] as Dia_Semana, substr(['Domingo', 'Segunda-feira', 'Terça-feira', 'Quarta-feira', 'Quinta-feira', 'Sexta-feira', 'Sábado'][dayofweek(d) + 1], 1, 3) as Dia_Semana_Abreviado
  from (select unnest(generate_series(date '1900-01-01', date '2027-12-31', interval 1 day))::date as d)
)
select * from calendar
