-- lifetime curve by activity: DuckDB statement of the expected rows.
with est as (
  select distinct Prop_0, Prop_1, Prop_2, Prop_11 as codigo_cnae_primario, Prop_5 as status,
         last_day(strptime(reference || '-01', '%Y-%m-%d')::date) as last,
         case when regexp_full_match(Prop_6, '[0-9]{8}') then try_strptime(Prop_6, '%Y%m%d')::date end as status_date,
         case when regexp_full_match(Prop_10, '[0-9]{8}') then try_strptime(Prop_10, '%Y%m%d')::date end as opening
  from estabelecimentos_bronze
  where regexp_full_match(Prop_19, '[A-Za-z]+')
    and reference = (select max(reference) from estabelecimentos_bronze where regexp_full_match(Prop_19, '[A-Za-z]+'))
),
lives as (
  select codigo_cnae_primario, opening, coalesce(status = '08', false) as closed,
         case when coalesce(status = '08', false) then status_date else last end as ending
  from est where opening >= date '1900-01-01' and (not coalesce(status = '08', false) or (status_date >= opening and status_date <= last))
    and opening <= last
),
aged as (
  select codigo_cnae_primario, closed,
         (year(ending) - year(opening) - (strftime(ending, '%m%d') < strftime(opening, '%m%d'))::int)::int as age
  from lives
),
curve as (
  select c.codigo_cnae_primario, c.age, c.closures,
         (select count(*) from aged a where a.codigo_cnae_primario is not distinct from c.codigo_cnae_primario and a.age >= c.age) as at_risk
  from (select codigo_cnae_primario, age, count(*)::bigint as closures from aged where closed group by all) c
)
select codigo_cnae_primario, age, at_risk::bigint as at_risk, closures,
       product(1 - closures / at_risk) over (partition by codigo_cnae_primario order by age) as survival
from curve
