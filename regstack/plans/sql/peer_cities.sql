-- peer cities: DuckDB statement of the expected rows.
with counts as (
  select Prop_20 as city, Prop_11 as activity, count(distinct Prop_0 || '/' || Prop_1 || '/' || Prop_2)::hugeint as n
  from estabelecimentos_bronze
  where regexp_full_match(Prop_19, '[A-Za-z]+') and Prop_5 = '02' and Prop_20 is not null and Prop_11 is not null
    and reference = (select max(reference) from estabelecimentos_bronze where regexp_full_match(Prop_19, '[A-Za-z]+'))
  group by all
),
profiles as (select *, sum(n) over (partition by city)::hugeint as total from counts),
alike as (
  select x.city, y.city as peer,
         (2000000000 * sum(least(x.n * y.total, y.n * x.total))::hugeint + any_value(x.total * y.total)) // (2 * any_value(x.total * y.total)) as billionths
  from profiles x join profiles y on x.activity = y.activity and x.city <> y.city
  group by all
),
best as (
  select *, row_number() over (partition by city order by billionths desc, peer)::int as rank from alike where billionths > 0
),
names as (select Prop_0 as code, Prop_1 as name from municipios_bronze where reference = (select max(reference) from municipios_bronze))
select city as codigo_municipio, a.name as descricao_municipio, rank, peer as peer_codigo_municipio,
       b.name as peer_descricao_municipio, billionths / 1e9 as overlap
from best left join names a on a.code = city left join names b on b.code = peer
where rank <= 5
