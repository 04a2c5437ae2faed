-- activity affinities: DuckDB statement of the expected rows.
with est as (
  select Prop_0 || '/' || Prop_1 || '/' || Prop_2 as key, Prop_11 as main, Prop_12 as others
  from estabelecimentos_bronze
  where regexp_full_match(Prop_19, '[A-Za-z]+')
    and reference = (select max(reference) from estabelecimentos_bronze where regexp_full_match(Prop_19, '[A-Za-z]+'))
),
codes as (
  select key, main as code from est where main <> ''
  union
  select key, code from (select key, unnest(string_split(others, ',')) as code from est) where code <> ''
),
single as (select code, count(*) as n from codes group by code)
select a.code as activity_a, b.code as activity_b, count(*)::bigint as together,
       any_value(x.n)::bigint as establishments_a, any_value(y.n)::bigint as establishments_b,
       count(*) * (select count(distinct key) from est) / (any_value(x.n)::double * any_value(y.n)) as lift
from codes a join codes b on a.key = b.key and a.code < b.code
join single x on x.code = a.code join single y on y.code = b.code
group by a.code, b.code
