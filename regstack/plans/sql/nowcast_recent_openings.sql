-- nowcast recent openings: DuckDB statement of the expected rows.
with est as (
  select distinct Prop_0, Prop_1, Prop_2, strptime(reference || '-01', '%Y-%m-%d')::date as seen,
         date_trunc('month', case when regexp_full_match(Prop_10, '[0-9]{8}') then try_strptime(Prop_10, '%Y%m%d')::date end)::date as opened
  from estabelecimentos_bronze where regexp_full_match(Prop_19, '[A-Za-z]+')
),
counts as (select seen, opened, count(*) as n from est group by all),
snapshots as (select distinct seen from est),
ages as (select unnest(range(12))::int as age),
pairs as (
  select age, coalesce(x.n, 0) as earlier, coalesce(y.n, 0) as later
  from ages cross join snapshots s
  join snapshots t on t.seen = s.seen + interval 1 month
  left join counts x on x.seen = s.seen and x.opened = s.seen - age * interval 1 month
  left join counts y on y.seen = t.seen and y.opened = s.seen - age * interval 1 month
),
growth as (
  select age, coalesce(sum(later) / nullif(sum(earlier), 0), 1) as factor
  from ages left join pairs using (age) group by age
)
select strftime(newest - age * interval 1 month, '%Y-%m') as mes_abertura, age, coalesce(n, 0)::bigint as reported,
       coalesce(n, 0) * (select product(factor) from growth g where g.age >= ages.age) as expected
from ages cross join (select max(seen) as newest from snapshots)
left join counts on seen = newest and opened = newest - age * interval 1 month
