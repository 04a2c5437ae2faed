-- growth decomposition by state: DuckDB statement of the expected rows.
with joined as (
  select e.reference, e.Prop_19 as uf, e.Prop_11 as activity, (e.Prop_5 = '02')::int as active
  from estabelecimentos_bronze e join empresas_bronze c on c.Prop_0 = e.Prop_0 and c.reference = e.reference
  where regexp_full_match(e.Prop_19, '[A-Za-z]+')
),
cells as (
  select uf, activity,
         coalesce(sum(active) filter (where reference = (select min(reference) from joined)), 0) as a,
         coalesce(sum(active) filter (where reference = (select max(reference) from joined)), 0) as b
  from joined where reference in ((select min(reference) from joined), (select max(reference) from joined))
  group by all
),
growth as (select activity, coalesce(sum(b) / nullif(sum(a), 0), 0) as own from cells group by activity),
overall as (select coalesce(sum(b) / nullif(sum(a), 0), 0) as g from cells)
select uf, sum(a)::bigint as active_before, sum(b)::bigint as active_after, sum(b - a)::bigint as change,
       sum(a)::double * (any_value(g) - 1) as national,
       sum(a::double * (own - g)) as mix,
       sum(b::double - a::double * own) as local
from cells join growth on cells.activity is not distinct from growth.activity cross join overall
group by uf
