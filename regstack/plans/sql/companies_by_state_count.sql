-- companies by state count: DuckDB statement of the expected rows.
with est as (
  select distinct reference, Prop_0 as cnpj_basico, Prop_19 as uf
  from estabelecimentos_bronze
  where regexp_full_match(Prop_19, '[A-Za-z]+')
),
spread as (select reference, cnpj_basico, count(*)::int as states from est group by all)
select reference, states, count(*)::bigint as companies from spread group by all
