-- capital by legal nature: DuckDB statement of the expected rows.
with typed as (
  select Prop_0 as cnpj_basico, Prop_2 as codigo_natureza_juridica,
         case when regexp_full_match(Prop_4, '-?[0-9]+(,[0-9]+)?')
              then try_cast(replace(Prop_4, ',', '.') as decimal(18, 2)) end as capital_social
  from empresas_bronze
  where reference = (select max(reference) from empresas_bronze)
)
select codigo_natureza_juridica, count(distinct cnpj_basico)::bigint as companies, count(*)::bigint as company_rows,
       sum(capital_social)::decimal(28, 2) as capital_total,
       (count(*) filter (where capital_social is null))::bigint as capital_missing
from typed group by all
