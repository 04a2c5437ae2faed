-- company size transitions: DuckDB statement of the expected rows.
with sizes as (select distinct Prop_0 as cnpj_basico, reference, Prop_5 as codigo_porte_empresa from empresas_bronze),
refs as (select reference, lead(reference) over (order by reference) as next_ref from (select distinct reference from sizes))
select b.reference as referencia_anterior, a.reference as referencia, b.codigo_porte_empresa as porte_anterior,
       a.codigo_porte_empresa as porte, count(distinct b.cnpj_basico)::bigint as companies
from sizes b
join refs r on r.reference = b.reference
join sizes a on a.cnpj_basico = b.cnpj_basico and a.reference = r.next_ref
group by all
