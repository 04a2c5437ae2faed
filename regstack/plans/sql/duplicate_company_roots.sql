-- duplicate company roots: DuckDB statement of the expected rows.
select reference, Prop_0 as cnpj_basico, count(*)::bigint as copies,
       count(distinct (Prop_1, Prop_2, Prop_3, Prop_4, Prop_5, Prop_6))::bigint as distinct_versions,
       count(distinct row(Prop_4))::bigint as capital_versions,
       count(distinct row(Prop_5))::bigint as size_versions
from empresas_bronze
group by all
having count(*) > 1
