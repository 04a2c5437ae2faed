-- duplicate establishment keys: DuckDB statement of the expected rows.
select reference, Prop_0 as cnpj_basico, Prop_1 as cnpj_ordem, Prop_2 as cnpj_dv, count(*)::bigint as copies,
       count(distinct (Prop_0, Prop_1, Prop_2, Prop_3, Prop_4, Prop_5, Prop_6, Prop_7, Prop_8, Prop_9, Prop_10, Prop_11,
                       Prop_12, Prop_13, Prop_14, Prop_15, Prop_16, Prop_17, Prop_18, Prop_19, Prop_20, Prop_21, Prop_22,
                       Prop_23, Prop_24, Prop_25, Prop_26, Prop_27, Prop_28, Prop_29))::bigint as distinct_versions
from estabelecimentos_bronze
group by all
having count(*) > 1
