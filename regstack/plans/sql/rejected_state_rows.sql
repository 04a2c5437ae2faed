-- rejected state rows: DuckDB statement of the expected rows.
select reference, file_num, Prop_0 as cnpj_basico, Prop_1 as cnpj_ordem, Prop_2 as cnpj_dv, Prop_19 as uf,
       case when Prop_19 is null then 'null'
            when Prop_19 = '' then 'empty'
            when regexp_full_match(Prop_19, '[0-9]+') then 'digits'
            when regexp_matches(Prop_19, '[ \t\r\n]') then 'whitespace'
            else 'other' end as reason
from estabelecimentos_bronze
where Prop_19 is null or not regexp_full_match(Prop_19, '[A-Za-z]+')
