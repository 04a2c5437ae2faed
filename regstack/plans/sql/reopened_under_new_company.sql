-- reopened under new company: DuckDB statement of the expected rows.
with est as (
  select Prop_0 as a, Prop_1 as b, Prop_2 as c, Prop_5 as status,
         case when regexp_full_match(Prop_6, '[0-9]{8}') then try_strptime(Prop_6, '%Y%m%d')::date end as status_date,
         case when regexp_full_match(Prop_10, '[0-9]{8}') then try_strptime(Prop_10, '%Y%m%d')::date end as opening,
         lower(trim(Prop_27, ' ')) as email, trim(Prop_21, ' ') as area1, trim(Prop_22, ' ') as phone1,
         trim(Prop_23, ' ') as area2, trim(Prop_24, ' ') as phone2
  from estabelecimentos_bronze
  where regexp_full_match(Prop_19, '[A-Za-z]+')
    and reference = (select max(reference) from estabelecimentos_bronze where regexp_full_match(Prop_19, '[A-Za-z]+'))
),
lives as (
  select a, b, c, max(status_date) filter (where status = '08') as closed_on, min(opening) as opened_on from est group by all
),
contacts as (
  select a, b, c, 'mail ' || email as contact from est where not regexp_full_match(email, '0*')
  union
  select a, b, c, area1 || ' ' || phone1 from est where not regexp_full_match(area1, '0*') and not regexp_full_match(phone1, '0*')
  union
  select a, b, c, area2 || ' ' || phone2 from est where not regexp_full_match(area2, '0*') and not regexp_full_match(phone2, '0*')
),
reachable as (select * from contacts join lives using (a, b, c))
select x.a as cnpj_basico, x.b as cnpj_ordem, x.c as cnpj_dv, x.closed_on,
       y.a as successor_cnpj_basico, y.b as successor_cnpj_ordem, y.c as successor_cnpj_dv, y.opened_on
from reachable x join reachable y on x.contact = y.contact and x.a <> y.a
 and y.opened_on between x.closed_on and x.closed_on + 365
qualify row_number() over (partition by x.a, x.b, x.c order by y.opened_on, y.a, y.b, y.c) = 1
