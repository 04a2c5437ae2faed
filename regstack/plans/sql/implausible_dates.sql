-- implausible dates: DuckDB statement of the expected rows.
with stacked as (
  select reference, 'status_date' as field, Prop_6 as raw from estabelecimentos_bronze
  union all
  select reference, 'opening_date', Prop_10 from estabelecimentos_bronze
),
parsed as (
  select *, case when regexp_full_match(raw, '[0-9]{8}') then try_strptime(raw, '%Y%m%d')::date end as d
  from stacked
)
select reference, field,
       case when raw is null then 'null'
            when d is null then 'unparseable'
            when d < date '1900-01-01' then 'before_1900'
            when d > last_day(strptime(reference || '-01', '%Y-%m-%d')::date) then 'after_snapshot'
            else 'ok' end as class,
       count(*)::bigint as rows
from parsed group by all
