-- snapshot pairs: DuckDB statement of the expected rows.
with 
refs as (select distinct reference from estabelecimentos_bronze),
pairs as (
  select reference, strftime(strptime(reference || '-01', '%Y-%m-%d') - interval 1 month, '%Y-%m') as previous_reference
  from refs
)
select p.reference, p.previous_reference, exists (select 1 from refs r where r.reference = p.previous_reference) as previous_present
from pairs p
