-- pending snapshots: DuckDB statement of the expected rows.
select l.reference, count(*)::bigint as active_archives, sum(l.length)::bigint as bytes
from arquivos_landing l
where exists (select 1 from manifesto_arquivos m
              where m.reference = l.reference and m.file_name = l.file_name and m.status = 'active')
  and l.reference not in (select reference from estabelecimentos_bronze)
group by all
