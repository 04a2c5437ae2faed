-- select active source files: DuckDB statement of the expected rows.
select l.path, l.reference, l.file_name, l.length
from arquivos_landing l
where exists (select 1 from manifesto_arquivos m
              where m.reference = l.reference and m.file_name = l.file_name and m.status = 'active')
