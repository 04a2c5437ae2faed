-- secondary activity counts: DuckDB statement of the expected rows.
with est as (
  select Prop_0, Prop_1, Prop_2, Prop_12 as codigo_cnae_secundario
  from estabelecimentos_bronze
  where regexp_full_match(Prop_19, '[A-Za-z]+') and reference = (select max(reference) from estabelecimentos_bronze)
),
codes as (select distinct Prop_0, Prop_1, Prop_2, codigo_cnae
  from (select *, unnest(string_split(codigo_cnae_secundario, ',')) as codigo_cnae from est)),
counts as (select codigo_cnae, count(*)::bigint as establishments from codes where codigo_cnae <> '' group by all),
cnaes as (select Prop_0, Prop_1 from cnaes_bronze where reference = (select max(reference) from cnaes_bronze))
select codigo_cnae, cnaes.Prop_1 as descricao_cnae, establishments
from counts left join cnaes on cnaes.Prop_0 = counts.codigo_cnae
