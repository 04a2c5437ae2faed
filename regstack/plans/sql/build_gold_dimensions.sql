-- build gold dimensions: DuckDB statement of the expected rows.
with cnaes as (select Prop_0, Prop_1 from cnaes_bronze where reference = (select max(reference) from cnaes_bronze)),
nats as (select Prop_0, Prop_1 from naturezas_bronze where reference = (select max(reference) from naturezas_bronze)),
cities as (select Prop_0, Prop_1 from municipios_bronze where reference = (select max(reference) from municipios_bronze)),
sizes as (select * from (values ('00', 'Não Informado'), ('01', 'Micro Empresa'), ('03', 'Empresa de Pequeno Porte'), ('05', 'Demais')) as t(code, description)),
statuses as (select * from (values ('01', 'Nula'), ('02', 'Ativa'), ('03', 'Suspensa'), ('04', 'Inapta'), ('08', 'Baixada')) as t(code, description)),
types as (select * from (values (1, 'Estado'), (2, 'Cidade')) as t(code, description))
select 'municipios' as dimension, Prop_0 as code, Prop_1 as description from cities
union all select 'cnaes', Prop_0, Prop_1 from cnaes
union all select 'natureza_juridica', Prop_0, Prop_1 from nats
union all select 'porte_empresa', code, description from sizes
union all select 'situacao_cadastral', code, description from statuses
union all select 'tipo_mudanca', code::varchar, description from types
