-- labelled moves fact: DuckDB statement of the expected rows.
with est as (
  select Prop_0 as cnpj_basico, Prop_1 as cnpj_ordem, Prop_2 as cnpj_dv, Prop_3 as identificador_matriz_filial,
         Prop_5 as codigo_situacao_cadastral, Prop_11 as codigo_cnae_primario, Prop_19 as uf, Prop_20 as codigo_municipio,
         reference, file_num,
         case when regexp_full_match(Prop_6, '[0-9]{8}') then try_strptime(Prop_6, '%Y%m%d')::date end as data_situacao_cadastral,
         case when regexp_full_match(Prop_10, '[0-9]{8}') then try_strptime(Prop_10, '%Y%m%d')::date end as data_inicio_atividade
  from estabelecimentos_bronze
  where regexp_full_match(Prop_19, '[A-Za-z]+')
),
emp as (
  select Prop_0 as cnpj_basico, Prop_2 as codigo_natureza_juridica, Prop_5 as codigo_porte_empresa, reference
  from empresas_bronze
),
moves_fact as (
  select o.reference as referencia_origem, d.reference as referencia_destino, o.codigo_cnae_primario,
         o.codigo_situacao_cadastral, emp.codigo_natureza_juridica, emp.codigo_porte_empresa,
         o.uf as uf_origem, o.codigo_municipio as codigo_municipio_origem,
         d.uf as uf_destino, d.codigo_municipio as codigo_municipio_destino,
         (case when o.uf <> d.uf then 1 else 2 end)::int as codigo_tipo_mudanca,
         count(*)::bigint as quantidade_mudancas
  from est o
  join est d
    on o.cnpj_basico = d.cnpj_basico and o.cnpj_ordem = d.cnpj_ordem and o.cnpj_dv = d.cnpj_dv
   and d.reference = strftime(strptime(o.reference || '-01', '%Y-%m-%d') + interval 1 month, '%Y-%m')
  join emp on emp.cnpj_basico = o.cnpj_basico and emp.reference = o.reference
  where o.uf <> d.uf or o.codigo_municipio <> d.codigo_municipio
  group by all
),
cnaes as (select Prop_0, Prop_1 from cnaes_bronze where reference = (select max(reference) from cnaes_bronze)),
nats as (select Prop_0, Prop_1 from naturezas_bronze where reference = (select max(reference) from naturezas_bronze)),
cities as (select Prop_0, Prop_1 from municipios_bronze where reference = (select max(reference) from municipios_bronze)),
sizes as (select * from (values ('00', 'Não Informado'), ('01', 'Micro Empresa'), ('03', 'Empresa de Pequeno Porte'), ('05', 'Demais')) as t(code, description)),
statuses as (select * from (values ('01', 'Nula'), ('02', 'Ativa'), ('03', 'Suspensa'), ('04', 'Inapta'), ('08', 'Baixada')) as t(code, description)),
types as (select * from (values (1, 'Estado'), (2, 'Cidade')) as t(code, description))
select m.referencia_origem, m.referencia_destino, m.codigo_cnae_primario, c.Prop_1 as descricao_cnae,
       m.codigo_situacao_cadastral, st.description as descricao_situacao_cadastral,
       m.codigo_natureza_juridica, n.Prop_1 as descricao_natureza_juridica,
       m.codigo_porte_empresa, sz.description as descricao_porte_empresa,
       m.uf_origem, m.codigo_municipio_origem, co.Prop_1 as descricao_municipio_origem,
       m.uf_destino, m.codigo_municipio_destino, cd.Prop_1 as descricao_municipio_destino,
       m.codigo_tipo_mudanca, t.description as descricao_tipo_mudanca, m.quantidade_mudancas
from moves_fact m
left join cnaes c on c.Prop_0 = m.codigo_cnae_primario
left join statuses st on st.code = m.codigo_situacao_cadastral
left join nats n on n.Prop_0 = m.codigo_natureza_juridica
left join sizes sz on sz.code = m.codigo_porte_empresa
left join cities co on co.Prop_0 = m.codigo_municipio_origem
left join cities cd on cd.Prop_0 = m.codigo_municipio_destino
left join types t on t.code = m.codigo_tipo_mudanca
