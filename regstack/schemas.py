"""Column names, declared schemas and fixed code tables of the registry."""

from __future__ import annotations

from pyspark.sql import types as T

# Business names of the positional establishment columns Prop_0 .. Prop_29,
# in delivery order.
ESTABLISHMENT_FIELDS = [
    "cnpj_basico",
    "cnpj_ordem",
    "cnpj_dv",
    "identificador_matriz_filial",
    "nome_fantasia",
    "codigo_situacao_cadastral",
    "data_situacao_cadastral_string",
    "motivo_situacao_cadastral",
    "nome_cidade_exterior",
    "codigo_pais",
    "data_inicio_atividade_string",
    "codigo_cnae_primario",
    "codigo_cnae_secundario",
    "tipo_logradouro",
    "logradouro",
    "numero",
    "complemento",
    "bairro",
    "cep",
    "uf",
    "codigo_municipio",
    "ddd_telefone1",
    "telefone1",
    "ddd_telefone2",
    "telefone2",
    "ddd_fax",
    "fax",
    "email",
    "situacao_especial",
    "data_situacao_especial_string",
]

# Business names of the positional company columns Prop_0 .. Prop_6.
COMPANY_FIELDS = [
    "cnpj_basico",
    "razao_social",
    "codigo_natureza_juridica",
    "qualificacao_responsavel",
    "capital_social",
    "codigo_porte_empresa",
    "ente_federativo",
]

# Raw date strings that are parsed and then dropped from silver.
DROPPED_DATE_STRINGS = ["data_situacao_cadastral_string", "data_inicio_atividade_string"]

# Parsed dates: (new column, raw column it comes from).
PARSED_DATES = [
    ("data_situacao_cadastral", "data_situacao_cadastral_string"),
    ("data_inicio_atividade", "data_inicio_atividade_string"),
    ("data_situacao_especial", "data_situacao_especial_string"),
]

ESTABLISHMENT_KEY = ["cnpj_basico", "cnpj_ordem", "cnpj_dv"]
LINEAGE = ["reference", "file_num"]


def positional(n: int) -> list[str]:
    return [f"Prop_{i}" for i in range(n)]


def all_string(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


ESTABLISHMENTS_BRONZE = all_string(positional(30) + LINEAGE)
COMPANIES_BRONZE = all_string(positional(7) + LINEAGE)
LOOKUP_BRONZE = all_string(positional(2) + ["reference"])

BRONZE_SCHEMAS = {
    "estabelecimentos_bronze": ESTABLISHMENTS_BRONZE,
    "empresas_bronze": COMPANIES_BRONZE,
    "cnaes_bronze": LOOKUP_BRONZE,
    "municipios_bronze": LOOKUP_BRONZE,
    "naturezas_bronze": LOOKUP_BRONZE,
}

MANIFEST = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("reference", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("listed_at", T.TimestampType()),
    ]
)

LANDING = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("reference", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# Widest positional record any landed entity carries (establishments).
LANDING_WIDTH = 30
INGESTED = all_string(["entity", "reference", "file_num"] + positional(LANDING_WIDTH))

# Lookup entities: bronze table -> (code column, description column).
LOOKUPS = {
    "cnaes_bronze": ("codigo_cnae", "descricao_cnae"),
    "municipios_bronze": ("codigo_municipio", "descricao_municipio"),
    "naturezas_bronze": ("codigo_natureza_juridica", "descricao_natureza_juridica"),
}

# Fixed code tables of the registry.
# Company size classes: code, description.
COMPANY_SIZES = [
    ("00", "Não Informado"),
    ("01", "Micro Empresa"),
    ("03", "Empresa de Pequeno Porte"),
    ("05", "Demais"),
]
# Registration statuses: two-digit code, description.
STATUSES = [
    ("01", "Nula"),
    ("02", "Ativa"),
    ("03", "Suspensa"),
    ("04", "Inapta"),
    ("08", "Baixada"),
]
# Address-move types: 1 the state changed, 2 only the city changed.
MOVE_TYPES = [
    (1, "Estado"),
    (2, "Cidade"),
]

# The status codes counted by the status fact and the measure each feeds.
STATUS_MEASURES = [
    ("02", "quantidade_empresas_ativas"),
    ("03", "quantidade_empresas_suspensas"),
    ("04", "quantidade_empresas_inaptas"),
    ("08", "quantidade_empresas_baixadas"),
]

FACT_KEYS = [
    "referencia",
    "codigo_cnae_primario",
    "codigo_natureza_juridica",
    "codigo_porte_empresa",
    "uf",
    "codigo_municipio",
]

MOVE_KEYS = [
    "referencia_origem",
    "referencia_destino",
    "codigo_cnae_primario",
    "codigo_situacao_cadastral",
    "codigo_natureza_juridica",
    "codigo_porte_empresa",
    "uf_origem",
    "codigo_municipio_origem",
    "uf_destino",
    "codigo_municipio_destino",
    "codigo_tipo_mudanca",
]

STATUS_FACT = T.StructType(
    [T.StructField(k, T.StringType()) for k in FACT_KEYS]
    + [T.StructField(m, T.LongType()) for _, m in STATUS_MEASURES]
)
OPENINGS_FACT = T.StructType(
    [T.StructField(k, T.StringType()) for k in FACT_KEYS]
    + [
        T.StructField("data_inicio_atividade", T.DateType()),
        T.StructField("quantidade_empresas_abertas", T.LongType()),
    ]
)
MOVES_FACT = T.StructType(
    [T.StructField(k, T.StringType()) for k in MOVE_KEYS[:-1]]
    + [
        T.StructField("codigo_tipo_mudanca", T.IntegerType()),
        T.StructField("quantidade_mudancas", T.LongType()),
    ]
)

# Portuguese calendar labels, January .. December and Sunday .. Saturday.
MONTH_NAMES = [
    "Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho",
    "Julho", "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro",
]
WEEKDAY_NAMES = [
    "Domingo", "Segunda-feira", "Terça-feira", "Quarta-feira",
    "Quinta-feira", "Sexta-feira", "Sábado",
]
