"""A directory of establishments in plain words, for look-up by registration number."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regstack import schemas

ADDRESS = ["tipo_logradouro", "logradouro", "numero", "complemento", "bairro", "cep"]
CONTACT = ["ddd_telefone1", "telefone1", "email"]
SECONDARY = "array<struct<codigo:string,descricao:string>>"
COLUMNS = [
    "cnpj", "razao_social", "nome_fantasia", "identificador_matriz_filial",
    "codigo_situacao_cadastral", "descricao_situacao_cadastral", "data_situacao_cadastral", "data_inicio_atividade",
    "codigo_cnae_primario", "descricao_cnae", "cnaes_secundarios",
    "codigo_natureza_juridica", "descricao_natureza_juridica", "codigo_porte_empresa", "descricao_porte_empresa", "capital_social",
    *ADDRESS, "codigo_municipio", "descricao_municipio", "uf", *CONTACT, "conflicting",
]


def _named_activities(column: str, activities: DataFrame) -> F.Column:
    """The codes of a comma-separated list with their descriptions, in its order.

    The activity table is an official classification of some 1,300 codes, so
    it becomes a part of the expression and the lists need no shuffle.
    """
    named = dict(activities.select("codigo_cnae", "descricao_cnae").collect())
    names = F.map_from_arrays(F.lit(list(named)), F.lit(list(named.values()))) if named else F.lit(None).cast("map<string,string>")
    codes = F.filter(F.split(F.coalesce(column, F.lit("")), ","), lambda code: code != "")
    return F.transform(codes, lambda code: F.struct(code.alias("codigo"), F.element_at(names, code).alias("descricao")))


def directory(establishments: DataFrame, companies: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Every establishment of one snapshot with its company, address, contacts and activities.

    `companies` are typed ones of the same snapshot. Establishments without a
    company stay, with nulls for it. Equal rows appear once. If versions of a
    registration number differ, all appear, marked as conflicting.

    Both sides lose their copies before they meet, so copies never multiply.
    The join and the search for versions share one shuffle by company.
    """
    secondary = _named_activities("codigo_cnae_secundario", dims["cnaes"]).cast(SECONDARY).alias("cnaes_secundarios")
    own = establishments.select(
        *schemas.ESTABLISHMENT_KEY, "nome_fantasia", "identificador_matriz_filial", "codigo_situacao_cadastral",
        "data_situacao_cadastral", "data_inicio_atividade", "codigo_cnae_primario", secondary, *ADDRESS,
        "codigo_municipio", "uf", *CONTACT,
    ).distinct()
    company = companies.select(
        "cnpj_basico", "razao_social", "codigo_natureza_juridica", "codigo_porte_empresa", "capital_social"
    ).distinct()
    versions = Window.partitionBy(*schemas.ESTABLISHMENT_KEY)
    rows = own.join(company, "cnpj_basico", "left").withColumn("conflicting", F.count("*").over(versions) > 1)
    rows = rows.withColumn("cnpj", F.concat(*schemas.ESTABLISHMENT_KEY))
    for name, code, on in (
        ("situacao_cadastral", "codigo_situacao_cadastral", "codigo_situacao_cadastral"),
        ("cnaes", "codigo_cnae", "codigo_cnae_primario"),
        ("natureza_juridica", "codigo_natureza_juridica", "codigo_natureza_juridica"),
        ("porte_empresa", "codigo_porte_empresa", "codigo_porte_empresa"),
        ("municipios", "codigo_municipio", "codigo_municipio"),
    ):
        rows = rows.join(dims[name].withColumnRenamed(code, "code"), F.col(on) == F.col("code"), "left").drop("code")
    return rows.select(*COLUMNS)
