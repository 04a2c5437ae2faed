"""Bronze scans with declared all-string schemas.

Bronze tables hold the registry's positional columns exactly as delivered.
They are read with an explicit schema so that codes keep their leading zeros
and partition values such as the shard number stay text, after checking that
the files really carry every positional column (a declared schema would
otherwise fill a missing column with NULLs silently).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regstack import schemas
from regstack.sources.landing import read_landing_files


class MissingColumns(ValueError):
    """The input lacks positional columns the job needs."""


def check_columns(actual: list[str], required: list[str], what: str) -> None:
    missing = [c for c in required if c not in actual]
    if missing:
        raise MissingColumns(f"{what} lacks columns {missing}")


def read_bronze(spark: SparkSession, path: str, table: str, check: bool = True) -> DataFrame:
    """Read one bronze table (a Parquet file or a partitioned folder)."""
    schema = schemas.BRONZE_SCHEMAS[table]
    if check:
        # Footer-only read: no data is scanned to learn the stored columns.
        stored = spark.read.parquet(path).columns
        required = [f.name for f in schema.fields if f.name.startswith("Prop_")]
        check_columns(stored, required, f"{table} at {path}")
    return spark.read.schema(schema).parquet(path)


def latest_reference(df: DataFrame, column: str = "reference") -> str | None:
    """Greatest snapshot month present; one scalar reaches the driver.

    Resolving it up front turns 'the newest snapshot' into a literal filter
    that prunes partitions and pushes into the Parquet scan.
    """
    return df.agg(F.max(column)).first()[0]


class Bronze:
    """The bronze tables found under one folder.

    A table is `<table>.parquet` or, where that is absent, the files
    `<YYYY-MM>/<Entity><n>.parquet` of the monthly dumps. Landed archives are
    a table too or, where that is absent, the zip files under `landing/`.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}.parquet"

    def table(self, table: str) -> DataFrame:
        try:
            return read_bronze(self.spark, self.path(table), table)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        if table in schemas.LOOKUPS:
            return scan_snapshot(self.spark, self.root, table)
        return scan_shards(self.spark, self.root, table)

    def establishments(self) -> DataFrame:
        return self.table("estabelecimentos_bronze")

    def companies(self) -> DataFrame:
        return self.table("empresas_bronze")

    def activities(self) -> DataFrame:
        return self.table("cnaes_bronze")

    def cities(self) -> DataFrame:
        return self.table("municipios_bronze")

    def legal_natures(self) -> DataFrame:
        return self.table("naturezas_bronze")

    def manifest(self) -> DataFrame:
        return self.spark.read.schema(schemas.MANIFEST).parquet(self.path("manifesto_arquivos"))

    def landing(self) -> DataFrame:
        try:
            return self.spark.read.schema(schemas.LANDING).parquet(self.path("arquivos_landing"))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        return read_landing_files(self.spark, f"{self.root}/landing")


# Entity file names of the monthly dump layout, per bronze table.
DUMP_ENTITIES = {
    "estabelecimentos_bronze": "Estabelecimentos",
    "empresas_bronze": "Empresas",
    "cnaes_bronze": "Cnaes",
    "municipios_bronze": "Municipios",
    "naturezas_bronze": "Naturezas",
}


def _alternatives(values: list[str] | None, default: str) -> str:
    if not values:
        return default
    for v in values:
        if not v or any(ch in v for ch in "{},*?[]/"):
            raise ValueError(f"unsupported path component {v!r}")
    return "{" + ",".join(values) + "}"


def scan_shards(
    spark: SparkSession,
    root: str,
    table: str,
    months: list[str] | None = None,
    shards: list[str] | None = None,
) -> DataFrame:
    """Read `{root}/{month}/{Entity}{n}.parquet` for every month and shard as one table.

    One globbed scan replaces a loop over months and shards; the snapshot and
    shard number come from each row's file path, so they are always present
    and always agree with the file the row was read from.
    """
    entity = DUMP_ENTITIES[table]
    path = f"{root.rstrip('/')}/{_alternatives(months, '*')}/{entity}{_alternatives(shards, '[0-9]*')}.parquet"
    width = 30 if table == "estabelecimentos_bronze" else 7
    props = schemas.positional(width)
    check_columns(spark.read.parquet(path).columns, props, f"{table} at {path}")
    raw = spark.read.schema(schemas.all_string(props)).parquet(path)
    file_path = F.col("_metadata.file_path")
    return raw.select(
        *props,
        F.regexp_extract(file_path, r"/([0-9]{4}-[0-9]{2})/", 1).alias("reference"),
        F.regexp_extract(file_path, entity + r"([0-9]+)\.parquet", 1).alias("file_num"),
    )


def scan_snapshot(spark: SparkSession, root: str, table: str, month: str | None = None) -> DataFrame:
    """Read the unsharded lookup files `{root}/{month}/{Entity}.parquet` of one month or of all."""
    path = f"{root.rstrip('/')}/{month or '*'}/{DUMP_ENTITIES[table]}.parquet"
    props = schemas.positional(2)
    check_columns(spark.read.parquet(path).columns, props, f"{table} at {path}")
    reference = F.regexp_extract(F.col("_metadata.file_path"), r"/([0-9]{4}-[0-9]{2})/", 1)
    return spark.read.schema(schemas.all_string(props)).parquet(path).select(*props, reference.alias("reference"))


def add_lineage(df: DataFrame, month: str, shard: str | None = None) -> DataFrame:
    """Tag rows read from one file with their snapshot and shard."""
    return df.withColumns({"reference": F.lit(month), "file_num": F.lit(shard).cast("string")})
