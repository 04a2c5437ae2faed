"""The registry's layers as lazily composed DataFrames.

`Registry` wires bronze tables to the silver and gold operators without
writing anything, so a report over a fact is one Catalyst plan from the
bronze scans to the answer: filters on the snapshot reach the Parquet scans,
and only the columns a report needs are read.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regstack import schemas
from regstack.operators import dimensions, facts, silver
from regstack.plans.loads import Warehouse
from regstack.sources.bronze import Bronze, latest_reference


class Registry:
    """Silver and gold views over the bronze tables under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.bronze = Bronze(spark, root)

    # silver -----------------------------------------------------------------
    @cached_property
    def establishments(self) -> DataFrame:
        return silver.silver_establishments(self.bronze.establishments())

    @cached_property
    def companies(self) -> DataFrame:
        return silver.silver_companies(self.bronze.companies())

    @cached_property
    def typed_companies(self) -> DataFrame:
        return silver.typed_companies(self.companies)

    def lookup(self, table: str) -> DataFrame:
        code, description = schemas.LOOKUPS[table]
        bronze = self.bronze.table(table)
        return silver.lookup(bronze, code, description, latest_reference(bronze))

    @cached_property
    def activities(self) -> DataFrame:
        return self.lookup("cnaes_bronze")

    @cached_property
    def cities(self) -> DataFrame:
        return self.lookup("municipios_bronze")

    @cached_property
    def legal_natures(self) -> DataFrame:
        return self.lookup("naturezas_bronze")

    # gold -------------------------------------------------------------------
    @cached_property
    def status_fact(self) -> DataFrame:
        return facts.status_fact(self.establishments, self.companies)

    @cached_property
    def openings_fact(self) -> DataFrame:
        return facts.openings_fact(self.establishments, self.companies)

    @cached_property
    def moves_fact(self) -> DataFrame:
        return facts.moves_fact(self.establishments, self.companies)

    def dimensions(self) -> dict[str, DataFrame]:
        return dimensions.gold_dimensions(
            self.spark, cities=self.cities, activities=self.activities, legal_natures=self.legal_natures
        )

    def latest(self, df: DataFrame | None = None, column: str = "reference") -> str | None:
        """Newest snapshot of `df` (default: silver establishments, after the state filter)."""
        return latest_reference(self.establishments if df is None else df, column)

    def latest_fact_reference(self) -> str | None:
        """Newest snapshot holding at least one establishment joined to a company row."""
        return self._fact_reference(newest=True)

    def first_fact_reference(self) -> str | None:
        """Oldest snapshot holding at least one establishment joined to a company row."""
        return self._fact_reference(newest=False)

    def _fact_reference(self, newest: bool) -> str | None:
        """The outermost `referencia` of the status and openings facts, found without building them.

        Snapshots are tried from that end, each test a partition-pruned
        semi-join of one month's keys that stops at the first match.
        """
        from regstack.operators.history import references

        for month in sorted(references(self.establishments), reverse=newest):
            est = self.establishments.where(F.col("reference") == month).select("reference", "cnpj_basico")
            emp = self.companies.where(F.col("reference") == month).select("reference", "cnpj_basico")
            if est.join(emp, ["reference", "cnpj_basico"], "left_semi").limit(1).count():
                return month
        return None

    def establishments_of(self, reference: str | None) -> DataFrame:
        return self.establishments.where(F.col("reference") == reference)


class StoredRegistry(Registry):
    """The same views, read from the tables of a warehouse that loads have filled."""

    def __init__(self, spark: SparkSession, root: str, warehouse: str):
        super().__init__(spark, root)
        self.stored = Warehouse(spark, warehouse)

    @cached_property
    def establishments(self) -> DataFrame:
        return self.stored.establishments()

    @cached_property
    def companies(self) -> DataFrame:
        return self.stored.companies()

    def lookup(self, table: str) -> DataFrame:
        return self.stored.lookup(table)

    @cached_property
    def status_fact(self) -> DataFrame:
        return self.stored.status()

    @cached_property
    def openings_fact(self) -> DataFrame:
        return self.stored.openings()

    @cached_property
    def moves_fact(self) -> DataFrame:
        return self.stored.moves()

    def _fact_reference(self, newest: bool) -> str | None:
        outermost = F.max if newest else F.min
        return self.status_fact.agg(outermost("referencia")).first()[0]


def open_registry(spark: SparkSession, root: str, warehouse: str | None = None) -> Registry:
    """Views over the tables of `warehouse` if one is given, else derived from bronze."""
    return StoredRegistry(spark, root, warehouse) if warehouse else Registry(spark, root)
