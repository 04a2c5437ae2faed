"""Loads that publish tables: bronze ingestion, silver history, lookups and gold.

Every write replaces partitions rather than appending, so each load is safe
to repeat: a rerun, a resumed run or a backfill leaves exactly one copy of
each snapshot and shard. Table layout under the warehouse root:

    bronze/<table>/reference=/file_num=       ingested archives
    silver/empresas, silver/estabelecimentos  partitioned by reference, file_num
    silver/estabelecimentos_rejeitados        rows the state filter removed
    silver/estabelecimentos_mudancas          changes since the snapshot before, by referencia
    silver/<lookup>                           whole-table overwrite
    silver/<fixed code table>                 whole-table overwrite
    gold/dim_<name>, gold/dim_calendario      whole-table overwrite
    gold/fato_situacao_cadastral              partitioned by referencia
    gold/fato_abertura_empresa                partitioned by referencia
    gold/fato_mudanca_endereco                partitioned by referencia_destino
    gold/diretorio_estabelecimentos           newest snapshot only, sorted by cnpj
    checks/meses                              whether each month is loaded or withdrawn
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regstack import schemas
from regstack.functions import check_month, next_month_str, previous_month_str
from regstack.operators import audits, changes, dimensions, directory, facts, history, silver
from regstack.sources import landing
from regstack.sources.bronze import latest_reference
from regstack.sources.tables import Lakehouse

SILVER_COMPANIES = "silver/empresas"
SILVER_ESTABLISHMENTS = "silver/estabelecimentos"
SILVER_REJECTED = "silver/estabelecimentos_rejeitados"
FACT_BASE = "gold/_base_fatos"
STATUS_FACT = "gold/fato_situacao_cadastral"
OPENINGS_FACT = "gold/fato_abertura_empresa"
MOVES_FACT = "gold/fato_mudanca_endereco"
CALENDAR = "gold/dim_calendario"
CURRENT = "gold/estabelecimentos_atuais"
CURRENT_POINTER = "gold/estabelecimentos_atuais_versoes"
INGESTED = "bronze/ingested"
CHANGE_FEED = "silver/estabelecimentos_mudancas"
DIRECTORY = "gold/diretorio_estabelecimentos"
MONTHS = "checks/meses"
LOADED, WITHDRAWN = "loaded", "withdrawn"

LOOKUP_TABLES = {
    "cnaes_bronze": "silver/cnaes",
    "municipios_bronze": "silver/municipios",
    "naturezas_bronze": "silver/natureza_juridica",
}

# Complete versions of the current-state table that are kept: the current one,
# and earlier ones for readers that started before a merge.
CURRENT_VERSIONS = 3


def _shards(rows: DataFrame) -> set[tuple[str, ...]]:
    """The (snapshot, shard) pairs with rows: about ten for each snapshot."""
    named = rows.select(*schemas.LINEAGE).distinct().na.drop()
    return {tuple(row) for row in named.collect()}


class Warehouse:
    """The registry's silver and gold tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.lake = Lakehouse(spark, root)

    # silver -----------------------------------------------------------------
    def load_companies(self, bronze: DataFrame) -> None:
        """Write the snapshots and shards present in `bronze`, replacing those partitions."""
        self.lake.replace_partitions(silver.silver_companies(bronze), SILVER_COMPANIES, schemas.LINEAGE, rebalance=True)

    def load_establishments(self, bronze: DataFrame) -> None:
        """Replace every shard present in `bronze`, in the history and in the quarantine.

        A shard whose corrected rows all pass, or all fail, leaves no older
        rows behind on the other side.
        """
        self._replace_shards(bronze, silver.silver_establishments(bronze), SILVER_ESTABLISHMENTS)
        self.load_rejected(bronze)

    def load_rejected(self, bronze: DataFrame) -> None:
        """Replace the quarantine of every shard present in `bronze`."""
        self._replace_shards(bronze, silver.rejected_state_rows(bronze), SILVER_REJECTED)

    def _replace_shards(self, bronze: DataFrame, rows: DataFrame, name: str) -> None:
        self.lake.replace_partitions(rows, name, schemas.LINEAGE, rebalance=True)
        for shard in sorted(_shards(bronze) - _shards(rows)):
            self.lake.empty_partition(name, rows, dict(zip(schemas.LINEAGE, shard, strict=True)))

    def load_missing(self, establishments_bronze: DataFrame, companies_bronze: DataFrame, months: list[str]) -> None:
        """Load those of `months` that silver holds no establishments of yet."""
        held = history.references(self.establishments(months))
        for month in months:
            if month not in held:
                self.reload_snapshot(establishments_bronze, companies_bronze, month)

    def reload_snapshot(self, establishments_bronze: DataFrame, companies_bronze: DataFrame, month: str) -> None:
        """Replace every shard of one snapshot in both silver tables, even shards no longer delivered."""
        check_month(month)
        est = establishments_bronze.where(F.col("reference") == month)
        emp = companies_bronze.where(F.col("reference") == month)
        self.lake.replace_partition(silver.silver_companies(emp), SILVER_COMPANIES, "reference", month, ["file_num"])
        self.lake.replace_partition(
            silver.silver_establishments(est), SILVER_ESTABLISHMENTS, "reference", month, ["file_num"]
        )
        self.lake.replace_partition(silver.rejected_state_rows(est), SILVER_REJECTED, "reference", month, ["file_num"])

    def companies(self, months: list[str] | None = None) -> DataFrame:
        return self.lake.scan(SILVER_COMPANIES, _silver_companies_schema(), months)

    def establishments(self, months: list[str] | None = None) -> DataFrame:
        return self.lake.scan(SILVER_ESTABLISHMENTS, _silver_establishments_schema(), months)

    def rejected(self, months: list[str] | None = None) -> DataFrame:
        return self.lake.scan(SILVER_REJECTED, _rejected_schema(), months)

    def refresh_lookup(self, bronze_table: str, bronze: DataFrame) -> DataFrame:
        """Overwrite a lookup with the rows of the newest delivered snapshot."""
        code, description = schemas.LOOKUPS[bronze_table]
        newest = latest_reference(bronze)
        self.lake.overwrite(silver.lookup(bronze, code, description, newest), LOOKUP_TABLES[bronze_table])
        return self.lake.read(LOOKUP_TABLES[bronze_table])

    def lookup(self, bronze_table: str) -> DataFrame:
        return self.lake.read(LOOKUP_TABLES[bronze_table])

    def write_fixed(self, name: str, table: DataFrame) -> DataFrame:
        self.lake.overwrite(table.coalesce(1), name)
        return self.lake.read(name)

    def write_fixed_tables(self) -> None:
        """The registry's fixed code tables: sizes, statuses and move types."""
        for name, table in FIXED_TABLES.items():
            self.write_fixed(name, table(self.spark))

    # months -----------------------------------------------------------------
    # A month is noted once all its tables are written, so that an interrupted
    # load leaves none and is done again.

    def months(self, state: str) -> list[str]:
        """Months noted as LOADED or WITHDRAWN."""
        noted = self.lake.read(MONTHS, schemas.all_string(["reference", "state"]))
        return history.references(noted.where(F.col("state") == state))

    def note(self, month: str, state: str) -> None:
        row = self.spark.createDataFrame([(month, state)], "reference string, state string")
        self.lake.replace_partition(row, MONTHS, "reference", month)

    def holds(self, month: str) -> bool:
        """Whether silver or the quarantine has any row of the month."""
        silver_tables = (self.companies([month]), self.establishments([month]), self.rejected([month]))
        return any(not rows.isEmpty() for rows in silver_tables)

    def withdraw(self, month: str, lookups: dict[str, DataFrame]) -> None:
        """Remove a month from all tables, as if it had never been delivered.

        `lookups` are the bronze lookup tables without it. Silver goes last,
        so repeating an interrupted withdrawal finishes it. A month that isn't
        there changes nothing.
        """
        check_month(month)
        if not self.holds(month):
            return
        self.note(month, WITHDRAWN)
        newest = {table: latest_reference(bronze) for table, bronze in lookups.items()}
        outdated = [table for table, left in newest.items() if left is None or left < month]
        for table in outdated:
            self.refresh_lookup(table, lookups[table])
        if outdated:
            self.refresh_dimensions()
        self._remove(FACT_BASE, _fact_base_schema(), "referencia", month)
        self._remove(STATUS_FACT, schemas.STATUS_FACT, "referencia", month)
        self._remove(OPENINGS_FACT, schemas.OPENINGS_FACT, "referencia", month)
        moved_out = self.moves().where(F.col("referencia_origem") == month)
        for destination in [month, *history.references(moved_out, "referencia_destino")]:
            self._remove(MOVES_FACT, schemas.MOVES_FACT, "referencia_destino", destination)
        left = self.establishments().where(F.col("reference") != month)
        compared = self.changes().where(F.lit(month).isin(F.col("referencia"), F.col("referencia_anterior")))
        self.publish_changes(history.references(compared, "referencia"), left)
        if not self.current().where(F.lit(month).isin(F.col("first_reference"), F.col("last_reference"))).isEmpty():
            self.rebuild_current(left)
        newest_left = latest_reference(left)
        if self.lake.exists(DIRECTORY) and (newest_left is None or newest_left < month):
            self.publish_directory(newest_left)
        self.refresh_calendar(newest_left)
        self._remove(INGESTED, schemas.INGESTED, "reference", month, ["entity", "file_num"])
        self._remove(SILVER_COMPANIES, _silver_companies_schema(), "reference", month, ["file_num"])
        self._remove(SILVER_REJECTED, _rejected_schema(), "reference", month, ["file_num"])
        self._remove(SILVER_ESTABLISHMENTS, _silver_establishments_schema(), "reference", month, ["file_num"])

    def _remove(self, name: str, schema, column: str, month: str, partition_by: list[str] | None = None) -> None:
        """Empty a month's partition, if it has rows."""
        if not self.lake.scan(name, schema, [month], column).isEmpty():
            self.lake.replace_partition(self.spark.createDataFrame([], schema), name, column, month, partition_by)

    # changes ----------------------------------------------------------------
    def publish_changes(self, months: list[str] | None = None, est: DataFrame | None = None) -> None:
        """Write what changed up to some snapshots, or all, replacing their feeds and no others."""
        est = self.establishments() if est is None else est
        if months is None:
            feed = changes.change_feed(est)
            self.lake.overwrite(feed.hint("rebalance", "referencia"), CHANGE_FEED, ["referencia"])
            return
        for month in months:
            self.lake.replace_partition(changes.change_feed(est, [check_month(month)]), CHANGE_FEED, "referencia", month)

    def changes(self, months: list[str] | None = None) -> DataFrame:
        return self.lake.scan(CHANGE_FEED, changes.CHANGES, months, "referencia")

    # gold -------------------------------------------------------------------
    def build_status(self, months: list[str] | None = None, est: DataFrame | None = None,
                     emp: DataFrame | None = None) -> None:
        """Rebuild the status fact: all snapshots present, or exactly the listed ones."""
        self._build(facts.status_fact, STATUS_FACT, months, est, emp)

    def build_openings(self, months: list[str] | None = None, est: DataFrame | None = None,
                       emp: DataFrame | None = None) -> None:
        self._build(facts.openings_fact, OPENINGS_FACT, months, est, emp)

    def _build(self, fact, name: str, months: list[str] | None, est: DataFrame | None,
               emp: DataFrame | None) -> None:
        est = self.establishments() if est is None else est
        emp = self.companies() if emp is None else emp
        if months is None:
            self.lake.overwrite(fact(est, emp).hint("rebalance", "referencia"), name, ["referencia"])
            return
        for m in months:
            rows = fact(est.where(F.col("reference") == m), emp.where(F.col("reference") == m))
            self.lake.replace_partition(rows, name, "referencia", m)

    def build_facts(self, months: list[str] | None = None) -> None:
        """Build the status and openings facts together from one join.

        The joined grain is written once (replacing its partitions) and both
        facts are aggregated from it, instead of joining establishments to
        companies once per fact.
        """
        if months is None:
            est, emp = self.establishments(), self.companies()
            self.lake.overwrite(facts.fact_base(est, emp).hint("rebalance", "referencia"), FACT_BASE, ["referencia"])
            base = self.lake.read(FACT_BASE, _fact_base_schema())
            for fact, name in ((facts.status_from_base, STATUS_FACT), (facts.openings_from_base, OPENINGS_FACT)):
                self.lake.overwrite(fact(base).hint("rebalance", "referencia"), name, ["referencia"])
            return
        for m in months:
            month_base = facts.fact_base(self.establishments([m]), self.companies([m]))
            self.lake.replace_partition(month_base, FACT_BASE, "referencia", m)
            base = self.lake.read(FACT_BASE, _fact_base_schema()).where(F.col("referencia") == m)
            self.lake.replace_partition(facts.status_from_base(base), STATUS_FACT, "referencia", m)
            self.lake.replace_partition(facts.openings_from_base(base), OPENINGS_FACT, "referencia", m)

    def build_moves(self, est: DataFrame | None = None, emp: DataFrame | None = None) -> None:
        """Every snapshot against its previous calendar month, in one job."""
        est = self.establishments() if est is None else est
        emp = self.companies() if emp is None else emp
        moves = facts.moves_fact(est, emp).hint("rebalance", "referencia_destino")
        self.lake.overwrite(moves, MOVES_FACT, ["referencia_destino"])

    def append_moves(self, month: str, origin: str | None = None, est: DataFrame | None = None,
                     emp: DataFrame | None = None) -> DataFrame:
        """Replace the moves partition of destination `month` (an empty result empties it)."""
        check_month(month)
        origin = previous_month_str(month) if origin is None else check_month(origin)
        est = self.establishments() if est is None else est
        emp = self.companies() if emp is None else emp
        moves = facts.moves_fact(est, emp, pair=(origin, month))
        self.lake.replace_partition(moves, MOVES_FACT, "referencia_destino", month)
        return self.moves([month])

    def status(self, months: list[str] | None = None) -> DataFrame:
        return self.lake.scan(STATUS_FACT, schemas.STATUS_FACT, months, "referencia")

    def openings(self, months: list[str] | None = None) -> DataFrame:
        return self.lake.scan(OPENINGS_FACT, schemas.OPENINGS_FACT, months, "referencia")

    def moves(self, months: list[str] | None = None) -> DataFrame:
        return self.lake.scan(MOVES_FACT, schemas.MOVES_FACT, months, "referencia_destino")

    def reconcile(self, months: list[str] | None = None) -> DataFrame:
        """Check the written facts against silver, per snapshot (all, or `months` only).

        The facts are read as written, already aggregated, so the check costs
        one pass over silver for the joined-row counts; with `months` every
        scan is partition-pruned to those snapshots.
        """
        if months is not None:
            months = [check_month(m) for m in months]
        return audits.reconcile_facts(
            self.establishments(months), self.companies(months),
            self.status(months), self.openings(months), self.moves(months),
        )

    def write_dimensions(self, dims: dict[str, DataFrame]) -> DataFrame:
        for name, df in dims.items():
            self.lake.overwrite(df.coalesce(1), f"gold/dim_{name}")
        return dimensions.dimensions_long({n: self.lake.read(f"gold/dim_{n}") for n in dims})

    def refresh_dimensions(self) -> DataFrame:
        """Rewrite the six code dimensions from the stored lookups."""
        return self.write_dimensions(
            dimensions.gold_dimensions(
                self.spark,
                cities=self.lookup("municipios_bronze"),
                activities=self.lookup("cnaes_bronze"),
                legal_natures=self.lookup("naturezas_bronze"),
            )
        )

    def write_calendar(self, as_of: dt.date) -> DataFrame:
        self.lake.overwrite(dimensions.calendar(self.spark, as_of), CALENDAR)
        return self.lake.read(CALENDAR)

    def refresh_calendar(self, newest: str | None) -> None:
        """Make the calendar reach as far as the month `newest` needs, unless it does exactly that."""
        if newest is None:
            return
        as_of = dt.date.fromisoformat(f"{next_month_str(newest)}-01") - dt.timedelta(days=1)
        last = self.lake.read(CALENDAR).agg(F.max("Date")).first()[0] if self.lake.exists(CALENDAR) else None
        if last != dimensions.calendar_end(as_of):
            self.write_calendar(as_of)

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Write a check's findings beside the tables it checked."""
        self.lake.overwrite(df.coalesce(1), f"checks/{name}")
        return self.lake.read(f"checks/{name}")

    # directory --------------------------------------------------------------
    def publish_directory(self, month: str | None, est: DataFrame | None = None, emp: DataFrame | None = None,
                          dims: dict[str, DataFrame] | None = None) -> DataFrame:
        """Replace the directory by that of one snapshot, from stored tables unless others are given.

        Files are cut and sorted by registration number, so that a look-up reads one of them.
        """
        est = self.establishments() if est is None else est
        emp = self.companies() if emp is None else emp
        if dims is None:
            dims = {name: self.lake.read(f"gold/dim_{name}") for name in dimensions.DIMENSION_COLUMNS}
        of_month = F.col("reference") == month
        rows = directory.directory(est.where(of_month), silver.typed_companies(emp.where(of_month)), dims)
        self.lake.overwrite(rows.repartitionByRange("cnpj").sortWithinPartitions("cnpj"), DIRECTORY)
        return self.lake.read(DIRECTORY)

    # catalog ----------------------------------------------------------------
    def register_tables(self) -> list[str]:
        """Expose every written table in the session catalog as `silver.<name>` / `gold.<name>`.

        External Parquet tables over the warehouse folders, with partitions
        recovered, so SQL written against the star schema by table name runs
        unchanged. Re-registering replaces the catalog entries, never the data.
        """
        spark = self.spark
        registered = []
        for layer in ("silver", "gold"):
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
        for folder in TABLE_FOLDERS:
            if not self.lake.exists(folder):
                continue
            layer, name = folder.split("/", 1)
            qualified = f"{layer}.{name}"
            schema, partitions = TABLE_FOLDERS[folder]()
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            columns = f"({columns})" if columns else ""  # without any, Spark takes those of the files
            partitioned = f" PARTITIONED BY ({', '.join(partitions)})" if partitions else ""
            location = self.lake.path(folder).replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"DROP TABLE IF EXISTS {qualified}")
            spark.sql(f"CREATE TABLE {qualified} {columns} USING parquet{partitioned} LOCATION '{location}'")
            if partitions:
                spark.catalog.recoverPartitions(qualified)
            registered.append(qualified)
        return registered

    # current state ----------------------------------------------------------
    # The current-state table is versioned: each merge writes a complete new
    # version, then records its number in an append-only pointer table.
    # Readers take the highest recorded version, so a merge interrupted at any
    # point leaves the previous version current, and running it again
    # rewrites the unrecorded one. Versions take turns in a fixed number of
    # partitions, so a new one replaces the oldest.

    def _current_version(self) -> int | None:
        if not self.lake.exists(CURRENT_POINTER):
            return None
        return self.lake.read(CURRENT_POINTER).agg(F.max("version")).first()[0]

    def _publish_current(self, table: DataFrame, version: int) -> None:
        self.lake.replace_partition(table, CURRENT, "version", str(version % CURRENT_VERSIONS))
        pointer = self.spark.createDataFrame([(version,)], "version int")
        self.lake.replace_partition(pointer.withColumn("v", F.lit(str(version))), CURRENT_POINTER, "v", str(version))

    def merge_current(self, month: str) -> None:
        """Upsert one snapshot into the current-state table as a new version."""
        check_month(month)
        incoming = history.snapshot_state(self.establishments(), month)
        version = self._current_version()
        previous = None if version is None else self._current_at(version)
        merged = history.merge_current(previous, incoming)
        self._publish_current(merged, 0 if version is None else version + 1)

    def _current_at(self, version: int) -> DataFrame:
        return self.spark.read.schema(CURRENT_SCHEMA).parquet(
            f"{self.lake.path(CURRENT)}/version={version % CURRENT_VERSIONS}"
        )

    def current(self) -> DataFrame:
        version = self._current_version()
        if version is None:
            return self.spark.createDataFrame([], CURRENT_SCHEMA)
        return self._current_at(version)

    def rebuild_current(self, establishments: DataFrame | None = None) -> None:
        """Recreate the current-state table from silver, or given rows of it, in one job, as a new version.

        Equal to merging every snapshot in order; useful after silver was
        backfilled or to start the history afresh.
        """
        est = self.establishments() if establishments is None else establishments
        # One version per key and snapshot, chosen as a merge of that snapshot chooses it.
        per_snapshot = est.groupBy(*schemas.ESTABLISHMENT_KEY, "reference").agg(
            F.min(F.struct(*history.CURRENT_ATTRS)).alias("_a")
        )
        latest = per_snapshot.groupBy(*schemas.ESTABLISHMENT_KEY).agg(
            F.min("reference").alias("first_reference"),
            F.max(F.struct("reference", "_a")).alias("_l"),
        )
        merged = latest.select(
            *schemas.ESTABLISHMENT_KEY,
            *[F.col(f"_l._a.{a}").alias(a) for a in history.CURRENT_ATTRS],
            "first_reference",
            F.col("_l.reference").alias("last_reference"),
        )
        version = self._current_version()
        self._publish_current(merged, 0 if version is None else version + 1)

    # backfill ---------------------------------------------------------------
    def backfill(self, establishments_bronze: DataFrame, companies_bronze: DataFrame, month: str) -> DataFrame:
        """Reload `month` into silver and rewrite exactly the gold partitions it affects."""
        check_month(month)
        self.reload_snapshot(establishments_bronze, companies_bronze, month)
        self.build_facts([month])
        following = next_month_str(month)
        self.append_moves(month)
        self.append_moves(following)
        self.note(month, LOADED)
        return partition_totals(self, {"status": [month], "openings": [month], "moves": [month, following]})


def partition_totals(wh: Warehouse, written: dict[str, list[str]]) -> DataFrame:
    """Rows and summed measures of rewritten fact partitions (zeros for empty ones)."""
    status_total = sum(F.col(m) for _, m in schemas.STATUS_MEASURES)
    parts = [
        wh.status().select(F.lit("status").alias("fact"), F.col("referencia").alias("partition_value"), status_total.alias("_t")),
        wh.openings().select(
            F.lit("openings").alias("fact"), F.col("referencia").alias("partition_value"),
            F.col("quantidade_empresas_abertas").alias("_t"),
        ),
        wh.moves().select(
            F.lit("moves").alias("fact"), F.col("referencia_destino").alias("partition_value"),
            F.col("quantidade_mudancas").alias("_t"),
        ),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    wanted = wh.spark.createDataFrame(
        [(f, p) for f, ps in written.items() for p in ps], "fact string, partition_value string"
    )
    sums = rows.join(F.broadcast(wanted), ["fact", "partition_value"], "left_semi").groupBy("fact", "partition_value").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("_t").cast("bigint").alias("total")
    )
    return F.broadcast(wanted).join(sums, ["fact", "partition_value"], "left").select(
        "fact",
        "partition_value",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
    )


def partition_counts(wh: Warehouse, rejected: bool = False) -> DataFrame:
    """Rows and summed measures of every partition that has rows, in both histories, the facts and maybe the quarantine."""
    one = F.lit(1)
    tables = [
        ("estabelecimentos", wh.establishments(), "reference", one),
        ("empresas", wh.companies(), "reference", one),
        *([("rejeitados", wh.rejected(), "reference", one)] if rejected else []),
        ("fato_situacao_cadastral", wh.status(), "referencia", sum(F.col(m) for _, m in schemas.STATUS_MEASURES)),
        ("fato_abertura_empresa", wh.openings(), "referencia", F.col("quantidade_empresas_abertas")),
        ("fato_mudanca_endereco", wh.moves(), "referencia_destino", F.col("quantidade_mudancas")),
    ]
    counted = [
        rows.groupBy(F.lit(name).alias("table_name"), F.col(column).alias("reference")).agg(
            F.count(one).alias("rows"), F.sum(measure).cast("bigint").alias("total")
        )
        for name, rows, column, measure in tables
    ]
    return reduce(DataFrame.unionByName, counted)


def _silver_companies_schema():
    from pyspark.sql import types as T

    return T.StructType([T.StructField(n, T.StringType()) for n in schemas.COMPANY_FIELDS + schemas.LINEAGE])


def _silver_establishments_schema():
    from pyspark.sql import types as T

    fields = []
    for n in silver.SILVER_ESTABLISHMENT_COLUMNS:
        t = T.DateType() if n in {new for new, _ in schemas.PARSED_DATES} else T.StringType()
        fields.append(T.StructField(n, t))
    return T.StructType(fields)


def _current_schema():
    from pyspark.sql import types as T

    fields = [T.StructField(k, T.StringType()) for k in schemas.ESTABLISHMENT_KEY]
    for a in history.CURRENT_ATTRS:
        fields.append(T.StructField(a, T.DateType() if a == "data_inicio_atividade" else T.StringType()))
    fields += [T.StructField("first_reference", T.StringType()), T.StructField("last_reference", T.StringType())]
    return T.StructType(fields)


def _fact_base_schema():
    from pyspark.sql import types as T

    return T.StructType(
        [T.StructField(k, T.StringType()) for k in schemas.FACT_KEYS]
        + [T.StructField("data_inicio_atividade", T.DateType())]
        + [T.StructField(c, T.LongType()) for c in facts.FACT_BASE_MEASURES]
    )


def _rejected_schema():
    return schemas.all_string(["cnpj_basico", "cnpj_ordem", "cnpj_dv", "uf", "reason", *schemas.LINEAGE])


def _stored_schema():
    """Small unpartitioned tables, whose columns are those of their files."""
    from pyspark.sql import types as T

    return T.StructType([]), []


def _partitioned_last(schema, partitions: list[str]):
    """Catalog tables over partitioned folders list partition columns last."""
    from pyspark.sql import types as T

    fields = [f for f in schema.fields if f.name not in partitions] + [
        f for f in schema.fields if f.name in partitions
    ]
    return T.StructType(fields), partitions


def _lookup_schema(table: str):
    code, description = schemas.LOOKUPS[table]
    return schemas.all_string([code, description]), []


CURRENT_SCHEMA = _current_schema()

FIXED_TABLES = {
    "silver/porte_empresa": silver.company_sizes,
    "silver/situacao_cadastral": silver.statuses,
    "silver/tipo_mudanca": silver.move_types,
}

# Table folder -> (schema, partition columns) of the catalog entry.
TABLE_FOLDERS = {
    SILVER_COMPANIES: lambda: _partitioned_last(_silver_companies_schema(), schemas.LINEAGE),
    SILVER_ESTABLISHMENTS: lambda: _partitioned_last(_silver_establishments_schema(), schemas.LINEAGE),
    "silver/cnaes": lambda: _lookup_schema("cnaes_bronze"),
    "silver/municipios": lambda: _lookup_schema("municipios_bronze"),
    "silver/natureza_juridica": lambda: _lookup_schema("naturezas_bronze"),
    STATUS_FACT: lambda: _partitioned_last(schemas.STATUS_FACT, ["referencia"]),
    OPENINGS_FACT: lambda: _partitioned_last(schemas.OPENINGS_FACT, ["referencia"]),
    MOVES_FACT: lambda: _partitioned_last(schemas.MOVES_FACT, ["referencia_destino"]),
    SILVER_REJECTED: lambda: _partitioned_last(_rejected_schema(), schemas.LINEAGE),
    CHANGE_FEED: lambda: _partitioned_last(changes.CHANGES, ["referencia"]),
    CALENDAR: _stored_schema,
    DIRECTORY: _stored_schema,
    **{name: _stored_schema for name in FIXED_TABLES},
    **{f"gold/dim_{name}": _stored_schema for name in dimensions.DIMENSION_COLUMNS},
}


# ingestion --------------------------------------------------------------------


def ingest_archives(
    spark: SparkSession,
    archives: DataFrame,
    manifest: DataFrame,
    out: str,
    months: list[str] | None = None,
    dialect: landing.CsvDialect = landing.CsvDialect(),
) -> DataFrame:
    """Parse the active archives of each month into bronze Parquet under `out`.

    Each month's output folder is replaced as a whole, so rerunning a month
    never appends. Returns the ingested rows read back.
    """
    active = landing.select_active(archives, manifest)
    if months is None:
        months = history.references(active)
    if not months:
        return spark.createDataFrame([], schemas.INGESTED)
    lake = Lakehouse(spark, out)
    for m in months:
        check_month(m)
        rows = landing.parse_archives(active.where(F.col("reference") == m), dialect)
        lake.replace_partition(rows, "ingested", "reference", m, ["entity", "file_num"])
    return read_ingested(spark, out)


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    df = spark.read.schema(schemas.INGESTED).parquet(f"{out.rstrip('/')}/ingested")
    return df.select(*[f.name for f in schemas.INGESTED.fields])


def overlong_records(spark: SparkSession, out: str) -> DataFrame:
    """Ingested records with more fields than the layout has, and what those hold."""
    rows = spark.read.schema(landing.PARSED).parquet(f"{out.rstrip('/')}/ingested")
    return rows.where("extra_fields is not null").select("reference", "entity", "file_num", "record", "extra_fields")


def ingested_bronze(ingested: DataFrame, table: str) -> DataFrame:
    """One bronze table's rows out of the ingested archives."""
    entity = {v: k for k, v in landing.ENTITY_TABLES.items()}[table]
    schema = schemas.BRONZE_SCHEMAS[table]
    return ingested.where(F.col("entity") == entity).select(*[F.col(f.name) for f in schema.fields])


def convert_archives(
    spark: SparkSession,
    archives: DataFrame,
    manifest: DataFrame,
    out: str,
    dialect: landing.CsvDialect = landing.CsvDialect(),
    at_once: int = 8,
) -> None:
    """Turn landed archives into one bronze table per shard, `{out}/{reference}/{entity}{file_num}.parquet`.

    A shard's archives, however many, end up together and replace what its
    path held before. If none is active any more, its table becomes empty.
    Shards are written `at_once`, each by as many tasks as it has archives.
    """
    lake = Lakehouse(spark, out)
    active = landing.select_active(archives, manifest)
    # About 25 files for each month.
    listed = {tuple(r) for r in archives.select("reference", "file_name").distinct().collect()}
    wanted = {tuple(r) for r in active.select("reference", "file_name").distinct().collect()}

    def convert(shard: tuple[str, str]) -> None:
        month, file_name = shard
        entity, number = landing.split_file_name(file_name)
        path = f"{check_month(month)}/{entity}{number or ''}.parquet"
        if entity not in landing.ENTITY_TABLES or (shard not in wanted and not lake.exists(path)):
            return
        own = active.where((F.col("reference") == month) & (F.col("file_name") == file_name))
        width = sum(f.name.startswith("Prop_") for f in schemas.BRONZE_SCHEMAS[landing.ENTITY_TABLES[entity]])
        lake.overwrite(landing.parse_archives(own, dialect).select(*schemas.positional(width)), path)

    with ThreadPoolExecutor(at_once) as pool:
        list(pool.map(convert, sorted(listed)))


def load_shards(
    wh: Warehouse,
    establishments_bronze: DataFrame,
    companies_bronze: DataFrame,
    month: str,
    shards: list[str] | None = None,
) -> None:
    """Load some or all shards of one month; each shard's partition is replaced, never appended.

    Repeating the call, in any order of shards, converges on one copy of each
    shard, so a load that stopped half way is finished by running it again.
    """
    check_month(month)
    est = establishments_bronze.where(F.col("reference") == month)
    emp = companies_bronze.where(F.col("reference") == month)
    if shards is not None:
        est = est.where(F.col("file_num").isin(shards))
        emp = emp.where(F.col("file_num").isin(shards))
    wh.load_companies(emp)
    wh.load_establishments(est)


def silver_shard_counts(wh: Warehouse) -> DataFrame:
    return audits.audit_shard_counts(wh.companies(), wh.establishments())
