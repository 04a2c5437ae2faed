"""Runnable jobs, one per question the registry's star schema answers.

Each job takes a Spark session and the folder holding the bronze tables
(`<table>.parquet`) and returns a DataFrame. Read-only jobs compose the layers
lazily (`Registry`), so each is one Catalyst plan from the bronze scans to the
answer.

`warehouse` names a lasting folder of silver and gold tables. Jobs that publish
tables write there, replacing only the partitions that they rebuild, and return
what they wrote, read back; without it they write into a fresh folder under the
session's warehouse directory. Reports given a warehouse read its stored tables
instead of deriving them from bronze.

Jobs about "the newest snapshot" resolve its month first (one scalar), so the
filter prunes every scan down to that snapshot.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regstack import schemas
from regstack.functions import check_month, next_month_str, previous_month_str
from regstack.operators import (
    activities,
    analytics,
    audits,
    dimensions,
    groups,
    history,
    openings,
    profiles,
    regions,
    reports,
    silver,
)
from regstack.plans.loads import (
    INGESTED,
    LOADED,
    WITHDRAWN,
    Warehouse,
    convert_archives,
    ingest_archives,
    ingested_bronze,
    partition_counts,
    partition_totals,
)
from regstack.plans.registry import Registry, open_registry
from regstack.sources import landing
from regstack.sources.bronze import DUMP_ENTITIES, latest_reference, scan_shards, scan_snapshot
from regstack.sources.landing import read_landing_files
from regstack.sources.tables import run_workspace

CALENDAR_AS_OF = dt.date(2024, 8, 15)
OPENINGS_CALENDAR_AS_OF = dt.date(2024, 10, 31)


def _warehouse(spark: SparkSession, root: str | None) -> Warehouse:
    return Warehouse(spark, root or run_workspace(spark))


def _newest(reg: Registry) -> DataFrame:
    return reg.establishments_of(reg.latest())


# silver loads -------------------------------------------------------------------


def load_silver_companies(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Name the company columns of every snapshot and write the partitioned silver history."""
    reg, wh = Registry(spark, root), _warehouse(spark, warehouse)
    wh.load_companies(reg.bronze.companies())
    wh.report("shard_counts_empresas", audits.shard_counts(wh.companies(), "empresas"))
    return wh.companies()


def load_silver_establishments(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Name, date-parse and state-filter establishments and write the partitioned silver history."""
    reg, wh = Registry(spark, root), _warehouse(spark, warehouse)
    wh.load_establishments(reg.bronze.establishments())
    return wh.establishments()


def rejected_state_rows(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Quarantine of the establishment rows the state filter removes, written beside silver."""
    reg, wh = Registry(spark, root), _warehouse(spark, warehouse)
    wh.load_rejected(reg.bronze.establishments())
    return wh.rejected().select("reference", "file_num", "cnpj_basico", "cnpj_ordem", "cnpj_dv", "uf", "reason")


def typed_companies(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Silver companies with share capital as a decimal number."""
    return open_registry(spark, root, warehouse).typed_companies


def _refresh(spark: SparkSession, root: str, table: str, warehouse: str | None) -> DataFrame:
    reg, wh = Registry(spark, root), _warehouse(spark, warehouse)
    return wh.refresh_lookup(table, reg.bronze.table(table))


def refresh_activity_lookup(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Overwrite the activity lookup with the newest delivered wording."""
    return _refresh(spark, root, "cnaes_bronze", warehouse)


def refresh_city_lookup(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Overwrite the city lookup with the newest delivered wording."""
    return _refresh(spark, root, "municipios_bronze", warehouse)


def refresh_legal_nature_lookup(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Overwrite the legal-nature lookup with the newest delivered wording."""
    return _refresh(spark, root, "naturezas_bronze", warehouse)


def company_size_codes(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The fixed size table; raw size codes without a row are reported beside it."""
    reg, wh = Registry(spark, root), _warehouse(spark, warehouse)
    table = wh.write_fixed("silver/porte_empresa", silver.company_sizes(spark))
    wh.report("unknown_size_codes", silver.unknown_codes(reg.bronze.companies(), "Prop_5", table, "codigo_porte_empresa"))
    return table


def status_codes(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The fixed status table with two-digit codes; raw status codes without a row are reported."""
    reg, wh = Registry(spark, root), _warehouse(spark, warehouse)
    table = wh.write_fixed("silver/situacao_cadastral", silver.statuses(spark))
    wh.report(
        "unknown_status_codes",
        silver.unknown_codes(reg.bronze.establishments(), "Prop_5", table, "codigo_situacao_cadastral"),
    )
    return table


def move_type_codes(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The fixed move-type table; move types of the moves fact without a row are reported."""
    reg, wh = Registry(spark, root), _warehouse(spark, warehouse)
    table = wh.write_fixed("silver/tipo_mudanca", silver.move_types(spark))
    wh.report("unknown_move_types", silver.unknown_codes(reg.moves_fact, "codigo_tipo_mudanca", table, "codigo_tipo_mudanca"))
    return table


# gold builds ----------------------------------------------------------------------


def build_gold_dimensions(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Write the six code dimensions; return them stacked as (dimension, code, description)."""
    reg, wh = Registry(spark, root), _warehouse(spark, warehouse)
    return wh.write_dimensions(reg.dimensions())


def build_calendar(
    spark: SparkSession, root: str, as_of: dt.date = CALENDAR_AS_OF, warehouse: str | None = None
) -> DataFrame:
    """Write the day calendar; valid raw dates outside its span are reported beside it."""
    reg, wh = Registry(spark, root), _warehouse(spark, warehouse)
    cal = wh.write_calendar(as_of)
    wh.report("dates_outside_calendar", dimensions.dates_outside_calendar(reg.bronze.establishments(), as_of))
    return cal


def build_status_fact(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Write the status fact partitioned by snapshot, every partition replaced."""
    reg, wh = Registry(spark, root), _warehouse(spark, warehouse)
    wh.build_status(est=reg.establishments, emp=reg.companies)
    return wh.status()


def build_openings_fact(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Write the openings fact partitioned by snapshot, every partition replaced."""
    reg, wh = Registry(spark, root), _warehouse(spark, warehouse)
    wh.build_openings(est=reg.establishments, emp=reg.companies)
    return wh.openings()


def build_moves_fact(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Write the moves fact partitioned by destination snapshot."""
    reg, wh = Registry(spark, root), _warehouse(spark, warehouse)
    wh.build_moves(est=reg.establishments, emp=reg.companies)
    return wh.moves()


def _latest_with_previous(reg: Registry) -> str:
    refs = history.references(reg.bronze.establishments())
    paired = [r for r in refs if previous_month_str(r) in refs]
    return paired[-1] if paired else refs[-1]


def append_month_of_moves(
    spark: SparkSession, root: str, month: str | None = None, origin: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Replace one destination month's moves partition (default: newest month whose previous month exists)."""
    reg, wh = Registry(spark, root), _warehouse(spark, warehouse)
    if month is None:
        month = _latest_with_previous(reg)
    check_month(month)
    if origin is not None:
        check_month(origin)
    return wh.append_moves(month, origin, est=reg.establishments, emp=reg.companies)


def initial_load(reg: Registry, wh: Warehouse) -> None:
    """Load every bronze snapshot into silver and build all gold tables."""
    wh.load_companies(reg.bronze.companies())
    wh.load_establishments(reg.bronze.establishments())
    for table in schemas.LOOKUPS:
        wh.refresh_lookup(table, reg.bronze.table(table))
    wh.write_fixed_tables()
    wh.refresh_dimensions()
    wh.refresh_calendar(latest_reference(wh.establishments()))
    wh.build_facts()
    wh.build_moves()
    for month in history.references(reg.bronze.establishments()):
        wh.note(month, LOADED)


def load_warehouse(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Fill a warehouse from every bronze snapshot; report the facts' rows and totals per snapshot."""
    reg, wh = Registry(spark, root), _warehouse(spark, warehouse)
    initial_load(reg, wh)
    months = history.references(wh.establishments())
    return partition_totals(wh, {"status": months, "openings": months, "moves": months})


def backfill_snapshot(
    spark: SparkSession, root: str, month: str | None = None, warehouse: str | None = None
) -> DataFrame:
    """Reload one month and rewrite the gold partitions it affects.

    The months before and after it are loaded only if the warehouse lacks them.
    Default month: the newest snapshot whose next calendar month is delivered,
    so both of its moves partitions hold data.
    """
    reg, wh = Registry(spark, root), _warehouse(spark, warehouse)
    est, emp = reg.bronze.establishments(), reg.bronze.companies()
    if month is None:
        refs = history.references(est)
        with_next = [r for r in refs if next_month_str(r) in refs]
        month = with_next[-1] if with_next else refs[-1]
    check_month(month)
    wh.load_missing(est, emp, [previous_month_str(month), next_month_str(month)])
    return wh.backfill(est, emp, month)


def delivered(reg: Registry, wh: Warehouse, table: str) -> DataFrame:
    """A bronze table together with what the warehouse has ingested of it.

    A month whose rows have landed comes from there alone, even if bronze
    holds it already.
    """
    bronze = reg.bronze.table(table)
    landed = ingested_bronze(wh.lake.read(INGESTED, schemas.INGESTED), table)
    months = history.references(landed)
    return bronze.where(~F.col("reference").isin(months)).unionByName(landed) if months else bronze


def load_months(reg: Registry, wh: Warehouse, months: list[str]) -> None:
    """Load some months from bronze or ingested archives to silver and gold, and touch no others.

    Only moves into the month after a loaded one are compared anew. The month
    before is loaded into silver if the warehouse lacks it.
    """
    months = sorted(check_month(m) for m in months)
    est, emp = (delivered(reg, wh, table) for table in ("estabelecimentos_bronze", "empresas_bronze"))
    withdrawn = [m for m in wh.months(WITHDRAWN) if m not in months]
    for month in months:
        if previous_month_str(month) not in withdrawn:
            wh.load_missing(est, emp, [previous_month_str(month)])
        wh.reload_snapshot(est, emp, month)
    for table in schemas.LOOKUPS:
        wh.refresh_lookup(table, delivered(reg, wh, table).where(~F.col("reference").isin(withdrawn)))
    wh.refresh_dimensions()
    wh.refresh_calendar(latest_reference(wh.establishments()))
    wh.build_facts(months)
    following = [m for m in map(next_month_str, months) if m not in months and not wh.establishments([m]).isEmpty()]
    for month in months + following:
        wh.append_moves(month)
    for month in months:
        wh.note(month, LOADED)


def monthly_load_end_to_end(
    spark: SparkSession, root: str, month: str = "2024-10", warehouse: str | None = None
) -> DataFrame:
    """Load one month end to end: landed archives (if any) or bronze, then silver and gold.

    Only the month, and the one before it if the warehouse lacks that, are read.
    """
    check_month(month)
    reg, wh = Registry(spark, root), _warehouse(spark, warehouse)
    archives = reg.bronze.landing().where(F.col("reference") == month)
    ingest_archives(spark, archives, reg.bronze.manifest(), wh.lake.path("bronze"), [month])
    load_months(reg, wh, [month])
    counts = [
        ("silver.empresas", wh.companies([month])),
        ("silver.estabelecimentos", wh.establishments([month])),
        ("gold.fato_situacao_cadastral", wh.status([month])),
        ("gold.fato_abertura_empresa", wh.openings([month])),
        ("gold.fato_mudanca_endereco", wh.moves([month])),
    ]
    written = [
        rows.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(month).alias("reference"), "rows"
        )
        for name, rows in counts
    ]
    return wh.report("monthly_load", reduce(DataFrame.unionByName, written))


def load_pending_months(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Load every delivered month that the warehouse lacks; report the rows and totals of all months.

    Those are landed months with active archives and without establishments in
    bronze, and bronze months never loaded. A month that was withdrawn stays
    out until it is loaded by name. If nothing is pending, nothing is written.
    """
    reg, wh = Registry(spark, root), _warehouse(spark, warehouse)
    bronze = reg.bronze.establishments()
    if not wh.months(LOADED) + wh.months(WITHDRAWN):
        initial_load(reg, wh)
    known = wh.months(LOADED) + wh.months(WITHDRAWN)
    archives, manifest = reg.bronze.landing(), reg.bronze.manifest()
    landed = history.references(landing.pending_snapshots(landing.select_active(archives, manifest), bronze))
    landed = [m for m in landed if m not in known]
    pending = landed + [m for m in history.references(bronze) if m not in known]
    if landed:
        ingest_archives(spark, archives, manifest, wh.lake.path("bronze"), landed)
    if pending:
        load_months(reg, wh, pending)
    return partition_counts(wh).withColumn("pending", F.col("reference").isin(pending))


def withdraw_snapshot(
    spark: SparkSession, root: str, month: str | None = None, warehouse: str | None = None
) -> DataFrame:
    """Remove a month that its source has retracted (default: the oldest); report what every table still holds.

    Without a warehouse, a fresh one is filled from bronze first.
    """
    if month is not None:
        check_month(month)
    reg, wh = Registry(spark, root), _warehouse(spark, warehouse)
    if warehouse is None:
        initial_load(reg, wh)
    month = month or next(iter(history.references(wh.establishments())), None)
    if month is not None:
        gone = [month, *wh.months(WITHDRAWN)]
        wh.withdraw(month, {t: delivered(reg, wh, t).where(~F.col("reference").isin(gone)) for t in schemas.LOOKUPS})
    return partition_counts(wh, rejected=True)


# landing ------------------------------------------------------------------------


def select_active_source_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed archives whose manifest entry is active."""
    b = Registry(spark, root).bronze
    return landing.select_active(b.landing(), b.manifest()).select("path", "reference", "file_name", "length")


def pending_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots with active landed archives but no establishment rows in bronze yet."""
    b = Registry(spark, root).bronze
    return landing.pending_snapshots(landing.select_active(b.landing(), b.manifest()), b.establishments())


def ingest_landing_archives(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Unzip and parse the active landed archives into positional bronze rows."""
    b = Registry(spark, root).bronze
    return ingest_archives(spark, b.landing(), b.manifest(), (warehouse or run_workspace(spark)) + "/bronze")


def load_landing_folder(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Convert zip files under `landing/` into bronze files per month, entity and shard, and load silver from those alone.

    The bronze files lie in the folder `dump` of the warehouse. Entities of
    which nothing has landed are left as they are. Returns the silver
    establishments.
    """
    source, wh = Registry(spark, root).bronze, _warehouse(spark, warehouse)
    dump = wh.lake.path("dump")
    convert_archives(spark, read_landing_files(spark, f"{source.root}/landing"), source.manifest(), dump)
    for table, entity in DUMP_ENTITIES.items():
        if not wh.lake.exists(f"dump/*/{entity}*.parquet"):
            continue
        if table in schemas.LOOKUPS:
            wh.refresh_lookup(table, scan_snapshot(spark, dump, table))
        elif table == "empresas_bronze":
            wh.load_companies(scan_shards(spark, dump, table))
        else:
            wh.load_establishments(scan_shards(spark, dump, table))
    return wh.establishments()


def snapshot_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot or pending month and entity: missing shards, and rows against the snapshot before."""
    bronze = Registry(spark, root).bronze
    delivered_months = history.references(bronze.establishments())
    active = landing.select_active(bronze.landing(), bronze.manifest())
    pending = history.references(landing.pending_snapshots(active, bronze.establishments()))
    months = dict.fromkeys(delivered_months, "bronze") | dict.fromkeys(pending, "landing")
    shard = ["reference", "entity", "file_num"]
    landed = landing.parse_archives(active.where(F.col("reference").isin(pending))).groupBy(*shard)
    parts = [landed.agg(F.count("*").alias("rows"))]
    for entity, table in landing.ENTITY_TABLES.items():
        rows = bronze.table(table).where(F.col("reference").isin(delivered_months))
        number = F.lit(None).cast("string") if table in schemas.LOOKUPS else F.col("file_num")
        counted = rows.groupBy("reference", F.lit(entity).alias("entity"), number.alias("file_num"))
        parts.append(counted.agg(F.count("*").alias("rows")))
    sharded = {entity: table not in schemas.LOOKUPS for entity, table in landing.ENTITY_TABLES.items()}
    return audits.snapshot_completeness(reduce(DataFrame.union, parts), months, sharded)


# reports over the facts -------------------------------------------------------------


def status_by_snapshot_and_state(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Active, suspended, unfit and closed establishments per snapshot and state.

    Computed at (snapshot, state) directly from the joined rows, which is what
    summing the status fact gives, with much smaller intermediate results.
    """
    from regstack.operators import facts

    if warehouse:
        return reports.status_by_snapshot_and_state(Warehouse(spark, warehouse).status())
    reg = Registry(spark, root)
    totals = facts.status_totals(reg.establishments, reg.companies, ["uf"])
    return totals.select(
        "referencia", "uf", *[F.col(m).alias(short) for short, m in reports.STATUS_SHORT]
    )


def slice_status_fact(spark: SparkSession, root: str, warehouse: str | None = None, **filters) -> DataFrame:
    """Status fact rows matching every given filter list (default: 2024-07 in SP and MG)."""
    if not filters:
        filters = {"referencia": ["2024-07"], "uf": ["SP", "MG"]}
    return reports.slice_fact(open_registry(spark, root, warehouse).status_fact, **filters)


def status_trend(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Each status total per snapshot and its change from the previous delivered snapshot."""
    return reports.status_trend(open_registry(spark, root, warehouse).status_fact)


def status_by_dimension(
    spark: SparkSession, root: str, dim: str = "uf", month: str | None = None, warehouse: str | None = None
) -> DataFrame:
    """Status totals of one snapshot (default: the newest) by a chosen dimension."""
    reg = open_registry(spark, root, warehouse)
    return reports.status_by_dimension(reg.status_fact, dim, month or reg.latest_fact_reference())


def growth_decomposition_by_state(
    spark: SparkSession, root: str, before: str | None = None, after: str | None = None, warehouse: str | None = None
) -> DataFrame:
    """Each state's change in active establishments (default: oldest to newest snapshot), split by its causes."""
    reg = open_registry(spark, root, warehouse)
    return regions.growth_decomposition(
        reg.status_fact, before or reg.first_fact_reference(), after or reg.latest_fact_reference()
    )


def status_totals_long(
    spark: SparkSession, root: str, month: str | None = None, warehouse: str | None = None
) -> DataFrame:
    """Status totals of one snapshot with the four measures as rows, for slicing by status."""
    reg = open_registry(spark, root, warehouse)
    return reports.status_totals_long(reg.status_fact, month or reg.latest_fact_reference())


def top_active_activities(
    spark: SparkSession, root: str, month: str | None = None, k: int = 3, warehouse: str | None = None
) -> DataFrame:
    """Activities with the most active establishments in one snapshot, with their descriptions."""
    reg = open_registry(spark, root, warehouse)
    return reports.top_active_activities(reg.status_fact, reg.activities, month or reg.latest_fact_reference(), k)


def labelled_status_fact(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Status fact with every code resolved to its description."""
    reg = open_registry(spark, root, warehouse)
    return reports.labelled_status_fact(reg.status_fact, reg.dimensions())


def move_trend(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """State moves and city moves per snapshot pair."""
    return reports.move_trend(open_registry(spark, root, warehouse).moves_fact)


def moves_by_dimension(
    spark: SparkSession, root: str, dim: str = "uf_origem", warehouse: str | None = None
) -> DataFrame:
    """Moves summed by one origin or destination dimension and move type."""
    return reports.moves_by_dimension(open_registry(spark, root, warehouse).moves_fact, dim)


def top_state_flows(spark: SparkSession, root: str, k: int = 5, warehouse: str | None = None) -> DataFrame:
    """Largest state-to-state relocation flows over all snapshot pairs, each with its reverse flow."""
    return reports.top_state_flows(open_registry(spark, root, warehouse).moves_fact, k)


def flow_drilldown(
    spark: SparkSession, root: str, uf_from: str = "SP", uf_to: str = "MG", k: int = 3, warehouse: str | None = None
) -> DataFrame:
    """Within one state-to-state flow, the leading city pair and its top activities."""
    return reports.flow_drilldown(open_registry(spark, root, warehouse).moves_fact, uf_from, uf_to, k)


def top_city_flows(spark: SparkSession, root: str, k: int = 5, warehouse: str | None = None) -> DataFrame:
    """Largest city-to-city relocation flows over all snapshot pairs, with reverse flows and city names."""
    reg = open_registry(spark, root, warehouse)
    return reports.top_city_flows(reg.moves_fact, reg.cities, k)


def net_migration_by_state(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Relocations into and out of each state over all snapshot pairs, and the balance."""
    return reports.net_migration_by_state(open_registry(spark, root, warehouse).moves_fact)


def net_migration_by_city(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Relocations into and out of each city over all snapshot pairs, and the balance."""
    return reports.net_migration_by_city(open_registry(spark, root, warehouse).moves_fact)


def labelled_moves_fact(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Moves fact with every code resolved to its description, cities named at origin and destination."""
    reg = open_registry(spark, root, warehouse)
    return reports.labelled_moves_fact(reg.moves_fact, reg.dimensions())


def audit_move_rows(
    spark: SparkSession, root: str, origin: str | None = None, warehouse: str | None = None
) -> DataFrame:
    """Moves fact rows (not moves) per snapshot pair and move type, optionally for one origin month."""
    return reports.audit_move_rows(open_registry(spark, root, warehouse).moves_fact, origin)


def state_flow_rank(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """States ranked by PageRank over state-to-state relocation flows."""
    return analytics.state_flow_rank(open_registry(spark, root, warehouse).moves_fact)


def openings_by_period(
    spark: SparkSession, root: str, grain: str = "year", month: str | None = None, warehouse: str | None = None
) -> DataFrame:
    """Openings of one snapshot (default: the newest) per year, quarter or month of opening."""
    reg = open_registry(spark, root, warehouse)
    return reports.openings_by_period(reg.openings_fact, grain, month or reg.latest_fact_reference())


def openings_by_dimension(
    spark: SparkSession, root: str, dim: str = "uf", month: str | None = None, warehouse: str | None = None
) -> DataFrame:
    """Openings of one snapshot (default: the newest) by a chosen dimension."""
    reg = open_registry(spark, root, warehouse)
    return reports.openings_by_dimension(reg.openings_fact, dim, month or reg.latest_fact_reference())


def peak_opening_year(
    spark: SparkSession, root: str, month: str | None = None, warehouse: str | None = None
) -> DataFrame:
    """The opening year with the most openings in one snapshot."""
    reg = open_registry(spark, root, warehouse)
    return reports.peak_opening_year(reg.openings_fact, month or reg.latest_fact_reference())


def peak_year_leaders(
    spark: SparkSession, root: str, dim: str = "uf", k: int = 3, month: str | None = None, warehouse: str | None = None
) -> DataFrame:
    """Leading states or activities among the openings of the peak year."""
    reg = open_registry(spark, root, warehouse)
    return reports.peak_year_leaders(reg.openings_fact, dim, k, month or reg.latest_fact_reference())


def openings_yoy_by_state(
    spark: SparkSession, root: str, month: str | None = None, warehouse: str | None = None
) -> DataFrame:
    """Openings per state and year in one snapshot, with the change from the year before."""
    reg = open_registry(spark, root, warehouse)
    return reports.openings_yoy_by_state(reg.openings_fact, month or reg.latest_fact_reference())


def openings_with_calendar(
    spark: SparkSession, root: str, as_of: dt.date = OPENINGS_CALENDAR_AS_OF, warehouse: str | None = None
) -> DataFrame:
    """Openings fact with the calendar attributes of each opening date."""
    reg = open_registry(spark, root, warehouse)
    return reports.openings_with_calendar(reg.openings_fact, dimensions.calendar(spark, as_of))


def openings_by_status(
    spark: SparkSession, root: str, month: str | None = None, warehouse: str | None = None
) -> DataFrame:
    """Joined rows of one snapshot per opening year and current status."""
    reg = open_registry(spark, root, warehouse)
    month = history.references(reg.establishments)[-1] if month is None else month
    est = reg.establishments.where(F.col("reference") == month)
    emp = reg.companies.where(F.col("reference") == month)
    return profiles.openings_by_status(est, emp)


def reconcile_facts(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Per snapshot, whether the status and openings facts add up to the joined establishment rows.

    Both facts come from one joined grain (as a load builds them); the
    joined rows are counted independently from silver.
    """
    from regstack.operators import facts

    if warehouse:
        return Warehouse(spark, warehouse).reconcile()
    reg = Registry(spark, root)
    base = facts.fact_base(reg.establishments, reg.companies)
    return audits.reconcile_facts(
        reg.establishments, reg.companies, facts.status_from_base(base), facts.openings_from_base(base), reg.moves_fact
    )


def unmatched_dimension_codes(
    spark: SparkSession, root: str, as_of: dt.date = CALENDAR_AS_OF, warehouse: str | None = None
) -> DataFrame:
    """Every fact value that finds no dimension row, with the rows and totals a dashboard would show as blank.

    Reads the star schema by table name, after publishing it if no warehouse is given.
    """
    wh = _warehouse(spark, warehouse)
    if warehouse is None:
        reg = Registry(spark, root)
        wh.write_dimensions(reg.dimensions())
        wh.write_calendar(as_of)
        wh.build_status(est=reg.establishments, emp=reg.companies)
        wh.build_openings(est=reg.establishments, emp=reg.companies)
        wh.build_moves(est=reg.establishments, emp=reg.companies)
    wh.register_tables()
    return audits.unmatched_dimension_codes(spark)


# audits and profiles ----------------------------------------------------------------


def audit_shard_counts(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Rows per snapshot and shard of the company and establishment histories."""
    reg = open_registry(spark, root, warehouse)
    return audits.audit_shard_counts(reg.companies, reg.establishments)


def audit_state_counts(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Establishment rows per state and snapshot."""
    return audits.audit_state_counts(open_registry(spark, root, warehouse).establishments)


def audit_opening_years(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Histogram of opening years over every snapshot, exposing implausible years."""
    return audits.audit_opening_years(open_registry(spark, root, warehouse).establishments)


def rows_in_year(spark: SparkSession, root: str, year: int = 1109, warehouse: str | None = None) -> DataFrame:
    """Establishment rows whose opening date falls in one year (for inspecting implausible years)."""
    return audits.rows_in_year(open_registry(spark, root, warehouse).establishments, year)


def profile_bronze_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot and raw establishment column: rows, NULLs, empties, exact distinct values and longest value."""
    return audits.profile_bronze_establishments(Registry(spark, root).bronze.establishments())


def duplicate_establishment_keys(spark: SparkSession, root: str) -> DataFrame:
    """Establishment keys delivered more than once in a snapshot, and how many distinct versions their copies carry."""
    return audits.duplicate_establishment_keys(Registry(spark, root).bronze.establishments())


def implausible_dates(spark: SparkSession, root: str) -> DataFrame:
    """Raw status and opening dates per snapshot: NULL, unparseable, before 1900, after the snapshot or ok."""
    return audits.implausible_dates(Registry(spark, root).bronze.establishments())


def orphan_establishments(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Establishment rows whose company root has no company row in the same snapshot, so no fact counts them."""
    reg = open_registry(spark, root, warehouse)
    return audits.orphan_establishments(reg.establishments, reg.companies)


def companies_vs_establishments(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Per snapshot and state: distinct company roots, head offices and establishment rows."""
    return audits.companies_vs_establishments(open_registry(spark, root, warehouse).establishments)


def approx_distinct_companies_by_state(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Approximate distinct company roots with establishments per snapshot and state (HyperLogLog++)."""
    return audits.approx_distinct_companies_by_state(open_registry(spark, root, warehouse).establishments)


# snapshot history --------------------------------------------------------------------


def snapshot_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Each delivered snapshot with its previous calendar month and whether that month was delivered."""
    return history.snapshot_pairs(Registry(spark, root).bronze.establishments())


def status_transitions(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Matrix of status changes between each snapshot and the previous calendar month."""
    return history.status_transitions(open_registry(spark, root, warehouse).establishments)


def new_and_missing_establishments(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Per pair of consecutive delivered snapshots, establishments that appeared and that vanished."""
    return history.new_and_missing(open_registry(spark, root, warehouse).establishments)


def establishment_status_history(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Validity intervals of each establishment's status, state and city across the snapshots."""
    return history.status_history(open_registry(spark, root, warehouse).establishments)


def nowcast_recent_openings(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Openings of the last twelve months as reported, and as expected once late registrations have arrived."""
    return openings.nowcast(open_registry(spark, root, warehouse).establishments)


def late_arrivals(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Establishments first delivered later than the first snapshot covering their opening date."""
    return history.late_arrivals(open_registry(spark, root, warehouse).establishments)


def establishment_change_feed(
    spark: SparkSession, root: str, month: str | None = None, warehouse: str | None = None
) -> DataFrame:
    """Establishments added, changed or dropped since the snapshot before, written by snapshot (default: all)."""
    months = None if month is None else [check_month(month)]
    wh = _warehouse(spark, warehouse)
    wh.publish_changes(months, open_registry(spark, root, warehouse).establishments)
    return wh.changes(months)


def relocation_chains(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Establishments whose address changed more than once, with their sequence of cities."""
    return history.relocation_chains(open_registry(spark, root, warehouse).establishments)


def upsert_current_establishments(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Merge every snapshot, oldest first, into the current-state table."""
    reg, wh = Registry(spark, root), _warehouse(spark, warehouse)
    wh.load_establishments(reg.bronze.establishments())
    for month in history.references(wh.establishments()):
        wh.merge_current(month)
    return wh.current()


# newest snapshot -----------------------------------------------------------------------


def closures_by_month(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Closures per month of their status date and state, as the newest snapshot records them."""
    return profiles.closures_by_month(_newest(open_registry(spark, root, warehouse)))


def cohort_survival(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Per opening year, establishments of the newest snapshot still active and already closed."""
    return profiles.cohort_survival(_newest(open_registry(spark, root, warehouse)))


def activity_mix_by_city(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The three most common primary activities of each city in the newest snapshot, with their share of the city."""
    return profiles.activity_mix_by_city(_newest(open_registry(spark, root, warehouse)))


def approx_top_activities(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Primary activities holding at least 1% of the newest snapshot's establishment rows, with their counts."""
    return profiles.top_activities_share(_newest(open_registry(spark, root, warehouse)))


def company_contact_groups(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Companies of the newest snapshot linked, directly or through others, by a shared e-mail or telephone."""
    return groups.company_contact_groups(_newest(open_registry(spark, root, warehouse)))


def lifetime_curve_by_activity(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Share of each activity's establishments that survive each year of age, counting open ones as still at risk."""
    return activities.lifetime_curve(_newest(open_registry(spark, root, warehouse)))


def activity_affinities(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Activities that establishments of the newest snapshot register together, and how much more often than chance."""
    return activities.affinities(_newest(open_registry(spark, root, warehouse)))


def peer_cities(spark: SparkSession, root: str, k: int = 5, warehouse: str | None = None) -> DataFrame:
    """For each city of the newest snapshot, the cities whose active establishments have the most similar activities."""
    reg = open_registry(spark, root, warehouse)
    return regions.peer_cities(_newest(reg), reg.cities, k)


def reopened_under_new_company(
    spark: SparkSession, root: str, days: int = 365, warehouse: str | None = None
) -> DataFrame:
    """Closed establishments of the newest snapshot that seem to carry on under another company."""
    return openings.successors(_newest(open_registry(spark, root, warehouse)), days)


def establishment_directory(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Publish every establishment of the newest snapshot in plain words, sorted for look-up by registration number."""
    reg, wh = open_registry(spark, root, warehouse), _warehouse(spark, warehouse)
    return wh.publish_directory(reg.latest(), reg.establishments, reg.companies, reg.dimensions())


def _newest_companies(reg: Registry) -> DataFrame:
    companies = reg.typed_companies
    return companies.where(F.col("reference") == latest_reference(companies))


def capital_by_legal_nature(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Company count and total share capital per legal nature in the newest snapshot."""
    return profiles.capital_by_legal_nature(_newest_companies(open_registry(spark, root, warehouse)))


def capital_quantiles_by_size(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Approximate median, 90th and 99th percentile of share capital per company size in the newest snapshot."""
    return profiles.capital_quantiles_by_size(_newest_companies(open_registry(spark, root, warehouse)))


def closure_risk_scores(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Closure-or-unfit probability of each active establishment of the newest snapshot.

    The holdout area under the ROC curve is written beside the scores.
    """
    reg, wh = Registry(spark, root), _warehouse(spark, warehouse)
    scores, auc = analytics.closure_risk_scores(reg.establishments, reg.companies)
    wh.report("closure_risk_holdout_auc", spark.createDataFrame([(auc,)], "area_under_roc double"))
    return scores


# streaming ----------------------------------------------------------------------------


def stream_landing_to_bronze(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Ingest landed archives as a stream; a restart finds nothing new and repeats nothing."""
    from regstack.streaming.landing_stream import landing_to_bronze_stream, read_stream_output

    reg, ws = Registry(spark, root), (warehouse or run_workspace(spark))
    manifest = reg.bronze.manifest()
    for _ in range(2):  # the second start is a restart over the same checkpoint
        q = landing_to_bronze_stream(
            spark, reg.bronze.path("arquivos_landing"), manifest, f"{ws}/bronze_stream", f"{ws}/_checkpoints/landing"
        )
        q.awaitTermination()
    return read_stream_output(spark, f"{ws}/bronze_stream")


def stream_status_counts(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Running counts per snapshot, state and status over streamed bronze establishments."""
    from regstack.streaming.status_stream import read_counts, status_counts_stream

    reg, ws = Registry(spark, root), (warehouse or run_workspace(spark))
    for _ in range(2):
        q = status_counts_stream(
            spark, reg.bronze.path("estabelecimentos_bronze"), f"{ws}/status_counts", f"{ws}/_checkpoints/status"
        )
        q.awaitTermination()
    return read_counts(spark, f"{ws}/status_counts")


# added reports ------------------------------------------------------------------------


def openings_and_closures_by_state(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Per snapshot and state, openings and closures dated in the snapshot month and their balance."""
    return profiles.openings_and_closures_by_state(open_registry(spark, root, warehouse).establishments)


def openings_vs_closures_by_city(
    spark: SparkSession, root: str, months: int = 12, warehouse: str | None = None
) -> DataFrame:
    """Per snapshot and city, openings and closures of the trailing twelve months and their balance."""
    reg = open_registry(spark, root, warehouse)
    return profiles.openings_vs_closures_by_city(reg.establishments, reg.cities, months)


def secondary_activity_counts(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """How many establishments of the newest snapshot list each secondary activity code."""
    reg = open_registry(spark, root, warehouse)
    return profiles.secondary_activity_counts(_newest(reg), reg.activities)


def company_size_transitions(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """How many companies moved between size classes from one delivered snapshot to the next."""
    return history.company_size_transitions(open_registry(spark, root, warehouse).companies)


def companies_by_state_count(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Per snapshot, the number of companies present in one state, two states, and so on."""
    return profiles.companies_by_state_count(open_registry(spark, root, warehouse).establishments)


def duplicate_company_roots(spark: SparkSession, root: str) -> DataFrame:
    """Company roots delivered more than once per snapshot, and whether capital and size agree."""
    return audits.duplicate_company_roots(Registry(spark, root).bronze.companies())
