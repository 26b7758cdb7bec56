"""Rebuild individual tables or whole layers directly from a feed archive, for backfills and repairs.

Each function writes its tables through the same write path as the daily run and returns the written data.
``source`` is the archive directory, or an ``ArchiveTables`` instance to override the default settings. If no
``warehouse`` is given, tables are written to a scratch warehouse that lives as long as the application.
"""

from __future__ import annotations

from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.jobs import backfill, bronze, gold, silver
from tallyhouse.operators.pruning import in_small_tasks
from tallyhouse.plans.dimensions import (
    DIM_PROJECT,
    DIM_TASK,
    DIM_USER,
    DIMENSIONS,
    Dimension,
)
from tallyhouse.plans.silver import (
    DOCUMENTS,
    ENTITIES,
    ENTRIES,
    EXPENSES,
    PROJECTS,
    QUARANTINE_TABLE,
    TASKS,
    USERS,
    Entity,
)
from tallyhouse.session import side_by_side
from tallyhouse.settings import ARCHIVE_DAY, FIRST_ARCHIVE_DAY
from tallyhouse.sources import schemas
from tallyhouse.staged import staged
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.tables import (
    FACTS,
    SNAPSHOT_DATE,
    SNAPSHOTS,
    ArchiveTables,
    Source,
    open_archive,
)


def bronze_timetracking(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream each time export file into Bronze exactly once, leaving ``logs`` as an unparsed string."""
    tables, warehouse = _open_archive_and_warehouse(spark, source, warehouse)
    bronze.append_files(
        tables.archive.stream_time_exports(),
        ENTRIES.bronze_table,
        warehouse,
        tables.settings,
    )
    return warehouse.read(ENTRIES.bronze_table).select(
        *schemas.TIME_EXPORT, "_ingested_at", "_source_file"
    )


def bronze_documents_manifest(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream each sidecar file into Bronze exactly once, along with the URI of its asset."""
    tables, warehouse = _open_archive_and_warehouse(spark, source, warehouse)
    bronze.append_files(
        tables.archive.stream_sidecars(),
        DOCUMENTS.bronze_table,
        warehouse,
        tables.settings,
    )
    return warehouse.read(DOCUMENTS.bronze_table).select(
        *schemas.SIDECAR, "_ingested_at", "_source_file", "raw_uri"
    )


def silver_users(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild Silver users from the valid records in the latest extract."""
    return _rebuild_silver(
        USERS, *_open_archive_and_warehouse(spark, source, warehouse)
    )


def silver_projects(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild Silver projects from the valid records in the latest extract."""
    return _rebuild_silver(
        PROJECTS, *_open_archive_and_warehouse(spark, source, warehouse)
    )


def silver_tasks(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild Silver tasks from the valid records in the latest extract."""
    return _rebuild_silver(
        TASKS, *_open_archive_and_warehouse(spark, source, warehouse)
    )


def silver_timetracking(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild Silver time entries, keeping those whose most recently extracted version is valid."""
    return _rebuild_silver(
        ENTRIES, *_open_archive_and_warehouse(spark, source, warehouse)
    )


def silver_documents(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild Silver documents from the deliverables whose latest sidecar is valid."""
    return _rebuild_silver(
        DOCUMENTS, *_open_archive_and_warehouse(spark, source, warehouse)
    )


def silver_expenses(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild Silver expenses from the vendor invoices whose latest sidecar is valid."""
    return _rebuild_silver(
        EXPENSES, *_open_archive_and_warehouse(spark, source, warehouse)
    )


def silver_refresh(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild all Silver tables and the quarantine, and return one row of routing counts per entity."""
    routing_counts = silver.refresh_silver(
        *_open_archive_and_warehouse(spark, source, warehouse)
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([counts._asdict() for counts in routing_counts])
    )


def quarantine_master(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the quarantine for all six entities, listing every rejection reason for each record."""
    tables, warehouse = _open_archive_and_warehouse(spark, source, warehouse)

    def write_rejects(entity: Entity) -> None:
        silver.replace_rejects(
            entity, tables.judged(entity), warehouse, tables.settings
        )

    side_by_side(spark, [partial(write_rejects, entity) for entity in ENTITIES])
    return warehouse.read(QUARANTINE_TABLE).select(
        "source_table", "record_id", "issue_reason", "quarantined_at"
    )


def dim_user(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the user dimension from every user's last valid version, with hourly rates from the rate card."""
    return _dimension(DIM_USER, *_open_archive_and_warehouse(spark, source, warehouse))


def dim_project(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the project dimension from every project's last valid version."""
    return _dimension(
        DIM_PROJECT, *_open_archive_and_warehouse(spark, source, warehouse)
    )


def dim_task(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the task dimension from every task's last valid version."""
    return _dimension(DIM_TASK, *_open_archive_and_warehouse(spark, source, warehouse))


def fact_timesheet(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the fact table of valid time entries, with user, project, task and date keys and labor cost."""
    return _rebuild_fact(
        "fact_timesheet", *_open_archive_and_warehouse(spark, source, warehouse)
    )


def fact_expenses(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the fact table of valid invoices, with project and date keys."""
    return _rebuild_fact(
        "fact_expenses", *_open_archive_and_warehouse(spark, source, warehouse)
    )


def fact_project_documents(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the fact table of valid deliverables, with project and task keys."""
    return _rebuild_fact(
        "fact_project_documents", *_open_archive_and_warehouse(spark, source, warehouse)
    )


def agg_task_overview(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the task mart: actual versus estimated effort, progress and a health label."""
    return _rebuild_mart(
        "agg_task_overview", *_open_archive_and_warehouse(spark, source, warehouse)
    )


def agg_project_overview(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the project mart: hours, cost, delivery and storage against budget."""
    return _rebuild_mart(
        "agg_project_overview", *_open_archive_and_warehouse(spark, source, warehouse)
    )


def fact_task_snapshot(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the task mart snapshot for every run date."""
    return _rebuild_snapshots(
        "fact_task_snapshot", *_open_archive_and_warehouse(spark, source, warehouse)
    )


def fact_project_snapshot(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the project mart snapshot for every run date."""
    return _rebuild_snapshots(
        "fact_project_snapshot", *_open_archive_and_warehouse(spark, source, warehouse)
    )


def snapshot_backfill(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    start_date: date = FIRST_ARCHIVE_DAY,
    end_date: date = ARCHIVE_DAY,
) -> DataFrame:
    """Backfill missing snapshot dates and return one row of key metrics per project and stored date.

    A snapshot table that does not exist yet is first populated with the archive's run dates.
    """
    tables, warehouse = _open_archive_and_warehouse(spark, source, warehouse)
    missing_tables = [table for table in SNAPSHOTS if not warehouse.exists(table)]
    with staged(tables) as staged_tables:
        side_by_side(
            spark,
            [
                partial(_rebuild_snapshots, table, staged_tables, warehouse)
                for table in missing_tables
            ],
        )
        backfill.backfill_snapshots(
            staged_tables, warehouse, start_date, min(end_date, tables.settings.today)
        )
    return backfill.summarize_project_snapshots(warehouse, tables.archive.run_dates)


def gold_refresh(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild all Gold tables, including today's snapshots, and return each table's row count and control total."""
    tables, warehouse = _open_archive_and_warehouse(spark, source, warehouse)

    def write_silver(entity: Entity) -> None:
        silver_df = tables[entity.silver_table].withColumn(
            "_transformed_at", lit(tables.settings.started_at)
        )
        warehouse.replace(entity.silver_table, silver_df)

    backfills = [
        partial(_merge_earlier_extracts, dimension, tables, warehouse)
        for dimension in DIMENSIONS
    ]
    side_by_side(
        spark, [*(partial(write_silver, entity) for entity in ENTITIES), *backfills]
    )
    gold.refresh_gold(warehouse, tables.settings)
    return gold.control_totals(warehouse)


def _open_archive_and_warehouse(
    spark: SparkSession, source: Source, warehouse: Warehouse | None
) -> tuple[ArchiveTables, Warehouse]:
    return open_archive(spark, source), warehouse or Warehouse(spark)


def _rebuild_silver(
    entity: Entity, tables: ArchiveTables, warehouse: Warehouse
) -> DataFrame:
    silver.refresh_entity(
        entity, tables[entity.bronze_table], warehouse, tables.settings
    )
    return warehouse.read(entity.silver_table).select(*entity.columns)


def _merge_earlier_extracts(
    dimension: Dimension, tables: ArchiveTables, warehouse: Warehouse
) -> None:
    """Apply all earlier extracts in a single merge, equivalent to upserting each one in order."""
    updates_df = dimension.after_all(
        tables.archive.earlier_extracts(dimension.entity.name), tables.settings
    )
    gold.merge_dimension(dimension, updates_df, warehouse, tables.settings)


def _dimension(
    dimension: Dimension, tables: ArchiveTables, warehouse: Warehouse
) -> DataFrame:
    _merge_earlier_extracts(dimension, tables, warehouse)
    latest_df = dimension.rows(tables[dimension.entity.silver_table], tables.settings)
    gold.merge_dimension(dimension, latest_df, warehouse, tables.settings)
    return warehouse.read(dimension.table).select(*dimension.columns)


def _rebuild_fact(table: str, tables: ArchiveTables, warehouse: Warehouse) -> DataFrame:
    silver_df = materialize(tables[FACTS[table].silver_table])
    gold.overwrite_fact(
        table, tables.resolve_fact(table, silver_df), warehouse, tables.settings
    )
    return warehouse.read(table).drop("_loaded_at")


def _rebuild_mart(table: str, tables: ArchiveTables, warehouse: Warehouse) -> DataFrame:
    gold.overwrite_mart(table, tables[table], warehouse, tables.settings)
    return warehouse.read(table).drop("_updated_at")


def _rebuild_snapshots(
    table: str, tables: ArchiveTables, warehouse: Warehouse
) -> DataFrame:
    with staged(tables) as staged_tables:
        snapshots_df = staged_tables[table]
        if table == "fact_task_snapshot":
            snapshots_df = in_small_tasks(
                snapshots_df, SNAPSHOT_DATE, staged_tables.history.days
            )
        warehouse.replace_slices(table, snapshots_df, SNAPSHOT_DATE)
    return warehouse.read(table).drop("_updated_at")
