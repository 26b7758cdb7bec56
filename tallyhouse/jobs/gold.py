"""Gold layer: the star schema, the task and project marts, and their daily snapshots."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tallyhouse.functions.keys import is_known_key
from tallyhouse.functions.numbers import total
from tallyhouse.jobs.serving import refresh_dashboards
from tallyhouse.operators.joins import union_all
from tallyhouse.plans import marts
from tallyhouse.plans.dimensions import DIMENSIONS, Dimension, build_calendar
from tallyhouse.session import side_by_side
from tallyhouse.settings import Settings
from tallyhouse.storage.scratch import scratch_scope
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.tables import (
    FACTS,
    SNAPSHOT_DATE,
    SNAPSHOTS,
    StoredTables,
    last_run_date,
)

# Maps each Gold table to the column summed for its control total.
CONTROL_COLUMNS = {
    "dim_user": "hourly_rate",
    "dim_project": "budget_amount",
    "dim_task": "estimated_hours",
    "dim_date": "day_of_month",
    "fact_timesheet": "labor_cost",
    "fact_expenses": "expense_amount",
    "fact_project_documents": "file_size_mb",
    "agg_task_overview": "actual_hours_logged",
    "agg_project_overview": "total_actual_cost",
    "fact_task_snapshot": "actual_hours_logged",
    "fact_project_snapshot": "total_actual_cost",
}


def refresh_gold(warehouse: Warehouse, settings: Settings) -> None:
    """Refresh Gold from the stored Silver tables and write the snapshots for ``settings.today``.

    Each stage reads the previous stage's stored output. Fact keys therefore resolve against the merged dimensions,
    which retain records that have since been deleted from the source or become invalid.
    """
    validate_run_date(warehouse, settings.today)
    spark = warehouse.spark
    tables = StoredTables(warehouse, settings)

    def load_fact(fact: str) -> None:
        overwrite_fact(
            fact,
            tables.resolve_fact(fact, tables[FACTS[fact].silver_table]),
            warehouse,
            settings,
        )

    def load_snapshot(table: str) -> None:
        write_snapshot(table, tables[SNAPSHOTS[table]], settings.today, warehouse)

    def load_project_mart_and_snapshot() -> None:
        overwrite_mart(
            "agg_project_overview", build_project_mart(tables), warehouse, settings
        )
        load_snapshot("fact_project_snapshot")

    load_dimensions(warehouse, settings)
    with scratch_scope(spark):
        side_by_side(spark, [partial(load_fact, fact) for fact in FACTS])
    overwrite_mart("agg_task_overview", build_task_mart(tables), warehouse, settings)
    side_by_side(
        spark,
        [load_project_mart_and_snapshot, partial(load_snapshot, "fact_task_snapshot")],
    )
    refresh_dashboards(warehouse)


def load_dimensions(warehouse: Warehouse, settings: Settings) -> None:
    """Upsert the user, project and task dimensions from the stored Silver tables, and overwrite the date dimension."""

    def load_dimension(dimension: Dimension) -> None:
        silver_df = warehouse.read(dimension.entity.silver_table).select(
            *dimension.entity.columns
        )
        merge_dimension(
            dimension, dimension.rows(silver_df, settings), warehouse, settings
        )

    overwrite_calendar = partial(
        warehouse.replace,
        "dim_date",
        build_calendar(warehouse.spark, *settings.calendar_range),
    )
    side_by_side(
        warehouse.spark,
        [
            overwrite_calendar,
            *(partial(load_dimension, dimension) for dimension in DIMENSIONS),
        ],
    )


def validate_run_date(warehouse: Warehouse, run_date: date) -> None:
    """Reject a date earlier than the latest run, since its snapshots would be overwritten with newer data."""
    latest_date = last_run_date(warehouse)
    if latest_date and run_date < latest_date:
        raise ValueError(
            f"Cannot run {run_date}: the warehouse already holds {latest_date}"
        )


def merge_dimension(
    dimension: Dimension, rows: DataFrame, warehouse: Warehouse, settings: Settings
) -> None:
    """Upsert dimension rows (SCD Type 1): update matches, insert new rows and delete nothing."""
    updates_df = rows.withColumn("_loaded_at", lit(settings.started_at))
    warehouse.upsert(dimension.table, updates_df, [dimension.entity.key], few_stay=True)


def overwrite_fact(
    table: str, rows: DataFrame, warehouse: Warehouse, settings: Settings
) -> None:
    """Overwrite a transaction fact table, adding the ``_loaded_at`` audit column."""
    warehouse.replace(table, rows.withColumn("_loaded_at", lit(settings.started_at)))


def overwrite_mart(
    table: str, rows: DataFrame, warehouse: Warehouse, settings: Settings
) -> None:
    """Overwrite a mart, adding the ``_updated_at`` audit column."""
    warehouse.replace(table, rows.withColumn("_updated_at", lit(settings.started_at)))


def write_snapshot(
    table: str, mart_df: DataFrame, snapshot_date: date, warehouse: Warehouse
) -> None:
    """Overwrite only the ``snapshot_date`` partition with the mart. New mart columns are null for earlier dates."""
    warehouse.replace_slice(table, mart_df, SNAPSHOT_DATE, snapshot_date)


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Return each stored Gold table's row count and control total, for reconciliation across runs or environments."""
    return union_all(
        warehouse.read(table).agg(
            lit(table).alias("table_name"),
            count("*").alias("row_count"),
            total(column).alias("control_total"),
        )
        for table, column in CONTROL_COLUMNS.items()
    )


def build_task_mart(tables: StoredTables) -> DataFrame:
    """Build the full task mart from the stored dimensions and timesheet fact table."""
    progress_df = marts.aggregate_task_progress(
        tables["fact_timesheet"].filter(is_known_key("task_key")), ["task_key"]
    )
    return marts.build_task_overview(
        tables["dim_task"], tables["dim_project"], tables["dim_user"], progress_df
    )


def build_project_mart(tables: StoredTables) -> DataFrame:
    """Build the full project mart from the stored project dimension, fact tables and task mart."""
    timesheet_df, expenses_df, documents_df = (
        tables[fact].filter(is_known_key("project_key")) for fact in FACTS
    )
    return marts.build_project_overview(
        tables["dim_project"],
        timesheet_df,
        expenses_df,
        documents_df,
        tables["agg_task_overview"],
    )
