"""The daily pipeline, from landing zone ingestion to queryable dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lit

from tallyhouse.functions.numbers import zero_if_null, total
from tallyhouse.jobs.bronze import ingest
from tallyhouse.jobs.gold import refresh_gold, validate_run_date
from tallyhouse.jobs.incremental import refresh_gold_incrementally
from tallyhouse.jobs.serving import serve
from tallyhouse.jobs.silver import RoutingCounts, refresh_silver
from tallyhouse.operators.joins import union_all
from tallyhouse.settings import Settings
from tallyhouse.sources.landing import Landing
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.entries import refresh_views
from tallyhouse.tables import SNAPSHOT_DATE, StoredTables

_SNAPSHOT_TOTAL_COLUMNS = {
    "fact_project_snapshot": ("project_key", "actual_hours", "total_actual_cost"),
    "fact_task_snapshot": ("task_key", "estimated_hours"),
}


def run_daily_pipeline(
    landing: Landing,
    warehouse: Warehouse,
    database: str | None,
    settings: Settings,
    incremental: bool = False,
) -> list[RoutingCounts]:
    """Ingest, validate, load the star schema and write the snapshots for ``settings.today``.

    A run interrupted at any point can be restarted in any session, and rerunning the latest date is
    idempotent. Earlier run dates are rejected.

    Args:
        database: If given, publish the tables and dashboards after loading; see :func:`serve`.
        incremental: Recompute only the changed fact and mart rows instead of running a full refresh.

    Returns:
        The passed, quarantined and dropped row counts for each Silver entity.
    """
    validate_run_date(warehouse, settings.today)
    ingest(landing, warehouse, settings)
    routing_counts = refresh_silver(StoredTables(warehouse, settings), warehouse)
    (refresh_gold_incrementally if incremental else refresh_gold)(warehouse, settings)
    refresh_views(StoredTables(warehouse, settings), warehouse, dimensions_changed=True)
    if database:
        serve(warehouse, database)
    return routing_counts


def daily_totals(warehouse: Warehouse) -> DataFrame:
    """Return one row per run date with the row counts and key totals of the project and task snapshots."""
    # Add a placeholder row per date so that dates with empty snapshots still appear in the result.
    run_dates = explode(
        lit(warehouse.slices("fact_project_snapshot")).cast("array<date>")
    ).alias(SNAPSHOT_DATE)
    null_columns = [
        lit(None).alias(name)
        for columns in _SNAPSHOT_TOTAL_COLUMNS.values()
        for name in columns
    ]
    snapshot_dfs = [
        warehouse.read(table).select(SNAPSHOT_DATE, *columns)
        for table, columns in _SNAPSHOT_TOTAL_COLUMNS.items()
        if warehouse.exists(table)
    ]
    return (
        union_all(
            [warehouse.spark.range(1).select(run_dates, *null_columns), *snapshot_dfs]
        )
        .groupBy(SNAPSHOT_DATE)
        .agg(
            count("project_key").alias("projects"),
            count("task_key").alias("tasks"),
            total("actual_hours").alias("actual_hours"),
            total("total_actual_cost").alias("total_actual_cost"),
            zero_if_null(F.sum("estimated_hours"))
            .cast("bigint")
            .alias("estimated_hours"),
        )
    )
