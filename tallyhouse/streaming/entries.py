"""Incremental updates of Silver time entries and the aggregates and alerts derived from them.

Exports follow the same path as in the daily run: they are appended to Bronze and merged into the weekly partitions
of ``silver_timetracking``. Batch and streaming jobs therefore share one Silver table and one quarantine table. Each
view reads the partitions rewritten since its last refresh, so the cost of a batch scales with the data it affects.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, xxhash64

from tallyhouse.functions.dates import week_start
from tallyhouse.functions.numbers import MILLION, to_millionths, total
from tallyhouse.jobs.bronze import append_files
from tallyhouse.jobs.serving import refresh_dashboards
from tallyhouse.jobs.silver import merge_entries
from tallyhouse.operators.joins import join_lookup, split_by_bloom_filter
from tallyhouse.operators.ordered import with_range_blocks, with_running_totals
from tallyhouse.operators.pruning import near_ids
from tallyhouse.plans.facts import with_labor_cost
from tallyhouse.plans.silver import ENTRIES
from tallyhouse.reports.dashboards import quarantine_audit
from tallyhouse.session import side_by_side
from tallyhouse.storage.progress import Backlog, changed_slices
from tallyhouse.storage.scratch import materialize, scratch_scope
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.tables import WEEK_COLUMN, Source, Tables, open_archive

WEEKLY_LABOR = "live_project_weekly_labor"
OVERRUN_ALERTS = "live_task_overrun_alerts"
_TASK_DAYS_TABLE = "_task_days"


def follow_exports(
    exports: DataFrame,
    tables: Tables,
    warehouse: Warehouse,
    views: Collection[str] = (),
) -> None:
    """Ingest new exports into Bronze, then update the Silver entries, their quarantine partition and the views.

    Args:
        tables: Provides the settings and dimension tables.
        views: Views to maintain in addition to those already in the warehouse.
    """
    append_files(exports, ENTRIES.bronze_table, warehouse, tables.settings)
    merge_entries(warehouse, tables.settings)
    refresh_views(tables, warehouse, views)
    refresh_dashboards(warehouse, [quarantine_audit])


def refresh_views(
    tables: Tables,
    warehouse: Warehouse,
    views: Collection[str] = (),
    dimensions_changed: bool = False,
) -> None:
    """Refresh the given views, and those already in the warehouse, from the Silver entries.

    Args:
        dimensions_changed: Recompute all rows, since new rates, projects or estimates can affect any of them.
    """
    refreshers: dict[str, Callable[..., None]] = {
        WEEKLY_LABOR: _refresh_weekly_labor,
        OVERRUN_ALERTS: _refresh_alerts,
    }
    selected = [
        refresh
        for view, refresh in refreshers.items()
        if view in views or warehouse.exists(view)
    ]
    with scratch_scope(warehouse.spark):
        side_by_side(
            warehouse.spark,
            [
                partial(refresh, tables, warehouse, dimensions_changed)
                for refresh in selected
            ],
        )


def aggregate_weekly_labor(entries: DataFrame, tables: Tables) -> DataFrame:
    """Aggregate entry count, hours and labor cost by project and week, excluding unknown projects."""
    return (
        with_labor_cost(entries, tables["dim_user"], tables.settings.rate_card)
        .groupBy("project_id", week_start("work_date").alias("work_week"), WEEK_COLUMN)
        .agg(
            count("*").alias("entries"),
            total("hours_worked").alias("hours"),
            total("labor_cost").alias("labor_cost"),
        )
        .join(tables["dim_project"], "project_id", "left_semi")
    )


def aggregate_task_days(entries: DataFrame) -> DataFrame:
    """Aggregate entries by task and day into ``hours`` (integer millionths) and a ``digest`` for change detection."""
    return entries.groupBy("task_id", "work_date", WEEK_COLUMN).agg(
        F.sum(to_millionths("hours_worked").cast("bigint")).alias("hours"),
        bit_xor(xxhash64("entry_id", "hours_worked")).alias("digest"),
    )


def overrun_alerts(days: DataFrame, entries: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return tasks over their estimate, each with the first entry (by date and ID) whose running total exceeds it.

    The crossing date is found from the :func:`aggregate_task_days` output, so only that day's entries are sorted.
    """
    join_keys = ["task_id", "work_date"]
    task_window = Window.partitionBy("task_id")
    estimate = col("estimated_hours") * MILLION
    crossing_days = materialize(
        days.join(tasks.select("task_id", "estimated_hours"), "task_id")
        .withColumn(
            "before",
            F.sum("hours").over(task_window.orderBy("work_date")) - col("hours"),
        )
        .withColumn("logged_hours", F.sum("hours").over(task_window) / MILLION)
        .filter((col("before") <= estimate) & (col("before") + col("hours") > estimate))
    )
    weeks = [week for (week,) in crossing_days.select(WEEK_COLUMN).distinct().collect()]
    pruned_entries = entries.filter(col(WEEK_COLUMN).isin(weeks)).select(
        *join_keys, "entry_id", "hours_worked"
    )
    candidates, _ = split_by_bloom_filter(
        pruned_entries, crossing_days.select(*join_keys)
    )
    bucketed_df = with_range_blocks(
        join_lookup(candidates, crossing_days, join_keys, "inner"),
        ["task_id"],
        ["entry_id"],
    )
    return (
        with_running_totals(
            bucketed_df,
            ["task_id"],
            ["entry_id"],
            {"that_day": to_millionths("hours_worked")},
        )
        .filter(col("before") + col("that_day") > estimate)
        .groupBy("task_id", "estimated_hours", "logged_hours")
        .agg(
            F.min("entry_id").alias("crossing_entry_id"),
            F.min("work_date").alias("crossing_date"),
        )
    )


def stream_silver_timetracking(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream all available time exports from an archive and return the stored valid entries."""
    return (
        _ingest_and_refresh_views(spark, source, warehouse)
        .read(ENTRIES.silver_table)
        .select(*ENTRIES.columns)
    )


def stream_project_weekly_labor(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream an archive's time exports and return the stored weekly hours and labor cost per project."""
    return (
        _ingest_and_refresh_views(spark, source, warehouse, WEEKLY_LABOR)
        .read(WEEKLY_LABOR)
        .drop(WEEK_COLUMN)
    )


def stream_task_overrun_alerts(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream an archive's time exports and return the stored alerts for tasks over their estimate."""
    return _ingest_and_refresh_views(spark, source, warehouse, OVERRUN_ALERTS).read(
        OVERRUN_ALERTS
    )


def _ingest_and_refresh_views(
    spark: SparkSession, source: Source, warehouse: Warehouse | None, *views: str
) -> Warehouse:
    tables = open_archive(spark, source)
    warehouse = warehouse or Warehouse(spark)
    follow_exports(tables.archive.stream_time_exports(), tables, warehouse, views)
    return warehouse


def _refresh_weekly_labor(tables: Tables, warehouse: Warehouse, anew: bool) -> None:
    with changed_slices(warehouse, ENTRIES.silver_table, WEEKLY_LABOR, anew) as weeks:
        entries = warehouse.read(ENTRIES.silver_table).filter(
            col(WEEK_COLUMN).isin(weeks)
        )
        totals = aggregate_weekly_labor(entries, tables).hint(
            "rebalance", col(WEEK_COLUMN)
        )
        warehouse.replace_slices(WEEKLY_LABOR, totals, WEEK_COLUMN, weeks)


def _refresh_alerts(tables: Tables, warehouse: Warehouse, anew: bool) -> None:
    entries = warehouse.read(ENTRIES.silver_table)
    backlog = Backlog(warehouse, OVERRUN_ALERTS)
    with changed_slices(warehouse, ENTRIES.silver_table, OVERRUN_ALERTS) as weeks:
        new_totals = materialize(
            aggregate_task_days(entries.filter(col(WEEK_COLUMN).isin(weeks)))
        )
        warehouse.extend(_TASK_DAYS_TABLE, new_totals.schema, sliced_by=WEEK_COLUMN)
        combined_df = new_totals.unionByName(
            warehouse.read(_TASK_DAYS_TABLE).filter(col(WEEK_COLUMN).isin(weeks))
        )
        changed_df = (
            combined_df.groupBy(*combined_df.columns).count().filter("count = 1")
            if warehouse.slices(_TASK_DAYS_TABLE)
            else new_totals
        )
        affected_tasks = backlog.add(
            (tables["dim_task"] if anew else changed_df).select("task_id")
        )
        sorted_totals = new_totals.hint(
            "rebalance", col(WEEK_COLUMN)
        ).sortWithinPartitions(WEEK_COLUMN, "task_id")
        warehouse.replace_slices(_TASK_DAYS_TABLE, sorted_totals, WEEK_COLUMN, weeks)

    task_days = join_lookup(
        warehouse.read(_TASK_DAYS_TABLE).filter(near_ids(affected_tasks, "task_id")),
        affected_tasks,
        "task_id",
        "left_semi",
    )
    warehouse.upsert(
        OVERRUN_ALERTS,
        overrun_alerts(task_days, entries, tables["dim_task"]),
        ["task_id"],
        withdrawn=affected_tasks,
    )
    backlog.clear()
