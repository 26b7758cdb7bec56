"""Backfill missing snapshot partitions from a feed archive."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.functions.numbers import zero_if_null, total
from tallyhouse.jobs.serving import refresh_dashboards
from tallyhouse.operators.joins import join_rollups
from tallyhouse.session import side_by_side
from tallyhouse.staged import StagedHistory, staged
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.tables import SNAPSHOT_DATE, SNAPSHOTS, ArchiveTables

# Each write task sorts its rows by date, so a long date range would spill to disk.
_TASK_DAYS_PER_WRITE = 3


def backfill_snapshots(
    tables: ArchiveTables, warehouse: Warehouse, start_date: date, end_date: date
) -> dict[str, list[date]]:
    """Backfill missing snapshots from ``start_date`` through ``end_date``, using point-in-time data.

    All missing dates share one plan and one parse of the exports. Each date partition is written atomically, so an
    interrupted backfill is safe to rerun. Existing partitions and all other tables are left unchanged.

    Returns:
        The backfilled dates for each table.
    """
    dates = [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    existing_partitions = {table: set(warehouse.slices(table)) for table in SNAPSHOTS}
    missing_by_table = {
        table: [
            day for day in dates if day.isoformat() not in existing_partitions[table]
        ]
        for table in SNAPSHOTS
    }

    def backfill_table(table: str, history: StagedHistory) -> None:
        missing_dates = missing_by_table[table]
        snapshot_df = history[SNAPSHOTS[table]].withColumn(
            "_updated_at", lit(tables.settings.started_at)
        )
        batch_size = (
            _TASK_DAYS_PER_WRITE
            if table == "fact_task_snapshot"
            else len(missing_dates)
        )
        for batch_dates in (
            missing_dates[start : start + batch_size]
            for start in range(0, len(missing_dates), batch_size)
        ):
            warehouse.replace_slices(
                table,
                snapshot_df.filter(col(SNAPSHOT_DATE).isin(batch_dates)),
                SNAPSHOT_DATE,
                batch_dates,
            )

    with staged(tables) as staged_tables:
        history = StagedHistory(
            staged_tables, list(set().union(*missing_by_table.values()))
        )
        side_by_side(
            warehouse.spark,
            [
                partial(backfill_table, table, history)
                for table in SNAPSHOTS
                if missing_by_table[table]
            ],
        )
    refresh_dashboards(warehouse)
    return missing_by_table


def summarize_project_snapshots(
    warehouse: Warehouse, run_dates: list[date]
) -> DataFrame:
    """Return key metrics per project and snapshot date, flagging dates not in ``run_dates`` as backfilled."""
    task_totals_df = (
        warehouse.read("fact_task_snapshot")
        .groupBy("project_id", SNAPSHOT_DATE)
        .agg(
            F.sum("estimated_hours").alias("estimated"),
            total("actual_hours_logged").alias("logged"),
        )
    )
    return join_rollups(warehouse.read("fact_project_snapshot"), task_totals_df).select(
        "project_id",
        SNAPSHOT_DATE,
        (~col(SNAPSHOT_DATE).isin(run_dates)).alias("backfilled"),
        *(
            "budget_amount",
            "actual_hours",
            "total_actual_cost",
            "total_tasks",
            "total_documents",
        ),
        zero_if_null("estimated").alias("estimated_hours"),
        zero_if_null("logged").alias("task_hours"),
    )
