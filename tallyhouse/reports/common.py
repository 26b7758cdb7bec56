"""Shared helpers for building reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    percentile_approx,
    posexplode,
    size,
    sort_array,
)

from tallyhouse.functions.keys import is_known_key
from tallyhouse.functions.numbers import SplitSum
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.silver import BLOCKED, IN_PROGRESS
from tallyhouse.tables import SNAPSHOT_DATE, Tables


def filter_to_calendar(facts: DataFrame, tables: Tables) -> DataFrame:
    """Filter facts to dates in the reporting calendar and add ``calendar_date``."""
    # Safe to broadcast: the date dimension has one row per day regardless of data volume.
    return facts.join(
        broadcast(tables["dim_date"].select("date_key", "calendar_date")), "date_key"
    )


def build_spend_ledger(tables: Tables) -> DataFrame:
    """Union time entries (``labor_cost``) and invoices (``expense_amount``) into one ledger to join to projects."""
    labor = tables.fact_to_join("fact_timesheet").select(
        "project_key", "date_key", "labor_cost"
    )
    invoices = tables.fact_to_join("fact_expenses").select(
        "project_key", "date_key", "expense_amount"
    )
    return union_all([labor, invoices]).filter(is_known_key("project_key"))


def aggregate_daily_spend(tables: Tables) -> DataFrame:
    """Aggregate :func:`build_spend_ledger` by project and day into the :class:`SplitSum` columns for ``spent``.

    Dates outside the reporting calendar are included; undated invoices are excluded.
    """
    return (
        build_spend_ledger(tables)
        .filter(col("date_key").isNotNull())
        .withColumn("spent", coalesce("labor_cost", "expense_amount"))
        .groupBy("project_key", "date_key")
        .agg(*SplitSum.of("spent").columns("spent"))
    )


def is_in_progress() -> Column:
    """Return a predicate matching task mart rows that are in progress or blocked."""
    return col("task_status").isin(IN_PROGRESS, BLOCKED)


def with_snapshot_calendar(snapshots: DataFrame) -> DataFrame:
    """Add ``previous_date``, ``next_date`` and a ``later_dates`` count, based on all snapshot dates in the table."""
    dates = (
        snapshots.select(SNAPSHOT_DATE)
        .distinct()
        .agg(sort_array(collect_list(SNAPSHOT_DATE)).alias("dates"))
    )
    calendar = dates.select(
        "dates", posexplode("dates").alias("position", SNAPSHOT_DATE)
    ).select(
        SNAPSHOT_DATE,
        get("dates", col("position") - 1).alias("previous_date"),
        get("dates", col("position") + 1).alias("next_date"),
        (size("dates") - col("position") - 1).alias("later_dates"),
    )
    # Safe to broadcast: the calendar has at most one row per day regardless of data volume.
    return snapshots.join(broadcast(calendar), SNAPSHOT_DATE)


def approx_quantiles(
    column: Column | str, percentiles: Sequence[int], alias_template: str
) -> list[Column]:
    """Return approximate percentile aggregates from a single mergeable sketch, with at most 0.1% rank error."""
    quantiles = percentile_approx(
        column, [percentile / 100 for percentile in percentiles], accuracy=1000
    )
    return [
        quantiles[index].alias(alias_template.format(percentile))
        for index, percentile in enumerate(percentiles)
    ]
