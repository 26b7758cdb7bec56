"""Transformations that build the task and project marts.

Facts are aggregated to the mart's grain before being joined to dimensions, which prevents join fan-out and
reduces each skewed task or project key to one row. A rollup's ``grain`` may use the surrogate or natural key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, when

from tallyhouse.functions.keys import surrogate_key
from tallyhouse.functions.numbers import (
    zero_if_null,
    percent,
    ratio,
    round_half_up,
    total,
)
from tallyhouse.operators.dedup import SINCE, UNTIL, group_to_latest
from tallyhouse.operators.joins import join_rollups, join_lookup
from tallyhouse.operators.spans import lookup_overlapping
from tallyhouse.plans.silver import BLOCKED, DONE

# A task is stalled if its logged hours exceed this share of the estimate while progress is below this percentage.
STALLED_EFFORT_SHARE = 0.6
STALLED_PROGRESS_PCT = 30

TASK_MART_COLUMNS = (
    "task_key",
    "task_id",
    "task_name",
    "project_id",
    "project_name",
    "assignee_name",
    "assignee_department",
    "priority",
    "task_status",
    "estimated_hours",
    "actual_hours_logged",
    "latest_progress_pct",
    "hour_variance",
    "hours_per_progress_pct",
    "execution_health",
)
PROJECT_MART_COLUMNS = (
    "project_key",
    "project_id",
    "project_name",
    "status",
    "budget_hours",
    "actual_hours",
    "hours_variance",
    "hours_burn_rate_pct",
    "budget_amount",
    "labor_cost",
    "non_labor_cost",
    "total_actual_cost",
    "financial_variance",
    "cost_burn_rate_pct",
    "total_tasks",
    "completed_tasks",
    "task_completion_pct",
    "total_documents",
    "total_storage_mb",
    "avg_task_progress_pct",
    "blocked_tasks",
)


def aggregate_task_progress(
    entries: DataFrame, grain: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate logged hours and progress per task. ``latest_progress_pct`` is the maximum ever reported."""
    return entries.groupBy(*grain).agg(
        total("hours_worked", 1).alias("actual_hours_logged"),
        F.max("progress_pct").alias("latest_progress_pct"),
        *extra_aggs,
    )


def aggregate_project_labor(timesheet: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Sum hours worked and labor cost per project."""
    return timesheet.groupBy(*grain).agg(
        total("hours_worked", 2).alias("actual_hours"),
        total("labor_cost", 2).alias("labor_cost"),
    )


def aggregate_project_expenses(expenses: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Sum invoiced amounts per project."""
    return expenses.groupBy(*grain).agg(
        total("expense_amount", 2).alias("non_labor_cost")
    )


def aggregate_project_documents(
    documents: DataFrame, grain: Sequence[str]
) -> DataFrame:
    """Count documents and sum their file sizes per project."""
    return documents.groupBy(*grain).agg(
        count("*").alias("total_documents"),
        total("file_size_mb", 2).alias("total_storage_mb"),
    )


def aggregate_project_tasks(task_mart: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Count tasks by status and sum their progress per project. Tasks with no time entries count as 0%."""
    return task_mart.groupBy(*grain).agg(
        count("*").alias("total_tasks"),
        count_if(col("task_status") == DONE).alias("completed_tasks"),
        count_if(col("task_status") == BLOCKED).alias("blocked_tasks"),
        total("latest_progress_pct").alias("summed_progress_pct"),
    )


def execution_health(
    status: Column, actual_hours: Column, estimated_hours: Column, progress_pct: Column
) -> Column:
    """Classify a task's execution health using the first matching condition."""
    is_stalled = (progress_pct < STALLED_PROGRESS_PCT) & (
        actual_hours > estimated_hours * STALLED_EFFORT_SHARE
    )
    return (
        when(status == DONE, "Completed")
        .when(status == BLOCKED, "Blocked / Impeded")
        .when(actual_hours > estimated_hours, "Effort Overrun")
        .when(is_stalled, "Stalled Progress")
        .otherwise("On Track")
    )


def is_finished() -> Column:
    """Return a predicate matching completed tasks with logged hours, whose actual effort is therefore known."""
    return (col("task_status") == DONE) & (col("actual_hours_logged") > 0)


def build_task_overview(
    tasks: DataFrame,
    projects: DataFrame,
    users: DataFrame,
    progress: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build ``agg_task_overview``, comparing actual and estimated hours per task. Variance is positive on overrun.

    Args:
        progress: The output of :func:`aggregate_task_progress`.
    """
    project_names = projects.select(
        "project_id", col("project_id").alias("_known_project"), "project_name", *by
    )
    assignees = _select_assignees(users, by)
    if by:
        # Leaves the data unchanged but proves the join keys are unique, so Spark can skip the users scan
        # when no assignee columns are selected.
        assignees = group_to_latest(assignees, ["assigned_user_id", *by], [])
    joined = join_lookup(
        join_rollups(tasks, progress), project_names, ["project_id", *by]
    )
    joined = join_lookup(joined, assignees, ["assigned_user_id", *by])
    return joined.withColumns(_task_metrics()).select(*TASK_MART_COLUMNS, *by)


def build_task_overview_spans(
    tasks: DataFrame, projects: DataFrame, users: DataFrame, progress: DataFrame
) -> DataFrame:
    """Build the task overview from inputs with validity intervals.

    Like :func:`build_task_overview`, but a task gets a new row only when one of its inputs changes.

    Args:
        projects: Intervals covering all dates. Those before a project's first extract are not flagged ``_known``.
    """
    span_columns = (SINCE, UNTIL)
    known_project = when(col("_known"), col("project_id")).alias("_known_project")
    joined = lookup_overlapping(
        tasks, _select_assignees(users, span_columns), ["assigned_user_id"]
    )
    joined = lookup_overlapping(
        joined,
        projects.select("project_id", known_project, "project_name", *span_columns),
        ["project_id"],
    )
    joined = lookup_overlapping(joined, progress, ["task_id"]).withColumn(
        "task_key", surrogate_key(col("task_id"))
    )
    return joined.withColumns(_task_metrics()).select(*TASK_MART_COLUMNS, *span_columns)


def _select_assignees(users: DataFrame, extra_columns: Sequence[str]) -> DataFrame:
    return users.select(
        col("user_id").alias("assigned_user_id"),
        col("full_name").alias("assignee_name"),
        col("department").alias("assignee_department"),
        *extra_columns,
    )


@cache
def _task_metrics() -> dict[str, Column]:
    hours = zero_if_null("actual_hours_logged")
    progress_pct = zero_if_null("latest_progress_pct")
    estimate = col("estimated_hours")
    return {
        "project_id": col("_known_project"),
        "task_status": col("status"),
        "actual_hours_logged": hours,
        "latest_progress_pct": progress_pct,
        "hour_variance": round_half_up(hours - estimate, 1),
        "hours_per_progress_pct": round_half_up(
            coalesce(ratio(hours, progress_pct), hours), 2
        ),
        "execution_health": execution_health(
            col("status"), hours, estimate, progress_pct
        ),
    }


def build_project_overview(
    projects: DataFrame,
    timesheet: DataFrame,
    expenses: DataFrame,
    documents: DataFrame,
    task_mart: DataFrame,
    key: str = "project_key",
    by: Sequence[str] = (),
) -> DataFrame:
    """Build ``agg_project_overview``, comparing actuals to budget per project. Variances are negative on overrun.

    Burn rates are null when the budget is zero, and task completion is null when a project has no tasks.

    Args:
        key: The project join key in the three fact tables.
    """
    rollups = [
        aggregate_project_labor(timesheet, [key, *by]),
        aggregate_project_expenses(expenses, [key, *by]),
        aggregate_project_documents(documents, [key, *by]),
        aggregate_project_tasks(task_mart, ["project_id", *by]),
    ]
    totals = {
        name: zero_if_null(name)
        for rollup in rollups
        for name in rollup.columns
        if name not in projects.columns
    }
    joined = join_rollups(projects, *rollups).withColumns(totals)
    return joined.withColumns(_project_metrics()).select(*PROJECT_MART_COLUMNS, *by)


@cache
def cost_figures() -> dict[str, Column]:
    """Return the project cost metrics derived from ``labor_cost``, ``non_labor_cost`` and ``budget_amount``."""
    total_cost = col("labor_cost") + col("non_labor_cost")
    return {
        "total_actual_cost": round_half_up(total_cost, 2),
        "financial_variance": round_half_up(col("budget_amount") - total_cost, 2),
        "cost_burn_rate_pct": round_half_up(percent(total_cost, "budget_amount"), 1),
    }


@cache
def _project_metrics() -> dict[str, Column]:
    return {
        **cost_figures(),
        "hours_variance": round_half_up(col("budget_hours") - col("actual_hours"), 2),
        "hours_burn_rate_pct": round_half_up(
            percent("actual_hours", "budget_hours"), 1
        ),
        "task_completion_pct": round_half_up(
            percent("completed_tasks", "total_tasks"), 1
        ),
        "avg_task_progress_pct": zero_if_null(
            round_half_up(ratio("summed_progress_pct", "total_tasks"), 1)
        ),
    }
