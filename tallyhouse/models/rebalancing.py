"""Task reassignment proposals that balance the remaining workload within each department.

A greedy scheduler would assign tasks sequentially in a single process. Instead, this module computes two running
totals of hours per department: one over surplus tasks and one over spare capacity. Each task is assigned to the
colleague whose capacity interval contains the midpoint of the task's interval. Using running totals lets every
department be planned in parallel, regardless of size.

Offloading never takes anyone below the department mean, and no recipient exceeds it by more than one task plus one
slot. A reassignment is rejected if it would leave the recipient with more hours than the original owner had.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    datediff,
    explode,
    floor,
    lit,
    sequence,
    when,
    xxhash64,
)

from tallyhouse.functions.numbers import to_exact_decimal, zero_if_null, round_decimal
from tallyhouse.operators.dedup import latest_per_key
from tallyhouse.operators.joins import join_rollups, join_lookup
from tallyhouse.operators.ordered import with_range_blocks, with_running_totals
from tallyhouse.plans.marts import aggregate_task_progress
from tallyhouse.plans.silver import BLOCKED, DONE, TO_DO
from tallyhouse.storage.scratch import materialize
from tallyhouse.tables import Source, Tables, open_tables

OVERLOADED = "assignee overloaded"
UNSTAFFED = "no active assignee"
# Reasons why a task without an active assignee cannot be reassigned.
NO_WORK_LEFT, NO_DEPARTMENT, NO_COLLEAGUE = (
    f"{UNSTAFFED}, and {cause}"
    for cause in ("no work left", "no department", "no colleague to take it")
)
# Running totals are bucketed into this many slots per mean workload, which turns a range join into an equi-join.
SLOTS_PER_MEAN_LOAD = 64


def get_open_tasks(tables: Tables) -> DataFrame:
    """Return unfinished tasks with ``remaining`` hours, ``due_date``, ``department`` and active ``owner``, if any.

    A task belongs to its assignee's department. If the assignee is unknown, it falls back to the department with
    the most tasks in its project. A task with no hours left is included only if it has no owner to close it.
    """
    assignees = tables["dim_user"].select(
        col("user_id").alias("assigned_user_id"), "department", "is_active"
    )
    tasks = join_lookup(
        tables["dim_task"].filter(col("status") != DONE), assignees, "assigned_user_id"
    )
    primary_departments = _get_primary_departments(tables["dim_task"], assignees)
    projects = join_rollups(
        tables["dim_project"].select("project_id", "due_date"), primary_departments
    )
    progress = aggregate_task_progress(tables["silver_timetracking"], ["task_id"])
    remaining_hours = to_exact_decimal(
        col("estimated_hours") * (1 - zero_if_null("latest_progress_pct") / 100)
    )
    is_active = col("is_active")
    return (
        join_lookup(join_rollups(tasks, progress), projects, "project_id")
        .select(
            *("task_id", "project_id", "due_date", "status", "assigned_user_id"),
            when(is_active, col("department"))
            .otherwise(coalesce("department", "lead"))
            .alias("department"),
            when(is_active, col("assigned_user_id")).alias("owner"),
            remaining_hours.alias("remaining"),
        )
        .filter((col("remaining") > 0) | col("owner").isNull())
    )


def propose_reassignments(
    tasks: DataFrame, users: DataFrame, today: date, weekly_hours: float = 40
) -> DataFrame:
    """Return one row per task to reassign, with both users' hours and the task's on-time status before and after.

    Every task without an active owner is included. If it has no recipient, ``to_user_id`` is null and ``reason``
    says why. A task is on time if its owner, working ``weekly_hours`` in due date order, can finish everything due
    by its due date. The status is null without a due date, and otherwise false without an active owner.

    Args:
        tasks: Output of :func:`get_open_tasks`.
        users: ``user_id`` and ``department`` of all active users. Users without a department are not rebalanced.
    """
    tasks = materialize(_with_on_time(tasks, today, weekly_hours))
    workloads = materialize(_get_staff_workloads(tasks, users))
    unstaffed = tasks.filter(
        "owner IS NULL AND remaining > 0 AND department IS NOT NULL"
    )
    candidates = unstaffed.unionByName(
        _select_tasks_to_offload(tasks, workloads, today)
    ).select("task_id", "department", "remaining", "owner")
    recipients = _drop_overloading_reassignments(
        materialize(_assign_recipients(candidates, workloads)), workloads
    )

    reason = (
        when(col("old_owner").isNotNull(), when(col("taker").isNotNull(), OVERLOADED))
        .when(col("taker").isNotNull(), UNSTAFFED)
        .when(col("remaining") == 0, NO_WORK_LEFT)
        .when(col("department").isNull(), NO_DEPARTMENT)
        .otherwise(NO_COLLEAGUE)
    )
    planned_tasks = materialize(
        tasks.join(recipients, "task_id", "left")
        .withColumnsRenamed({"owner": "old_owner", "on_time": "on_time_before"})
        .withColumns({"owner": coalesce("taker", "old_owner"), "reason": reason})
    )
    loads = join_rollups(
        workloads.select("owner", "load"),
        _sum_workload_by_owner(planned_tasks, "new_load"),
    )
    reassignments = _with_on_time(planned_tasks, today, weekly_hours).filter(
        col("reason").isNotNull()
    )
    for prefix, owner_col in (("from", "old_owner"), ("to", "owner")):
        hours = loads.select(
            col("owner").alias(owner_col),
            round_decimal("load", 2).alias(f"{prefix}_hours_before"),
            round_decimal(zero_if_null("new_load"), 2).alias(f"{prefix}_hours_after"),
        )
        reassignments = join_lookup(reassignments, hours, owner_col)
    return reassignments.select(
        *("task_id", "project_id", "due_date", "department", "reason"),
        col("remaining").cast("double").alias("remaining_hours"),
        col("assigned_user_id").alias("from_user_id"),
        col("taker").alias("to_user_id"),
        *(
            "from_hours_before",
            "from_hours_after",
            "to_hours_before",
            "to_hours_after",
            "on_time_before",
        ),
        col("on_time").alias("on_time_after"),
    )


def workload_rebalancing(spark: SparkSession, source: Source) -> DataFrame:
    """Propose reassignments for overloaded users and unstaffed tasks, prioritizing tasks at risk of being late."""
    tables = open_tables(spark, source)
    active_users = (
        tables["dim_user"].filter("is_active").select("user_id", "department")
    )
    return propose_reassignments(
        materialize(get_open_tasks(tables)), active_users, tables.settings.today
    )


def _get_primary_departments(tasks: DataFrame, assignees: DataFrame) -> DataFrame:
    assignments = join_lookup(
        tasks.groupBy("project_id", "assigned_user_id").count(),
        assignees,
        "assigned_user_id",
    )
    by_department = assignments.dropna(subset="department").groupBy(
        "project_id", col("department").alias("lead")
    )
    return latest_per_key(
        by_department.agg(F.sum("count").alias("tasks")), ["project_id"], ["tasks"]
    ).drop("tasks")


def _sum_workload_by_owner(tasks: DataFrame, output_col: str) -> DataFrame:
    return tasks.groupBy("owner").agg(F.sum("remaining").alias(output_col))


def _with_on_time(tasks: DataFrame, today: date, weekly_hours: float) -> DataFrame:
    join_keys = ["owner", "due_date"]
    # Each owner has one row per due date, so window partition size is bounded by the number of dates.
    cumulative_hours = F.sum("due").over(
        Window.partitionBy("owner").orderBy("due_date")
    )
    capacity = datediff("due_date", lit(today)) * weekly_hours / 7
    feasibility = (
        tasks.dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(F.sum("remaining").alias("due"))
        .select(*join_keys, (cumulative_hours <= capacity).alias("fits"))
    )
    on_time = when(col("due_date").isNotNull(), coalesce("fits", lit(False)))
    return (
        join_lookup(tasks, feasibility, join_keys)
        .withColumn("on_time", on_time)
        .drop("fits")
    )


def _get_staff_workloads(tasks: DataFrame, users: DataFrame) -> DataFrame:
    """Return each active user's ``load`` and department ``mean``, for departments with remaining work."""
    users = users.withColumnRenamed("user_id", "owner")
    department_means = (
        tasks.groupBy("department")
        .agg(F.sum("remaining").alias("hours"))
        .join(users.groupBy("department").count(), "department")
        .select(
            "department", (col("hours").cast("double") / col("count")).alias("mean")
        )
        .filter("mean > 0")
    )
    workloads = join_rollups(users, _sum_workload_by_owner(tasks, "load")).withColumn(
        "load", zero_if_null("load")
    )
    return join_lookup(workloads, department_means, "department", "inner")


def _select_tasks_to_offload(
    tasks: DataFrame, workloads: DataFrame, today: date
) -> DataFrame:
    """Select tasks to offload from overloaded users: at-risk tasks not yet due first, then unstarted tasks."""
    overloaded = workloads.select(
        "owner", (col("load") - col("mean")).alias("excess")
    ).filter("excess > 0")
    eligible = join_lookup(
        tasks.filter(col("status") != BLOCKED), overloaded, "owner", "inner"
    ).filter("remaining <= excess")
    is_at_risk = ~col("on_time") & (col("due_date") > lit(today))
    order_by = [
        is_at_risk.desc_nulls_last(),
        (col("status") == TO_DO).desc(),
        asc_nulls_last("due_date"),
        "task_id",
    ]
    prioritized = with_running_totals(
        with_range_blocks(eligible, ["owner"], order_by),
        ["owner"],
        order_by,
        {"given_up": col("remaining")},
    )
    return prioritized.filter("given_up <= excess").select(*tasks.columns)


def _assign_recipients(candidates: DataFrame, workloads: DataFrame) -> DataFrame:
    """Match tasks to recipients (``taker``), least-loaded users first. Hash ordering mixes urgent and later tasks."""
    group_cols = ["department"]

    def with_interval_end(df: DataFrame, order_by: list, hours_col: str) -> DataFrame:
        return with_running_totals(
            with_range_blocks(df, group_cols, order_by),
            group_cols,
            order_by,
            {"end": col(hours_col)},
        )

    slot_size = col("mean") / SLOTS_PER_MEAN_LOAD
    spare_capacity = workloads.withColumn(
        "spare", to_exact_decimal(col("mean") - col("load"))
    ).filter("spare > 0")
    first_slot = ceil((col("end") - col("spare")) / slot_size)
    last_slot = ceil(col("end") / slot_size) - 1
    capacity_slots = (
        with_interval_end(spare_capacity, ["load", "owner"], "spare")
        .filter(first_slot <= last_slot)
        .select(
            *group_cols,
            col("owner").alias("taker"),
            explode(sequence(first_slot, last_slot)).alias("slot"),
        )
    )
    tasks = with_interval_end(candidates, [xxhash64("task_id"), "task_id"], "remaining")
    midpoint = col("end") - col("remaining") / 2
    department_means = workloads.select(*group_cols, "mean").distinct()
    task_slots = join_lookup(tasks, department_means, group_cols, "inner").withColumn(
        "slot", floor(midpoint / slot_size)
    )
    return join_lookup(
        task_slots, capacity_slots, [*group_cols, "slot"], "inner"
    ).select("task_id", "remaining", "owner", "taker")


def _drop_overloading_reassignments(
    reassignments: DataFrame, workloads: DataFrame
) -> DataFrame:
    """Drop reassignments that put the recipient above the owner's current load. This only lowers recipient loads."""
    current_loads = workloads.select("owner", "load")
    added_hours = reassignments.groupBy(col("taker").alias("owner")).agg(
        F.sum("remaining").alias("gain")
    )
    projected_loads = added_hours.join(current_loads, "owner").selectExpr(
        "owner AS taker", "load + gain AS end"
    )
    with_loads = join_lookup(
        join_lookup(reassignments, projected_loads, "taker"), current_loads, "owner"
    )
    return with_loads.filter(
        col("owner").isNull() | (col("end") <= col("load"))
    ).select("task_id", "taker")
