"""Delivery reports: effort, scope, flow and progress.

Window functions run over pre-aggregated days, weeks or snapshots of a single task or project.
Partition size is therefore bounded by the date range, regardless of the number of time entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    max_by,
    posexplode,
    regexp_extract,
    row_number,
    sort_array,
    struct,
    unix_date,
    when,
)

from tallyhouse.functions.dates import month_start, week_start
from tallyhouse.functions.keys import is_known_key
from tallyhouse.functions.numbers import (
    MILLION,
    to_millionths,
    zero_if_null,
    percent,
    total,
)
from tallyhouse.operators.dedup import latest_per_key
from tallyhouse.operators.joins import join_rollups, join_lookup
from tallyhouse.plans import marts
from tallyhouse.plans.silver import BLOCKED, DONE, IN_PROGRESS, TO_DO
from tallyhouse.reports.common import (
    is_in_progress,
    approx_quantiles,
    with_snapshot_calendar,
)
from tallyhouse.tables import SNAPSHOT_DATE, Source, open_tables

_ENTRY_NUMBER_PATTERN = r"\ALOG-(\d{1,18})\z"
_VELOCITY_WEEKS = 4
# Earned work is fixed-point, in millionths of a percent of an hour, using a type wide enough to avoid overflow.
_EARNED_PER_HOUR = 100_000_000
_WIDE = "decimal(20,0)"
# 2^14 HLL registers give a standard error of 0.8%. Small sets stay in the sketch's sparse mode and are nearly exact.
_SKETCH_BITS = 14


def task_effort(spark: SparkSession, source: Source) -> DataFrame:
    """Return hours, labor cost, maximum progress and entry count for each known task with time entries."""
    entries = open_tables(spark, source)["fact_timesheet"].filter(
        is_known_key("task_key")
    )
    effort = marts.aggregate_task_progress(
        entries,
        ["task_key"],
        total("labor_cost", 2).alias("total_labor_cost"),
        count("*").alias("total_work_sessions"),
    )
    return effort.select(
        "task_key",
        "actual_hours_logged",
        "total_labor_cost",
        "latest_progress_pct",
        "total_work_sessions",
    )


def recent_task_entries(
    spark: SparkSession, source: Source, tasks: int = 5
) -> DataFrame:
    """Return the latest entry for each of the ``tasks`` most recently logged tasks, ranked by entry ID number."""
    columns = (
        "entry_id",
        "project_id",
        "task_id",
        "user_id",
        "work_date",
        "hours_worked",
        "progress_pct",
    )
    entry_number = regexp_extract("entry_id", _ENTRY_NUMBER_PATTERN, 1).try_cast(
        "bigint"
    )
    entries = open_tables(spark, source)["silver_timetracking"].select(
        entry_number.alias("number"), *columns
    )
    latest_entries = latest_per_key(
        entries.filter(col("number").isNotNull()), ["task_id"], ["number", "entry_id"]
    )
    top_entries = latest_entries.orderBy(desc("number"), desc("entry_id")).limit(tasks)
    ranked = top_entries.agg(
        sort_array(collect_list(struct("number", *columns)), asc=False).alias("entries")
    )
    return ranked.select(posexplode("entries")).select(
        (col("pos") + 1).alias("recency_rank"), *(f"col.{name}" for name in columns)
    )


def scope_change_breakdown(spark: SparkSession, source: Source) -> DataFrame:
    """Break down each project's estimate change between snapshots into added, removed, raised and lowered hours.

    A task that moves between projects counts as removed from one and added to the other.
    """
    snapshots = with_snapshot_calendar(open_tables(spark, source)["fact_task_snapshot"])
    # Each row supplies the current value on its own snapshot date and the previous value on the next one.
    comparison_dates = array(
        when(col("previous_date").isNotNull(), col(SNAPSHOT_DATE)), col("next_date")
    )
    is_current = col("day") == col(SNAPSHOT_DATE)
    estimate = col("estimated_hours")
    estimate_pairs = (
        snapshots.withColumn("day", explode(comparison_dates))
        .filter(col("project_id").isNotNull() & col("day").isNotNull())
        .groupBy("project_id", "task_id", "day")
        .agg(
            F.max(when(~is_current, estimate)).alias("then"),
            F.max(when(is_current, estimate)).alias("now"),
        )
    )
    previous, current = col("then"), col("now")
    measures = {
        "previous_estimate": previous,
        "current_estimate": current,
        "added_hours": when(previous.isNull(), current),
        "removed_hours": when(current.isNull(), previous),
        "raised_hours": when(current > previous, current - previous),
        "lowered_hours": when(current < previous, previous - current),
    }
    growth = percent(
        col("current_estimate") - col("previous_estimate"), "previous_estimate"
    )
    return (
        estimate_pairs.groupBy("project_id", col("day").alias(SNAPSHOT_DATE))
        .agg(
            *(
                zero_if_null(F.sum(hours)).alias(name)
                for name, hours in measures.items()
            )
        )
        .withColumn("growth_pct", growth)
    )


def task_health_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the task count and hours added for each health transition between consecutive snapshots."""
    snapshots = with_snapshot_calendar(open_tables(spark, source)["fact_task_snapshot"])
    task_window = Window.partitionBy("task_id").orderBy(SNAPSHOT_DATE)

    def get_previous(column: str) -> Column:
        return when(
            lag(SNAPSHOT_DATE).over(task_window) == col("previous_date"),
            lag(column).over(task_window),
        )

    transitions = snapshots.select(
        SNAPSHOT_DATE,
        "previous_date",
        coalesce(get_previous("execution_health"), lit("New")).alias("from_health"),
        col("execution_health").alias("to_health"),
        (
            col("actual_hours_logged")
            - zero_if_null(get_previous("actual_hours_logged"))
        ).alias("gain"),
    )
    return (
        transitions.filter(col("previous_date").isNotNull())
        .groupBy(SNAPSHOT_DATE, "from_health", "to_health")
        .agg(count("*").alias("tasks"), total("gain").alias("hours_added"))
    )


def cumulative_flow(spark: SparkSession, source: Source) -> DataFrame:
    """Count tasks by status per project and snapshot, with open estimated hours and the change in done tasks."""
    status = col("task_status")
    status_by_column = {
        "to_do": TO_DO,
        "in_progress": IN_PROGRESS,
        "blocked": BLOCKED,
        "done": DONE,
    }
    status_counts = (
        open_tables(spark, source)["fact_task_snapshot"]
        .filter(col("project_id").isNotNull())
        .groupBy("project_id", SNAPSHOT_DATE)
        .agg(
            *(
                count_if(status == value).alias(name)
                for name, value in status_by_column.items()
            ),
            zero_if_null(F.sum(when(status != DONE, col("estimated_hours")))).alias(
                "open_estimated_hours"
            ),
        )
    )
    previous_done = lag("done").over(
        Window.partitionBy("project_id").orderBy(SNAPSHOT_DATE)
    )
    return status_counts.withColumn("done_change", col("done") - previous_done)


def project_burndown_velocity(spark: SparkSession, source: Source) -> DataFrame:
    """Return worked, earned and remaining hours per project for each week with time entries.

    A task's earned hours are its estimate times its maximum progress to date. Entries roll up to their task's project.
    """
    tables = open_tables(spark, source)
    tasks = tables["dim_task"].select("task_id", "project_id", "estimated_hours")
    task_weeks = (
        tables["silver_timetracking"]
        .groupBy("task_id", week_start("work_date").alias("work_week"))
        .agg(
            total("hours_worked").alias("hours"),
            to_millionths(F.max("progress_pct")).cast("bigint").alias("progress"),
        )
        .join(tasks, "task_id")
    )
    prior_weeks_window = (
        Window.partitionBy("task_id")
        .orderBy("work_week")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    progress_gain = greatest(
        col("progress") - zero_if_null(F.max("progress").over(prior_weeks_window)),
        lit(0),
    )
    project_weeks = (
        task_weeks.withColumn(
            "earned", (progress_gain * col("estimated_hours")).cast(_WIDE)
        )
        .groupBy("project_id", "work_week")
        .agg(total("hours").alias("hours_worked"), F.sum("earned").alias("gained"))
    )
    scope = (
        tasks.groupBy("project_id")
        .agg((F.sum("estimated_hours").cast(_WIDE) * _EARNED_PER_HOUR).alias("scope"))
        .join(tables["dim_project"], "project_id", "left_semi")
    )
    running_window = Window.partitionBy("project_id").orderBy(unix_date("work_week"))
    rolling_window = running_window.rangeBetween(-7 * (_VELOCITY_WEEKS - 1), 0)

    def to_hours(earned: Column) -> Column:
        return earned.cast("double") / _EARNED_PER_HOUR

    return project_weeks.join(scope, "project_id").select(
        "project_id",
        "work_week",
        "hours_worked",
        to_hours(col("gained")).alias("velocity_hours"),
        to_hours(col("scope") - F.sum("gained").over(running_window)).alias(
            "remaining_hours"
        ),
        (to_hours(F.sum("gained").over(rolling_window)) / _VELOCITY_WEEKS).alias(
            "avg_velocity_4w"
        ),
    )


def project_cycle_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and cycle times of done tasks, by known project and month of last work.

    Cycle time runs from a task's first work date to its last. ``flow_efficiency_pct`` is the percentage of those
    days with logged work; the rest is wait time.
    """
    tables = open_tables(spark, source)
    first_date = F.min("work_date")
    last_date = F.max("work_date")
    cycles = (
        tables["silver_timetracking"]
        .groupBy("task_id")
        .agg(
            month_start(last_date).alias("finish_month"),
            (datediff(last_date, first_date) + 1).alias("cycle_days"),
            count_distinct("work_date").alias("active_days"),
        )
    )
    return (
        cycles.join(tables["dim_task"].filter(col("status") == DONE), "task_id")
        .groupBy("project_id", "finish_month")
        .agg(
            count("*").alias("finished_tasks"),
            avg("cycle_days").alias("avg_cycle_days"),
            F.max("cycle_days").alias("longest_cycle_days"),
            percent(F.sum("active_days"), F.sum("cycle_days")).alias(
                "flow_efficiency_pct"
            ),
        )
        .join(tables["dim_project"], "project_id", "left_semi")
    )


def stale_task_streaks(spark: SparkSession, source: Source) -> DataFrame:
    """Return how long each in-progress task's hours have been unchanged, for streaks of at least two snapshots.

    Unlike the ``stale_tasks`` dashboard dataset, this scans the full history and ignores renames and reassignments.
    """
    snapshots = with_snapshot_calendar(
        open_tables(spark, source)["fact_task_snapshot"]
    ).filter(is_in_progress())
    newest_first = Window.partitionBy("task_id").orderBy(desc(SNAPSHOT_DATE))
    hours = col("actual_hours_logged")
    running_window = newest_first.rowsBetween(Window.unboundedPreceding, 0)
    is_unchanged = F.min(hours).over(running_window) == F.max(hours).over(
        running_window
    )
    is_consecutive = row_number().over(newest_first) == col("later_dates") + 1
    return (
        snapshots.withColumn("in_streak", is_unchanged & is_consecutive)
        .filter("in_streak")
        .groupBy("task_id")
        .agg(
            max_by("task_status", SNAPSHOT_DATE).alias("current_status"),
            F.max(hours).alias("stalled_hours"),
            F.min(SNAPSHOT_DATE).alias("unchanged_since"),
            count("*").alias("snapshots"),
            datediff(F.max(SNAPSHOT_DATE), F.min(SNAPSHOT_DATE)).alias("days_stalled"),
        )
        .filter(col("snapshots") > 1)
    )


def task_progress_regressions(spark: SparkSession, source: Source) -> DataFrame:
    """Return each task's latest and peak progress, regression count and largest drop.

    Progress is assumed to increase within a day, so a regression is a day whose minimum is below the previous
    reported day's maximum.
    """
    daily_progress = (
        open_tables(spark, source)["silver_timetracking"]
        .filter(col("progress_pct") > 0)
        .groupBy("task_id", "work_date")
        .agg(
            F.min("progress_pct").alias("opening"),
            F.max("progress_pct").alias("closing"),
        )
    )
    previous_max = lag("closing").over(
        Window.partitionBy("task_id").orderBy("work_date")
    )
    return (
        daily_progress.withColumn(
            "fall",
            when(
                col("opening") < previous_max,
                to_millionths(previous_max) - to_millionths("opening"),
            ),
        )
        .groupBy("task_id")
        .agg(
            F.max("work_date").alias("last_report_date"),
            max_by("closing", "work_date").alias("current_progress_pct"),
            F.max("closing").alias("peak_progress_pct"),
            count("fall").alias("regressions"),
            zero_if_null(F.max("fall") / MILLION).alias("largest_drop"),
        )
    )


def project_task_hours_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the hours booked on each project with the hours booked on its tasks.

    Task hours equal booked hours, minus hours on unknown tasks and other projects' tasks, plus hours on the
    project's own tasks that were booked elsewhere.
    """
    tables = open_tables(spark, source)
    bookings = (
        tables["silver_timetracking"]
        .groupBy("project_id", "task_id")
        .agg(total("hours_worked").alias("hours"))
    )
    task_projects = tables["dim_task"].select(
        "task_id", col("project_id").alias("owner")
    )
    booked_project = col("project_id")
    task_project = col("owner")
    # Explode each project-task pair into two rows: one for the booked project and one for the task's project.
    exploded = join_lookup(bookings, task_projects, "task_id").select(
        "hours",
        task_project.isNull().alias("unknown_task"),
        (~task_project.eqNullSafe(booked_project)).alias("apart"),
        posexplode(array(booked_project, task_project)).alias("side", "project_id"),
    )
    is_booked_side = col("side") == 0
    is_mismatch = col("apart")
    is_unknown_task = col("unknown_task")
    conditions = {
        "booked_hours": is_booked_side,
        "unknown_task_hours": is_booked_side & is_unknown_task,
        "foreign_task_hours": is_booked_side & is_mismatch & ~is_unknown_task,
        "booked_elsewhere_hours": ~is_booked_side & is_mismatch,
        "task_hours": ~is_booked_side,
    }
    breakdown = exploded.withColumns(
        {name: when(cond, col("hours")) for name, cond in conditions.items()}
    )
    totals = breakdown.groupBy("project_id").agg(
        *(total(name).alias(name) for name in conditions)
    )
    projects = tables["dim_project"].select("project_id")
    return join_rollups(projects, totals).withColumns(
        {name: zero_if_null(name) for name in conditions}
    )


def approx_project_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct users and tasks per known project and month. Rows with a null month hold overall counts.

    Overall counts merge the monthly HyperLogLog sketches, so the entries are scanned only once.
    """
    tables = open_tables(spark, source)
    sketch_cols = {"approx_users": "user_id", "approx_tasks": "task_id"}
    monthly_sketches = (
        tables["silver_timetracking"]
        .groupBy("project_id", month_start("work_date").alias("work_month"))
        .agg(
            count("*").alias("rows"),
            *(hll_sketch_agg(c, _SKETCH_BITS).alias(c) for c in sketch_cols.values()),
        )
        .join(tables["dim_project"], "project_id", "left_semi")
    )
    project = col("project_id")
    month = col("work_month")
    return monthly_sketches.groupingSets(
        [[project, month], [project]], project, month
    ).agg(
        F.sum("rows").alias("entries"),
        *(
            hll_sketch_estimate(hll_union_agg(column)).alias(name)
            for name, column in sketch_cols.items()
        ),
    )


def approx_estimate_accuracy(spark: SparkSession, source: Source) -> DataFrame:
    """Return approximate quantiles of actual/estimated hours for finished tasks by assignee department and priority."""
    effort_ratio = col("actual_hours_logged") / col("estimated_hours")
    return (
        open_tables(spark, source)["agg_task_overview"]
        .filter(marts.is_finished())
        .groupBy("assignee_department", "priority")
        .agg(
            count("*").alias("tasks"),
            *approx_quantiles(effort_ratio, (10, 50, 90), "p{}_ratio"),
        )
    )
