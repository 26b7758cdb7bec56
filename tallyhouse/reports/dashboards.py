"""The twelve datasets behind the controlling dashboard.

The dashboard displays names, so several datasets group by name and merge entities with the same name. Every sort
ends in a tie-breaker to avoid skew; otherwise all rows with a common value such as 0 hours would go to one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    desc,
    isnan,
    substring,
    when,
)

from tallyhouse.functions.dates import week_start
from tallyhouse.functions.keys import is_known_key
from tallyhouse.functions.numbers import (
    SplitSum,
    zero_if_null,
    ratio,
    round_half_up,
    total,
)
from tallyhouse.operators.dedup import latest_per_key
from tallyhouse.operators.joins import join_rollups, join_lookup, join_lookup_null_safe
from tallyhouse.operators.ordered import with_running_totals, with_percent_of_total
from tallyhouse.plans.marts import TASK_MART_COLUMNS
from tallyhouse.plans.silver import QUARANTINE_TABLE
from tallyhouse.reports.common import (
    filter_to_calendar,
    is_in_progress,
    build_spend_ledger,
)
from tallyhouse.tables import SNAPSHOT_DATE, Source, open_tables

# Maximum number of same-name projects whose weeks are sorted in one Spark task. Larger groups are split across tasks.
_MAX_NAME_MATCHES_PER_TASK = 1000


def project_kpi_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Return budget, cost, delivery and storage metrics for each project."""
    return open_tables(spark, source)["agg_project_overview"].select(
        *("project_id", "project_name", "status"),
        *("budget_hours", "actual_hours", "hours_variance", "hours_burn_rate_pct"),
        *("budget_amount", "labor_cost", "non_labor_cost", "total_actual_cost"),
        *("financial_variance", "cost_burn_rate_pct"),
        *(
            "total_tasks",
            "completed_tasks",
            "blocked_tasks",
            "task_completion_pct",
            "avg_task_progress_pct",
        ),
        *("total_documents", "total_storage_mb"),
    )


def project_task_execution(spark: SparkSession, source: Source) -> DataFrame:
    """Return each task with its project, assignee, effort and health, sorted by hours descending."""
    columns = [
        name
        for name in TASK_MART_COLUMNS
        if name not in ("task_key", "project_id", "project_name")
    ]
    return _sort_by_hours_desc(
        open_tables(spark, source)["agg_task_overview"].select("project_name", *columns)
    )


def project_expenses(spark: SparkSession, source: Source) -> DataFrame:
    """Return invoices and receipt links for known projects within the calendar range, newest first."""
    tables = open_tables(spark, source)
    invoices = filter_to_calendar(
        tables["fact_expenses"].filter(is_known_key("project_key")), tables
    )
    return (
        join_lookup(
            invoices,
            tables["dim_project"].select("project_key", "project_name"),
            "project_key",
            "inner",
        )
        .withColumnRenamed("calendar_date", "invoice_date")
        .select(
            "project_name",
            "expense_id",
            "category",
            "vendor_name",
            "invoice_date",
            "expense_amount",
            "raw_uri",
        )
        .orderBy(desc("invoice_date"), "expense_id")
    )


def project_storage(spark: SparkSession, source: Source) -> DataFrame:
    """Return file count and storage in MB per project name and file type, largest first."""
    tables = open_tables(spark, source)
    storage_by_key = (
        tables["fact_project_documents"]
        .filter(is_known_key("project_key"))
        .groupBy("project_key", "file_type")
        .agg(count("*").alias("files"), total("file_size_mb").alias("megabytes"))
    )
    return (
        join_lookup(
            storage_by_key,
            tables["dim_project"].select("project_key", "project_name"),
            "project_key",
            "inner",
        )
        .groupBy("project_name", "file_type")
        .agg(
            F.sum("files").alias("file_count"),
            total("megabytes", 2).alias("storage_mb"),
        )
        .orderBy(desc("storage_mb"), "project_name", "file_type")
    )


def project_weekly_burn_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return cumulative labor, expense and total spend per project name, for each calendar week with any spend.

    Projects with the same name keep separate rows but share one running total, ordered by week and project key.
    """
    tables = open_tables(spark, source)
    weekly_spend = (
        filter_to_calendar(build_spend_ledger(tables), tables)
        .groupBy("project_key", week_start("calendar_date").alias("work_week"))
        .agg(
            *SplitSum.of("labor_cost").columns("labor"),
            *SplitSum.of("expense_amount").columns("invoiced"),
        )
    )
    projects = tables["dim_project"].select("project_key", "project_name")
    skewed_names = (
        projects.groupBy("project_name")
        .count()
        .filter(col("count") > _MAX_NAME_MATCHES_PER_TASK)
    )
    enriched = weekly_spend.join(
        join_lookup_null_safe(projects, skewed_names, ["project_name"]), "project_key"
    )
    # Keys are hashes, so their first two digits split even a heavily skewed name into 256 uniform blocks per week.
    block = when(
        col("count").isNotNull(), concat("work_week", substring("project_key", 1, 2))
    )
    cumulative = with_running_totals(
        enriched.withColumn("block", block),
        keys=["project_name"],
        order=["work_week", "project_key"],
        totals={f"all_{name}": col(name) for name in weekly_spend.columns[2:]},
        blocks=["block"],
    )
    labor_spend = SplitSum.named("all_labor")
    expense_spend = SplitSum.named("all_invoiced")
    return cumulative.orderBy("project_name", "work_week", "project_key").select(
        "project_name",
        "work_week",
        labor_spend.double(2).alias("cumulative_labor_spend"),
        expense_spend.double(2).alias("cumulative_expense_spend"),
        labor_spend.plus(expense_spend).double(2).alias("cumulative_total_spend"),
    )


def resource_summary_kpi(spark: SparkSession, source: Source) -> DataFrame:
    """Return working days, hours, cost and project count per user, even if idle. Unknown projects count as one."""
    tables = open_tables(spark, source)
    activity = (
        tables["fact_timesheet"]
        .filter(is_known_key("user_key"))
        .groupBy("user_key")
        .agg(
            count_distinct("date_key").alias("days"),
            count_distinct("project_key").alias("projects"),
            total("hours_worked").alias("hours"),
            total("labor_cost", 2).alias("cost"),
        )
    )
    return join_rollups(tables["dim_user"], activity).select(
        *("user_id", "full_name", "department", "role", "hourly_rate", "is_active"),
        zero_if_null("days").alias("active_working_days"),
        zero_if_null(round_half_up("hours", 1)).alias("total_logged_hours"),
        zero_if_null("cost").alias("total_cost_generated"),
        round_half_up(ratio("hours", "days"), 2).alias("avg_daily_hours"),
        zero_if_null("projects").alias("total_assigned_projects"),
    )


def resource_project_allocation(spark: SparkSession, source: Source) -> DataFrame:
    """Break down hours and cost by project for each user name, sorted by hours descending."""
    tables = open_tables(spark, source)
    user_project_totals = (
        tables.fact_to_join("fact_timesheet")
        .groupBy("user_key", "project_key")
        .agg(total("hours_worked").alias("hours"), total("labor_cost").alias("cost"))
    )
    projects = tables["dim_project"].select(
        "project_key", "project_name", col("status").alias("project_status")
    )
    enriched = join_lookup(
        user_project_totals,
        tables["dim_user"].select("user_key", "full_name"),
        "user_key",
        "inner",
    )
    group_cols = ("full_name", "project_name", "project_status")
    effort = (
        join_lookup(enriched, projects, "project_key", "inner")
        .groupBy(*group_cols)
        .agg(
            total("hours", 1).alias("hours_on_project"),
            total("cost", 2).alias("cost_on_project"),
        )
        # Always true. Prevents the cost from being pruned in the hours-total branch, so both branches reuse shuffles.
        .filter(~isnan("cost_on_project"))
    )
    return (
        with_percent_of_total(
            effort, ["full_name"], "hours_on_project", "allocation_share_pct"
        )
        .withColumn("allocation_share_pct", round_half_up("allocation_share_pct", 1))
        .orderBy(desc("hours_on_project"), *group_cols)
    )


def resource_weekly_pacing(spark: SparkSession, source: Source) -> DataFrame:
    """Return hours per user name and calendar week, including unknown projects, oldest week first."""
    tables = open_tables(spark, source)
    weekly_hours = (
        filter_to_calendar(
            tables["fact_timesheet"].filter(is_known_key("user_key")), tables
        )
        .groupBy("user_key", week_start("calendar_date").alias("work_week"))
        .agg(total("hours_worked").alias("hours"))
    )
    return (
        weekly_hours.join(
            tables["dim_user"].select("user_key", "full_name"), "user_key"
        )
        .groupBy("full_name", "work_week")
        .agg(total("hours", 1).alias("weekly_hours"))
        .orderBy("work_week", "full_name")
    )


def resource_task_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Return each task with its assignee and the hours logged by all users, sorted by hours descending."""
    ledger = open_tables(spark, source)["agg_task_overview"].select(
        col("assignee_name").alias("full_name"),
        *("project_name", "task_id", "task_name", "priority", "task_status"),
        *(
            "estimated_hours",
            "actual_hours_logged",
            "latest_progress_pct",
            "hour_variance",
            "execution_health",
        ),
    )
    return _sort_by_hours_desc(ledger)


def scope_creep_tracking(spark: SparkSession, source: Source) -> DataFrame:
    """Return estimated and actual hours per project and snapshot date, oldest first.

    Tasks of unknown projects are grouped into one row per day. Duplicate rows for a task and day, such as those
    left by an earlier append to the history, are deduplicated to the most recently updated row.
    """
    project_cols = ("project_id", "project_name")
    snapshots = open_tables(spark, source)["fact_task_snapshot"].select(
        "task_id",
        SNAPSHOT_DATE,
        "_updated_at",
        *project_cols,
        "estimated_hours",
        "actual_hours_logged",
    )
    return (
        latest_per_key(snapshots, ["task_id", SNAPSHOT_DATE], ["_updated_at"])
        .groupBy(*project_cols, SNAPSHOT_DATE)
        .agg(
            F.sum("estimated_hours").alias("total_estimated_effort"),
            total("actual_hours_logged").alias("total_actual_hours"),
        )
        .orderBy(SNAPSHOT_DATE, "project_id")
    )


def stale_tasks(spark: SparkSession, source: Source, snapshots: int = 2) -> DataFrame:
    """Return in-progress tasks with unchanged hours over the latest ``snapshots`` dates with any task in progress.

    A change of name, assignee, project or status also counts as activity.
    """
    task_cols = ("task_id", "task_name", "assignee_name", "project_name")
    return (
        open_tables(spark, source)
        .newest_snapshots("fact_task_snapshot", is_in_progress(), snapshots)
        .groupBy(*task_cols, col("task_status").alias("current_status"))
        .agg(
            F.min("actual_hours_logged").alias("stalled_hours"),
            F.min(SNAPSHOT_DATE).alias("stalled_since_date"),
            (F.min("actual_hours_logged") == F.max("actual_hours_logged")).alias(
                "unchanged"
            ),
            count_distinct(SNAPSHOT_DATE).alias("days"),
        )
        .filter(col("unchanged") & (col("days") == snapshots))
        .drop("unchanged", "days")
        .orderBy("stalled_since_date", "task_id")
    )


def quarantine_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count rejected records per source and combination of reasons, most frequent first."""
    group_cols = ("source_table", "issue_reason")
    return (
        open_tables(spark, source)[QUARANTINE_TABLE]
        .groupBy(*group_cols)
        .agg(
            count("*").alias("rejected_records_count"),
            F.max("quarantined_at").alias("last_occurrence"),
        )
        .orderBy(desc("rejected_records_count"), *group_cols)
    )


def _sort_by_hours_desc(tasks: DataFrame) -> DataFrame:
    return tasks.orderBy(desc("actual_hours_logged"), "task_id")


DASHBOARDS = (
    project_kpi_overview,
    project_task_execution,
    project_expenses,
    project_storage,
    project_weekly_burn_trend,
    resource_summary_kpi,
    resource_project_allocation,
    resource_weekly_pacing,
    resource_task_ledger,
    scope_creep_tracking,
    stale_tasks,
    quarantine_audit,
)
