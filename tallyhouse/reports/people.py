"""Reports on user workload, billable utilization and project staffing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct, when

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.numbers import (
    zero_if_null,
    percent,
    ratio,
    round_half_up,
    total,
)
from tallyhouse.operators.components import with_component
from tallyhouse.operators.joins import join_rollups, join_lookup
from tallyhouse.plans.silver import MAX_DAILY_HOURS
from tallyhouse.storage.scratch import materialize
from tallyhouse.tables import Source, open_tables


def daily_hours_overload(spark: SparkSession, source: Source) -> DataFrame:
    """Return the days on which a user logged over 24 hours in total, which row-level validation cannot detect."""
    return (
        open_tables(spark, source)["silver_timetracking"]
        .filter(col("user_id").isNotNull())
        .groupBy("user_id", "work_date")
        .agg(
            total("hours_worked").alias("total_hours"),
            count("*").alias("entries"),
            count_distinct("task_id").alias("tasks"),
            F.max("hours_worked").alias("longest_entry_hours"),
        )
        .filter(col("total_hours") > MAX_DAILY_HOURS)
    )


def billable_utilization(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly billable, non-billable and unmarked hours for each user in ``dim_user``.

    The billable share excludes unmarked hours, where ``is_billable`` is null.
    """
    tables = open_tables(spark, source)
    billable = col("is_billable")
    conditions = {
        "billable_hours": billable,
        "non_billable_hours": ~billable,
        "unmarked_hours": billable.isNull(),
    }
    monthly_hours = (
        tables["silver_timetracking"]
        .withColumns(
            {
                name: when(condition, col("hours_worked"))
                for name, condition in conditions.items()
            }
        )
        .groupBy("user_id", month_start("work_date").alias("work_month"))
        .agg(*(total(name).alias(name) for name in conditions))
    )
    billable_share = percent(
        "billable_hours", col("billable_hours") + col("non_billable_hours")
    )
    return monthly_hours.join(
        tables["dim_user"].select("user_id", "department"), "user_id"
    ).select(
        "user_id",
        "work_month",
        "department",
        *conditions,
        billable_share.alias("billable_share_pct"),
    )


def project_key_person_risk(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top contributor and their share of logged hours for each project in ``dim_project``.

    ``effective_people`` is the inverse Herfindahl index: the number of equal contributors that would give the
    same concentration. Entries with a null ``user_id`` are excluded, and ties go to the highest ``user_id``.
    """
    tables = open_tables(spark, source)
    entries = tables["silver_timetracking"].filter(col("user_id").isNotNull())
    top_contributor = F.max(struct("worked", "user_id"))
    total_hours = total("worked")
    return (
        entries.groupBy("project_id", "user_id")
        .agg(total("hours_worked").alias("worked"))
        .withColumn("squared", round_half_up(col("worked") * col("worked"), 6))
        .groupBy("project_id")
        .agg(
            count("*").alias("people"),
            total_hours.alias("hours"),
            top_contributor["user_id"].alias("top_user_id"),
            percent(top_contributor["worked"], total_hours).alias("top_user_share_pct"),
            ratio(total_hours * total_hours, total("squared")).alias(
                "effective_people"
            ),
        )
        .join(tables["dim_project"], "project_id", "left_semi")
    )


def staffing_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Find the connected components of projects linked by shared users. Such projects must be planned together.

    The cluster ID is the smallest project ID in the cluster. Users and projects missing from their
    dimension tables create no edges.
    """
    tables = open_tables(spark, source)
    projects = tables["dim_project"].select("project_id")
    project_users = (
        tables["silver_timetracking"].select("project_id", "user_id").distinct()
    )
    project_users = join_lookup(
        project_users, tables["dim_user"].select("user_id"), "user_id", "left_semi"
    )
    edges = materialize(
        join_lookup(
            project_users, projects, "project_id", "left_semi"
        ).withColumnRenamed("user_id", "link")
    )

    # All of a user's projects are in the same cluster, so assign each user to one project to avoid double counting.
    assignments = edges.groupBy("link").agg(F.min("project_id").alias("project_id"))
    user_counts = join_rollups(
        projects, assignments.groupBy("project_id").agg(count("*").alias("users"))
    )
    members = materialize(with_component(user_counts, edges, "project_id", "component"))
    clusters = members.groupBy("component").agg(
        F.min("project_id").alias("cluster_id"),
        count("*").alias("cluster_projects"),
        zero_if_null(F.sum("users")).alias("cluster_users"),
    )
    return join_lookup(members, clusters, "component").drop("component", "users")
