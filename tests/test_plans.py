"""Physical plan checks for performance problems that would go unnoticed on small datasets."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from tallyhouse.operators.joins import join_lookup
from tallyhouse.reports import audits, dashboards, delivery, finance
from tallyhouse.tables import StoredTables, open_archive
from tests.support import computed_ahead, configured

REPORTS = (
    *dashboards.DASHBOARDS,
    delivery.project_burndown_velocity,
    finance.project_earned_value,
)


@pytest.fixture(scope="module", autouse=True)
def nothing_is_small(spark):
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        },
    ):
        yield


def get_final_plan(df):
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().executedPlan().toString()


@pytest.fixture(scope="module")
def plan_of(spark, awkward, nothing_is_small):
    with computed_ahead(
        lambda report: get_final_plan(report(spark, awkward)), REPORTS
    ) as get_plan:
        return {report: get_plan(report) for report in REPORTS}


def count_scans(plan, table):
    return len(re.findall(rf"FileScan .*/{table}\.parquet", plan))


@pytest.mark.parametrize("report", REPORTS)
def test_reports_avoid_cross_joins_python_udfs_and_non_date_broadcasts(plan_of, report):
    plan = plan_of[report]
    assert not re.search("CartesianProduct|NestedLoop|EvalPython", plan)
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)#", plan)) <= {
        "date_key",
        "snapshot_date",
    }


@pytest.mark.parametrize("report", REPORTS)
def test_exports_are_parsed_at_most_once(plan_of, report):
    assert count_scans(plan_of[report], "time_exports") <= 1


def test_exports_are_parsed_once_for_all_snapshot_dates(spark, awkward):
    assert (
        count_scans(
            get_final_plan(open_archive(spark, awkward)["fact_project_snapshot"]),
            "time_exports",
        )
        == 1
    )


def test_unused_dimensions_and_description_column_are_pruned(plan_of):
    plan = plan_of[dashboards.resource_weekly_pacing]
    assert (
        count_scans(plan, "task_extracts") == count_scans(plan, "project_extracts") == 0
    )
    assert "activity_description#" not in plan


def test_dashboards_derive_each_dimension_at_most_once(plan_of):
    def count_dimension_scans(report):
        return [
            count_scans(plan_of[report], f"{name}_extracts")
            for name in ("user", "project", "task")
        ]

    assert count_dimension_scans(dashboards.project_weekly_burn_trend) == [1, 1, 0]
    assert count_dimension_scans(dashboards.resource_project_allocation) == [1, 1, 0]
    assert count_dimension_scans(dashboards.scope_creep_tracking) == [0, 1, 1]


@pytest.mark.parametrize(
    "audit", [audits.late_entry_restatement, audits.export_count_reconciliation]
)
def test_audits_reuse_materialized_parsed_exports(spark, awkward, audit):
    plan = get_final_plan(audit(spark, awkward))
    assert count_scans(plan, "time_exports") == 0 and "from_json" not in plan


def test_stale_tasks_prunes_stored_snapshot_partitions(spark, awkward, warehouse):
    snapshots_df = open_archive(spark, awkward)["fact_task_snapshot"]
    updated_status = when(col("snapshot_date") == date(2026, 9, 20), "Done").otherwise(
        col("task_status")
    )
    warehouse.replace_slices(
        "fact_task_snapshot",
        snapshots_df.withColumn("task_status", updated_status),
        "snapshot_date",
    )
    plan = get_final_plan(dashboards.stale_tasks(spark, StoredTables(warehouse)))
    (partition_filter,) = set(re.findall(r"PartitionFilters: \[(.*?)\]", plan))
    assert re.findall(r"2026-\d\d-\d\d", partition_filter) == [
        "2026-09-13",
        "2026-09-06",
    ]


def test_full_entry_rows_are_shuffled_once_with_large_dimensions_and_few_orphans(
    spark, warehouse
):
    range_df = spark.range(20_000)
    for name in ("project", "task"):
        dimension_df = range_df.selectExpr(
            f"string(id) AS {name}_id", f"md5(string(id)) AS {name}_key"
        )
        warehouse.replace(f"dim_{name}", dimension_df)
    users_df = range_df.selectExpr(
        "id AS user_id", "md5(string(id)) AS user_key", "80D AS hourly_rate"
    )
    warehouse.replace("dim_user", users_df)
    id_exprs = [
        f"string(id + 3) AS {name}"
        for name in ("entry_id", "project_id", "task_id", "activity_description")
    ]
    value_exprs = [
        "id AS user_id",
        "current_date() AS work_date",
        "1D AS hours_worked",
        "1D AS progress_pct",
    ]
    warehouse.replace("entries", range_df.selectExpr(*id_exprs, *value_exprs))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        timesheet_df = StoredTables(warehouse).resolve_fact(
            "fact_timesheet", warehouse.read("entries")
        )
        assert re.findall(
            r"Exchange hashpartitioning\((\w+)", get_final_plan(timesheet_df)
        ) == ["user_id", "user_id"]
    assert timesheet_df.where("project_key = '-1' AND task_key = '-1'").count() == 3


def test_entries_are_partially_deduplicated_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit \[entry_id#.*Partial",
        plan_of[dashboards.project_weekly_burn_trend],
    )


def test_lookup_join_splits_skewed_partition(spark):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.shuffle.partitions": "32",
    }
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "md5(string(id)) AS text"
    )
    with configured(spark, skew_join_conf):
        joined = (
            join_lookup(df, df.groupBy("k").count(), "k")
            .withColumn("task", spark_partition_id())
            .toArrow()
        )
    assert joined.num_rows == 60_000
    assert joined["task"].to_pandas().value_counts().max() < 6_000
