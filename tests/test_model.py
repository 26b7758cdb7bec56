"""Business rule tests with hand-calculated results. All people, projects and vendors are fictional."""

from datetime import date

import pytest

from tallyhouse.plans.silver import DOCUMENTS, ENTRIES, EXPENSES, PROJECTS, TASKS, USERS
from tallyhouse.reports import dashboards
from tallyhouse.tables import open_archive
from tests.feeds import (
    make_document,
    make_entry,
    make_export,
    make_invoice,
    make_project,
    make_task,
    make_user,
    write_archive,
)
from tests.support import assert_tables_equal, rows_of, run_reference_statement

LAST_WEEK = date(2026, 9, 13)


@pytest.fixture
def tables(spark, tmp_path):
    return lambda **rows_by_table: open_archive(
        spark, write_archive(tmp_path, **rows_by_table)
    )


def collect_validation_results(tables, entity):
    """Map each record's key to its rejection reasons, or to its validation outcome if it has none."""
    return {
        row[entity.key]: row.issue_reason or row.outcome
        for row in tables.judged(entity).collect()
    }


def test_user_validation_rules(tables):
    users = [
        make_user(1),
        make_user(2, email="nobody", hourly_rate=0.0),
        make_user(3, email=None),
        make_user(None),
        make_user(None),
    ]
    assert collect_validation_results(tables(user_extracts=users), USERS) == {
        1: "passed",
        2: "Invalid email format; Non-positive hourly rate",
        3: "dropped",
        None: "Null user_id",
    }


def test_project_validation_rules(tables):
    projects = [
        make_project("", budget_hours=0.0, budget_amount=0.0),
        make_project(
            "bad", due_date="2026-01-01", budget_hours=-1.0, budget_amount=-1.0
        ),
        make_project("undated", due_date="soon"),
    ]
    assert collect_validation_results(tables(project_extracts=projects), PROJECTS) == {
        "": "passed",
        "bad": "start_date exceeds due_date; Negative budget_hours; Negative budget_amount",
        "undated": "dropped",
    }


def test_task_validation_rules(tables):
    tasks = [
        make_task("a", project_id=""),
        make_task("b", estimated_hours=0.9, status="In QA"),
        make_task("c", estimated_hours=3e9),
    ]
    assert collect_validation_results(tables(task_extracts=tasks), TASKS) == {
        "a": "passed",
        "b": "estimated_hours must be positive; Invalid task status",
        "c": "dropped",
    }


def test_entry_validation_rules(tables):
    entries = [
        make_entry(
            "full", hours_worked=24, progress_pct=None, date="2026-09-20", user_id=None
        ),
        make_entry("none", hours_worked=0, task_id=" "),
        make_entry("wild", hours_worked=24.1, progress_pct=101, date="2026-09-21"),
        make_entry("quoted", hours_worked="4"),
    ]
    assert collect_validation_results(
        tables(time_exports=[make_export("a.json", entries)]), ENTRIES
    ) == {
        "full": "passed",
        "none": "Missing task_id foreign key; hours_worked must be between 0 and 24",
        "wild": "hours_worked must be between 0 and 24; Future work_date; progress_pct must be between 0 and 100",
        "quoted": "dropped",
    }


def test_sidecar_validation_rules(tables):
    sidecars = [
        make_document("small", file_size_bytes=5242, project_id=""),
        make_document("enough", file_size_bytes=5243),
        make_document("neither", document_category=None),
        make_invoice("refund", amount=-500.0, project_id=""),
        make_invoice("undated", expense_date=None),
    ]
    archive = tables(document_manifests=sidecars)
    assert collect_validation_results(archive, DOCUMENTS) == {
        "small": "Missing project_id link; Invalid file size",
        "enough": "passed",
    }
    assert collect_validation_results(archive, EXPENSES) == {
        "refund": "Amount must be greater than zero",
        "undated": "passed",
    }


def test_invalid_correction_supersedes_valid_entry(tables):
    exports = [
        make_export(
            "z.json", [make_entry("e")], extracted_at="2026-09-02T11:00:00+02:00"
        ),
        make_export(
            "a.json",
            [make_entry("e", task_id=None)],
            extracted_at="2026-09-02 10:00:00",
        ),
    ]
    assert collect_validation_results(tables(time_exports=exports), ENTRIES) == {
        "e": "Missing task_id foreign key"
    }


def test_defaults_apply_to_missing_columns_but_not_nulls(tables):
    archive = tables(
        user_extracts=[make_user(1, hourly_rate=None)],
        project_extracts=[make_project("P1", budget_amount=None)],
    )
    for entity, column, default in (
        (USERS, "hourly_rate", 75.0),
        (PROJECTS, "budget_amount", 7500.0),
    ):
        bronze_df = archive[entity.bronze_table]
        assert entity.clean(bronze_df).first()[column] is None
        assert entity.clean(bronze_df.drop(column)).first()[column] == default


def test_dimensions_keep_latest_valid_record(tables):
    old_tasks = [
        make_task(task_id, extract_date=LAST_WEEK)
        for task_id in ("raised", "broken", "gone")
    ]
    new_tasks = [
        make_task("raised", estimated_hours=30.0),
        make_task("broken", estimated_hours=-1.0),
    ]
    df = tables(task_extracts=[*old_tasks, *new_tasks])["dim_task"].select(
        "task_id", "estimated_hours"
    )
    assert rows_of(df) == [("broken", 10), ("gone", 10), ("raised", 30)]


def test_execution_health_thresholds(tables):
    cases = {
        (6, 29): "On Track",
        (6.1, 29): "Stalled Progress",
        (10, 30): "On Track",
        (10.1, 0): "Effort Overrun",
    }
    entries = [
        make_entry(
            str(case), task_id=str(case), hours_worked=case[0], progress_pct=case[1]
        )
        for case in cases
    ]
    archive = tables(
        task_extracts=[make_task(str(case)) for case in cases],
        time_exports=[make_export("a.json", entries)],
    )
    actual = dict(
        rows_of(archive["agg_task_overview"].select("task_id", "execution_health"))
    )
    assert actual == {str(case): label for case, label in cases.items()}


def test_date_dimension_matches_reference_sql(spark, awkward):
    assert_tables_equal(
        open_archive(spark, awkward)["dim_date"],
        run_reference_statement(awkward, "dim_date"),
    )


@pytest.fixture
def small_business(tables):
    work_logs = [
        ("T1", "08-14", 19.4, 33),
        ("T1", "09-11", 11.7, 100),
        ("T1", "09-12", 10, 66),
        ("T2", "08-07", 4.6, 33),
    ]
    entries = [
        make_entry(
            day,
            task_id=task_id,
            date=f"2026-{day}",
            hours_worked=hours,
            progress_pct=progress,
        )
        for task_id, day, hours, progress in work_logs
    ]
    return tables(
        user_extracts=[make_user(1)],
        project_extracts=[
            make_project("P1", budget_hours=176.0, budget_amount=17080.0),
            make_project("P2", budget_amount=0.0),
        ],
        task_extracts=[
            make_task("T1", status="Blocked"),
            *(make_task(f"T{i}", status="Done") for i in range(2, 6)),
        ],
        time_exports=[make_export("a.json", entries)],
        document_manifests=[
            make_invoice("E1", amount=949.21, expense_date="2026-08-24"),
            make_invoice("E2", amount=1258.81, expense_date="2027-01-04"),
            *(
                make_document(f"D{size}", file_size_bytes=size)
                for size in (14047, 43606, 8026)
            ),
        ],
    )


def test_project_overview_metrics(small_business):
    assert rows_of(
        small_business["agg_project_overview"].drop(
            "project_key", "project_name", "status"
        )
    ) == [
        (
            "P1",
            176,
            45.7,
            130.3,
            26,
            17080,
            3656,
            2208.02,
            5864.02,
            11215.98,
            34.3,
            5,
            4,
            80,
            3,
            0.06,
            26.6,
            1,
        ),
        ("P2", 100, 0, 100, 0, 0, 0, 0, 0, 0, None, 0, 0, None, 0, 0, 0, 0),
    ]


def test_burn_trend_is_sorted_and_bounded_by_date_dimension(spark, small_business):
    assert [
        row[1:]
        for row in dashboards.project_weekly_burn_trend(spark, small_business).collect()
    ] == [
        (date(2026, 8, 3), 368, 0, 368),
        (date(2026, 8, 10), 1920, 0, 1920),
        (date(2026, 8, 24), 1920, 949.21, 2869.21),
        (date(2026, 9, 7), 3656, 949.21, 4605.21),
    ]
