"""Report tests with hand-calculated results for a small company. All people, projects and vendors are fictional."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from tallyhouse import StoredTables
from tallyhouse.catalog import REPORTS
from tallyhouse.reports import dashboards, finance
from tests.feeds import (
    TODAY,
    make_document,
    make_entry,
    make_export,
    make_invoice,
    make_project,
    make_task,
    make_user,
    write_archive,
)
from tests.support import computed_ahead, rows_of

LAST_WEEK = date(2026, 9, 13)
THEN = {"extract_date": LAST_WEEK}
EARLY = {"landed_at": datetime(2026, 9, 13)}


def september(day: int) -> date:
    return date(2026, 9, day)


def make_exchange_rate(rate_id: int, day: int, eur_per_unit: float) -> dict:
    return {
        "rate_id": rate_id,
        "rate_date": september(day),
        "currency": " chf",
        "eur_per_unit": eur_per_unit,
    }


# Hourly rates are 80 for Ada and 75 for Bo. The Dock project's budget is raised from 8,000 to 9,000.
COMPANY_TABLES = {
    "user_extracts": [
        make_user(1, full_name="ada", **THEN),
        make_user(2, full_name="bo", role="Designer", is_active=False, **THEN),
        make_user(3, full_name="cy"),
    ],
    "project_extracts": [
        make_project("P1", project_name="Dock", **THEN),
        make_project("P2", project_name="Mill", **THEN),
        make_project(
            "P1", project_name="Dock", budget_amount=9000.0, due_date="2026-12-10"
        ),
    ],
    "task_extracts": [
        make_task("T1", **THEN),
        make_task("T2", project_id="P2", assigned_user_id=2, status="Blocked", **THEN),
        make_task("T1", estimated_hours=12.0, status="Done"),
    ],
    "time_exports": [
        make_export(
            "a.json",
            [
                make_entry("e1", hours_worked=6),
                make_entry(
                    "e2",
                    project_id="P2",
                    task_id="T2",
                    date="2026-09-02",
                    hours_worked=3,
                    progress_pct=20,
                ),
                make_entry("e3", user_id=2, date="2026-09-05", hours_worked=3),
            ],
            **EARLY,
        ),
        make_export(
            "b.json",
            [
                make_entry("e4", date="2026-09-15", hours_worked=3, progress_pct=100),
                make_entry("e5", hours_worked=0),
                make_entry("e6", hours_worked=0, task_id=""),
                make_entry("e7", hours_worked=30),
                make_entry("e8", hours_worked=None),
            ],
        ),
    ],
    "document_manifests": [
        make_document("D1"),
        make_document("D2", file_size_bytes=1 << 19),
        make_document("D3", project_id="unknown"),
        make_invoice("E1", amount=300.0, expense_date="2026-09-08"),
        make_invoice("E2", amount=100.0, expense_date="2026-09-06", currency="CHF"),
        make_invoice("E3", amount=100.0, expense_date=None, currency="CHF"),
    ],
    "exchange_rates": [
        make_exchange_rate(1, 1, 2.0),
        make_exchange_rate(2, 4, 1.0),
        make_exchange_rate(3, 4, 1.1),
        make_exchange_rate(4, 4, 0.0),
        make_exchange_rate(5, 7, 3.0),
    ],
}
HOURS_RULE = "hours_worked must be between 0 and 24"
TASK_RULE = "Missing task_id foreign key"
EXPECTED_RESULTS = {
    "project_kpi_overview": [
        (
            "P1",
            "Dock",
            "In Progress",
            100,
            12,
            88,
            12,
            9000,
            945,
            500,
            1445,
            7555,
            16.1,
            1,
            1,
            0,
            100,
            100,
            2,
            1.5,
        ),
        (
            "P2",
            "Mill",
            "In Progress",
            100,
            3,
            97,
            3,
            8000,
            240,
            0,
            240,
            7760,
            3,
            1,
            0,
            1,
            0,
            20,
            0,
            0,
        ),
    ],
    "project_task_execution": [
        (
            "Dock",
            "T1",
            "Task T1",
            "Ada",
            "Works",
            "High",
            "Done",
            12,
            12,
            100,
            0,
            0.12,
            "Completed",
        ),
        (
            "Mill",
            "T2",
            "Task T2",
            "Bo",
            "Works",
            "High",
            "Blocked",
            10,
            3,
            20,
            -7,
            0.15,
            "Blocked / Impeded",
        ),
    ],
    "project_expenses": [
        ("Dock", "E1", "Hosting", "Acme Cloud", september(8), 300, "docs/I-E1.zip"),
        ("Dock", "E2", "Hosting", "Acme Cloud", september(6), 100, "docs/I-E2.zip"),
    ],
    "project_storage": [("Dock", "ZIP", 2, 1.5)],
    "project_weekly_burn_trend": [
        ("Dock", date(2026, 8, 31), 705, 100, 805),
        ("Dock", september(7), 705, 400, 1105),
        ("Dock", september(14), 945, 400, 1345),
        ("Mill", date(2026, 8, 31), 240, 0, 240),
    ],
    "resource_summary_kpi": [
        (1, "Ada", "Works", "Developer", 80, True, 3, 12, 960, 4, 2),
        (2, "Bo", "Works", "Designer", 75, False, 1, 3, 225, 3, 1),
        (3, "Cy", "Works", "Developer", 80, True, 0, 0, 0, None, 0),
    ],
    "resource_project_allocation": [
        ("Ada", "Dock", "In Progress", 9, 720, 75),
        ("Ada", "Mill", "In Progress", 3, 240, 25),
        ("Bo", "Dock", "In Progress", 3, 225, 100),
    ],
    "resource_weekly_pacing": [
        ("Ada", date(2026, 8, 31), 9),
        ("Ada", september(14), 3),
        ("Bo", date(2026, 8, 31), 3),
    ],
    "resource_task_ledger": [
        ("Ada", "Dock", "T1", "Task T1", "High", "Done", 12, 12, 100, 0, "Completed"),
        (
            "Bo",
            "Mill",
            "T2",
            "Task T2",
            "High",
            "Blocked",
            10,
            3,
            20,
            -7,
            "Blocked / Impeded",
        ),
    ],
    "scope_creep_tracking": [
        ("P1", "Dock", LAST_WEEK, 10, 9),
        ("P1", "Dock", TODAY, 12, 12),
        ("P2", "Mill", LAST_WEEK, 10, 3),
        ("P2", "Mill", TODAY, 10, 3),
    ],
    "stale_tasks": [("T2", "Task T2", "Bo", "Mill", "Blocked", 3, LAST_WEEK)],
    "quarantine_audit": [
        ("bronze_timetracking", f"{TASK_RULE}; {HOURS_RULE}", 1),
        ("bronze_timetracking", HOURS_RULE, 2),
    ],
    "rule_failure_rates": [
        ("bronze_timetracking", TASK_RULE, 8, 1, 0, 12.5),
        ("bronze_timetracking", HOURS_RULE, 8, 3, 2, 37.5),
    ],
    "questionable_bookings": [("P1", 12, 0, 0, 3, 3, 3), ("P2", 3, 0, 0, 0, 0, 0)],
    "project_plan_revisions": [
        ("P1", TODAY, 100, 9000, date(2026, 12, 10), 0, 1000, 10)
    ],
    "project_key_person_risk": [("P1", 2, 12, 1, 75, 1.6), ("P2", 1, 3, 1, 100, 1)],
    "project_cycle_times": [("P1", september(1), 1, 15, 15, 20)],
    "project_currency_mix": [("P1", "CHF", 2, 200, 40), ("P1", "EUR", 1, 300, 60)],
    "project_cost_in_one_currency": [
        ("P1", 9000, 945, 410, 1355, 7645, 15.1, 1, 1),
        ("P2", 8000, 240, 0, 240, 7760, 3, 0, 0),
    ],
}


@pytest.fixture(scope="module")
def report_of(spark, tmp_path_factory):
    archive = write_archive(tmp_path_factory.mktemp("company"), **COMPANY_TABLES)

    def run_report(name):
        return rows_of(REPORTS[name](spark, archive).drop("last_occurrence"))

    with computed_ahead(run_report, EXPECTED_RESULTS) as get_rows:
        yield get_rows


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_report_matches_expected_results(report_of, name):
    assert report_of(name) == EXPECTED_RESULTS[name]


def test_scope_creep_uses_latest_record_per_task_and_day(spark, warehouse):
    columns = ["estimated_hours", "actual_hours_logged", "_updated_at"]
    df = spark.createDataFrame([(99, 9.0, 1), (10, 2.0, 2)], columns)
    key_columns = {name: lit("x") for name in ("task_id", "project_id", "project_name")}
    warehouse.replace_slice(
        "fact_task_snapshot", df.withColumns(key_columns), "snapshot_date", TODAY
    )
    assert rows_of(dashboards.scope_creep_tracking(spark, StoredTables(warehouse))) == [
        ("x", "x", TODAY, 10, 2)
    ]


def test_reports_handle_extreme_amounts_and_budgets(spark, tmp_path):
    amounts = {
        "usual": [10, 11, 12, 13, 14, 1e20, 1e300],
        "absurd": [1e40, 2e40, 3e40, 4e40, 1e50],
    }
    invoices = [
        make_invoice(
            f"{vendor} {amount}",
            vendor_name=vendor,
            project_id=vendor,
            amount=float(amount),
        )
        for vendor in amounts
        for amount in amounts[vendor]
    ]
    projects = [
        make_project("usual", budget_amount=1.5e300),
        make_project("P1", budget_amount=1e33),
    ]
    archive = write_archive(
        tmp_path,
        project_extracts=projects,
        document_manifests=[*invoices, make_invoice("E1")],
    )

    assert rows_of(
        finance.invoice_amount_outliers(spark, archive).select(
            "amount", "vendor_median"
        )
    ) == [
        (1e20, 13),
        (1e50, 3e40),
        (1e300, 13),
    ]
    assert rows_of(finance.budget_exhaustion_dates(spark, archive)) == [
        ("P1", 1e33, 100, None, None, None, None),
        ("usual", 1.5e300, 1e300, september(1), None, None, None),
    ]
    burn_trend_df = dashboards.project_weekly_burn_trend(spark, archive)
    assert rows_of(burn_trend_df.select("cumulative_total_spend")) == [(100,), (1e300,)]
