"""Tests for the daily pipeline over four weeks of deliveries, including a failed run and its retry."""

from datetime import date, datetime, timezone
from unittest.mock import patch

import pytest

from tallyhouse import Settings, StoredTables, Warehouse, cli
from tallyhouse.catalog import EXACT_REPORTS, ARCHIVE_REPORTS, REPORTS
from tallyhouse.jobs import daily, gold, silver
from tallyhouse.operators.joins import union_all
from tallyhouse.reports.dashboards import DASHBOARDS
from tallyhouse.sources.landing import Landing
from tallyhouse.streaming.entries import WEEKLY_LABOR
from tallyhouse.tables import FACTS, SNAPSHOTS, WEEK_COLUMN
from tests.deliveries import FILES, deliver, filter_landed_files, run_dates
from tests.feeds import (
    TODAY,
    generate_dirty_tables,
    make_entry,
    make_export,
    write_archive,
    write_rows,
)
from tests.support import (
    assert_tables_equal,
    computed_ahead,
    run_reference_query,
    rows_of,
    run_reference_statement,
)

TABLES = generate_dirty_tables(seed=2)
DAYS = run_dates(TABLES)
STARTED_AT = datetime(2026, 9, 20, 23, tzinfo=timezone.utc)
DATABASE = "controlling"
STORED_REPORTS = [
    report.__name__ for report in EXACT_REPORTS if report not in ARCHIVE_REPORTS
]


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    return tmp_path_factory.mktemp("daily")


@pytest.fixture(scope="module")
def delivered(root):
    """Write an archive of all input data delivered to the daily runs."""
    files = {
        table: filter_landed_files(TABLES[table], date.min, TODAY)
        for table in FILES.values()
    }
    return write_archive(root / "archive", **{**TABLES, **files})


@pytest.fixture(scope="module")
def warehouse(spark, root):
    def run_pipeline(run_date, database=None):
        target = Warehouse(spark, str(root / "tables"))
        daily.run_daily_pipeline(
            Landing.under(str(root), True),
            target,
            database,
            Settings(run_date, STARTED_AT),
        )

    for previous_date, run_date in zip([date.min, *DAYS], DAYS):
        deliver(TABLES, root, previous_date, run_date)
        if run_date == TODAY:
            with patch.object(
                gold, "write_snapshot", side_effect=OSError
            ), pytest.raises(OSError):
                run_pipeline(run_date)
        run_pipeline(run_date, DATABASE if run_date == TODAY else None)
    return Warehouse(spark, str(root / "tables"))


@pytest.fixture(scope="module")
def report_of(spark, warehouse):
    tables = StoredTables(warehouse)
    with computed_ahead(
        lambda name: REPORTS[name](spark, tables).toArrow(), STORED_REPORTS
    ) as get_result:
        return {name: get_result(name) for name in STORED_REPORTS}


@pytest.mark.parametrize("table", gold.CONTROL_COLUMNS)
def test_stored_table_matches_reference(warehouse, delivered, table):
    assert_tables_equal(
        warehouse.read(table).drop("_loaded_at", "_updated_at"),
        run_reference_statement(delivered, table),
    )


@pytest.mark.parametrize("name", STORED_REPORTS)
def test_report_on_stored_tables_matches_reference(report_of, delivered, name):
    if name == "quarantine_audit":
        assert_tables_equal(
            report_of[name].drop_columns("last_occurrence"),
            run_reference_statement(delivered, "rejection_counts"),
        )
    else:
        assert_tables_equal(report_of[name], run_reference_statement(delivered, name))


@pytest.mark.parametrize(
    ("prefixes", "stamp"),
    [
        ("bronze_", "_ingested_at"),
        ("silver_", "_transformed_at"),
        (("dim_user", "dim_project", "dim_task", *FACTS), "_loaded_at"),
        (("agg_", *SNAPSHOTS), "_updated_at"),
    ],
)
def test_every_row_has_layer_audit_timestamp(warehouse, prefixes, stamp):
    tables = [table for table in warehouse.tables() if table.startswith(prefixes)]
    timestamps_df = union_all(warehouse.read(table).select(stamp) for table in tables)
    assert rows_of(timestamps_df.distinct()) == [(STARTED_AT,)]


def test_incremental_merge_counts_match_full_rebuild(warehouse, delivered):
    routing_counts = silver.refresh_silver(
        StoredTables(warehouse, Settings(TODAY, STARTED_AT)), warehouse
    )
    assert sorted(routing_counts) == rows_of(
        run_reference_statement(delivered, "silver_refresh")
    )


def test_tables_and_dashboards_can_be_queried_by_name(spark, warehouse, delivered):
    assert (
        len(
            [
                table
                for table in spark.catalog.listTables(DATABASE)
                if not table.isTemporary
            ]
        )
        == 23
    )
    assert all(
        spark.catalog.tableExists(dashboard.__name__) for dashboard in DASHBOARDS
    )
    assert_tables_equal(
        spark.sql("SELECT * FROM stale_tasks"),
        run_reference_statement(delivered, "stale_tasks"),
    )
    snapshot_dates_df = spark.sql(
        f"SELECT DISTINCT snapshot_date FROM {DATABASE}.fact_task_snapshot"
    )
    assert rows_of(snapshot_dates_df) == [(run_date,) for run_date in DAYS]


def test_rejects_rerun_of_earlier_date(warehouse, root):
    with pytest.raises(ValueError, match="already holds"):
        daily.run_daily_pipeline(
            Landing.under(str(root), True), warehouse, None, Settings(DAYS[0])
        )


def test_rerun_of_latest_date_is_idempotent(warehouse, root, capsys):
    totals_before = rows_of(gold.control_totals(warehouse))
    cli.main(
        [
            "run",
            "--landing",
            str(root),
            "--bundled",
            "--warehouse",
            warehouse.root,
            "--date",
            str(TODAY),
        ]
    )
    assert rows_of(gold.control_totals(warehouse)) == totals_before
    assert "timetracking: " in capsys.readouterr().out


def test_cli_live_tables_and_reports_match_reference(spark, warehouse, root, delivered):
    cli.main(
        [
            "live",
            "--landing",
            str(root),
            "--bundled",
            "--warehouse",
            warehouse.root,
            "--date",
            str(TODAY),
        ]
    )
    assert_tables_equal(
        warehouse.read(WEEKLY_LABOR).drop(WEEK_COLUMN),
        run_reference_statement(delivered, "stream_project_weekly_labor"),
    )
    cli.main(
        [
            "report",
            "project_storage",
            "--warehouse",
            warehouse.root,
            "--output",
            str(root / "report"),
        ]
    )
    assert_tables_equal(
        spark.read.parquet(str(root / "report")),
        run_reference_statement(delivered, "project_storage"),
    )


def test_cli_sql_can_query_tables_and_dashboards(spark, warehouse, root, delivered):
    query = "SELECT task_id, stalled_hours, priority FROM stale_tasks JOIN dim_task USING (task_id)"
    cli.main(
        ["sql", query, "--warehouse", warehouse.root, "--output", str(root / "answer")]
    )
    assert_tables_equal(
        spark.read.parquet(str(root / "answer")), run_reference_query(delivered, query)
    )


def test_cli_rebuilds_table_from_archive(spark, root, delivered):
    cli.main(
        [
            "rebuild",
            "dim_user",
            "--archive",
            delivered,
            "--warehouse",
            str(root / "rebuilt"),
        ]
    )
    rebuilt_df = Warehouse(spark, str(root / "rebuilt")).read("dim_user")
    assert_tables_equal(
        rebuilt_df.drop("_loaded_at"), run_reference_statement(delivered, "dim_user")
    )


def test_mart_rebuilt_as_of_earlier_date_matches_snapshot(spark, root, delivered):
    target = Warehouse(spark, str(root / "past"))
    cli.main(
        [
            "rebuild",
            "agg_task_overview",
            "--archive",
            delivered,
            "--warehouse",
            target.root,
            "--date",
            str(DAYS[1]),
        ]
    )
    snapshot_sql = f"SELECT * EXCLUDE (snapshot_date) FROM fact_task_snapshot WHERE snapshot_date = '{DAYS[1]}'"
    assert_tables_equal(
        target.read("agg_task_overview").drop("_updated_at"),
        run_reference_query(delivered, snapshot_sql),
    )


def test_live_correction_quarantines_entry_and_gold_run_removes_it_from_fact_table(
    spark, warehouse, root
):
    def find_tables_containing(entry_id):
        id_columns = {
            "silver_timetracking": "entry_id",
            "quarantine_master": "record_id",
            "fact_timesheet": "entry_id",
        }
        return [
            name
            for name in id_columns
            if spark.table(f"{DATABASE}.{name}")
            .filter(f"{id_columns[name]} = '{entry_id}'")
            .count()
        ]

    (entry_id,) = (
        warehouse.read("fact_timesheet")
        .select("entry_id")
        .filter("entry_id LIKE 'LOG-%'")
        .first()
    )
    correction = make_export(
        "correction.json",
        [make_entry(entry_id, hours_worked=0)],
        extracted_at="2026-09-20 23:00:00",
    )
    write_rows(
        root / "timetracking" / "correction.parquet", "time_exports", [correction]
    )
    cli.main(
        [
            "live",
            "--landing",
            str(root),
            "--bundled",
            "--warehouse",
            warehouse.root,
            "--date",
            str(TODAY),
        ]
    )
    assert find_tables_containing(entry_id) == ["quarantine_master", "fact_timesheet"]
    cli.main(["gold", "--warehouse", warehouse.root, "--date", str(TODAY)])
    assert find_tables_containing(entry_id) == ["quarantine_master"]
