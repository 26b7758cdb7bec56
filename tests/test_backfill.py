"""Tests for backfilling missing snapshot dates. All users, projects and entries are synthetic."""

from datetime import date, datetime
from unittest.mock import patch

from tallyhouse.jobs import backfill, rebuild
from tallyhouse.plans import silver
from tallyhouse.tables import SNAPSHOTS, open_archive
from tests.feeds import (
    make_entry,
    make_export,
    make_project,
    make_task,
    make_user,
    write_archive,
)
from tests.support import assert_tables_equal, run_reference_query, shuffled_rows

FIRST, LAST = date(2026, 9, 12), date(2026, 9, 15)
RUN_DATES_SQL = (
    "SELECT unnest([0, 7, 13, 14, 15, 16, 21]) + DATE '2026-08-30' AS run_date"
)


def test_backfill_matches_reference_and_is_idempotent(spark, awkward, warehouse):
    summary = rebuild.snapshot_backfill(spark, awkward, warehouse, FIRST, LAST)
    assert_tables_equal(
        summary,
        run_reference_query(awkward, "FROM project_days", run_dates=RUN_DATES_SQL),
    )
    for table in SNAPSHOTS:
        assert_tables_equal(
            warehouse.read(table).drop("_updated_at"),
            run_reference_query(awkward, f"FROM {table}", run_dates=RUN_DATES_SQL),
        )
    assert warehouse.tables() == sorted(SNAPSHOTS)

    files_before = list(map(warehouse.slice_files, SNAPSHOTS))
    missing_dates = backfill.backfill_snapshots(
        open_archive(spark, awkward), warehouse, FIRST, LAST
    )
    assert missing_dates == dict.fromkeys(SNAPSHOTS, [])
    assert list(map(warehouse.slice_files, SNAPSHOTS)) == files_before


def test_long_backfill_parses_once_and_avoids_shuffling_tasks_per_day(
    spark, warehouse, tmp_path
):
    archive = write_archive(
        tmp_path / "archive",
        user_extracts=[make_user(1, extract_date=date(2026, 9, 6))],
        project_extracts=[make_project("P1", extract_date=date(2026, 9, 13))],
        task_extracts=[
            make_task(f"T{n}", extract_date=date(2026, 8, 30)) for n in range(50)
        ],
        time_exports=[
            make_export(
                "a.json",
                [make_entry("e1"), make_entry("e2", date="2026-09-08")],
                landed_at=datetime(2026, 9, 3),
            ),
            make_export(
                "b.json",
                [make_entry("e1", task_id="T2")],
                landed_at=datetime(2026, 9, 5),
            ),
        ],
    )
    with shuffled_rows("task_name") as counts, patch.object(
        silver, "raw_entries", wraps=silver.raw_entries
    ) as parse_spy:
        rebuild.snapshot_backfill(spark, archive, warehouse)
    all_dates_sql = "SELECT unnest(range(22))::INT + DATE '2026-08-30' AS run_date"
    for table in SNAPSHOTS:
        assert_tables_equal(
            warehouse.read(table).drop("_updated_at"),
            run_reference_query(archive, f"FROM {table}", run_dates=all_dates_sql),
        )
    assert parse_spy.call_count == 1
    assert sum(counts) < 50 * 22
