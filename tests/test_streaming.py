"""Streaming tables match the reference SQL regardless of file order, batching and restarts."""

import json
import os
import random
from datetime import date
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pytest

from tallyhouse import Settings, StoredTables
from tallyhouse.jobs import silver
from tallyhouse.plans.silver import ENTRIES, QUARANTINE_TABLE
from tallyhouse.sources import landing
from tallyhouse.sources.archive import Archive
from tallyhouse.streaming import entries, monitor, sidecars
from tallyhouse.tables import WEEK_COLUMN, open_archive
from tests.feeds import (
    TODAY,
    generate_dirty_tables,
    make_entry,
    make_export,
    write_rows,
)
from tests.support import (
    assert_tables_equal,
    configured,
    run_reference_query,
    rows_of,
    shuffled_rows,
    run_reference_statement,
)

TABLES = generate_dirty_tables(seed=1)
VIEWS = (entries.WEEKLY_LABOR, entries.OVERRUN_ALERTS)


def deliver_in_batches(folder, table, num_batches):
    """Write a table's rows in random order, yielding the source directory after each batch."""
    rows = random.Random(2).sample(TABLES[table], len(TABLES[table]))
    for batch_index in range(num_batches):
        write_rows(
            folder / table / f"{batch_index}.parquet",
            table,
            rows[batch_index::num_batches],
        )
        yield str(folder / table)


def test_entries_totals_and_alerts_match_full_rebuild(
    spark, awkward, warehouse, tmp_path
):
    archive = open_archive(spark, awkward)
    stored_tables = StoredTables(warehouse, Settings())
    for dimension in ("dim_user", "dim_project", "dim_task"):
        warehouse.replace(dimension, archive[dimension])
    for folder in deliver_in_batches(tmp_path, "time_exports", 3):
        entries.follow_exports(
            landing.stream_time_exports(spark, folder, bundled=True),
            stored_tables,
            warehouse,
            VIEWS,
        )

    assert_tables_equal(
        stored_tables["silver_timetracking"].select(*ENTRIES.columns),
        run_reference_statement(awkward, "silver_timetracking"),
    )
    assert_tables_equal(
        warehouse.read(entries.WEEKLY_LABOR).drop(WEEK_COLUMN),
        run_reference_statement(awkward, "stream_project_weekly_labor"),
    )
    assert_tables_equal(
        warehouse.read(entries.OVERRUN_ALERTS),
        run_reference_statement(awkward, "stream_task_overrun_alerts"),
    )
    rejects_query = "SELECT record_id, issue_reason FROM rejected_records WHERE source_table = 'bronze_timetracking'"
    assert_tables_equal(
        warehouse.read(QUARANTINE_TABLE).select("record_id", "issue_reason"),
        run_reference_query(awkward, rejects_query),
    )


@pytest.fixture
def send(spark, warehouse, tmp_path):
    """Return a function that writes an export file and runs the stream until it has caught up."""
    dimensions = {
        "dim_task": "'T1' AS task_id, 10 AS estimated_hours",
        "dim_project": "'P1' AS project_id",
        "dim_user": "1L AS user_id, 'key' AS user_key, 80D AS hourly_rate",
    }
    for table, select_list in dimensions.items():
        warehouse.replace(table, spark.sql(f"SELECT {select_list}"))

    def ingest_export(name, *time_entries, views=(), today=TODAY):
        write_rows(
            tmp_path / "exports" / f"{name}.parquet",
            "time_exports",
            [make_export(name, time_entries)],
        )
        exports_df = landing.stream_time_exports(
            spark, str(tmp_path / "exports"), bundled=True
        )
        entries.follow_exports(
            exports_df, StoredTables(warehouse, Settings(today)), warehouse, views
        )

    return ingest_export


def get_silver_and_quarantine_ids(warehouse):
    """Return the Silver entry IDs and the quarantined record IDs as two lists."""
    id_dfs = warehouse.read("silver_timetracking").select("entry_id"), warehouse.read(
        QUARANTINE_TABLE
    ).select("record_id")
    return [[record_id for (record_id,) in rows_of(df)] for df in id_dfs]


def test_retry_of_partially_failed_batch_removes_stale_alert(warehouse, send):
    send(
        "a",
        make_entry("e1", hours_worked=8),
        make_entry("e2", hours_worked=3),
        views=[entries.OVERRUN_ALERTS],
    )
    assert rows_of(warehouse.read(entries.OVERRUN_ALERTS)) == [
        ("T1", 10, 11, "e2", date(2026, 9, 1))
    ]
    for module, function_name in (
        (silver, "replace_rejects"),
        (entries, "overrun_alerts"),
    ):
        with patch.object(module, function_name, side_effect=OSError), pytest.raises(
            OSError
        ):
            send("b", make_entry("e1", hours_worked=7))
    send("c")
    assert rows_of(warehouse.read(entries.OVERRUN_ALERTS)) == []
    assert rows_of(
        warehouse.read("silver_timetracking").select("entry_id", "hours_worked")
    ) == [("e1", 7), ("e2", 3)]


def test_overrun_alerts_shuffle_only_entries_from_first_overrun_day(spark, warehouse):
    id_exprs = "concat('e', id) AS entry_id", "concat('T', id) AS task_id"
    work_exprs = (
        "DATE '2026-09-01' AS work_date",
        f"20260831 AS {WEEK_COLUMN}",
        "if(id = 7, 11D, 1D) AS hours_worked",
    )
    warehouse.replace("logged", spark.range(300).selectExpr(*id_exprs, *work_exprs))
    entries_df = warehouse.read("logged")
    tasks_df = entries_df.selectExpr("task_id", "10 AS estimated_hours")
    with configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), shuffled_rows("entry_id") as shuffle_counts:
        alerts_df = entries.overrun_alerts(
            entries.aggregate_task_days(entries_df), entries_df, tasks_df
        )
    assert rows_of(alerts_df) == [("T7", 10, 11, "e7", date(2026, 9, 1))]
    assert sum(shuffle_counts) < 10


def test_future_dated_entry_is_quarantined_until_work_date(warehouse, send):
    send("a", make_entry("e1", date="2026-09-02"), today=date(2026, 9, 1))
    assert rows_of(warehouse.read(QUARANTINE_TABLE).select("issue_reason")) == [
        ("Future work_date",)
    ]
    # The first attempt fails just after the entry is written to Silver.
    with patch.object(silver, "side_by_side", side_effect=OSError), pytest.raises(
        OSError
    ):
        silver.merge_entries(warehouse, Settings(date(2026, 9, 2)))
    silver.merge_entries(warehouse, Settings(date(2026, 9, 2)))
    assert get_silver_and_quarantine_ids(warehouse) == [["e1"], []]
    silver.merge_entries(warehouse, Settings(date(2026, 9, 1)))
    assert get_silver_and_quarantine_ids(warehouse) == [[], ["e1"]]


def test_correction_parses_only_new_batch_and_rewrites_only_affected_partition(
    warehouse, send
):
    send(
        "a",
        make_entry("e1", date="2026-09-01"),
        make_entry("e2", date="2026-08-04"),
        views=[entries.WEEKLY_LABOR],
    )
    files_before = {
        table: warehouse.slice_files(table)
        for table in ("silver_timetracking", entries.WEEKLY_LABOR)
    }
    # Corrupt the first batch's files so that any attempt to reread them fails.
    for path in warehouse.read(ENTRIES.bronze_table).inputFiles():
        Path(urlparse(path).path).write_text("no Parquet")

    send("b", make_entry("e1", hours_worked=25))
    assert get_silver_and_quarantine_ids(warehouse) == [["e2"], ["e1"]]
    assert rows_of(warehouse.read(entries.WEEKLY_LABOR).drop(WEEK_COLUMN)) == [
        ("P1", date(2026, 8, 3), 1, 2, 160)
    ]
    for table, files_by_week in files_before.items():
        assert [
            week
            for week, current_files in warehouse.slice_files(table).items()
            if files_by_week[week] != current_files
        ] == ["20260831"]


def test_streaming_archive_with_cutoff_date_raises(spark, awkward):
    with pytest.raises(ValueError, match="later files"):
        Archive(spark, awkward, through=TODAY).stream_time_exports()


def test_monitor_counts_each_file_once(spark, awkward, warehouse, tmp_path):
    for folder in deliver_in_batches(tmp_path, "time_exports", 2):
        monitor.monitor_ingest(
            landing.stream_time_exports(spark, folder, bundled=True), warehouse
        )
    assert_tables_equal(
        warehouse.read(monitor.INGEST_MONITOR),
        run_reference_statement(awkward, "stream_ingest_monitor"),
    )


def test_monitor_counts_empty_files_and_is_idempotent_on_batch_replay(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "inbox"
    original_replace = warehouse.replace
    landing_dir.mkdir()

    def write_file(name, content):
        (landing_dir / name).write_text(content)
        os.utime(landing_dir / name, (86400, 86400))

    def run_monitor():
        monitor.monitor_ingest(
            landing.stream_time_exports(spark, str(landing_dir)), warehouse
        )
        return rows_of(warehouse.read(monitor.INGEST_MONITOR))

    def fail_after_write(table, df):
        original_replace(table, df)
        raise OSError("stopped")

    write_file(
        "full.json",
        json.dumps(
            {
                "system_name": "clock",
                "logs": [make_entry("e1"), make_entry("e2", date="1969-12-01")],
            }
        ),
    )
    write_file("nothing.json", "")
    with patch.object(warehouse, "replace", fail_after_write), pytest.raises(
        Exception, match="stopped"
    ):
        run_monitor()
    arrival_date = date(1970, 1, 2)
    assert run_monitor() == [
        (arrival_date, None, 1, 1, 0, 0),
        (arrival_date, "clock", 1, 0, 2, 1),
    ]
    write_file("nothing again.json", "")
    assert run_monitor() == [
        (arrival_date, None, 2, 2, 0, 0),
        (arrival_date, "clock", 1, 0, 2, 1),
    ]


def test_each_sidecar_is_routed_once(spark, awkward, warehouse, tmp_path):
    for folder in deliver_in_batches(tmp_path, "document_manifests", 2):
        sidecars.route_sidecars(
            landing.stream_sidecars(spark, folder, bundled=True), warehouse, Settings()
        )
    assert_tables_equal(
        sidecars.read_routing_log(warehouse),
        run_reference_statement(awkward, "stream_manifest_routing"),
    )
