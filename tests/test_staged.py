"""Tests that staged tables reuse intermediate results, including on incremental loads. All records are synthetic."""

from datetime import date, timedelta
from functools import partial
from unittest.mock import patch

from pyspark.sql.functions import col

from tallyhouse.operators.spans import drop_unchanged_versions
from tallyhouse.plans import silver
from tallyhouse.plans.dimensions import DIM_TASK
from tallyhouse.session import side_by_side
from tallyhouse.sources.archive import Archive
from tallyhouse.staged import StagedTables
from tallyhouse.storage.scratch import materialize
from tallyhouse.tables import SNAPSHOTS
from tests.feeds import TODAY, make_document, make_task, write_archive
from tests.support import (
    assert_tables_equal,
    rows_of,
    shuffled_rows,
    run_reference_statement,
)


def test_incremental_load_parses_only_new_files_and_matches_full_rebuild(
    spark, awkward
):
    full_archive = Archive(spark, awkward)
    initial_tables = StagedTables(Archive(spark, awkward))
    is_new = col("_landed_at").cast("date") > date(2026, 9, 10)
    exports_df = full_archive.time_exports
    sidecars_df = full_archive.sidecars
    initial_tables.archive.time_exports, initial_tables.archive.sidecars = (
        exports_df.filter(~is_new),
        sidecars_df.filter(~is_new),
    )
    initial_tables.copies(silver.ENTRIES)
    updated_tables = initial_tables.with_files(
        exports_df.filter(is_new), sidecars_df.filter(is_new)
    )

    def assert_matches_reference(table):
        statement = "rejected_records" if table == silver.QUARANTINE_TABLE else table
        assert_tables_equal(
            updated_tables[table].drop("_updated_at", "quarantined_at"),
            run_reference_statement(awkward, statement),
        )

    table_names = [silver.QUARANTINE_TABLE, *SNAPSHOTS.values(), *SNAPSHOTS]
    with patch.object(silver, "raw_entries", wraps=silver.raw_entries) as parse_spy:
        side_by_side(
            spark, [partial(assert_matches_reference, table) for table in table_names]
        )
    assert [call.args[0].count() for call in parse_spy.call_args_list] == [
        exports_df.filter(is_new).count()
    ]


def test_each_extract_row_is_shuffled_once(spark, tmp_path):
    rows = [
        make_task(f"T{i}", extract_date=TODAY - timedelta(days_ago))
        for i in range(50)
        for days_ago in range(4)
    ]
    tables = StagedTables(Archive(spark, write_archive(tmp_path, task_extracts=rows)))
    with shuffled_rows("task_name") as counts:
        assert tables.changes(DIM_TASK).count() == 50
        assert materialize(tables.judged(silver.TASKS)).count() == 50
    assert sum(counts) == len(rows)


def test_only_sidecars_with_duplicate_keys_are_shuffled(spark, tmp_path):
    newer_sidecar = make_document(
        "D0",
        source_file="docs/again.zip.json",
        created_at="2026-09-20 10:00:00",
        file_name="newer.zip",
    )
    sidecars = [newer_sidecar, *(make_document(f"D{i}") for i in range(50))]
    archive = write_archive(
        tmp_path, task_extracts=[make_task("T1")], document_manifests=sidecars
    )
    tables = StagedTables(Archive(spark, archive))
    with shuffled_rows("file_name") as counts:
        for source in (tables, tables.history):
            file_names = dict(
                rows_of(
                    materialize(source["silver_documents"]).select(
                        "document_id", "file_name"
                    )
                )
            )
            assert (len(file_names), file_names["D0"]) == (50, "newer.zip")
    assert sum(counts) < 10


def test_drop_unchanged_versions_keeps_all_null_first_version(spark):
    rows = [
        ("a", 1, None),
        ("a", 2, None),
        ("a", 3, "x"),
        ("a", 4, "x"),
        ("a", 5, None),
        ("b", 5, None),
    ]
    versions_df = spark.createDataFrame(rows, "key string, day int, value string")
    changes_df = drop_unchanged_versions(versions_df, "key", "day").select("key", "day")
    assert rows_of(changes_df) == [("a", 1), ("a", 3), ("a", 5), ("b", 5)]
