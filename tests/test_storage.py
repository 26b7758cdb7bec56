"""Tests for table writes, including atomicity and idempotency."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse
from uuid import uuid4

import pytest
from pyspark.sql.functions import lit, raise_error

from tallyhouse import Warehouse
from tallyhouse.session import side_by_side
from tallyhouse.storage.scratch import materialize, scratch_scope
from tests.support import rows_of


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "k string, v int").coalesce(
        1
    )


def test_replace_overwrites_schema(spark, warehouse, pairs):
    warehouse.replace("t", pairs(("a", 1)))
    warehouse.replace("t", spark.range(1))
    assert warehouse.read("t").columns == ["id"]


def test_upsert_updates_matched_rows_and_keeps_unmatched_rows(warehouse, pairs):
    warehouse.upsert("t", pairs(("a", 1), ("b", 2)), ["k"])
    for _ in range(2):
        warehouse.upsert("t", pairs(("b", None), ("c", 3)), ["k"])
        assert rows_of(warehouse.read("t")) == [("a", 1), ("b", None), ("c", 3)]


def test_failed_write_leaves_table_unchanged(spark, warehouse, pairs):
    failing_df = pairs(("a", 9)).withColumn("v", raise_error("disk full").cast("int"))
    with pytest.raises(Exception, match="disk full"):
        warehouse.upsert("t", failing_df, ["k"])
    assert not warehouse.exists("t")
    warehouse.upsert("t", pairs(("a", 1)), ["k"])
    with pytest.raises(Exception, match="disk full"):
        warehouse.upsert("t", failing_df, ["k"])
    assert rows_of(Warehouse(spark, warehouse.root).read("t")) == [("a", 1)]


def test_empty_overwrite_clears_only_target_partition(warehouse, pairs):
    warehouse.replace_slice("t", pairs(("a", 1)), "source", "users")
    warehouse.replace_slice("t", pairs(("b", 2)), "source", "tasks")
    warehouse.replace_slice("t", pairs(), "source", "users")
    assert rows_of(warehouse.read("t")) == [("b", 2, "tasks")]


def test_failed_partition_overwrite_keeps_old_data_and_exposes_no_partial_rows(
    warehouse, pairs
):
    failing_df = pairs(("b", 2)).union(
        pairs(("c", 3)).withColumn("v", raise_error("disk full").cast("int"))
    )
    warehouse.replace_slice("t", pairs(("a", 1)), "part", 1)
    for partition_value in (1, 2):
        with pytest.raises(Exception, match="disk full"):
            warehouse.replace_slice("t", failing_df, "part", partition_value)
    assert (rows_of(warehouse.read("t")), warehouse.slices("t")) == (
        [("a", 1, 1)],
        ["1"],
    )
    warehouse.replace_slice("t", pairs(("b", 2)), "part", 1)
    assert rows_of(warehouse.read("t")) == [("b", 2, 1)]


def test_published_tables_refresh_on_write_and_reregister_in_new_catalog(
    spark, warehouse, pairs
):
    database = f"db_{uuid4().hex}"
    warehouse.publish(database)
    for value in range(3):
        reopened_warehouse = Warehouse(spark, warehouse.root)
        reopened_warehouse.replace("whole", pairs(("a", value)))
        reopened_warehouse.replace_slice("sliced", pairs(("a", value)), "part", 1)
        assert rows_of(spark.table(f"{database}.whole")) == [("a", value)]
        assert rows_of(spark.table(f"{database}.sliced")) == [("a", value, 1)]
    spark.sql(f"DROP DATABASE {database} CASCADE")
    Warehouse(spark, warehouse.root)
    assert rows_of(spark.table(f"{database}.whole")) == [("a", 2)]


def test_new_columns_are_null_in_old_partitions_for_direct_and_catalog_reads(
    spark, warehouse, pairs
):
    database = f"db_{uuid4().hex}"
    first_day = date(2026, 9, 1)
    second_day = date(2026, 9, 2)
    warehouse.replace_slice("t", pairs(("a", 1)), "day", first_day)
    warehouse.register(database)
    warehouse.replace_slice(
        "t", pairs(("a", 2)).withColumn("note", lit("new")), "day", second_day
    )
    warehouse.register(database)
    for df in (warehouse.read("t"), spark.table(f"{database}.t")):
        assert rows_of(df.select("day", "v", "note")) == [
            (first_day, 1, None),
            (second_day, 2, "new"),
        ]


def test_column_type_change_is_rejected(warehouse, pairs):
    warehouse.replace_slice("t", pairs(("a", 1)), "part", 1)
    with pytest.raises(TypeError, match="t.v"):
        warehouse.replace_slice(
            "t", pairs(("a", 1)).withColumn("v", lit("text")), "part", 2
        )


def test_writes_reject_path_traversal(warehouse, pairs):
    with pytest.raises(ValueError):
        warehouse.replace("../elsewhere", pairs())
    with pytest.raises(ValueError):
        warehouse.replace_slice("t", pairs(), "part", "1/../..")


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(LookupError, match="nothing"):
        warehouse.read("nothing")


def test_materialize_writes_to_checkpoint_dir(spark, pairs):
    (file_uri,) = materialize(pairs(("a", 1))).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_uri


def test_scratch_scope_deletes_only_its_own_files(spark, pairs):
    def write_scratch_file():
        return Path(urlparse(materialize(pairs(("a", 1))).inputFiles()[0]).path)

    existing_file = write_scratch_file()
    with scratch_scope(spark):
        scoped_files = [
            write_scratch_file(),
            *side_by_side(spark, [write_scratch_file]),
        ]
        assert all(file.exists() for file in scoped_files)
    assert [
        file.exists() for file in (existing_file, *scoped_files, write_scratch_file())
    ] == [True, False, False, True]
