"""Refreshes write compressed files and avoid shuffling superseded rows in full."""

import pytest

from tallyhouse import Settings
from tallyhouse.jobs import gold
from tallyhouse.plans.dimensions import DIM_TASK
from tallyhouse.storage.scratch import materialize
from tests.support import configured, rows_of, shuffled_rows

CODEC_CONFIG_KEY = "spark.sql.parquet.compression.codec"


@pytest.mark.parametrize("chosen", [None, "snappy"])
def test_compression_defaults_to_zstd_unless_set_in_session(spark, warehouse, chosen):
    with configured(spark, {CODEC_CONFIG_KEY: "snappy"}):
        if not chosen:
            spark.conf.unset(CODEC_CONFIG_KEY)
        warehouse.replace("whole", spark.range(3))
        warehouse.replace_slice("sliced", spark.range(3), "part", 1)
        warehouse.add_slice("sliced", spark.range(3), "part", 2)
        dfs = (
            warehouse.read("whole"),
            warehouse.read("sliced"),
            materialize(spark.range(3)),
        )
    assert {path.split(".")[-2] for df in dfs for path in df.inputFiles()} == {
        chosen or "zstd"
    }


def test_dimension_merge_shuffles_only_ids_of_superseded_rows(spark, warehouse):
    with configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), shuffled_rows("task_name") as shuffle_counts:
        for start_id, task_name in ((0, "old"), (2, "new")):
            tasks_df = spark.range(start_id, 300).selectExpr(
                "string(id) AS task_id", f"'{task_name}' AS task_name"
            )
            gold.merge_dimension(
                DIM_TASK, DIM_TASK.rows(tasks_df, Settings()), warehouse, Settings()
            )
    assert rows_of(warehouse.read("dim_task").groupBy("task_name").count()) == [
        ("new", 298),
        ("old", 2),
    ]
    assert sum(shuffle_counts) < 10
