"""Tests for filtering rows by key sets that are too large to broadcast."""

import pytest

from tallyhouse.operators import joins
from tests.support import assert_tables_equal, configured, rows_of


@pytest.mark.parametrize("words", [1, joins._FILTER_WORDS])
def test_semi_and_anti_joins_are_exact_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "_FILTER_WORDS", words)
    df = spark.range(400).selectExpr("nullif(id % 200, 0) AS k", "id AS v")
    keys_df = spark.range(60).selectExpr("int(nullif(id % 30, 0) * 7) AS k")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_tables_equal(
            joins.semi_join_keys(df, keys_df), df.join(keys_df, "k", "left_semi")
        )
        assert_tables_equal(
            joins.anti_join_keys(df, keys_df), df.join(keys_df, "k", "left_anti")
        )


def test_split_by_bloom_filter_is_null_safe(spark):
    df = spark.range(3).selectExpr("nullif(id, 0) AS k")
    assert list(
        map(rows_of, joins.split_by_bloom_filter(df, df.filter("k IS NULL")))
    ) == [[(None,)], [(1,), (2,)]]
