"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    row_number,
)

# Maximum number of join keys to broadcast. Any key beyond this limit holds at most 1/_MAX_SKEWED_KEYS of the rows.
_MAX_SKEWED_KEYS = 10_000
# Keys with at most this many rows cannot overload a task, so they are filtered out before ranking.
_SKEW_THRESHOLD = 100


def empty_if_null(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_skewed(
    df: DataFrame, lookup: DataFrame, join_key: str, weight: str
) -> DataFrame:
    """Inner join with a lookup table of one row per key, whose ``weight`` column is the key's row count in ``df``.

    The most skewed keys use a bounded broadcast join, so only the remaining rows are shuffled. Both inputs are
    read more than once and should be materialized.
    """
    hot_keys = broadcast(
        lookup.filter(col(weight) > _SKEW_THRESHOLD)
        .orderBy(desc(weight), join_key)
        .limit(_MAX_SKEWED_KEYS)
    )
    return df.join(hot_keys, join_key).unionByName(
        df.join(hot_keys, join_key, "left_anti").join(lookup, join_key)
    )


def keep_first_document(docs: DataFrame, group_key: Column) -> DataFrame:
    """Keep the row with the smallest id in each group. Null ids sort last, and ties are broken by text.

    Spark also applies the rank filter before the shuffle, so each task emits one row per group regardless of its size.
    """
    key_col = unique_column_name(docs, "group")
    rank_col = unique_column_name(docs, "rank")
    window = Window.partitionBy(key_col).orderBy(asc_nulls_last("doc_id"), "text")
    ranked = docs.withColumn(key_col, group_key).withColumn(
        rank_col, row_number().over(window)
    )
    return ranked.filter(col(rank_col) == 1).drop(key_col, rank_col)
