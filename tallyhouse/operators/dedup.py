"""Deduplication and record versioning."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    desc,
    explode,
    get,
    greatest,
    lit,
    row_number,
    split,
    struct,
    when,
)

from tallyhouse.operators.joins import split_by_bloom_filter
from tallyhouse.storage.scratch import materialize

SINCE, UNTIL = "_since", "_until"


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bulky: Sequence[str] = (),
) -> DataFrame:
    """Keep the latest row per key by ``order``. Nulls sort lowest, and null keys form one group.

    Spark applies the rank filter both before and after the shuffle, so each task shuffles one row per key,
    even for a hot key. The remaining columns break ties, which makes the result independent of input order.
    It also means that all downstream branches of a plan need the same columns and reuse the shuffle.

    Args:
        bulky: Large columns excluded from tie-breaking, so they are shuffled only if the plan uses them.
    """
    window = Window.partitionBy(*keys).orderBy(
        *map(desc, _with_tie_breakers(order, rows, (*keys, *bulky)))
    )
    return (
        rows.withColumn("_rank", row_number().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def group_to_latest(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate like :func:`latest_per_key`, but with an aggregation, which is somewhat slower.

    This variant can add each key's row count as ``count_as``. Spark also knows that the resulting keys are
    unique, so it can eliminate a lookup join against the result when none of its columns are used.
    """
    latest = F.max(struct(*_with_tie_breakers(order, rows, keys))).alias("_latest")
    count_cols = [count_as] if count_as else []
    grouped = rows.groupBy(*keys).agg(
        latest, *(count("*").alias(name) for name in count_cols)
    )
    return grouped.select(*keys, "_latest.*", *count_cols)


def split_duplicate_candidates(
    materialized_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split materialized rows into possible duplicates and rows with a guaranteed unique key. Only keys are shuffled."""
    return split_by_bloom_filter(
        materialized_df, find_duplicate_keys(materialized_df, [key])
    )


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, materialized to scratch storage. Null keys form one group."""
    return materialize(rows.groupBy(*keys).count().filter("count > 1").select(*keys))


def with_validity_interval(
    versions: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """Add the interval in which each row was its key's latest by ``order``, in one pass for any number of days.

    A row is valid from its arrival, ``SINCE`` (inclusive), to the earliest arrival of a higher-ranked row,
    ``UNTIL`` (exclusive; null if there is none). Rows that were never the latest version are dropped.

    Args:
        versions: Rows with the :func:`first_day_position` of their arrival date in ``SINCE``. Each key must have
            at most one row per day.
    """
    descending_order = map(desc, _with_tie_breakers(order, versions, [key]))
    preceding_window = (
        Window.partitionBy(key)
        .orderBy(*descending_order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    arrived_versions = versions.filter(col(SINCE).isNotNull())
    return arrived_versions.withColumn(
        UNTIL, F.min(SINCE).over(preceding_window)
    ).filter(f"{UNTIL} IS NULL OR {SINCE} < {UNTIL}")


def explode_by_day(
    intervals: DataFrame, days: Sequence[date], day_col: str
) -> DataFrame:
    """Explode each row into one row per date in ``days`` (sorted ascending) within its validity interval."""
    num_days = greatest(coalesce(UNTIL, lit(len(days) + 1)) - col(SINCE), lit(0))
    return intervals.withColumn(
        day_col, explode(F.slice(_array_literal(days, "date"), SINCE, num_days))
    ).drop(SINCE, UNTIL)


def first_day_position(arrival_date: Column, days: Sequence[date]) -> Column:
    """Return the 1-based position of the first date in ``days`` on or after ``arrival_date``, or null if none."""
    if not days:
        return lit(None).cast("int")
    positions = [
        bisect_left(days, days[0] + timedelta(offset)) + 1
        for offset in range((days[-1] - days[0]).days + 1)
    ]
    offset = greatest(datediff(arrival_date, lit(days[0])), lit(0))
    return when(arrival_date.isNotNull(), get(_array_literal(positions, "int"), offset))


def _with_tie_breakers(
    order: Sequence[str], rows: DataFrame, excluded_cols: Sequence[str]
) -> list[str]:
    return [
        *order,
        *(name for name in rows.columns if name not in (*order, *excluded_cols)),
    ]


def _array_literal(values: Sequence[int | date], element_type: str) -> Column:
    """Build an array literal, passing it to Spark as a single string rather than element by element."""
    elements = split(lit(",".join(map(str, values))), ",") if values else array()
    return elements.cast(f"array<{element_type}>")
