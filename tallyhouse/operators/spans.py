"""Validity intervals over day positions, from ``SINCE`` (inclusive) to ``UNTIL`` (exclusive; null if open-ended)."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    collect_set,
    get,
    greatest,
    inline,
    lag,
    least,
    row_number,
    sort_array,
    struct,
    transform,
)

from tallyhouse.operators.dedup import SINCE, UNTIL
from tallyhouse.operators.joins import join_lookup


def drop_unchanged_versions(versions: DataFrame, key: str, order_col: str) -> DataFrame:
    """Drop versions that match the key's previous version in every column except ``order_col``."""
    window = Window.partitionBy(key).orderBy(order_col)
    # Compare column by column: a struct comparison would shuffle the values twice, as columns and in the struct.
    equality_checks = (
        col(name).eqNullSafe(lag(name).over(window))
        for name in versions.drop(key, order_col).columns
    )
    is_unchanged = reduce(operator.and_, equality_checks, row_number().over(window) > 1)
    return (
        versions.withColumn("_repeats", is_unchanged)
        .filter("NOT _repeats")
        .drop("_repeats")
    )


def split_at_boundaries(intervals: DataFrame, key: str) -> DataFrame:
    """Split intervals at every boundary for the same key, so that a key's segments are identical or disjoint."""
    boundary_sets = [
        collect_set(name).over(Window.partitionBy(key)) for name in (SINCE, UNTIL)
    ]

    def build_segment(boundary: Column, index: Column) -> Column:
        return struct(boundary.alias(SINCE), get("_cuts", index + 1).alias(UNTIL))

    def is_within_interval(segment: Column) -> Column:
        return (segment[SINCE] >= col(SINCE)) & (
            col(UNTIL).isNull() | (segment[SINCE] < col(UNTIL))
        )

    other_cols = [name for name in intervals.columns if name not in (SINCE, UNTIL)]
    with_boundaries = intervals.withColumn(
        "_cuts", sort_array(array_union(*boundary_sets))
    )
    return with_boundaries.select(
        *other_cols,
        inline(F.filter(transform("_cuts", build_segment), is_within_interval)),
    )


def lookup_overlapping(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Join with :func:`join_lookup`, returning one row per interval overlap.

    For each key, the intervals in ``lookup_df`` must cover those in ``df``.
    """
    joined = join_lookup(
        df, lookup_df.withColumnsRenamed({SINCE: "_from", UNTIL: "_to"}), on
    )
    overlaps = joined.withColumns(
        {SINCE: greatest(SINCE, "_from"), UNTIL: least(UNTIL, "_to")}
    )
    return overlaps.filter(f"{UNTIL} IS NULL OR {SINCE} < {UNTIL}").drop("_from", "_to")
