"""Running totals, lags, ranks and medians for groups too large for a single task.

A window function sends an entire group to one task. These operators range-partition each group into blocks
by sort order, apply the window within each block, and combine the results using one summary row per block.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tallyhouse.functions.numbers import zero_if_null, percent, total
from tallyhouse.operators.joins import join_lookup_null_safe
from tallyhouse.storage.scratch import materialize

BLOCK_COLUMN = "_block"
SortOrder = Sequence[Column | str]


def with_range_blocks(
    df: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Range-partition the rows into evenly sized blocks and add the block ID as ``BLOCK_COLUMN``.

    ``order`` should be unique within a group, since tied rows share a block. Range boundaries are sampled,
    so the result is materialized to keep blocks stable across downstream reads and task retries.
    """
    return materialize(
        df.repartitionByRange(*keys, *order).withColumn(
            BLOCK_COLUMN, spark_partition_id()
        )
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    totals: Mapping[str, Column],
    blocks: Sequence[str] = (BLOCK_COLUMN,),
) -> DataFrame:
    """Add the cumulative sum of each measure within its group, including the current row.

    Args:
        totals: Mapping of output column name to the measure to sum.
        blocks: Columns that are non-decreasing in ``order``. Defaults to the block ID from :func:`with_range_blocks`.
    """
    running_window = (
        Window.partitionBy(*keys, *blocks)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = df.withColumns(
        {name: F.sum(measure).over(running_window) for name, measure in totals.items()}
    )
    offset_measures = {f"_carried_{name}": measure for name, measure in totals.items()}
    return (
        join_lookup_null_safe(
            local_totals,
            _aggregate_preceding_blocks(df, keys, blocks, F.sum, offset_measures),
            [*keys, *blocks],
        )
        .withColumns(
            {
                name: zero_if_null(name) + zero_if_null(f"_carried_{name}")
                for name in totals
            }
        )
        .drop(*offset_measures)
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add the previous row's ``order`` columns as a struct, or null for the first row of each group."""
    df = with_range_blocks(df, keys, order)
    sort_key = struct(*order)
    lagged = df.withColumn(
        output_col,
        lag(sort_key).over(Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(*order)),
    )
    preceding_max = _aggregate_preceding_blocks(
        df, keys, [BLOCK_COLUMN], F.max, {"_carried": sort_key}
    )
    return (
        join_lookup_null_safe(lagged, preceding_max, [*keys, BLOCK_COLUMN])
        .withColumn(output_col, coalesce(output_col, "_carried"))
        .drop("_carried", BLOCK_COLUMN)
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Rank rows within each group by ``value_col`` descending. Ties share a rank and leave gaps, as in SQL ``RANK``."""
    order = [desc(value_col)]
    value_counts = with_range_blocks(
        df.groupBy(*keys, value_col).agg(count("*").alias("_ties")), keys, order
    )
    cumulative_counts = with_running_totals(
        value_counts, keys, order, {"_through": col("_ties")}
    )
    ranks = cumulative_counts.select(
        *keys, value_col, (col("_through") - col("_ties") + 1).alias(output_col)
    )
    return join_lookup_null_safe(df, ranks, [*keys, value_col])


def with_percent_of_total(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``value_col`` as a percentage of its group total, or null if the total is 0."""
    totals = df.groupBy(*keys).agg(total(value_col).alias("_total"))
    return (
        join_lookup_null_safe(df, totals, keys)
        .withColumn(output_col, percent(value_col, "_total"))
        .drop("_total")
    )


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Compute the exact median and the count (``observations``) of each group's non-null values.

    Avoids Spark's built-in ``median``, which holds all distinct values of a group in one task's memory.
    """
    values = df.select(*keys, value.alias("_value")).filter(col("_value").isNotNull())
    value_counts = with_range_blocks(
        values.groupBy(*keys, "_value").agg(count("*").alias("_ties")), keys, ["_value"]
    )
    group_sizes = value_counts.groupBy(*keys).agg(F.sum("_ties").alias("observations"))
    cumulative_counts = join_lookup_null_safe(
        with_running_totals(value_counts, keys, ["_value"], {"_through": col("_ties")}),
        group_sizes,
        keys,
    )
    lower_median = F.min(
        when(col("_through") * 2 >= col("observations"), col("_value"))
    )
    upper_median = F.min(when(col("_through") * 2 > col("observations"), col("_value")))
    return cumulative_counts.groupBy(*keys, "observations").agg(
        ((lower_median + upper_median) / 2).alias(output_col)
    )


def _aggregate_preceding_blocks(
    df: DataFrame,
    keys: Sequence[str],
    blocks: Sequence[str],
    agg_func: Callable[[Column | str], Column],
    measures: Mapping[str, Column],
) -> DataFrame:
    """For each block, aggregate the measures over all preceding blocks. Each group's first block is omitted."""
    block_summaries = df.groupBy(*keys, *blocks).agg(
        *(agg_func(measure).alias(name) for name, measure in measures.items())
    )
    window = Window.partitionBy(*keys).orderBy(*blocks)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_aggregates = block_summaries.select(
        *keys,
        *blocks,
        row_number().over(window).alias("_number"),
        *(agg_func(name).over(preceding_window).alias(name) for name in measures),
    )
    return preceding_aggregates.filter(col("_number") > 1).drop("_number")
