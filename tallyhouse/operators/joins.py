"""Skew-tolerant joins and unions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

_ALL_PARTITIONS = 1 << 20
# Bloom filter size in 64-bit words, and the number of bits each key sets within a single word.
_FILTER_WORDS, _BITS_PER_KEY = 1 << 20, 3


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "left",
) -> DataFrame:
    """Join a large DataFrame to a lookup table with few rows per join key.

    There is no broadcast hint because lookup tables grow with the data. Spark broadcasts the table if it is
    small at runtime, and otherwise shuffles and splits skewed partitions. Skew join optimization requires
    the join to have its own shuffle on both sides, which Spark skips for a table just grouped by the join key.
    Coalescing to more partitions than exist moves no data but discards the known output partitioning.
    """
    return rows.join(
        lookup_df.coalesce(_ALL_PARTITIONS),
        on if isinstance(on, str | Column) else list(on),
        how,
    )


def join_lookup_null_safe(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join like :func:`join_lookup`, but with null-safe key equality to match ``groupBy`` semantics."""
    key_aliases = {key: f"_group_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for ``keys`` and definite non-matches, without shuffling them.

    Only a bounded-size Bloom filter is broadcast. The false positive rate grows with the number of keys,
    reaching about 5% at ten million. Matching is null-safe. Each output scans ``rows`` separately.
    """
    key_hash = xxhash64(*(col(name).cast("string") for name in keys.columns))
    word_index = shiftrightunsigned(key_hash, 32) % _FILTER_WORDS
    bit_positions = [
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    ]
    one = lit(1).cast("bigint")
    bitmask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (call_function("shiftleft", one, position) for position in bit_positions),
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    joined = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_match = coalesce("_bits", lit(0)).bitwiseAND(bitmask) == bitmask
    return joined.filter(might_match).drop(*bloom_filter.columns), joined.filter(
        ~might_match
    ).drop(*bloom_filter.columns)


def semi_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``keys``. Few non-matching rows are shuffled, even if ``keys`` cannot be broadcast."""
    return join_lookup(
        split_by_bloom_filter(rows, keys)[0], keys, keys.columns, "left_semi"
    )


def anti_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join materialized ``rows`` to ``keys``. Few of the returned rows are shuffled."""
    candidates, unmatched = split_by_bloom_filter(rows, keys)
    return unmatched.unionByName(
        join_lookup(candidates, keys, keys.columns, "left_anti")
    )


def join_rollups(dimension: DataFrame, *rollups: DataFrame) -> DataFrame:
    """Left-join rollups that are already at the dimension's grain, using the shared columns as join keys."""
    joined = dimension
    for rollup in rollups:
        joined = joined.join(
            rollup,
            [name for name in rollup.columns if name in dimension.columns],
            "left",
        )
    return joined


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
