"""A Bloom filter built with DataFrame operations, used to avoid shuffling most rows.

It starts as a counting filter wide enough that keys rarely collide, stored sparsely as one row per nonzero
counter. Counters that reach the minimum count are folded into the fewest bitmap pages that keep the false positive
rate low, and the pages are broadcast. All bits for a key are on one page, so a membership test is a single lookup.
"""

from __future__ import annotations

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    broadcast,
    coalesce,
    col,
    conv,
    explode,
    getbit,
    lit,
    shiftright,
    substring,
    xxhash64,
)

from tallyhouse.llm.frames import unique_column_name
from tallyhouse.storage.scratch import materialize

MAX_FILTER_BYTES = 128 << 20
# The size of Spark's bitmap aggregate.
_PAGE_BITS = 32_768
_NUM_HASHES = 3
# With at most one bit in eight set, the false positive rate is at most 1 in 512.
_SPARSITY_FACTOR = 8


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of keys with possible false positives but no false negatives."""

    pages: DataFrame
    page_count: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Column,
        min_count: int = 1,
        max_bytes: int = MAX_FILTER_BYTES,
    ) -> BloomFilter:
        """Build a filter from the keys that occur at least ``min_count`` times. Null is treated as a regular key.

        Args:
            max_bytes: Maximum broadcast size. Hitting this limit only increases the false positive rate.
        """
        key_hash = col("hashed")
        probes_df = df.select(xxhash64(key).alias("hashed")).select(
            _block_hash(key_hash).alias("block"),
            explode(array(*_bit_positions(key_hash))).alias("bit"),
        )
        counters_df = probes_df.groupBy("block", "bit").count()
        set_bits_df = materialize(
            counters_df.filter(col("count") >= min_count).drop("count")
        )

        log2_target_pages = math.ceil(
            math.log2(max(1, set_bits_df.count() * _SPARSITY_FACTOR / _PAGE_BITS))
        )
        log2_max_pages = math.floor(math.log2(max(1, max_bytes * 8 / _PAGE_BITS)))
        page_count = 2 ** min(log2_target_pages, log2_max_pages)
        page_bits_df = set_bits_df.select(
            col("block").bitwiseAND(page_count - 1).alias("page"), "bit"
        )
        # Repartition before aggregating, or every task would shuffle a nearly empty partial bitmap for every page.
        return cls(
            page_bits_df.repartition("page")
            .groupBy("page")
            .agg(bitmap_construct_agg("bit")),
            page_count,
        )

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches, without shuffling it."""
        hash_col, page_col, bitmap_col = (
            unique_column_name(df, name) for name in ("hashed", "page", "bitmap")
        )
        join_condition = _block_hash(col(hash_col)).bitwiseAND(
            self.page_count - 1
        ) == col(page_col)
        pages_df = broadcast(self.pages.toDF(page_col, bitmap_col))
        joined_df = df.withColumn(hash_col, xxhash64(key)).join(
            pages_df, join_condition, "left"
        )
        all_bits_set = reduce(
            operator.and_,
            (
                _is_bit_set(col(bitmap_col), bit)
                for bit in _bit_positions(col(hash_col))
            ),
        )
        might_contain = coalesce(all_bits_set, lit(False))
        return joined_df.filter(might_contain).drop(
            hash_col, page_col, bitmap_col
        ), joined_df.filter(~might_contain).drop(hash_col, page_col, bitmap_col)


def _block_hash(key_hash: Column) -> Column:
    return shiftright(key_hash, 32).cast("int")


def _bit_positions(key_hash: Column) -> list[Column]:
    return [
        F.hash(key_hash, lit(salt)).bitwiseAND(_PAGE_BITS - 1)
        for salt in range(_NUM_HASHES)
    ]


def _is_bit_set(bitmap: Column, bit: Column) -> Column:
    byte = conv(F.hex(substring(bitmap, shiftright(bit, 3) + 1, 1)), 16, 10).cast("int")
    return getbit(byte, bit.bitwiseAND(7)) == 1
