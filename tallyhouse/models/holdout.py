"""Deterministic assignment of records to train, test and scoring splits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, substring, when

TRAIN, TEST, SCORE = "train", "test", "score"
# Three of the sixteen hex digits, so about 19% of the labelled records.
_HELD_OUT_DIGITS = ("0", "1", "2")


def split(is_labelled: Column, id_hash: Column) -> Column:
    """Assign a record to a split using a hash of its ID, so the assignment is stable as the data grows."""
    is_held_out = substring(id_hash, 1, 1).isin(*_HELD_OUT_DIGITS)
    return (
        when(is_labelled, when(is_held_out, TEST).otherwise(TRAIN))
        .otherwise(SCORE)
        .alias("split")
    )


def in_split(split_name: str) -> Column:
    """Return a predicate matching rows in the given split."""
    return col("split") == split_name
