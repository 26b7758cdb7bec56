"""Declarative data quality rules: one definition gives both the validation outcome and the failure reason."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, count_if, lit, when

from tallyhouse.functions.numbers import zero_if_null

PASSED = "passed"
QUARANTINED = "quarantined"
DROPPED = "dropped"
UNDECIDED_REASON = "Rule could not be evaluated"
UNKNOWN_RECORD_ID = "UNKNOWN"
REASON_SEPARATOR = "; "


@dataclass(frozen=True)
class Rule:
    """A condition that valid records must satisfy, and its failure message."""

    holds: Column
    message: str


def verdict(
    rules: Sequence[Rule], quarantine_undecided: bool = False
) -> dict[str, Column]:
    """Build the ``outcome`` and ``issue_reason`` validation columns.

    A row passes if all rules are true. It is quarantined if any rule is false, with the failure messages
    joined in rule order. Otherwise a rule evaluated to null, and the row is dropped, or quarantined
    if ``quarantine_undecided`` is set. Only quarantined rows have a reason.
    """
    is_valid = reduce(operator.and_, (rule.holds for rule in rules))
    reason = when(
        ~is_valid,
        concat_ws(
            REASON_SEPARATOR, *(when(~rule.holds, rule.message) for rule in rules)
        ),
    )
    if quarantine_undecided:
        reason = reason.when(is_valid.isNull(), UNDECIDED_REASON)
    outcome_if_null = QUARANTINED if quarantine_undecided else DROPPED
    outcome = (
        when(is_valid, PASSED).when(~is_valid, QUARANTINED).otherwise(outcome_if_null)
    )
    return {"outcome": outcome, "issue_reason": reason}


def has_outcome(outcome: str) -> Column:
    """Return a predicate that matches rows with the given validation outcome."""
    return col("outcome") == outcome


def record_id(key: str) -> Column:
    """Return the quarantine record ID: the key as a string, or ``UNKNOWN_RECORD_ID`` if it is null."""
    return coalesce(col(key).cast("string"), lit(UNKNOWN_RECORD_ID)).alias("record_id")


def build_quarantine_records(
    validated_df: DataFrame, source_table: str, key: str, quarantined_at: datetime
) -> DataFrame:
    """Project the quarantined rows to the quarantine schema shared by all entities."""
    return validated_df.filter(has_outcome(QUARANTINED)).select(
        lit(source_table).alias("source_table"),
        record_id(key),
        "issue_reason",
        lit(quarantined_at).alias("quarantined_at"),
    )


def count_by_outcome(validated_df: DataFrame, count_col: str) -> DataFrame:
    """Return one row of input, distinct and per-outcome counts. ``count_col`` holds each record's input row count."""
    return validated_df.agg(
        zero_if_null(F.sum(count_col)).alias("input_rows"),
        count("*").alias("distinct_rows"),
        *(
            count_if(has_outcome(outcome)).alias(outcome)
            for outcome in (PASSED, QUARANTINED, DROPPED)
        ),
    )
