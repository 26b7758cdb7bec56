"""Spend category prediction for invoices.

The model is a decision list. Each invoice feature, such as the vendor or a word in the vendor's name, maps to
its most frequent category, and each invoice gets the category of its highest-confidence rule. The rules are
stored in a DataFrame, so there is no limit on the number of vendors or categories.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    explode_outer,
    floor,
    greatest,
    lit,
    log2,
    md5,
    struct,
)

from tallyhouse.functions.text import is_non_empty, extract_distinct_words
from tallyhouse.models.holdout import TRAIN, in_split, split
from tallyhouse.operators.joins import join_lookup
from tallyhouse.storage.scratch import materialize
from tallyhouse.tables import Source, open_tables

# Pseudocount of misses added to every rule, so that a single invoice cannot give it high confidence.
_RULE_SMOOTHING = 2


def suggest_categories(invoices: DataFrame) -> DataFrame:
    """Return each invoice's ``split``, ``category`` and ``suggested_category`` (null if there are no training rows)."""
    features = invoices.select(
        "expense_id",
        "split",
        "category",
        explode_outer(_invoice_features()).alias("clue"),
    )
    # Compute the global majority rule as a scalar. As a feature, it would be a skewed join key shared by every invoice.
    global_rule = (
        _learn_majority_rules(invoices, []).filter("rule.suggests IS NOT NULL").scalar()
    )
    return (
        join_lookup(features, _learn_majority_rules(features, ["clue"]), "clue")
        .groupBy("expense_id", "split", "category")
        .agg(F.max("rule").alias("best"))
        .withColumn("suggested_category", greatest("best", global_rule)["suggests"])
        .drop("best")
    )


def expense_category_suggestions(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest a spend category for every invoice. Test rows are held out to measure accuracy."""
    invoices = open_tables(spark, source)["silver_expenses"].select(
        *("expense_id", "category", "vendor_name", "amount", "project_id"),
        split(is_non_empty(col("category")), md5("expense_id")),
    )
    return suggest_categories(materialize(invoices))


def _learn_majority_rules(df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Return one ``rule`` per group with its most frequent training category and a smoothed confidence score."""
    counts = (
        df.filter(in_split(TRAIN))
        .groupBy(*group_cols, "category")
        .agg(count("*").alias("hits"))
    )
    majority = F.max(struct("hits", "category"))
    confidence = (majority["hits"] / (F.sum("hits") + _RULE_SMOOTHING)).alias(
        "reliability"
    )
    return counts.groupBy(*group_cols).agg(
        struct(confidence, majority["category"].alias("suggests")).alias("rule")
    )


def _invoice_features() -> Column:
    """Build a feature array from the vendor, log2 amount bucket, project and words in the vendor's name."""
    categorical_features = array(
        concat(lit("vendor="), "vendor_name"),
        concat(lit("size="), floor(log2("amount"))),
        concat(lit("project="), "project_id"),
    )
    return concat(
        array_compact(categorical_features), extract_distinct_words("vendor_name")
    )
