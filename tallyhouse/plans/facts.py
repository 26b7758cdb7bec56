"""Transaction fact tables: one row per Silver record, with natural keys resolved to surrogate keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tallyhouse.functions.dates import date_key
from tallyhouse.functions.keys import UNKNOWN_KEY, surrogate_key
from tallyhouse.functions.numbers import round_half_up
from tallyhouse.operators.joins import join_lookup, union_all
from tallyhouse.settings import RateCard
from tallyhouse.storage.scratch import materialize

# Maps each natural key column in a fact to its surrogate key column.
SURROGATE_KEYS = {"project_id": "project_key", "task_id": "task_key"}


def with_derived_keys(df: DataFrame) -> DataFrame:
    """Derive surrogate keys from the natural keys without checking that they exist in the dimensions."""
    return df.withColumns(
        {
            SURROGATE_KEYS[id_col]: surrogate_key(col(id_col))
            for id_col in SURROGATE_KEYS
            if id_col in df.columns
        }
    )


def with_looked_up_keys(
    df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Look up surrogate keys in ``dimensions``, keyed by natural key column. Null or unmatched IDs get ``UNKNOWN_KEY``.

    The input is scanned once, and Spark eliminates joins whose surrogate key is unused.
    """
    for id_col, dimension in dimensions.items():
        df = join_lookup(
            df, dimension.select(id_col, SURROGATE_KEYS[id_col]), id_col
        ).withColumn(SURROGATE_KEYS[id_col], _key_or_unknown(SURROGATE_KEYS[id_col]))
    return df


def with_validated_keys(
    df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Add the same keys as :func:`with_looked_up_keys` to a materialized table, without shuffling its rows.

    Surrogate keys are derived from natural keys, so dimensions are needed only for an existence check. The distinct
    orphan IDs are materialized first, so Spark knows their size and broadcasts them, or shuffles if there are too many.
    """

    def find_orphan_ids(id_col: str) -> DataFrame:
        unmatched_ids = (
            df.select(id_col)
            .dropna()
            .distinct()
            .join(dimensions[id_col], id_col, "left_anti")
        )
        return unmatched_ids.select(
            lit(id_col).alias("_kind"), col(id_col).alias("_orphan")
        )

    orphan_ids = materialize(union_all(map(find_orphan_ids, dimensions)))
    for id_col in dimensions:
        resolved_key = when(
            col("_orphan").isNull(), surrogate_key(col(id_col))
        ).otherwise(UNKNOWN_KEY)
        joined = join_lookup(
            df,
            orphan_ids.filter(col("_kind") == id_col).drop("_kind"),
            col(id_col) == col("_orphan"),
        )
        df = joined.withColumn(SURROGATE_KEYS[id_col], resolved_key).drop("_orphan")
    return df


def materialize_user_rates(users: DataFrame) -> DataFrame:
    """Materialize the user rate lookup, deriving ``user_key`` afterwards so it stays small enough to broadcast."""
    return materialize(users.select("user_id", "hourly_rate")).withColumn(
        "user_key", surrogate_key(col("user_id"))
    )


def labor_cost(rate: Column | str, rate_card: RateCard) -> Column:
    """Compute hours worked times ``rate``, rounded to cents. A null rate falls back to the rate card's base rate."""
    return round_half_up(
        col("hours_worked") * coalesce(rate, lit(rate_card.base_rate)), 2
    )


def with_labor_cost(
    entries: DataFrame, users: DataFrame, rate_card: RateCard
) -> DataFrame:
    """Add ``user_key`` and ``labor_cost``. The user's current rate applies to all historical entries."""
    joined = join_lookup(
        entries, users.select("user_id", "user_key", "hourly_rate"), "user_id"
    )
    with_cost = joined.withColumns(
        {
            "user_key": _key_or_unknown("user_key"),
            "labor_cost": labor_cost("hourly_rate", rate_card),
        }
    )
    return with_cost.drop("hourly_rate")


def build_fact_timesheet(
    entries: DataFrame,
    users: DataFrame,
    rate_card: RateCard,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Build ``fact_timesheet`` from entries with surrogate keys. The project comes from the entry, not its task."""
    return with_labor_cost(entries, users, rate_card).select(
        *("entry_id", "user_key", "project_key", "task_key"),
        date_key("work_date").alias("date_key"),
        *("hours_worked", "labor_cost", "progress_pct", "activity_description"),
        *extra_cols,
    )


def build_fact_expenses(
    invoices: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Build ``fact_expenses`` from invoices with surrogate keys. Undated invoices have a null ``date_key``."""
    return invoices.select(
        *("expense_id", "project_key"),
        date_key("expense_date").alias("date_key"),
        *("category", "vendor_name"),
        col("amount").alias("expense_amount"),
        "raw_uri",
        *extra_cols,
    )


def build_fact_project_documents(
    documents: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Build ``fact_project_documents`` from documents with surrogate keys."""
    columns = (
        "document_id",
        "project_key",
        "task_key",
        "file_name",
        "file_type",
        "file_size_mb",
    )
    return documents.select(*columns, lit(1).alias("document_count"), *extra_cols)


def _key_or_unknown(key: str) -> Column:
    return coalesce(key, lit(UNKNOWN_KEY))
