"""Silver layer: deduplicated, validated records, plus a shared quarantine table of currently rejected records."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyhouse.functions.dates import week_key
from tallyhouse.jobs.serving import refresh_dashboards
from tallyhouse.operators.dedup import (
    group_to_latest,
    latest_per_key,
    split_duplicate_candidates,
)
from tallyhouse.operators.joins import union_all, semi_join_keys, anti_join_keys
from tallyhouse.operators.pruning import in_small_tasks, near_ids
from tallyhouse.operators.quality import PASSED, has_outcome, count_by_outcome
from tallyhouse.plans.silver import (
    COPY_COUNT_COLUMN,
    ENTITIES,
    ENTRIES,
    QUARANTINE_TABLE,
    Entity,
)
from tallyhouse.reports.dashboards import quarantine_audit
from tallyhouse.session import side_by_side
from tallyhouse.settings import Settings
from tallyhouse.storage.progress import changed_slices
from tallyhouse.storage.scratch import cached, materialize, scratch_scope
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.drain import BATCH
from tallyhouse.tables import WEEK_COLUMN, StoredTables, Tables

log = logging.getLogger(__name__)

# State tables: invalid latest versions, kept so that older versions cannot reappear, and row counts per batch.
_WITHHELD = "_entries_withheld"
_BATCH_SIZES = "_entries_per_batch"
_ENTRY_VERSION_COLUMNS = list(
    dict.fromkeys([*ENTRIES.columns, *ENTRIES.details, *ENTRIES.precedence])
)


class RoutingCounts(NamedTuple):
    """An entity's row counts by validation outcome. The last three fields sum to ``distinct_rows``."""

    entity: str
    input_rows: int
    distinct_rows: int
    passed: int
    quarantined: int
    dropped: int


def refresh_silver(
    source: Tables,
    warehouse: Warehouse,
    entities: Sequence[Entity] = ENTITIES,
    anew: bool = False,
) -> list[RoutingCounts]:
    """Refresh Silver and the quarantine from the Bronze tables in ``source``, using a single run date and timestamp.

    Time entries from the warehouse's own Bronze are merged incrementally unless ``anew`` is set; the rest is rebuilt.
    """
    is_same_warehouse = (
        isinstance(source, StoredTables) and source.warehouse.root == warehouse.root
    )

    def refresh(entity: Entity) -> RoutingCounts:
        bronze_df = source[entity.bronze_table]
        if entity is ENTRIES and is_same_warehouse and BATCH in bronze_df.columns:
            merge_entries(warehouse, source.settings, anew)
            return _count_entry_outcomes(warehouse)
        return refresh_entity(
            entity,
            bronze_df,
            warehouse,
            source.settings,
            is_same_warehouse and entity is not ENTRIES,
        )

    routing_counts = side_by_side(
        warehouse.spark, [partial(refresh, entity) for entity in entities]
    )
    refresh_dashboards(warehouse, [quarantine_audit])
    return routing_counts


def refresh_entity(
    entity: Entity,
    bronze_df: DataFrame,
    warehouse: Warehouse,
    settings: Settings,
    minimize_shuffle: bool = False,
) -> RoutingCounts:
    """Overwrite the entity's Silver table and quarantine partition. By default, Bronze is parsed and shuffled once.

    Args:
        minimize_shuffle: Scan Bronze several times so that only duplicates are shuffled. Use when scans are cheap.
    """
    deduplicated_df = (
        _deduplicate_with_minimal_shuffle(entity, bronze_df)
        if minimize_shuffle
        else entity.counted_survivors(bronze_df)
    )
    with cached(entity.judge(deduplicated_df, settings)) as validated_df:
        routing_counts = RoutingCounts(
            entity.name,
            **count_by_outcome(validated_df, COPY_COUNT_COLUMN).first().asDict(),
        )
        silver_df = entity.passed(validated_df).withColumn(
            "_transformed_at", lit(settings.started_at)
        )
        writes = [
            partial(warehouse.replace, entity.silver_table, silver_df),
            partial(replace_rejects, entity, validated_df, warehouse, settings),
        ]
        side_by_side(warehouse.spark, writes)
    log.info("%s", routing_counts)
    return routing_counts


def merge_entries(warehouse: Warehouse, settings: Settings, anew: bool = False) -> None:
    """Merge new Bronze batches into the Silver time entries and their quarantine partition.

    The result matches a full rebuild, but only new batches are parsed. Silver is partitioned by work week and sorted
    by id, so existing versions are found with a pruned scan and only changed partitions are rewritten. Withheld
    records are revalidated, which releases future-dated entries once their work date is reached. The latest version
    always takes precedence, so the merge is idempotent and can be rerun after an interruption.

    Args:
        anew: Run a full refresh from Bronze. Required after a rule change or the loss of a partition.
    """
    table = ENTRIES.silver_table
    is_incremental = not anew and _can_resume(warehouse, settings.today)
    pending_batches = changed_slices(
        warehouse, ENTRIES.bronze_table, table, anew=not is_incremental
    )
    with scratch_scope(warehouse.spark), pending_batches as batch_ids:
        bronze_df = warehouse.read(ENTRIES.bronze_table).filter(
            col(BATCH).isin(batch_ids)
        )
        incoming_df = materialize(ENTRIES.clean(bronze_df, [BATCH]))
        if is_incremental:
            validated_df = _upsert_entries(
                incoming_df.select(*_ENTRY_VERSION_COLUMNS), warehouse, settings
            )
        else:
            validated_df = _full_refresh_entries(
                incoming_df.drop(BATCH), warehouse, settings
            )

        withheld_df = (
            validated_df.filter(~has_outcome(PASSED))
            .select(*_ENTRY_VERSION_COLUMNS, "outcome")
            .hint("rebalance")
        )
        batch_sizes_df = incoming_df.groupBy(BATCH).agg(
            count("*").alias(COPY_COUNT_COLUMN)
        )
        writes = [
            partial(warehouse.replace, _WITHHELD, withheld_df),
            partial(warehouse.upsert, _BATCH_SIZES, batch_sizes_df, [BATCH]),
            partial(replace_rejects, ENTRIES, validated_df, warehouse, settings),
        ]
        side_by_side(warehouse.spark, writes)


def replace_rejects(
    entity: Entity, judged: DataFrame, warehouse: Warehouse, settings: Settings
) -> None:
    """Overwrite the entity's quarantine partition, clearing it if there are no rejected records."""
    # Rejected records are few and spread across all tasks, so rebalance to avoid writing many small files.
    rejected_df = entity.rejects(judged, settings).hint("rebalance")
    warehouse.replace_slice(
        QUARANTINE_TABLE, rejected_df, "source_table", entity.source_label
    )


def _deduplicate_with_minimal_shuffle(
    entity: Entity, bronze_df: DataFrame
) -> DataFrame:
    duplicate_candidates_df, unique_df = split_duplicate_candidates(
        entity.clean(bronze_df), entity.key
    )
    latest_df = group_to_latest(
        duplicate_candidates_df,
        [entity.key],
        entity.precedence,
        count_as=COPY_COUNT_COLUMN,
    )
    return latest_df.unionByName(unique_df.withColumn(COPY_COUNT_COLUMN, lit(1)))


def _can_resume(warehouse: Warehouse, today: date) -> bool:
    """Return whether Silver was built by merges and has no future-dated entries, such as from a later run date."""
    if not warehouse.exists(ENTRIES.silver_table):
        return False
    silver_df = warehouse.read(ENTRIES.silver_table)
    is_future_dated = (col(WEEK_COLUMN) >= week_key(lit(today))) & (
        col("work_date") > today
    )
    return (
        WEEK_COLUMN in silver_df.columns and silver_df.filter(is_future_dated).isEmpty()
    )


def _full_refresh_entries(
    copies: DataFrame, warehouse: Warehouse, settings: Settings
) -> DataFrame:
    """Overwrite Silver, shuffling only duplicate candidates. Return the latest versions with validation outcomes."""
    duplicate_candidates_df, unique_df = split_duplicate_candidates(copies, ENTRIES.key)
    latest_df = materialize(
        latest_per_key(duplicate_candidates_df, [ENTRIES.key], ENTRIES.precedence)
    )
    validated_dfs = [ENTRIES.judge(df, settings) for df in (unique_df, latest_df)]
    warehouse.replace(
        ENTRIES.silver_table,
        _partition_by_week(*(_to_silver_entries(df, settings) for df in validated_dfs)),
        sliced_by=WEEK_COLUMN,
    )
    return union_all(validated_dfs)


def _upsert_entries(
    incoming_df: DataFrame, warehouse: Warehouse, settings: Settings
) -> DataFrame:
    """Upsert incoming and withheld entries into Silver. Return the latest versions with validation outcomes."""
    key = ENTRIES.key
    silver_df = warehouse.read(ENTRIES.silver_table)
    withheld_dfs = (
        [warehouse.read(_WITHHELD).drop("outcome")]
        if warehouse.exists(_WITHHELD)
        else []
    )
    matched_df = materialize(
        semi_join_keys(
            silver_df.filter(near_ids(incoming_df, key)), incoming_df.select(key)
        )
    )

    # Only stored rows have a week value, so it breaks ties in their favor when the same version is replayed.
    latest_df = latest_per_key(
        union_all([matched_df, incoming_df, *withheld_dfs]),
        [key],
        [*ENTRIES.precedence, WEEK_COLUMN],
    )
    validated_df = materialize(ENTRIES.judge(latest_df, settings))
    inserts_df = _to_silver_entries(
        validated_df.filter(col(WEEK_COLUMN).isNull()), settings
    )
    deletes_df = matched_df.join(
        validated_df.filter(has_outcome(PASSED)), [key, WEEK_COLUMN], "left_anti"
    )
    changed_weeks = [
        week
        for (week,) in inserts_df.select(WEEK_COLUMN)
        .union(deletes_df.select(WEEK_COLUMN))
        .distinct()
        .collect()
    ]
    if changed_weeks:
        # Previously withheld entries are not in matched_df, but an interrupted merge may already have written them.
        affected_keys_df = matched_df.select(key).union(inserts_df.select(key))
        unaffected_df = anti_join_keys(
            in_small_tasks(silver_df, WEEK_COLUMN, changed_weeks), affected_keys_df
        )
        retained_df = validated_df.filter(
            has_outcome(PASSED) & col(WEEK_COLUMN).isin(changed_weeks)
        ).select(*silver_df.columns)
        merged_df = _partition_by_week(
            unaffected_df, union_all([retained_df, inserts_df])
        )
        warehouse.replace_slices(
            ENTRIES.silver_table, merged_df, WEEK_COLUMN, changed_weeks
        )
    return validated_df


def _partition_by_week(bulk_df: DataFrame, remainder_df: DataFrame) -> DataFrame:
    """Union the entries and sort each partition by week and id. Only ``remainder_df`` is shuffled, by week."""
    return union_all(
        [bulk_df, remainder_df.hint("rebalance", col(WEEK_COLUMN))]
    ).sortWithinPartitions(WEEK_COLUMN, ENTRIES.key)


def _to_silver_entries(judged: DataFrame, settings: Settings) -> DataFrame:
    transformed_at = lit(settings.started_at).alias("_transformed_at")
    return judged.filter(has_outcome(PASSED)).select(
        *_ENTRY_VERSION_COLUMNS,
        transformed_at,
        week_key("work_date").alias(WEEK_COLUMN),
    )


def _count_entry_outcomes(warehouse: Warehouse) -> RoutingCounts:
    (input_count,) = warehouse.read(_BATCH_SIZES).agg(F.sum(COPY_COUNT_COLUMN)).first()
    passed_df = warehouse.read(ENTRIES.silver_table).select(
        lit(PASSED).alias("outcome")
    )
    outcomes_df = passed_df.union(
        warehouse.read(_WITHHELD).select("outcome")
    ).withColumn(COPY_COUNT_COLUMN, lit(0))
    routing_counts = RoutingCounts(
        ENTRIES.name,
        **count_by_outcome(outcomes_df, COPY_COUNT_COLUMN).first().asDict()
        | {"input_rows": input_count or 0},
    )
    log.info("%s", routing_counts)
    return routing_counts
