"""Archive tables that compute shared intermediate results once, for jobs that write multiple tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from copy import copy
from datetime import date
from threading import Lock
from typing import Any, NamedTuple, TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.operators.dedup import (
    SINCE,
    UNTIL,
    find_duplicate_keys,
    latest_per_key,
    with_validity_interval,
)
from tallyhouse.operators.joins import split_by_bloom_filter, union_all
from tallyhouse.operators.spans import split_at_boundaries, drop_unchanged_versions
from tallyhouse.plans import facts, marts
from tallyhouse.plans.dimensions import DIM_PROJECT, DIM_TASK, DIM_USER, Dimension
from tallyhouse.plans.silver import DOCUMENTS, ENTRIES, Entity
from tallyhouse.settings import Settings
from tallyhouse.sources import schemas
from tallyhouse.sources.archive import Archive
from tallyhouse.storage.scratch import materialize, scratch_scope
from tallyhouse.tables import ArchiveTables, History

T = TypeVar("T")


class _ResultCache:
    """Thread-safe cache that computes each result once, even when concurrent steps request the same key."""

    def __init__(self) -> None:
        self._locks: dict[str, Lock] = {}
        self._results: dict[str, Any] = {}

    def once(self, key: str, compute: Callable[[], T]) -> T:
        with self._locks.setdefault(key, Lock()):
            if key not in self._results:
                self._results[key] = compute()
            return self._results[key]

    def stored(self, key: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        return self.once(key, lambda: materialize(build_df()))


class _DedupCandidates(NamedTuple):
    """An entity's cleaned records before deduplication (``rows``) and their duplicate keys (``contested``)."""

    rows: DataFrame
    contested: DataFrame


class StagedTables(ArchiveTables):
    """Archive tables that materialize parsed time entries, dimension changes and marts to scratch storage.

    Deduplication shuffles only potential duplicates. Free-text columns are dropped from time entries.
    """

    def __init__(self, archive: Archive, settings: Settings | None = None):
        super().__init__(archive, settings)
        self._results = _ResultCache()

    @property
    def history(self) -> History:
        return self._results.once(
            "history", lambda: StagedHistory(self, self.archive.run_dates)
        )

    def with_files(self, exports: DataFrame, sidecars: DataFrame) -> StagedTables:
        """Return tables that also include the given files, reusing existing scratch data and parsing only new files."""
        return _IncrementalStagedTables(self, exports, sidecars)

    def judged(self, entity: Entity) -> DataFrame:
        deduplicated = self._survivors(entity)
        if entity.name in schemas.EXTRACTS:
            latest_date = (
                self.archive.extracts(entity.name).agg(F.max("extract_date")).scalar()
            )
            deduplicated = deduplicated.filter(col("extract_date") == latest_date).drop(
                "extract_date"
            )
        return entity.judge(deduplicated, self.settings)

    def copies(self, entity: Entity) -> tuple[DataFrame, DataFrame]:
        """Split cleaned records into potential duplicates and unique records, keeping extract date or arrival time."""
        return split_by_bloom_filter(*self._cleaned(entity))

    def changes(self, dimension: Dimension) -> DataFrame:
        """Return the rows of :meth:`Dimension.versions` that differ from the previous version."""

        def find_changes() -> DataFrame:
            entity = dimension.entity
            versions = entity.passed(
                entity.judge(self._survivors(entity), self.settings), ["extract_date"]
            )
            return drop_unchanged_versions(versions, entity.key, "extract_date")

        return self._results.stored(f"changes of {dimension.table}", find_changes)

    def _cleaned(self, entity: Entity) -> _DedupCandidates:
        return self._results.once(
            f"copies of {entity.name}", lambda: self._clean(entity)
        )

    def _clean(self, entity: Entity) -> _DedupCandidates:
        if entity.name in schemas.EXTRACTS:
            df = entity.clean(self.archive.extracts(entity.name), ["extract_date"])
        else:
            df = _stage_cleaned_records(self[entity.bronze_table], entity)
        return _DedupCandidates(df, find_duplicate_keys(df, _dedup_keys(entity)))

    def _survivors(self, entity: Entity) -> DataFrame:
        def deduplicate() -> DataFrame:
            potential_duplicates, unique_records = (
                df.drop("_landed_at") for df in self.copies(entity)
            )
            latest_records = latest_per_key(
                potential_duplicates, _dedup_keys(entity), entity.precedence
            )
            return unique_records.unionByName(
                _materialize_if_entries(latest_records, entity)
            )

        return self._results.once(f"survivors of {entity.name}", deduplicate)

    def _dimension(self, dimension: Dimension) -> DataFrame:
        df = dimension.newest_of(self.changes(dimension), self.settings)
        # Tasks are joined to their progress on the aggregation's partitioning. Materializing the other
        # dimensions lets Spark broadcast them up to a larger size.
        return (
            df
            if dimension is DIM_TASK
            else self._results.stored(dimension.table, lambda: df)
        )

    def _labor(self) -> DataFrame:
        rates = facts.materialize_user_rates(self["dim_user"])
        return facts.with_labor_cost(
            self[ENTRIES.silver_table], rates, self.settings.rate_card
        )

    def _task_mart(self) -> DataFrame:
        return self._results.stored("task mart", super()._task_mart)

    def _project_mart(self) -> DataFrame:
        return self._results.stored("project mart", super()._project_mart)


class _IncrementalStagedTables(StagedTables):
    """Staged tables that add newly landed files to the extracts and files of existing staged tables."""

    def __init__(
        self, base_tables: StagedTables, exports: DataFrame, sidecars: DataFrame
    ):
        archive = copy(base_tables.archive)
        archive.time_exports = archive.time_exports.unionByName(exports)
        archive.sidecars = archive.sidecars.unionByName(sidecars)
        super().__init__(archive, base_tables.settings)
        self._earlier = base_tables
        self._files = {ENTRIES.bronze_table: exports, DOCUMENTS.bronze_table: sidecars}

    def changes(self, dimension: Dimension) -> DataFrame:
        return self._earlier.changes(dimension)

    def _clean(self, entity: Entity) -> _DedupCandidates:
        existing = self._earlier._cleaned(entity)
        if entity.bronze_table not in self._files:
            return existing
        new_records = _stage_cleaned_records(self._files[entity.bronze_table], entity)
        potential_matches, _ = split_by_bloom_filter(
            existing.rows, new_records.select(entity.key)
        )
        duplicate_keys = find_duplicate_keys(
            potential_matches.unionByName(new_records), [entity.key]
        )
        return _DedupCandidates(
            existing.rows.unionByName(new_records),
            existing.contested.union(duplicate_keys),
        )


class StagedHistory(History):
    """A :class:`History` that joins the task mart once per task change before expanding it to daily snapshots."""

    def __init__(self, tables: StagedTables, days: Sequence[date]):
        super().__init__(tables.archive, tables.settings, days)
        self._tables = tables
        self._results = _ResultCache()

    def _reigns(self, entity: Entity) -> DataFrame:
        def build_validity_intervals() -> DataFrame:
            valid_from = self._day_number("_landed_at")
            key = entity.key
            order_by = entity.precedence
            splits = self._tables.copies(entity)
            potential_duplicates, unique_records = (
                df.withColumn(SINCE, valid_from).drop("_landed_at") for df in splits
            )
            versions = with_validity_interval(
                latest_per_key(potential_duplicates, [key, SINCE], order_by),
                key,
                order_by,
            )
            return union_all(
                [
                    _materialize_if_entries(versions, entity),
                    unique_records.dropna(subset=SINCE),
                ]
            )

        return self._results.once(f"reigns of {entity.name}", build_validity_intervals)

    def _rate_periods(self) -> DataFrame:
        """Materialize the rate periods, which are then small enough to broadcast instead of shuffling the entries."""
        return self._results.stored("rates", super()._rate_periods)

    def _versions(self, dimension: Dimension) -> DataFrame:
        return self._tables.changes(dimension).withColumn(
            SINCE, self._day_number("extract_date")
        )

    def _task_mart(self) -> DataFrame:
        return self._on_each_day(self._results.once("tasks", self._task_spans))

    def _task_spans(self) -> DataFrame:
        grain = ["task_id", SINCE, UNTIL]
        tasks = with_validity_interval(
            self._versions(DIM_TASK), "task_id", ["extract_date"]
        ).drop("extract_date")
        # A placeholder subtotal spanning all days gives each task a row even for periods with no time entries.
        placeholders = self._versions(DIM_TASK).select("task_id", lit(1).alias(SINCE))
        progress = marts.aggregate_task_progress(
            split_at_boundaries(
                union_all([self._task_subtotals(), placeholders]), "task_id"
            ),
            grain,
        )
        projects = self._on_all_days(DIM_PROJECT)
        users = self._on_all_days(DIM_USER)
        return materialize(
            marts.build_task_overview_spans(tasks, projects, users, progress)
        )

    def _on_all_days(self, dimension: Dimension) -> DataFrame:
        """Return the dimension's versions with validity intervals covering all days.

        Before its first extract, each key has a placeholder version with ``_known`` set to false.
        """
        versions = self._versions(dimension)
        key = dimension.entity.key
        placeholders = versions.select(key, lit(1).alias(SINCE))
        intervals = with_validity_interval(
            union_all([versions, placeholders]), key, ["extract_date"]
        )
        return materialize(
            intervals.withColumn("_known", col("extract_date").isNotNull())
        )


@contextmanager
def staged(tables: ArchiveTables) -> Iterator[StagedTables]:
    """Yield ``tables`` if already staged; otherwise yield staged tables whose scratch data is deleted on exit."""
    if isinstance(tables, StagedTables):
        yield tables
    else:
        with scratch_scope(tables.spark):
            yield StagedTables(tables.archive, tables.settings)


def _dedup_keys(entity: Entity) -> list[str]:
    """Return the deduplication key columns. Each extract is deduplicated independently."""
    return (
        [entity.key, "extract_date"]
        if entity.name in schemas.EXTRACTS
        else [entity.key]
    )


def _stage_cleaned_records(files: DataFrame, entity: Entity) -> DataFrame:
    return _materialize_if_entries(
        entity.clean(files, ["_landed_at"]).drop(*entity.free_text), entity
    )


def _materialize_if_entries(df: DataFrame, entity: Entity) -> DataFrame:
    """Materialize time entries, which are expensive to parse and feed several tables. Other entities are re-read."""
    return materialize(df) if entity is ENTRIES else df
