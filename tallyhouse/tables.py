"""Access the model's tables by name, either from a warehouse or derived on demand from a feed archive.

Reports are written once against :class:`Tables`. They normally read the stored tables; for backfills
or ad hoc queries they run directly on the archive, without a warehouse.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from copy import copy
from dataclasses import replace
from datetime import date
from functools import cached_property
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, greatest, least, lit

from tallyhouse.functions.numbers import total
from tallyhouse.operators.dedup import (
    SINCE,
    UNTIL,
    first_day_position,
    explode_by_day,
    with_validity_interval,
)
from tallyhouse.operators.joins import join_lookup, union_all
from tallyhouse.plans import facts, marts
from tallyhouse.plans.dimensions import DIM_USER, DIMENSIONS, Dimension, build_calendar
from tallyhouse.plans.entries import with_parsed_logs
from tallyhouse.plans.silver import (
    DOCUMENTS,
    ENTITIES,
    ENTRIES,
    EXPENSES,
    QUARANTINE_TABLE,
    Entity,
)
from tallyhouse.settings import Settings
from tallyhouse.sources import schemas
from tallyhouse.sources.archive import Archive
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.warehouse import Warehouse

# Maps each transaction fact table to its source entity.
FACTS = {
    "fact_timesheet": ENTRIES,
    "fact_expenses": EXPENSES,
    "fact_project_documents": DOCUMENTS,
}
# Maps each daily snapshot table to its source mart.
SNAPSHOTS = {
    "fact_task_snapshot": "agg_task_overview",
    "fact_project_snapshot": "agg_project_overview",
}
SNAPSHOT_DATE = "snapshot_date"
# Partition column for tables that are updated in place: the date key of the week's Monday.
WEEK_COLUMN = "_week"


class Tables(ABC):
    """Provides access to any table in the model as ``tables[name]``."""

    def __init__(self, spark: SparkSession, settings: Settings):
        self.spark = spark
        self.settings = settings

    @abstractmethod
    def __getitem__(self, table: str) -> DataFrame: ...

    def judged(self, entity: Entity) -> DataFrame:
        """Return the entity's deduplicated records with validation outcomes, including rejected and dropped ones."""
        return entity.judged(self[entity.bronze_table], self.settings)

    def resolve_fact(
        self, table: str, records: DataFrame, extra_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Build rows for one of the ``FACTS`` from stored Silver records, appending their ``extra_columns``."""
        keyed_df = facts.with_validated_keys(records, self._dimensions_of(records))
        if FACTS[table] is ENTRIES:
            return facts.build_fact_timesheet(
                keyed_df,
                facts.materialize_user_rates(self["dim_user"]),
                self.settings.rate_card,
                extra_columns,
            )
        return self._as_fact(table, keyed_df, extra_columns)

    def fact_to_join(self, table: str) -> DataFrame:
        """Return one of the ``FACTS`` to inner join with projects or tasks. Unknown IDs may have any unmatched key."""
        return self[table]

    def parsed_once(self) -> Tables:
        """Return the same tables, optimized for reports that read time entries repeatedly and need no descriptions."""
        return self

    def newest_snapshots(self, table: str, condition: Column, days: int) -> DataFrame:
        """Return snapshot rows matching ``condition`` for the latest ``days`` dates that have a match."""
        df = self[table].filter(condition)
        latest_dates = (
            df.select(SNAPSHOT_DATE).distinct().orderBy(desc(SNAPSHOT_DATE)).limit(days)
        )
        return df.join(broadcast(latest_dates), SNAPSHOT_DATE)

    def _dimensions_of(self, records: DataFrame) -> dict[str, DataFrame]:
        tables_by_key = {
            dimension.entity.key: dimension.table for dimension in DIMENSIONS
        }
        return {
            name: self[tables_by_key[name]]
            for name in facts.SURROGATE_KEYS
            if name in records.columns
        }

    def _as_fact(
        self, table: str, keyed_df: DataFrame, extra_columns: Sequence[str] = ()
    ) -> DataFrame:
        if FACTS[table] is ENTRIES:
            return facts.build_fact_timesheet(
                keyed_df, self["dim_user"], self.settings.rate_card, extra_columns
            )
        return (
            facts.build_fact_expenses(keyed_df, extra_columns)
            if FACTS[table] is EXPENSES
            else facts.build_fact_project_documents(keyed_df, extra_columns)
        )


class StoredTables(Tables):
    """Tables read from a warehouse. If no settings are given, ``today`` defaults to the latest snapshot date."""

    def __init__(self, warehouse: Warehouse, settings: Settings | None = None):
        if settings is None:
            latest_date = last_run_date(warehouse)
            settings = (
                replace(Settings(), today=latest_date) if latest_date else Settings()
            )
        super().__init__(warehouse.spark, settings)
        self.warehouse = warehouse

    def __getitem__(self, table: str) -> DataFrame:
        return self.warehouse.read(table)

    def newest_snapshots(self, table: str, condition: Column, days: int) -> DataFrame:
        """Scan partitions from newest to oldest, stopping once ``days`` dates with matching rows are found."""
        df = self[table].filter(condition)
        partition_dates = map(
            date.fromisoformat, reversed(self.warehouse.slices(table))
        )
        latest_dates = islice(
            (
                day
                for day in partition_dates
                if not df.filter(col(SNAPSHOT_DATE) == day).isEmpty()
            ),
            days,
        )
        return df.filter(col(SNAPSHOT_DATE).isin(*latest_dates))


class ArchiveTables(Tables):
    """Tables derived lazily from a feed archive, matching the output of daily runs over it."""

    _by: tuple[str, ...] = ()

    def __init__(self, archive: Archive, settings: Settings | None = None):
        super().__init__(archive.spark, settings or Settings())
        self.archive = archive
        self._plans: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._plans:
            self._plans[table] = self._plan(table)
        return self._plans[table]

    @cached_property
    def history(self) -> History:
        """The same tables as of each run date."""
        return History(self.archive, self.settings, self.archive.run_dates)

    def fact_to_join(self, table: str) -> DataFrame:
        """Build the fact without project and task lookups, since the inner join drops unknown IDs anyway."""
        return self._as_fact(
            table, facts.with_derived_keys(self[FACTS[table].silver_table])
        )

    def parsed_once(self) -> Tables:
        archive = copy(self.archive)
        fields = [name for name in schemas.TIME_ENTRY if name not in ENTRIES.free_text]
        archive.time_exports = materialize(
            with_parsed_logs(archive.time_exports, fields)
        )
        return ArchiveTables(archive, self.settings)

    def _plan(self, table: str) -> DataFrame:
        for entity in ENTITIES:
            if table == entity.silver_table:
                return entity.passed(self.judged(entity), self._by)
            if table == entity.bronze_table and entity.name in schemas.EXTRACTS:
                return self.archive.newest_extract(entity.name)
        for dimension in DIMENSIONS:
            if table == dimension.table:
                return self._dimension(dimension)
        if table == ENTRIES.bronze_table:
            return self.archive.time_exports
        if table == DOCUMENTS.bronze_table:
            return self.archive.sidecars
        if table == QUARANTINE_TABLE:
            return union_all(
                entity.rejects(self.judged(entity), self.settings)
                for entity in ENTITIES
            )
        if table == "dim_date":
            return build_calendar(self.spark, *self.settings.calendar_range)
        if table == "agg_task_overview":
            return self._task_mart()
        if table == "agg_project_overview":
            return self._project_mart()
        if table in SNAPSHOTS:
            return self.history[SNAPSHOTS[table]].withColumn(
                "_updated_at", lit(self.settings.started_at)
            )
        if table in FACTS:
            records = self[FACTS[table].silver_table]
            return self._as_fact(
                table, facts.with_looked_up_keys(records, self._dimensions_of(records))
            )
        raise LookupError(f"There is no table {table}")

    def _dimension(self, dimension: Dimension) -> DataFrame:
        return dimension.after_all(
            self.archive.extracts(dimension.entity.name), self.settings
        )

    # There are no stored facts to read, so the marts aggregate Silver by natural key. The dimension join
    # drops unknown IDs, which avoids looking up project and task surrogate keys for every entry.

    def _task_mart(self) -> DataFrame:
        dimensions = (self["dim_task"], self["dim_project"], self["dim_user"])
        return marts.build_task_overview(*dimensions, self._task_progress(), self._by)

    def _task_progress(self) -> DataFrame:
        return marts.aggregate_task_progress(self["silver_timetracking"], ["task_id"])

    def _labor(self) -> DataFrame:
        return facts.with_labor_cost(
            self["silver_timetracking"], self["dim_user"], self.settings.rate_card
        )

    def _project_mart(self) -> DataFrame:
        return marts.build_project_overview(
            self["dim_project"],
            self._labor(),
            self["silver_expenses"].withColumnRenamed("amount", "expense_amount"),
            self["silver_documents"],
            self["agg_task_overview"],
            key="project_id",
            by=self._by,
        )


class History(ArchiveTables):
    """Point-in-time dimensions, file-based Silver tables and marts for multiple run dates, by ``snapshot_date``.

    Each run date includes the extracts dated and files landed on or before it, and is used as ``today``.
    Each file is parsed once, regardless of how many run dates include it. Free-text columns are excluded.
    """

    _by = (SNAPSHOT_DATE,)

    def __init__(self, archive: Archive, settings: Settings, days: Sequence[date]):
        super().__init__(archive, settings)
        self.days = sorted(days)

    def judged(self, entity: Entity) -> DataFrame:
        return entity.judge(
            self._on_each_day(self._reigns(entity)), self.settings, SNAPSHOT_DATE
        )

    def _reigns(self, entity: Entity) -> DataFrame:
        """Return the record versions that were current on any run date, with their validity intervals."""
        files = self[entity.bronze_table].withColumn(
            SINCE, self._day_number("_landed_at")
        )
        return with_validity_interval(
            entity.survivors(files, [SINCE]).drop(*entity.free_text),
            entity.key,
            entity.precedence,
        )

    def _dimension(self, dimension: Dimension) -> DataFrame:
        intervals_df = with_validity_interval(
            self._versions(dimension), dimension.entity.key, ["extract_date"]
        )
        return self._on_each_day(
            dimension.rows(intervals_df.drop("extract_date"), self.settings)
        )

    def _versions(self, dimension: Dimension) -> DataFrame:
        versions = dimension.versions(
            self.archive.extracts(dimension.entity.name), self.settings
        )
        return versions.withColumn(SINCE, self._day_number("extract_date"))

    # Pre-aggregate entries that share a validity interval, so only the subtotals are exploded by date.

    def _task_progress(self) -> DataFrame:
        return marts.aggregate_task_progress(
            self._on_each_day(self._task_subtotals()), ["task_id", SNAPSHOT_DATE]
        )

    def _task_subtotals(self) -> DataFrame:
        return self._counting_entries.groupBy("task_id", SINCE, UNTIL).agg(
            total("hours_worked").alias("hours_worked"),
            F.max("progress_pct").alias("progress_pct"),
        )

    def _rate_periods(self) -> DataFrame:
        users = DIM_USER.rows(self._versions(DIM_USER), self.settings)
        rates = users.select("user_id", "hourly_rate", "extract_date", SINCE)
        # Before their first extract, a user is unknown and has a null rate.
        null_rates = rates.select("user_id", lit(1).alias(SINCE))
        periods = with_validity_interval(
            union_all([rates, null_rates]), "user_id", ["extract_date"]
        )
        return periods.drop("extract_date").withColumnsRenamed(
            {SINCE: "from", UNTIL: "to"}
        )

    def _labor(self) -> DataFrame:
        entries_with_rates = join_lookup(
            self._counting_entries, self._rate_periods(), "user_id"
        )
        subtotals = (
            entries_with_rates.withColumn(
                "labor_cost", facts.labor_cost("hourly_rate", self.settings.rate_card)
            )
            .groupBy(
                "project_id",
                greatest(SINCE, "from").alias(SINCE),
                least(UNTIL, "to").alias(UNTIL),
            )
            .agg(
                total("hours_worked").alias("hours_worked"),
                total("labor_cost").alias("labor_cost"),
            )
        )
        return self._on_each_day(subtotals)

    @cached_property
    def _counting_entries(self) -> DataFrame:
        """Valid entry versions, each with the interval of run dates on which it is effective."""
        # Validation depends on the run date in only one way: a future-dated entry becomes valid on its work date.
        validated_df = ENTRIES.judge(
            self._reigns(ENTRIES), self.settings, today="work_date"
        )
        valid_df = ENTRIES.passed(validated_df, [SINCE, UNTIL]).withColumn(
            "due", self._day_number("work_date")
        )
        return valid_df.filter(col("due").isNotNull()).withColumn(
            SINCE, greatest(SINCE, "due")
        )

    def _day_number(self, column: str) -> Column:
        return first_day_position(col(column).cast("date"), self.days)

    def _on_each_day(self, intervals_df: DataFrame) -> DataFrame:
        return explode_by_day(intervals_df, self.days, SNAPSHOT_DATE)


# A report's input: the path to a feed archive, or an existing Tables instance.
Source = str | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Resolve a report's ``source`` argument to a :class:`Tables` instance."""
    return (
        source if isinstance(source, Tables) else ArchiveTables(Archive(spark, source))
    )


def open_archive(spark: SparkSession, source: Source) -> ArchiveTables:
    """Like :func:`open_tables`, but require an archive, for jobs that need data a warehouse does not store."""
    tables = open_tables(spark, source)
    if not isinstance(tables, ArchiveTables):
        raise TypeError(
            "This needs a feed archive: a warehouse keeps no past extracts, exchange rates or binaries"
        )
    return tables


def last_run_date(warehouse: Warehouse) -> date | None:
    """Return the latest snapshot date in the warehouse, or ``None`` if there are no snapshots."""
    return max(
        (
            date.fromisoformat(day)
            for table in SNAPSHOTS
            for day in warehouse.slices(table)
        ),
        default=None,
    )
