"""Data quality audits of the source feeds and the output of the daily pipeline runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    greatest,
    inline,
    lag,
    lit,
    max_by,
    size,
    split,
    struct,
    when,
)

from tallyhouse.functions.dates import is_weekend, parse_date
from tallyhouse.functions.numbers import (
    exact_sum,
    zero_if_null,
    percent,
    round_half_up,
    round_decimal,
    total,
)
from tallyhouse.operators.joins import join_rollups, join_lookup, union_all
from tallyhouse.operators.quality import (
    DROPPED,
    PASSED,
    QUARANTINED,
    REASON_SEPARATOR,
    UNDECIDED_REASON,
    has_outcome,
    record_id,
)
from tallyhouse.plans.dimensions import DIMENSIONS, Dimension
from tallyhouse.plans.entries import raw_entries, with_parsed_logs
from tallyhouse.plans.silver import ENTITIES, ENTRIES, Entity
from tallyhouse.reports.common import approx_quantiles
from tallyhouse.storage.scratch import materialize
from tallyhouse.tables import (
    SNAPSHOT_DATE,
    ArchiveTables,
    Source,
    open_archive,
    open_tables,
)

# (fact table, source Silver table, foreign key columns, measure column)
_FACT_LOOKUPS = (
    (
        "fact_timesheet",
        "silver_timetracking",
        ("user_id", "project_id", "task_id"),
        "hours_worked",
    ),
    ("fact_expenses", "silver_expenses", ("project_id",), "amount"),
    (
        "fact_project_documents",
        "silver_documents",
        ("project_id", "task_id"),
        "file_size_mb",
    ),
)
# Duplicates of a time entry conflict if they differ in any of these columns.
_ENTRY_VERSION_COLUMNS = (
    "project_id",
    "task_id",
    "user_id",
    "work_date",
    "hours_worked",
    "progress_pct",
)


def flatten_time_exports(spark: SparkSession, source: Source) -> DataFrame:
    """Return every raw time entry with its source file and position, for tracing the lineage of Silver rows."""
    return raw_entries(open_tables(spark, source)[ENTRIES.bronze_table])


def undecided_records(spark: SparkSession, source: Source) -> DataFrame:
    """List records in neither Silver nor quarantine, with the null columns that made a rule evaluate to null."""
    tables = open_tables(spark, source)

    def select_dropped_records(entity: Entity) -> DataFrame:
        null_columns = [when(col(name).isNull(), name) for name in entity.undecidable]
        dropped = tables.judged(entity).filter(has_outcome(DROPPED))
        return dropped.select(
            lit(entity.source_label).alias("source_table"),
            record_id(entity.key),
            lit(UNDECIDED_REASON).alias("issue_reason"),
            concat_ws(",", *null_columns).alias("null_columns"),
        )

    return union_all(map(select_dropped_records, ENTITIES))


def rule_failure_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Count the records that fail each rule, and those that fail only that rule, to help prioritize fixes."""
    tables = open_tables(spark, source)
    validation_results = union_all(
        tables.judged(entity).select(
            lit(entity.source_label).alias("source_table"), "issue_reason"
        )
        for entity in ENTITIES
    )
    failed_rules = split("issue_reason", REASON_SEPARATOR)
    return (
        validation_results.groupBy("source_table", "issue_reason")
        .count()
        # One row per combination of failed rules, so window partitions stay small regardless of data volume.
        .withColumn(
            "checked_records", F.sum("count").over(Window.partitionBy("source_table"))
        )
        .withColumn("rule", explode(failed_rules))
        .groupBy("source_table", "rule", "checked_records")
        .agg(
            F.sum("count").alias("failed_records"),
            zero_if_null(F.sum(when(size(failed_rules) == 1, col("count")))).alias(
                "sole_failures"
            ),
        )
        .withColumn("failure_pct", percent("failed_records", "checked_records"))
    )


def dimension_merge_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the dimension rows inserted, changed, unchanged and retained by each extract's upsert.

    Retained rows already exist in the dimension but have no valid record in the extract.
    """
    tables = open_archive(spark, source)
    merge_counts = (
        union_all(
            _classify_merge_effects(dimension, tables) for dimension in DIMENSIONS
        )
        .groupBy("dimension", "extract_date")
        .agg(
            *(
                count_if(col("effect") == name).alias(name)
                for name in ("inserted", "changed", "unchanged")
            )
        )
    )
    prior_window = (
        Window.partitionBy("dimension")
        .orderBy("extract_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_row_count = zero_if_null(F.sum("inserted").over(prior_window))
    return merge_counts.withColumn(
        "retained", prior_row_count - col("changed") - col("unchanged")
    )


def _classify_merge_effects(dimension: Dimension, tables: ArchiveTables) -> DataFrame:
    """Label each valid record version with its merge ``effect``.

    Each extract also gets a placeholder row with a null ``effect``, so extracts with no valid records still appear.
    """
    entity = dimension.entity
    extracts = tables.archive.extracts(dimension.entity.name)
    versions = dimension.rows(
        dimension.versions(extracts, tables.settings), tables.settings
    )
    current = struct(*entity.columns)
    previous = lag(current).over(Window.partitionBy(entity.key).orderBy("extract_date"))
    effect = (
        when(previous.isNull(), "inserted")
        .when(previous == current, "unchanged")
        .otherwise("changed")
    )
    dfs = [
        versions.select("extract_date", effect.alias("effect")),
        extracts.select("extract_date"),
    ]
    return union_all(dfs).withColumn("dimension", lit(dimension.table))


def orphan_reference_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find user, project and task foreign keys with no dimension row, with their fact counts and measure totals."""
    tables = open_tables(spark, source)
    join_keys = ("reference_column", "missing_id")

    def build_reference_columns(column: str) -> list[Column]:
        return [
            lit(column).alias("reference_column"),
            col(column).cast("string").alias("missing_id"),
        ]

    def unpivot_foreign_keys(
        fact_table: str, silver_table: str, foreign_keys: tuple[str, ...], measure: str
    ) -> DataFrame:
        references = inline(
            array(
                *(struct(*build_reference_columns(column)) for column in foreign_keys)
            )
        )
        return tables[silver_table].select(
            lit(fact_table).alias("fact_table"),
            col(measure).alias("measure"),
            references,
        )

    dimension_keys = union_all(
        tables[dimension.table].select(*build_reference_columns(dimension.entity.key))
        for dimension in DIMENSIONS
    )
    return (
        union_all(unpivot_foreign_keys(*lookup_spec) for lookup_spec in _FACT_LOOKUPS)
        .groupBy("fact_table", *join_keys)
        .agg(count("*").alias("fact_rows"), total("measure").alias("measure_total"))
        .join(dimension_keys, list(join_keys), "left_anti")
        .select("fact_table", *join_keys, "fact_rows", "measure_total")
    )


def questionable_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Sum each known project's total hours and the hours that pass validation but need review before billing.

    An entry can be flagged for several reasons; ``questionable_hours`` counts it once.
    """
    tables = open_tables(spark, source)
    schedules = tables["dim_project"].select("project_id", "start_date", "due_date")
    entries = join_lookup(
        tables[ENTRIES.silver_table],
        tables["dim_user"].select("user_id", "is_active"),
        "user_id",
    )
    daily_hours = entries.groupBy("project_id", "work_date", "is_active").agg(
        total("hours_worked").alias("hours")
    )
    work_date = col("work_date")
    review_conditions = {
        "before_start_hours": work_date < col("start_date"),
        "after_due_hours": work_date > col("due_date"),
        "weekend_hours": is_weekend(work_date),
        "inactive_user_hours": ~col("is_active"),
    }
    review_conditions["questionable_hours"] = greatest(*review_conditions.values())
    return (
        daily_hours.join(schedules, "project_id")
        .withColumns(
            {
                name: when(condition, col("hours"))
                for name, condition in review_conditions.items()
            }
        )
        .groupBy("project_id")
        .agg(*(total(name).alias(name) for name in ("hours", *review_conditions)))
    )


def export_count_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each time export's declared record count with its parsed and Silver entry counts."""
    tables = open_tables(spark, source).parsed_once()
    exports = with_parsed_logs(tables[ENTRIES.bronze_table], ["entry_id"]).select(
        "_source_file",
        "system_name",
        "record_count",
        array_size("logs").cast("bigint").alias("held"),
    )
    silver_counts = (
        tables[ENTRIES.silver_table]
        .groupBy("_source_file")
        .agg(count("*").alias("survivors"))
    )
    parsed_count = col("held")
    declared_count = col("record_count")
    status = (
        when(parsed_count.isNull(), "unreadable")
        .when(declared_count.isNull(), "undeclared")
        .when(parsed_count < declared_count, "short")
        .when(parsed_count > declared_count, "surplus")
        .otherwise("complete")
    )
    return join_rollups(exports, silver_counts).select(
        col("_source_file").alias("source_file"),
        "system_name",
        "record_count",
        zero_if_null(parsed_count).alias("parsed_entries"),
        zero_if_null("survivors").alias("silver_entries"),
        status.alias("verdict"),
    )


def conflicting_entry_copies(spark: SparkSession, source: Source) -> DataFrame:
    """Find time entries with conflicting duplicates, along with their hours in Silver, if any.

    Exact duplicates and differences in padding or descriptions are not conflicts. Most entries occur only once,
    so a count by ID filters those out before any versions are compared.
    """
    tables = open_tables(spark, source)
    validated = ENTRIES.judge(
        ENTRIES.clean(tables[ENTRIES.bronze_table]).dropna(subset="entry_id"),
        tables.settings,
    )
    entries = materialize(
        validated.select(
            "entry_id", *_ENTRY_VERSION_COLUMNS, *ENTRIES.precedence, "outcome"
        )
    )
    duplicate_ids = entries.groupBy("entry_id").count().filter("count > 1")
    hours_by_precedence = struct(
        *ENTRIES.precedence,
        when(has_outcome(PASSED), col("hours_worked")).alias("hours"),
    )
    return (
        join_lookup(entries, duplicate_ids, "entry_id", "left_semi")
        .groupBy("entry_id")
        .agg(
            count("*").alias("copies"),
            count_distinct(struct(*_ENTRY_VERSION_COLUMNS)).alias("versions"),
            count_distinct("_source_file").alias("files"),
            F.min("hours_worked").alias("min_hours"),
            F.max("hours_worked").alias("max_hours"),
            F.max(hours_by_precedence)["hours"].alias("silver_hours"),
        )
        .filter(col("versions") > 1)
    )


def quarantine_releases(spark: SparkSession, source: Source) -> DataFrame:
    """List every time entry quarantined by any run, and whether it has since been released.

    An entry can be released by a correction or because its work date is no longer in the future.
    """
    tables = open_archive(spark, source)
    quarantine_date = when(has_outcome(QUARANTINED), col(SNAPSHOT_DATE))
    is_latest_run = col(SNAPSHOT_DATE) == lit(
        max(tables.archive.run_dates, default=None)
    )
    state = when(has_outcome(PASSED), "released").otherwise(col("outcome"))
    return (
        tables.history.judged(ENTRIES)
        .filter(
            col("entry_id").isNotNull() & (has_outcome(QUARANTINED) | is_latest_run)
        )
        .groupBy("entry_id")
        .agg(
            F.min(quarantine_date).alias("first_quarantined"),
            F.max(quarantine_date).alias("last_quarantined"),
            count(quarantine_date).alias("runs_quarantined"),
            max_by("issue_reason", quarantine_date).alias("last_reason"),
            max_by(state, SNAPSHOT_DATE).alias("final_state"),
        )
        .filter(col("runs_quarantined") > 0)
    )


def late_entry_restatement(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each project snapshot's reported hours with cumulative hours to that date, restated from current data."""
    tables = open_tables(spark, source).parsed_once()
    reported_hours = tables["fact_project_snapshot"].select(
        "project_id",
        col(SNAPSHOT_DATE).alias("day"),
        col("actual_hours").alias("reported_hours"),
    )
    daily_hours = (
        tables[ENTRIES.silver_table]
        .groupBy("project_id", col("work_date").alias("day"))
        .agg(exact_sum("hours_worked").alias("hours"))
    )
    # Snapshots and daily totals share one window partition per project, with at most two rows per day.
    cumulative_window = Window.partitionBy("project_id").orderBy("day")
    return (
        union_all([reported_hours, daily_hours])
        .withColumn(
            "restated_hours",
            zero_if_null(round_decimal(F.sum("hours").over(cumulative_window), 2)),
        )
        .filter(col("reported_hours").isNotNull())
        .select(
            "project_id",
            col("day").alias(SNAPSHOT_DATE),
            "reported_hours",
            "restated_hours",
            round_half_up(col("restated_hours") - col("reported_hours"), 2).alias(
                "hours_difference"
            ),
        )
    )


def approx_reporting_lag_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate quantiles of arrival lag in days per source system, excluding future-dated entries."""
    entries = raw_entries(
        open_tables(spark, source)[ENTRIES.bronze_table],
        ["system_name", "_landed_at"],
        ["date"],
    )
    lags = entries.select(
        "system_name",
        datediff(col("_landed_at").cast("date"), parse_date("date")).alias("lag"),
    )
    return (
        lags.filter(col("lag") >= 0)
        .groupBy("system_name")
        .agg(
            count("*").alias("entries"),
            *approx_quantiles("lag", (50, 90, 99), "p{}_lag_days"),
            F.max("lag").alias("max_lag_days"),
        )
    )
