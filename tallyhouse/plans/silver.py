"""Cleaning, deduplication and validation rules for the six Silver entities."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, lower, nullif, trim, upper

from tallyhouse.functions.dates import parse_date, parse_iso_timestamp
from tallyhouse.functions.numbers import finite, zero_if_null, round_half_up
from tallyhouse.functions.text import normalize_hex_digest, is_non_empty, title_case
from tallyhouse.operators import quality
from tallyhouse.operators.dedup import group_to_latest, latest_per_key
from tallyhouse.operators.quality import Rule
from tallyhouse.plans.entries import raw_entries
from tallyhouse.settings import Settings

QUARANTINE_TABLE = "quarantine_master"
COPY_COUNT_COLUMN = "_copies"

# Values agreed with the source systems.
DEFAULT_HOURLY_RATE = 75.0
INVOICE_CATEGORY = "vendor_invoice"
TO_DO, IN_PROGRESS, DONE, BLOCKED = TASK_STATUSES = (
    "To Do",
    "In Progress",
    "Done",
    "Blocked",
)
MAX_DAILY_HOURS = 24
BYTES_PER_MB = 1024 * 1024


@dataclass(frozen=True)
class Entity:
    """The Bronze-to-Silver transformation for one record type.

    Deduplication runs before validation, so a correction always replaces the original record,
    even if the correction is invalid.

    Attributes:
        columns: The Silver columns; the first is the natural key.
        precedence: Cleaned columns used to rank duplicates; the row with the highest values is kept.
        undecidable: Columns in which a null makes a validation rule evaluate to null.
        copies: Extracts one raw row per record occurrence from a Bronze table, including duplicates.
        fields: Returns the cleaning expressions for those rows, keyed by output column name.
        rules: Returns the validation rules for a given as-of date, in the order their messages are reported.
        details: Extra columns kept in Silver for reports but not used by the star schema.
        free_text: Long text columns that are not validated and that few reports need.
    """

    name: str
    bronze_table: str
    columns: tuple[str, ...]
    precedence: tuple[str, ...]
    undecidable: tuple[str, ...]
    copies: Callable[[DataFrame], DataFrame]
    fields: Callable[[], dict[str, Column]]
    rules: Callable[[Column], list[Rule]]
    details: tuple[str, ...] = ()
    free_text: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def silver_table(self) -> str:
        return f"silver_{self.name}"

    @property
    def source_label(self) -> str:
        """The entity's ``source_table`` value in the quarantine table."""
        return f"bronze_{self.name}"

    def clean(self, bronze: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
        """Clean Bronze records without deduplicating them, passing ``extra_columns`` through unchanged."""
        return self.copies(bronze).select(*self._cleaned_columns, *extra_columns)

    def survivors(self, bronze: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Clean and deduplicate records, keeping the highest-precedence row per key."""
        return latest_per_key(
            self.clean(bronze, by), [self.key, *by], self.precedence, self.free_text
        )

    def counted_survivors(self, bronze: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Deduplicate like :meth:`survivors`, adding each key's input row count as ``COPY_COUNT_COLUMN``."""
        return group_to_latest(
            self.clean(bronze, by),
            [self.key, *by],
            self.precedence,
            count_as=COPY_COUNT_COLUMN,
        )

    def judged(
        self, bronze: DataFrame, settings: Settings, by: Sequence[str] = ()
    ) -> DataFrame:
        """Validate the deduplicated records from :meth:`survivors`, adding ``outcome`` and ``issue_reason``."""
        return self.judge(self.survivors(bronze, by), settings)

    def judge(
        self, cleaned: DataFrame, settings: Settings, today: str | None = None
    ) -> DataFrame:
        """Apply the validation rules to cleaned rows. ``today`` optionally names a per-row as-of date column."""
        return cleaned.withColumns(
            _validation_columns(
                self, today or settings.today, settings.quarantine_undecided
            )
        )

    def passed(self, validated: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Return the Silver rows that passed validation, including any free-text columns present in the input."""
        missing_text_columns = set(self.free_text) - set(validated.columns)
        columns = [
            name
            for name in (*self.columns, *self.details, *by)
            if name not in missing_text_columns
        ]
        # Null keys already fail validation. Without the explicit filter, Spark would infer it only in branches
        # that join on the key, preventing shuffle reuse across branches.
        return (
            validated.filter(quality.has_outcome(quality.PASSED))
            .filter(f"{self.key} IS NOT NULL")
            .select(*columns)
        )

    def rejects(self, validated: DataFrame, settings: Settings) -> DataFrame:
        """Build quarantine records for the rows rejected by validation."""
        return quality.build_quarantine_records(
            validated, self.source_label, self.key, settings.started_at
        )

    @cached_property
    def _cleaned_columns(self) -> list[Column]:
        return [expr.alias(name) for name, expr in self.fields().items()]


@lru_cache
def _validation_columns(
    entity: Entity, today: date | str, quarantine_undecided: bool
) -> dict[str, Column]:
    as_of_date = lit(today) if isinstance(today, date) else col(today)
    return quality.verdict(entity.rules(as_of_date), quarantine_undecided)


def with_column_if_missing(rows: DataFrame, name: str, default: Column) -> DataFrame:
    """Add the column using ``default`` if it is missing from the schema. Nulls in an existing column are preserved."""
    return rows if name in rows.columns else rows.withColumn(name, default)


def is_invoice() -> Column:
    """Return a predicate that separates invoice sidecars from document sidecars.

    It is null when the category is null, so such sidecars are excluded from both expenses and documents.
    """
    return col("document_category") == INVOICE_CATEGORY


def _map_columns(transform: Callable[[str], Column], *names: str) -> dict[str, Column]:
    return {name: transform(name) for name in names}


def _is_not_null(name: str) -> Column:
    return col(name).isNotNull()


def _user_fields() -> dict[str, Column]:
    return {
        "user_id": col("user_id").try_cast("bigint"),
        "full_name": title_case(trim("full_name")),
        "email": lower(trim("email")),
        **_map_columns(trim, "department", "role"),
        "hourly_rate": finite("hourly_rate"),
        "is_active": col("is_active").try_cast("boolean"),
    }


def _user_rules(today: Column) -> list[Rule]:
    return [
        Rule(_is_not_null("user_id"), "Null user_id"),
        Rule(col("email").contains("@"), "Invalid email format"),
        Rule(col("hourly_rate") > 0, "Non-positive hourly rate"),
    ]


def _project_fields() -> dict[str, Column]:
    return {
        **_map_columns(trim, "project_id", "project_name", "status"),
        **_map_columns(parse_date, "start_date", "due_date"),
        **_map_columns(finite, "budget_hours", "budget_amount"),
    }


def _project_rules(today: Column) -> list[Rule]:
    return [
        Rule(_is_not_null("project_id"), "Null project_id"),
        Rule(col("start_date") <= col("due_date"), "start_date exceeds due_date"),
        Rule(col("budget_hours") >= 0, "Negative budget_hours"),
        Rule(col("budget_amount") >= 0, "Negative budget_amount"),
    ]


def _task_fields() -> dict[str, Column]:
    return {
        **_map_columns(
            trim, "task_id", "project_id", "task_name", "priority", "status"
        ),
        "assigned_user_id": col("assigned_user_id").try_cast("bigint"),
        "estimated_hours": finite("estimated_hours").try_cast("int"),
    }


def _task_rules(today: Column) -> list[Rule]:
    return [
        Rule(_is_not_null("task_id"), "Null task_id"),
        Rule(_is_not_null("project_id"), "Missing project_id foreign key"),
        Rule(col("estimated_hours") > 0, "estimated_hours must be positive"),
        Rule(col("status").isin(*TASK_STATUSES), "Invalid task status"),
    ]


def _explode_entries(bronze: DataFrame) -> DataFrame:
    """Explode time exports into one row per raw entry, keeping the source file's lineage columns."""
    exports = bronze.withColumn("_extracted_at", parse_iso_timestamp("extracted_at"))
    lineage_columns = [
        name
        for name in exports.columns
        if name.startswith("_") and name != "_source_file"
    ]
    # Descriptions may have been pruned from pre-parsed exports.
    return with_column_if_missing(
        raw_entries(exports, lineage_columns),
        "activity_description",
        lit(None).cast("string"),
    )


def _entry_fields() -> dict[str, Column]:
    return {
        **_map_columns(
            trim, "entry_id", "project_id", "task_id", "activity_description"
        ),
        "work_date": parse_date("date"),
        "progress_pct": zero_if_null("progress_pct"),
        **_map_columns(
            col,
            "user_id",
            "hours_worked",
            "is_billable",
            "_extracted_at",
            "_source_file",
            "log_position",
        ),
    }


def _entry_rules(today: Column) -> list[Rule]:
    hours = col("hours_worked")
    return [
        Rule(_is_not_null("entry_id"), "Null entry_id"),
        Rule(is_non_empty(col("task_id")), "Missing task_id foreign key"),
        Rule(
            (hours > 0) & (hours <= MAX_DAILY_HOURS),
            "hours_worked must be between 0 and 24",
        ),
        Rule(col("work_date") <= today, "Future work_date"),
        Rule(
            col("progress_pct").between(0, 100),
            "progress_pct must be between 0 and 100",
        ),
    ]


def _sidecar_lineage() -> dict[str, Column]:
    return {
        "_created_at": parse_iso_timestamp("created_at"),
        **_map_columns(col, "raw_uri", "_source_file"),
    }


def _document_fields() -> dict[str, Column]:
    return {
        **_map_columns(
            trim,
            "document_id",
            "project_id",
            "task_id",
            "document_category",
            "file_name",
        ),
        "file_type": upper(trim("file_extension")),
        "file_size_mb": round_half_up(col("file_size_bytes") / BYTES_PER_MB, 2),
        "sha256_checksum": nullif(normalize_hex_digest("sha256_checksum"), lit("")),
        **_sidecar_lineage(),
    }


def _document_rules(today: Column) -> list[Rule]:
    return [
        Rule(_is_not_null("document_id"), "Null document_id"),
        Rule(is_non_empty(col("project_id")), "Missing project_id link"),
        Rule(col("file_size_mb") > 0, "Invalid file size"),
    ]


def _expense_fields() -> dict[str, Column]:
    return {
        **_map_columns(trim, "expense_id", "project_id", "category"),
        "expense_date": parse_date("expense_date"),
        "vendor_name": title_case(trim("vendor_name")),
        "amount": finite("amount"),
        "currency": nullif(upper(trim("currency")), lit("")),
        **_sidecar_lineage(),
    }


def _expense_rules(today: Column) -> list[Rule]:
    return [
        Rule(_is_not_null("expense_id"), "Null expense_id"),
        Rule(_is_not_null("project_id"), "Missing project_id foreign key"),
        Rule(col("amount") > 0, "Amount must be greater than zero"),
    ]


# Rows within an extract have no chronological order, so duplicates are ranked by their column values.
_USER_VALUE_COLUMNS = (
    "full_name",
    "email",
    "department",
    "role",
    "hourly_rate",
    "is_active",
)
_PROJECT_VALUE_COLUMNS = (
    "project_name",
    "status",
    "start_date",
    "due_date",
    "budget_hours",
    "budget_amount",
)
_TASK_VALUE_COLUMNS = (
    "project_id",
    "assigned_user_id",
    "task_name",
    "priority",
    "status",
    "estimated_hours",
)

USERS = Entity(
    name="users",
    bronze_table="bronze_users",
    columns=("user_id", *_USER_VALUE_COLUMNS),
    precedence=_USER_VALUE_COLUMNS,
    undecidable=("email", "hourly_rate"),
    copies=lambda bronze: with_column_if_missing(
        bronze, "hourly_rate", lit(DEFAULT_HOURLY_RATE)
    ),
    fields=_user_fields,
    rules=_user_rules,
)
PROJECTS = Entity(
    name="projects",
    bronze_table="bronze_projects",
    columns=("project_id", *_PROJECT_VALUE_COLUMNS),
    precedence=_PROJECT_VALUE_COLUMNS,
    undecidable=("start_date", "due_date", "budget_hours", "budget_amount"),
    copies=lambda bronze: with_column_if_missing(
        bronze, "budget_amount", finite("budget_hours") * DEFAULT_HOURLY_RATE
    ),
    fields=_project_fields,
    rules=_project_rules,
)
TASKS = Entity(
    name="tasks",
    bronze_table="bronze_tasks",
    columns=("task_id", *_TASK_VALUE_COLUMNS),
    precedence=_TASK_VALUE_COLUMNS,
    undecidable=("estimated_hours", "status"),
    copies=lambda bronze: bronze,
    fields=_task_fields,
    rules=_task_rules,
)
ENTRIES = Entity(
    name="timetracking",
    bronze_table="bronze_timetracking",
    columns=(
        "entry_id",
        "project_id",
        "task_id",
        "user_id",
        "work_date",
        "hours_worked",
        "progress_pct",
        "activity_description",
        "_source_file",
    ),
    precedence=("_extracted_at", "_source_file", "log_position"),
    undecidable=("hours_worked", "work_date"),
    copies=_explode_entries,
    fields=_entry_fields,
    rules=_entry_rules,
    details=("is_billable",),
    free_text=("activity_description",),
)
DOCUMENTS = Entity(
    name="documents",
    bronze_table="bronze_documents_manifest",
    columns=(
        "document_id",
        "project_id",
        "task_id",
        "document_category",
        "file_name",
        "file_type",
        "file_size_mb",
        "raw_uri",
    ),
    precedence=("_created_at", "_source_file"),
    undecidable=("file_size_mb",),
    copies=lambda bronze: bronze.filter(~is_invoice()),
    fields=_document_fields,
    rules=_document_rules,
    details=("sha256_checksum",),
)
EXPENSES = Entity(
    name="expenses",
    bronze_table="bronze_documents_manifest",
    columns=(
        "expense_id",
        "project_id",
        "expense_date",
        "category",
        "vendor_name",
        "amount",
        "raw_uri",
    ),
    precedence=("_created_at", "_source_file"),
    undecidable=("amount",),
    copies=lambda bronze: bronze.filter(is_invoice()),
    fields=_expense_fields,
    rules=_expense_rules,
    details=("currency",),
)
ENTITIES = (USERS, PROJECTS, TASKS, ENTRIES, DOCUMENTS, EXPENSES)
