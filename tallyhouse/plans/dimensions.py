"""User, project and task dimensions holding each record's latest valid version, plus the date dimension."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, date_format, lit, month, quarter, year

from tallyhouse.functions.dates import date_key, is_weekend
from tallyhouse.functions.keys import lookup_hourly_rate, surrogate_key
from tallyhouse.operators.dedup import group_to_latest
from tallyhouse.plans.silver import PROJECTS, TASKS, USERS, Entity
from tallyhouse.settings import Settings


@dataclass(frozen=True)
class Dimension:
    """A current-state (SCD Type 1) dimension over a Silver entity, with the surrogate key ``key``."""

    table: str
    entity: Entity
    key: str

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.key, *self.entity.columns)

    def rows(self, silver_df: DataFrame, settings: Settings) -> DataFrame:
        """Convert Silver rows to dimension rows. User rates come from the rate card; source rates are only validated."""
        dim_df = silver_df.select(
            surrogate_key(col(self.entity.key)).alias(self.key), "*"
        )
        if self.entity is USERS:
            return dim_df.withColumn(
                "hourly_rate", lookup_hourly_rate(col("role"), settings.rate_card)
            )
        return dim_df

    def versions(self, extracts: DataFrame, settings: Settings) -> DataFrame:
        """Validate each extract independently and return its Silver rows with their ``extract_date``."""
        group_cols = ["extract_date"]
        return self.entity.passed(
            self.entity.judged(extracts, settings, group_cols), group_cols
        )

    def after_all(self, extracts: DataFrame, settings: Settings) -> DataFrame:
        """Return each record's latest valid version, equivalent to upserting the extracts in order."""
        return self.newest_of(self.versions(extracts, settings), settings)

    def newest_of(self, versions: DataFrame, settings: Settings) -> DataFrame:
        """Return the latest of each record's :meth:`versions` as a dimension row."""
        latest_versions = group_to_latest(versions, [self.entity.key], ["extract_date"])
        return self.rows(latest_versions.select(*self.entity.columns), settings)


DIM_USER = Dimension("dim_user", USERS, "user_key")
DIM_PROJECT = Dimension("dim_project", PROJECTS, "project_key")
DIM_TASK = Dimension("dim_task", TASKS, "task_key")
DIMENSIONS = (DIM_USER, DIM_PROJECT, DIM_TASK)


def build_calendar(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Build the date dimension with one row per day from ``start_date`` to ``end_date``, inclusive."""
    offsets = spark.range(max((end_date - start_date).days + 1, 0), numPartitions=1)
    day = col("calendar_date")
    return offsets.select(
        date_add(lit(start_date), col("id").cast("int")).alias("calendar_date")
    ).select(
        date_key(day).alias("date_key"),
        day,
        *(
            date_part(day).alias(date_part.__name__)
            for date_part in (year, quarter, month)
        ),
        date_format(day, "MMMM").alias("month_name"),
        F.day(day).alias("day_of_month"),
        date_format(day, "EEEE").alias("day_name"),
        is_weekend(day).alias("is_weekend"),
    )
