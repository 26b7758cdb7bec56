"""Ingestion metrics for incoming time exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, datediff, lit

from tallyhouse.functions.dates import parse_date
from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.entries import with_parsed_logs
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.drain import BATCH, drain_files
from tallyhouse.tables import Source, open_archive

INGEST_MONITOR = "live_ingest_monitor"
LATE_AFTER_DAYS = 7
_TOTALS_TABLE = "_ingest_totals"


def file_volume(exports: DataFrame) -> DataFrame:
    """Return volume metrics for each file, with its arrival date and source system."""
    landed_date = col("_landed_at").cast("date")
    entry_count = zero_if_null(array_size("logs"))
    late_entries = F.filter(
        "logs",
        lambda entry: datediff(landed_date, parse_date(entry["date"]))
        > LATE_AFTER_DAYS,
    )
    return with_parsed_logs(exports, ["date"]).select(
        "_source_file",
        landed_date.alias("landed_date"),
        "system_name",
        lit(1).alias("files"),
        (entry_count == 0).cast("int").alias("empty_files"),
        entry_count.alias("entries"),
        zero_if_null(array_size(late_entries)).alias("late_entries"),
    )


def aggregate_daily_volume(volumes: DataFrame) -> DataFrame:
    """Sum files, empty files, raw entries and late entries by day and system, from per-file metrics or prior totals."""
    count_columns = ("files", "empty_files", "entries", "late_entries")
    return volumes.groupBy("landed_date", "system_name").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )


def monitor_ingest(exports: DataFrame, warehouse: Warehouse) -> None:
    """Update the stored :func:`aggregate_daily_volume` totals from a stream of exports. Late files are never dropped.

    A zero-byte plain file never reaches a streaming aggregation, so each batch is merged into stored totals instead,
    where such a file counts as empty with no source system. The totals have one row per day and system and record
    the last batch ID, so a replayed batch is not counted twice.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals = warehouse.read(_TOTALS_TABLE)
        if totals.filter(col(BATCH) >= batch_id).isEmpty():
            warehouse.replace(
                _TOTALS_TABLE,
                aggregate_daily_volume(union_all([totals, batch_df])).withColumn(
                    BATCH, lit(batch_id)
                ),
            )
        warehouse.replace(INGEST_MONITOR, warehouse.read(_TOTALS_TABLE).drop(BATCH))

    daily_volume = aggregate_daily_volume(file_volume(exports))
    warehouse.extend(INGEST_MONITOR, daily_volume.schema)
    warehouse.extend(_TOTALS_TABLE, daily_volume.withColumn(BATCH, lit(0)).schema)
    drain_files(
        exports, merge_batch, warehouse.checkpoint_path(_TOTALS_TABLE), file_volume
    )


def stream_ingest_monitor(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream an archive's time exports and return the stored daily volume per source system."""
    warehouse = warehouse or Warehouse(spark)
    monitor_ingest(open_archive(spark, source).archive.stream_time_exports(), warehouse)
    return warehouse.read(INGEST_MONITOR)
