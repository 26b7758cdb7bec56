"""The feed archive: the full history of source data, stored as seven Parquet tables in one folder.

``user_extracts``, ``project_extracts`` and ``task_extracts`` hold the rows of all CSV extracts, each extract
identified by ``extract_date``. ``time_exports``, ``document_manifests`` and ``asset_files`` are bundles
(one row per source file), and ``exchange_rates`` has one row per delivered quote.
"""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from tallyhouse.operators.joins import union_all
from tallyhouse.sources import landing

_EXTRACT_TABLES = {
    "users": "user_extracts",
    "projects": "project_extracts",
    "tasks": "task_extracts",
}


class Archive:
    """Batch and streaming reader for a feed archive."""

    def __init__(self, spark: SparkSession, root: str, through: date | None = None):
        """Open the archive at ``root``. ``through`` is an optional inclusive cutoff on extract and landing dates."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.through = through
        self._extracts: dict[str, DataFrame] = {}

    def path(self, table: str) -> str:
        """Return the path of a table's Parquet file or folder."""
        return f"{self.root}/{table}.parquet"

    def extracts(self, name: str) -> DataFrame:
        """Return the rows of all extracts of ``users``, ``projects`` or ``tasks``."""
        if name not in self._extracts:
            df = self.spark.read.parquet(self.path(_EXTRACT_TABLES[name]))
            self._extracts[name] = self._arrived(df, "extract_date")
        return self._extracts[name]

    def newest_extract(self, name: str, through: date | None = None) -> DataFrame:
        """Return the rows of the latest extract, dated on or before ``through`` if given."""
        df = self.extracts(name)
        if through:
            df = df.filter(col("extract_date") <= through)
        return df.filter(
            col("extract_date") == df.agg(F.max("extract_date")).scalar()
        ).drop("extract_date")

    def earlier_extracts(self, name: str) -> DataFrame:
        """Return the rows of all extracts except the latest."""
        df = self.extracts(name)
        return df.filter(col("extract_date") < df.agg(F.max("extract_date")).scalar())

    @cached_property
    def run_dates(self) -> list[date]:
        """Distinct extract dates across all extract tables, in ascending order."""
        dates = union_all(
            self.extracts(name).select("extract_date") for name in _EXTRACT_TABLES
        )
        return sorted(row.extract_date for row in dates.distinct().collect())

    @cached_property
    def time_exports(self) -> DataFrame:
        """One row per time export."""
        return self._bundles("time_exports", landing.TIME_EXPORT_BUNDLE_SCHEMA)

    @cached_property
    def sidecars(self) -> DataFrame:
        """One row per sidecar."""
        return landing.filter_sidecars(
            self._bundles("document_manifests", landing.SIDECAR_BUNDLE_SCHEMA)
        )

    @cached_property
    def assets(self) -> DataFrame:
        """One row per binary file."""
        return self._bundles("asset_files", landing.ASSET_BUNDLE_SCHEMA)

    @cached_property
    def exchange_rates(self) -> DataFrame:
        """One row per quote: ``rate_id`` (increasing over time), ``rate_date``, ``currency`` and ``eur_per_unit``."""
        return self._arrived(
            self.spark.read.parquet(self.path("exchange_rates")), "rate_date"
        )

    def stream_time_exports(self) -> DataFrame:
        """Read the time exports as a stream."""
        return landing.stream_time_exports(
            self.spark, self._whole("time_exports"), bundled=True
        )

    def stream_sidecars(self) -> DataFrame:
        """Read the sidecars as a stream."""
        return landing.stream_sidecars(
            self.spark, self._whole("document_manifests"), bundled=True
        )

    def stream_assets(self) -> DataFrame:
        """Read the binary files as a stream."""
        return landing.stream_assets(
            self.spark, self._whole("asset_files"), bundled=True
        )

    def _bundles(self, table: str, schema: str) -> DataFrame:
        return self._arrived(
            landing.rename_bundle_lineage(
                self.spark.read.schema(schema).parquet(self.path(table))
            )
        )

    def _whole(self, table: str) -> str:
        """Return the path to stream, raising if any of the table's files landed after ``through``.

        A stream reads each bundle only once, so rows filtered out by the cutoff would never be processed.
        """
        path = self.path(table)
        if (
            self.through
            and self.spark.read.parquet(path)
            .filter(to_date("landed_at") > self.through)
            .count()
        ):
            raise ValueError(
                f"{table} cannot be streamed as of {self.through}, since it has later files"
            )
        return path

    def _arrived(self, df: DataFrame, arrival_col: str = "_landed_at") -> DataFrame:
        return (
            df.filter(col(arrival_col).cast("date") <= self.through)
            if self.through
            else df
        )
