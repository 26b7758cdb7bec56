"""Readers for continuously arriving files: time exports, sidecars and binary assets.

Feeds arrive as plain files in a folder, or *bundled* as Parquet with one row per file. Both formats yield
one row per file, with the lineage columns ``_source_file`` and ``_landed_at`` (arrival time in UTC).
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    ltrim,
    regexp_replace,
    timestamp_add,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamReader

from tallyhouse.functions.text import SIDECAR_SUFFIX, uri_to_path, raw_uri
from tallyhouse.sources import schemas

# Column holding a JSON object string. Fields outside the known schema become new Bronze columns.
EXTRA_FIELDS = "extra_fields"
_PLAIN_FILE_METADATA_KEY = "plain_file"


@dataclass(frozen=True)
class Landing:
    """Landing paths and read options for the source feeds.

    Attributes:
        extracts: Folder with ``users.csv``, ``projects.csv`` and ``tasks.csv``, each a file or a folder.
        time_exports: Folder of time exports.
        sidecars: Folder of sidecars, which may also hold the assets that they describe.
        bundled: Whether exports and sidecars arrive as Parquet bundles rather than JSON files.
        stream_options: Options for Spark's file stream source, such as ``maxFilesPerTrigger``.
        csv_line_breaks: Whether CSV values may be multiline. If not, Spark can split a large file across tasks.
    """

    extracts: str
    time_exports: str
    sidecars: str
    bundled: bool = False
    stream_options: Mapping[str, str] = field(default_factory=dict)
    csv_line_breaks: bool = True

    @classmethod
    def under(cls, root: str, bundled: bool = False, **stream_options: str) -> Landing:
        """Create a landing zone with the default folder layout under ``root``."""
        return cls(
            f"{root}/rdbms",
            f"{root}/timetracking",
            f"{root}/documents_raw",
            bundled,
            stream_options,
        )

    def read_extract(self, spark: SparkSession, name: str) -> DataFrame:
        """Read the CSV extract of ``users``, ``projects`` or ``tasks``."""
        return read_extract(
            spark,
            f"{self.extracts}/{name}.csv",
            schemas.EXTRACTS[name],
            self.csv_line_breaks,
        )

    def stream_time_exports(self, spark: SparkSession) -> DataFrame:
        """Read the time exports as a stream."""
        return stream_time_exports(
            spark, self.time_exports, self.bundled, **self.stream_options
        )

    def stream_sidecars(self, spark: SparkSession) -> DataFrame:
        """Read the sidecars as a stream."""
        return stream_sidecars(
            spark, self.sidecars, self.bundled, **self.stream_options
        )


TIME_EXPORT_BUNDLE_SCHEMA = schemas.to_ddl(
    {"source_file": "string", "landed_at": "timestamp_ntz", **schemas.TIME_EXPORT}
)
SIDECAR_BUNDLE_SCHEMA = schemas.to_ddl(
    {
        "source_file": "string",
        "landed_at": "timestamp_ntz",
        **schemas.SIDECAR,
        EXTRA_FIELDS: "string",
    }
)
ASSET_BUNDLE_SCHEMA = "file_path string, landed_at timestamp_ntz, content binary"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Matches every name that does not end in ".json".
_NON_SIDECAR_GLOB = "{n,on,son,json,*[!n],*[!o]n,*[!s]on,*[!j]son,*[!.]json}"


def stream_time_exports(
    spark: SparkSession, path: str, bundled: bool = False, **options: str
) -> DataFrame:
    """Stream the time exports at ``path``."""
    reader = _create_stream_reader(spark, options)
    if bundled:
        return rename_bundle_lineage(
            reader.schema(TIME_EXPORT_BUNDLE_SCHEMA).parquet(_to_glob_pattern(path))
        )
    return _read_json_files(reader, path, schemas.TIME_EXPORT)


def stream_sidecars(
    spark: SparkSession, path: str, bundled: bool = False, **options: str
) -> DataFrame:
    """Stream the sidecars at ``path``, each with the ``raw_uri`` of its asset. Other files are not opened."""
    reader = _create_stream_reader(spark, options)
    if bundled:
        return filter_sidecars(
            rename_bundle_lineage(
                reader.schema(SIDECAR_BUNDLE_SCHEMA).parquet(_to_glob_pattern(path))
            )
        )
    return filter_sidecars(
        _read_json_files(
            reader.option("pathGlobFilter", f"*{SIDECAR_SUFFIX}"), path, schemas.SIDECAR
        )
    )


def stream_assets(
    spark: SparkSession, path: str, bundled: bool = False, **options: str
) -> DataFrame:
    """Stream the binary files at ``path`` with their ``content``, excluding sidecars."""
    reader = _create_stream_reader(spark, options)
    if bundled:
        return rename_bundle_lineage(
            reader.schema(ASSET_BUNDLE_SCHEMA).parquet(_to_glob_pattern(path))
        )
    files = (
        reader.format("binaryFile")
        .option("pathGlobFilter", _NON_SIDECAR_GLOB)
        .schema(_BINARY_FILE_SCHEMA)
        .load(path)
    )
    return files.select("content", *file_lineage())


def rename_bundle_lineage(bundles: DataFrame) -> DataFrame:
    """Rename a bundle's first two columns (path and arrival time) to ``_source_file`` and ``_landed_at``."""
    return bundles.withColumnsRenamed(
        {bundles.columns[0]: "_source_file", "landed_at": "_landed_at"}
    )


def filter_sidecars(files: DataFrame) -> DataFrame:
    """Filter on the sidecar suffix to drop partial uploads and backups, and add each asset's ``raw_uri``."""
    return files.filter(col("_source_file").endswith(SIDECAR_SUFFIX)).withColumn(
        "raw_uri", raw_uri("_source_file")
    )


def file_lineage() -> list[Column]:
    """Return the ``_source_file`` and ``_landed_at`` columns for rows read from plain files."""
    return _lineage_columns(
        col("_metadata.file_path"), unix_micros("_metadata.file_modification_time")
    )


def is_plain_file_source(files: DataFrame) -> bool:
    """Return whether the rows were read from plain files rather than bundles."""
    return _PLAIN_FILE_METADATA_KEY in files.schema["_source_file"].metadata


def build_empty_file_rows(
    template_df: DataFrame, scanned_files: DataFrame, listing: DataFrame
) -> DataFrame:
    """Build a row with null data fields for each listed zero-byte file that Spark's scan skipped.

    Args:
        template_df: Plain time exports, sidecars or assets; only the schema is used.
        scanned_files: The ``_source_file`` of each file that was read.
        listing: The ``path`` of every file as a URI, and its ``timestamp`` in milliseconds.
    """
    all_files = listing.select(
        *_lineage_columns(
            regexp_replace("path", "^file:///", "file:/"), col("timestamp") * 1000
        )
    )
    empty_files = all_files.join(
        scanned_files.select("_source_file"), "_source_file", "left_anti"
    )
    if "raw_uri" in template_df.columns:
        empty_files = filter_sidecars(empty_files)
    if "content" in template_df.columns:
        empty_files = empty_files.withColumn("content", lit(b""))
    return template_df.limit(0).unionByName(empty_files, allowMissingColumns=True)


def _lineage_columns(uri: Column, micros_since_epoch: Column) -> list[Column]:
    landed_at = timestamp_add(
        "MICROSECOND", micros_since_epoch, lit("1970-01-01").cast("timestamp_ntz")
    )
    return [
        uri_to_path(uri).alias(
            "_source_file", metadata={_PLAIN_FILE_METADATA_KEY: True}
        ),
        landed_at.alias("_landed_at"),
    ]


def _create_stream_reader(
    spark: SparkSession, options: Mapping[str, str]
) -> DataStreamReader:
    # By default Spark ignores files over a week older than the newest one seen. Raise the limit to keep late files.
    return spark.readStream.options(**{"maxFileAge": "36500d", **options})


def _read_json_files(
    reader: DataStreamReader, path: str, fields: Mapping[str, str]
) -> DataFrame:
    """Parse each file as a single JSON object. A malformed file produces a row with null fields."""
    files = reader.text(path, wholetext=True).select(
        ltrim("value", lit("\ufeff")).alias("value"), *file_lineage()
    )
    parsed = files.withColumn("_fields", from_json("value", schemas.to_ddl(fields)))
    return parsed.select(
        "_source_file", "_landed_at", "_fields.*", col("value").alias(EXTRA_FIELDS)
    )


def _to_glob_pattern(path: str) -> str:
    """Convert a file or folder path to a glob, since file streams accept patterns but reject single-file paths."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return path if re.search(r"[*?\[{]", name) else f"{parent or '.'}/{{{name}}}"
