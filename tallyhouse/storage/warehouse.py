"""Named Parquet tables under one root directory, with writes that are safe to retry after a failure."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyhouse.functions.text import quote_identifier
from tallyhouse.operators.joins import semi_join_keys
from tallyhouse.session import side_by_side
from tallyhouse.storage.files import Folder, parquet_writer
from tallyhouse.storage.scratch import create_scratch_folder


class _TableMetadata(NamedTuple):
    """A table's data location, schema and partition column. The highest ``version`` is the current one."""

    version: int
    location: str
    schema: StructType
    sliced_by: str | None = None


class Warehouse:
    """A directory of tables. All state is stored in the directory, so any later session can resume from it.

    A table is plain Parquet plus a metadata file with its schema. Readers need no schema inference, and files
    written before a column was added read it as null. A partitioned (*sliced*) table has one partition column and
    is overwritten per partition. Any other table alternates between two directories, ``blue`` and ``green``: the
    old data stays readable until the new write completes.

    Once the warehouse is published, every write also updates the table's catalog entry. Tables whose name starts
    with an underscore are internal and are not registered in the catalog.

    Only one application may write at a time.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        """Open the warehouse at ``root``, or by default create a temporary one scoped to the application."""
        self.spark = spark
        self.root = Folder(spark, root or create_scratch_folder(spark)).full_path()
        self._locks: dict[str, Lock] = defaultdict(Lock)
        for database in self.databases():
            self.register(database)

    def tables(self) -> list[str]:
        """Return the names of all committed tables, excluding internal ones."""
        return sorted(
            name
            for name in Folder(self.spark, self.root).names()
            if name[0] != "_" and self.exists(name)
        )

    def exists(self, table: str) -> bool:
        """Return whether the table has a committed version."""
        return self._layout(table).version > 0

    def location(self, table: str) -> str:
        """Return the directory that holds the table's current Parquet files."""
        return self._layout(table).location

    def checkpoint_path(self, table: str) -> str:
        """Return the table's streaming checkpoint path, inside the table directory so that it stays with the data."""
        return f"{self.root}/{table}/_checkpoint"

    def read(self, table: str) -> DataFrame:
        """Read the current version of the table."""
        metadata = self._layout(table)
        if not metadata.version:
            raise LookupError(f"There is no complete table {table} in {self.root}")
        return self.spark.read.schema(metadata.schema).parquet(metadata.location)

    def slices(self, table: str) -> list[str]:
        """Return the table's partition values as sorted strings."""
        return _parse_partition_values(Folder(self.spark, self.location(table)).names())

    def slice_files(self, table: str) -> dict[str, str]:
        """Map each partition value to a signature of its files, which changes whenever the partition is written."""
        folder = Folder(self.spark, self.location(table))
        return {
            name.partition("=")[2]: folder.signature(name)
            for name in folder.names()
            if "=" in name
        }

    def replace(self, table: str, df: DataFrame, sliced_by: str | None = None) -> None:
        """Atomically overwrite the table's data and schema. ``df`` may read from the same table."""
        current = self._layout(_validate_path_segment(table))
        blue, green = self._locations(table)
        target_path = green if current.version and current.location == blue else blue
        parquet_writer(df).parquet(target_path, mode="overwrite", partitionBy=sliced_by)
        self._record(
            _TableMetadata(
                current.version + 1, target_path, df.schema.toNullable(), sliced_by
            )
        )
        self._announce(table)

    def replace_slice(
        self, table: str, df: DataFrame, column: str, value: str | int | date
    ) -> None:
        """Overwrite the partition ``column=value`` with ``df``. An empty ``df`` truncates the partition."""
        self.replace_slices(table, df.withColumn(column, lit(value)), column, [value])

    def replace_slices(
        self,
        table: str,
        df: DataFrame,
        column: str,
        values: Iterable[str | int | date] = (),
    ) -> None:
        """Overwrite the partitions present in ``df``, truncate any others listed in ``values``, and keep the rest.

        Spark stages the new files and commits them once all are written, so a failed write leaves every partition
        unchanged. ``df`` may read from the same table.
        """
        partition_dirs = [
            f"{column}={_validate_path_segment(str(value))}" for value in values
        ]
        location = self.extend(
            table, df.schema, sliced_by=_validate_path_segment(column)
        )
        folder = Folder(self.spark, location)
        previous_signatures = {name: folder.signature(name) for name in partition_dirs}
        writer = parquet_writer(df).option("partitionOverwriteMode", "dynamic")
        writer.parquet(location, mode="overwrite", partitionBy=column)
        for name in partition_dirs:
            if folder.signature(name) == previous_signatures[name]:
                df.drop(column).limit(0).write.parquet(
                    f"{location}/{name}", mode="overwrite"
                )
        self._announce(table)

    def add_slice(self, table: str, df: DataFrame, column: str, value: int) -> None:
        """Write a new partition directly to its directory, overwriting any output from a failed attempt."""
        location = self.extend(
            table,
            df.withColumn(column, lit(value)).schema,
            sliced_by=_validate_path_segment(column),
        )
        parquet_writer(df.drop(column)).parquet(
            f"{location}/{column}={value:d}", mode="overwrite"
        )
        self._announce(table)

    def upsert(
        self,
        table: str,
        df: DataFrame,
        key_columns: Sequence[str],
        withdrawn: DataFrame | None = None,
        few_stay: bool = False,
    ) -> None:
        """Replace matching rows, insert new ones and keep the rest, creating the table if needed.

        Args:
            df: One row per key, with no null keys.
            withdrawn: All keys to delete from the stored table, when these are a superset of the keys in ``df``.
            few_stay: Set when most stored rows are removed. Finds the retained keys first to avoid shuffling every row.
        """
        if self.exists(table):
            existing_df = self.read(table)
            superseded_keys = (df if withdrawn is None else withdrawn).select(
                *key_columns
            )
            retained_df = existing_df.join(
                superseded_keys, list(key_columns), "left_anti"
            )
            if few_stay:
                retained_df = semi_join_keys(
                    existing_df, retained_df.select(*key_columns)
                )
            df = df.unionByName(retained_df, allowMissingColumns=True)
        self.replace(table, df)

    def extend(
        self, table: str, schema: StructType, sliced_by: str | None = None
    ) -> str:
        """Add any new columns in ``schema`` to the table, or create an empty table. No data files are modified.

        Returns:
            The table's :meth:`location`.
        """
        with self._locks[table]:
            current = self._layout(_validate_path_segment(table))
            existing_types = {field.name: field.dataType for field in current.schema}
            incoming_fields = schema.toNullable().fields
            for field in incoming_fields:
                if existing_types.get(field.name, field.dataType) != field.dataType:
                    raise TypeError(
                        f"{table}.{field.name} is {existing_types[field.name]}, not {field.dataType}"
                    )
            if new_fields := [
                field for field in incoming_fields if field.name not in existing_types
            ]:
                self._record(
                    _TableMetadata(
                        current.version + 1,
                        current.location,
                        StructType([*current.schema, *new_fields]),
                        sliced_by,
                    )
                )
            return current.location

    def publish(self, database: str) -> None:
        """Make the tables queryable as ``database.table`` in this and every later session that opens the warehouse."""
        if _validate_path_segment(database) not in self.databases():
            Folder(self.spark, f"{self.root}/_published").write_new_text(
                f"database={database}", ""
            )
        self.register(database)

    def databases(self) -> list[str]:
        """Return the databases the warehouse is published to."""
        return _parse_partition_values(
            Folder(self.spark, f"{self.root}/_published").names()
        )

    def register(self, database: str) -> None:
        """Register the current table versions as external tables in ``database``, without tracking later writes."""
        # Use a separate directory for the database so that dropping it cannot delete table data.
        database_location = _quote_sql_string(f"{self.root}/_databases/{database}")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION {database_location}"
        )
        side_by_side(
            self.spark,
            [partial(self._register, database, table) for table in self.tables()],
        )

    def _announce(self, table: str) -> None:
        for database in self.databases() if table[0] != "_" else ():
            self._register(database, table)

    def _register(self, database: str, table: str) -> None:
        qualified_name = f"{quote_identifier(database)}.{quote_identifier(table)}"
        catalog = self.spark.catalog
        with self._locks[table]:
            metadata = self._layout(table)
            location = _quote_sql_string(metadata.location)
            columns = ", ".join(
                f"{quote_identifier(field.name)} {field.dataType.simpleString()}"
                for field in metadata.schema
            )
            partition_clause = (
                f"PARTITIONED BY ({quote_identifier(metadata.sliced_by)})"
                if metadata.sliced_by
                else ""
            )
            if catalog.tableExists(qualified_name):
                # Dropping an external table only removes its catalog entry. Dropping a managed one deletes its files.
                if catalog.getTable(qualified_name).tableType != "EXTERNAL":
                    raise ValueError(
                        f"{qualified_name} exists and is not an external table"
                    )
                if (
                    not metadata.sliced_by
                    and self.spark.table(qualified_name).schema == metadata.schema
                ):
                    self.spark.sql(
                        f"ALTER TABLE {qualified_name} SET LOCATION {location}"
                    )
                    return
                self.spark.sql(f"DROP TABLE {qualified_name}")
            self.spark.sql(
                f"CREATE TABLE {qualified_name} ({columns}) USING parquet {partition_clause} LOCATION {location}"
            )
            if metadata.sliced_by:
                catalog.recoverPartitions(qualified_name)

    def _locations(self, table: str) -> tuple[str, str]:
        return f"{self.root}/{table}/blue", f"{self.root}/{table}/green"

    def _notes(self, location: str) -> Folder:
        return Folder(self.spark, f"{location}/_schema")

    def _layout(self, table: str) -> _TableMetadata:
        """Return the current metadata, or version 0 with an empty schema if the table was never committed."""
        locations = self._locations(table)
        versions = [
            (int(name), path)
            for path in locations
            for name in self._notes(path).names()
            if name.isdigit()
        ]
        if not versions:
            return _TableMetadata(0, locations[0], StructType())
        version, location = max(versions)
        payload = json.loads(self._notes(location).read_text(str(version)))
        return _TableMetadata(
            version,
            location,
            StructType.fromJson(payload["schema"]),
            payload["sliced_by"],
        )

    def _record(self, metadata: _TableMetadata) -> None:
        payload = json.dumps(
            {"schema": metadata.schema.jsonValue(), "sliced_by": metadata.sliced_by}
        )
        self._notes(metadata.location).write_new_text(str(metadata.version), payload)


def _validate_path_segment(name: str) -> str:
    """Reject names that could cause path traversal, since they are used as directories that get overwritten."""
    if not re.fullmatch(r"[\w-]+", name):
        raise ValueError(
            f"{name!r} may hold only letters, digits, underscores and hyphens"
        )
    return name


def _parse_partition_values(names: Iterable[str]) -> list[str]:
    return sorted(name.partition("=")[2] for name in names if "=" in name)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
