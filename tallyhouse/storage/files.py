"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_JOB_ID_PATTERN = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for ``df`` that uses the session's Parquet compression codec, defaulting to zstd."""
    return df.write.option(
        "compression",
        df.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd"),
    )


def list_input_files(df: DataFrame) -> DataFrame:
    """The ``path`` of every file behind a scan, empty ones included, from the listing that Spark already holds."""
    spark = df.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    listing = spark._jsparkSession.createDataset(
        paths, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(listing.toDF(), spark).toDF("path")


class Folder:
    """A folder on the shared file system, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def full_path(self) -> str:
        """Return the fully qualified path, which resolves to the same location in every process."""
        return self._system.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """List the names of this folder's direct children."""
        if not self._system.exists(self._path):
            return []
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def has(self, name: str) -> bool:
        """Return whether a direct child with this name exists."""
        return self._system.exists(self._child(name))

    def signature(self, name: str) -> str:
        """Return a fingerprint of the write that produced a subfolder: its file count and Spark's job ID.

        The job ID is taken from the file names. Returns an empty string if none contains one.
        """
        statuses = self._system.listStatus(self._child(name)) if self.has(name) else []
        file_names = (status.getPath().getName() for status in statuses)
        job_id_match = next(filter(None, map(_JOB_ID_PATTERN.search, file_names)), None)
        return f"{len(statuses)} from {job_id_match[0]}" if job_id_match else ""

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_path = self._child(f"_draft_{uuid4().hex}")
        stream = self._system.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._child(name)):
            raise OSError(f"Could not create {name} in {self._path.toString()}")

    def create_until_exit(self) -> None:
        """Create this folder, which must not already exist, and mark it for deletion on application exit."""
        if self._system.exists(self._path):
            raise FileExistsError(self._path.toString())
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    @contextmanager
    def created_for_block(self) -> Iterator[None]:
        """Create this folder, which must not already exist, and delete it when the context exits."""
        self.create_until_exit()
        try:
            yield
        finally:
            self._system.delete(self._path, True)

    def _child(self, name: str) -> JavaObject:
        return self._new_path(self._path, name)
