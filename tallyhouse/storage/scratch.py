"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``.

They survive the loss of any executor and are removed when their job ends, or at the latest the application.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.storage.files import Folder, parquet_writer

# Spark local property holding the path of the innermost scratch_scope. Concurrent steps inherit it.
_SCOPE = "tallyhouse.scratch"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder accessible to all executors and return its path."""
    path = _new_path(spark)
    Folder(spark, path).create_until_exit()
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all scratch data created in this context on exit. DataFrames that read it must not be used afterwards."""
    sc, path = spark.sparkContext, _new_path(spark)
    outer_scope = sc.getLocalProperty(_SCOPE)
    with Folder(spark, path).created_for_block():
        sc.setLocalProperty(_SCOPE, path)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPE, outer_scope)


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to scratch storage as Parquet and return a DataFrame that reads them back.

    Unlike ``checkpoint()``, a Parquet table is compressed, supports column pruning and has a known size.

    Args:
        folder: An unused folder from :func:`create_scratch_folder`, created outside the current scope,
            for data that must outlive that scope.
    """
    path = f"{folder or create_scratch_folder(rows.sparkSession)}/rows"
    parquet_writer(rows).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost partitions are recomputed from their lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _new_path(spark: SparkSession) -> str:
    parent = spark.sparkContext.getLocalProperty(_SCOPE) or _get_shared_folder(spark)
    return f"{parent.rstrip('/')}/tallyhouse-{uuid4().hex}"


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()
