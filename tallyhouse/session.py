"""Helpers for creating a Spark session and running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Settings that Spark reads only at startup.
STARTUP_CONFIG = {
    # The jobs share more stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With isolation enabled, each stream gets its own class loader and recompiles those stages.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression takes several calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
RECOMMENDED_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE coalesce small partitions in cached plans too, so small tables are written as few files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.parquet.compression.codec": "zstd",
    # One row of an export table can hold megabytes, and a reader keeps a whole batch of rows in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # JSON text compresses so well that parsing a few megabytes of Parquet is enough work for several tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # Listing a year or two of weekly partitions does not justify a separate Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
}


def start_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying each recommended setting unless ``config`` or the cluster overrides it."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={**STARTUP_CONFIG, **(config or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    configured_keys = {*dict(spark.sparkContext.getConf().getAll()), *(config or {})}
    for key in RECOMMENDED_CONFIG.keys() - configured_keys:
        spark.conf.set(key, RECOMMENDED_CONFIG[key])
    return spark


def side_by_side(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent steps concurrently, so small jobs use the task slots that large ones leave idle.

    Waits for all steps to finish before returning their results or raising the first failure in input order.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
