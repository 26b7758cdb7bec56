"""Validate and route incoming sidecars, and verify their checksums against the binary assets."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_dt_interval, sha2

from tallyhouse.functions.text import asset_path, normalize_hex_digest
from tallyhouse.operators.joins import join_lookup, union_all
from tallyhouse.operators.quality import DROPPED, PASSED, has_outcome
from tallyhouse.plans.silver import DOCUMENTS, EXPENSES, Entity, is_invoice
from tallyhouse.session import side_by_side
from tallyhouse.settings import Settings
from tallyhouse.storage.progress import changed_slices
from tallyhouse.storage.scratch import cached
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.drain import BATCH, append_batch, declare_batched, drain_files
from tallyhouse.tables import Source, open_archive

VALID_SIDECAR_TABLES = {"live_documents": DOCUMENTS, "live_expenses": EXPENSES}
REJECTED_SIDECAR_TABLE = "live_sidecar_rejects"
ASSET_PAIRS = "live_asset_pairs"
_ASSET_DIGESTS = "_asset_digests"
_DECLARED_DIGESTS = "_declared_digests"


def split_by_output_table(
    sidecars: DataFrame, settings: Settings
) -> dict[str, DataFrame]:
    """Split sidecars by output table. Each file is validated independently, so records are not deduplicated."""
    outputs = {}
    rejects = [
        sidecars.filter(is_invoice().isNull()).select(
            "_source_file", lit(DROPPED).alias("outcome")
        )
    ]
    for table, entity in VALID_SIDECAR_TABLES.items():
        validated_df = entity.judge(entity.clean(sidecars), settings)
        outputs[table] = entity.passed(validated_df, ["_source_file"])
        rejects.append(
            _select_routing_columns(
                validated_df.filter(~has_outcome(PASSED)),
                entity,
                "outcome",
                "issue_reason",
            )
        )
    return {**outputs, REJECTED_SIDECAR_TABLE: union_all(rejects)}


def route_sidecars(
    sidecars: DataFrame, warehouse: Warehouse, settings: Settings
) -> None:
    """Append each new sidecar in the stream to the valid documents, valid expenses or rejects table."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            outputs = split_by_output_table(batch_df, settings).items()
            side_by_side(
                warehouse.spark,
                [
                    partial(append_batch, warehouse, *output, batch_id)
                    for output in outputs
                ],
            )

    for table, df in split_by_output_table(sidecars, settings).items():
        declare_batched(warehouse, table, df.schema)
    drain_files(
        sidecars, write_batch, warehouse.checkpoint_path(REJECTED_SIDECAR_TABLE)
    )


def read_routing_log(warehouse: Warehouse) -> DataFrame:
    """Return one row per routed sidecar from the union of the three output tables."""
    valid_dfs = [
        _select_routing_columns(warehouse.read(table), entity).withColumn(
            "outcome", lit(PASSED)
        )
        for table, entity in VALID_SIDECAR_TABLES.items()
    ]
    return union_all([*valid_dfs, warehouse.read(REJECTED_SIDECAR_TABLE)]).select(
        col("_source_file").alias("source_file"),
        "entity",
        "record_id",
        "outcome",
        "issue_reason",
    )


def pair_assets(
    assets: DataFrame, sidecars: DataFrame, warehouse: Warehouse, within_hours: int = 24
) -> None:
    """Join each sidecar to the asset it references, if they landed within ``within_hours`` of each other.

    Either side can arrive first, with unbounded delay. Each stream therefore stores the path, digest and arrival time
    of its files once, without their content, and new rows on one side are joined to the stored rows of the other.
    Pairs are partitioned by sidecar batch ID and each partition is recomputed in full, so restarts add no duplicates.
    """
    streams = {
        _ASSET_DIGESTS: (assets, _asset_digests),
        _DECLARED_DIGESTS: (sidecars, _declared_digests),
    }
    side_by_side(
        warehouse.spark,
        [
            partial(_append_digests, warehouse, table, *args)
            for table, args in streams.items()
        ],
    )
    asset_digests = warehouse.read(_ASSET_DIGESTS).withColumnRenamed(
        "_source_file", "file_path"
    )
    declared_digests = warehouse.read(_DECLARED_DIGESTS).withColumnRenamed(
        "_source_file", "source_file"
    )
    tolerance = make_dt_interval(hours=lit(within_hours))

    def filter_by_arrival_range(df: DataFrame, reference_df: DataFrame) -> DataFrame:
        """Filter to the arrival range of ``reference_df``, widened by the tolerance, so other files can be skipped."""
        start, end = reference_df.agg(
            F.min("_landed_at").cast("string"), F.max("_landed_at").cast("string")
        ).first()
        start, end = (
            lit(timestamp).cast("timestamp_ntz") for timestamp in (start, end)
        )
        return df.filter(col("_landed_at").between(start - tolerance, end + tolerance))

    with (
        changed_slices(warehouse, _ASSET_DIGESTS, ASSET_PAIRS) as asset_batches,
        changed_slices(warehouse, _DECLARED_DIGESTS, ASSET_PAIRS) as sidecar_batches,
    ):
        new_assets = asset_digests.filter(col(BATCH).isin(asset_batches))
        existing_sidecars = filter_by_arrival_range(
            declared_digests.filter(~col(BATCH).isin(sidecar_batches)), new_assets
        )
        matched_batches = (
            join_lookup(
                existing_sidecars,
                new_assets.select("file_path"),
                "file_path",
                "left_semi",
            )
            .select(BATCH)
            .distinct()
        )
        sidecars_to_pair = declared_digests.filter(
            col(BATCH).isin(
                *sidecar_batches,
                *(batch_id for (batch_id,) in matched_batches.collect()),
            )
        )
        candidates = filter_by_arrival_range(asset_digests, sidecars_to_pair).select(
            "file_path", "digest", col("_landed_at").alias("asset_landed_at")
        )
        pairs = (
            join_lookup(sidecars_to_pair, candidates, "file_path", "inner")
            .filter(F.abs(col("_landed_at") - col("asset_landed_at")) <= tolerance)
            .select(
                "source_file",
                "file_path",
                (col("declared") == col("digest")).alias("checksum_matches"),
                BATCH,
            )
        )
        warehouse.replace_slices(ASSET_PAIRS, pairs, BATCH)


def stream_manifest_routing(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream an archive's sidecars and return the routing outcome and reason for each."""
    tables = open_archive(spark, source)
    warehouse = warehouse or Warehouse(spark)
    route_sidecars(tables.archive.stream_sidecars(), warehouse, tables.settings)
    return read_routing_log(warehouse)


def stream_asset_sidecar_pairs(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream an archive's assets and sidecars, and return the stored pairs with their checksum match flag."""
    archive = open_archive(spark, source).archive
    warehouse = warehouse or Warehouse(spark)
    pair_assets(archive.stream_assets(), archive.stream_sidecars(), warehouse)
    return warehouse.read(ASSET_PAIRS).drop(BATCH)


def _append_digests(
    warehouse: Warehouse,
    table: str,
    files: DataFrame,
    digest: Callable[[DataFrame], DataFrame],
) -> None:
    declare_batched(warehouse, table, digest(files).schema)
    drain_files(
        files,
        partial(append_batch, warehouse, table),
        warehouse.checkpoint_path(table),
        digest,
    )


def _asset_digests(assets: DataFrame) -> DataFrame:
    return assets.select(
        "_source_file", sha2("content", 256).alias("digest"), "_landed_at"
    )


def _declared_digests(sidecars: DataFrame) -> DataFrame:
    declared_digest = normalize_hex_digest("sha256_checksum").alias("declared")
    return sidecars.select(
        "_source_file",
        asset_path("raw_uri").alias("file_path"),
        declared_digest,
        "_landed_at",
    )


def _select_routing_columns(
    df: DataFrame, entity: Entity, *extra_columns: str
) -> DataFrame:
    return df.select(
        "_source_file",
        lit(entity.name).alias("entity"),
        col(entity.key).alias("record_id"),
        *extra_columns,
    )
