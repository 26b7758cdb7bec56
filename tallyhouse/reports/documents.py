"""Reports on deliverables and receipts: file inventory, integrity checks and duplicate storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    lit,
    struct,
    when,
)

from tallyhouse.functions.numbers import (
    to_exact_decimal,
    exact_sum,
    zero_if_null,
    total,
)
from tallyhouse.functions.text import asset_path, normalize_hex_digest, is_non_empty
from tallyhouse.operators.components import with_component
from tallyhouse.operators.dedup import group_to_latest
from tallyhouse.operators.joins import join_lookup
from tallyhouse.plans.silver import DOCUMENTS
from tallyhouse.sources.assets import extract_asset_metadata
from tallyhouse.storage.scratch import materialize
from tallyhouse.tables import Source, open_archive, open_tables


def file_manifest(spark: SparkSession, source: Source) -> DataFrame:
    """Return the name, extension, size and SHA-256 of each binary asset.

    For a folder of plain files, use ``extract_asset_metadata(read_assets(spark, folder, pattern))``.
    """
    return extract_asset_metadata(open_archive(spark, source).archive.assets).drop(
        "_landed_at"
    )


def asset_checksum_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each binary asset against the size and checksum in its most recently landed sidecar."""
    tables = open_archive(spark, source)
    return verify_assets(
        extract_asset_metadata(tables.archive.assets), tables[DOCUMENTS.bronze_table]
    )


def verify_assets(manifest: DataFrame, sidecars: DataFrame) -> DataFrame:
    """Validate each asset in the manifest against the latest Bronze sidecar that references it, valid or not."""
    sidecar_metadata = sidecars.select(
        asset_path("raw_uri").alias("file_path"),
        col("_landed_at").alias("declared_at"),
        col("_source_file").alias("sidecar_file"),
        col("file_size_bytes").alias("declared_size"),
        normalize_hex_digest("sha256_checksum").alias("declared_checksum"),
    )
    latest = group_to_latest(
        sidecar_metadata,
        ["file_path"],
        ["declared_at", "sidecar_file"],
        count_as="sidecars",
    )
    verdict = (
        when(col("sidecar_file").isNull(), "no_sidecar")
        .when(col("declared_size") != col("file_size_bytes"), "size_mismatch")
        .when(col("declared_checksum") != col("sha256_checksum"), "checksum_mismatch")
        .when(col("declared_checksum").isNull(), "unverified")
        .otherwise("ok")
    )
    return manifest.join(latest, "file_path", "left").select(
        "file_path",
        zero_if_null("sidecars").alias("sidecars"),
        "sidecar_file",
        verdict.alias("verdict"),
    )


def duplicate_document_storage(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate documents by checksum and the storage reclaimable by keeping only the smallest document ID."""
    canonical_document = F.min(struct("document_id", "file_size_mb"))
    storage_mb = exact_sum("file_size_mb")
    return (
        open_tables(spark, source)[DOCUMENTS.silver_table]
        .filter(col("sha256_checksum").isNotNull())
        .groupBy("sha256_checksum")
        .agg(
            count("*").alias("documents"),
            count_distinct("project_id").alias("projects"),
            canonical_document["document_id"].alias("keep_document_id"),
            storage_mb.cast("double").alias("storage_mb"),
            (storage_mb - to_exact_decimal(canonical_document["file_size_mb"]))
            .cast("double")
            .alias("reclaimable_mb"),
        )
        .filter(col("documents") > 1)
    )


def document_families(spark: SparkSession, source: Source) -> DataFrame:
    """Group deliverables into connected components of copies (same checksum) and versions (same project and name).

    The family ID is the smallest document ID in the component.
    """
    columns = (
        "document_id",
        "project_id",
        "file_name",
        "sha256_checksum",
        "file_size_mb",
    )
    documents = materialize(
        open_tables(spark, source)[DOCUMENTS.silver_table].select(*columns)
    )
    # Project IDs are never empty here, so the empty scope prevents checksums from colliding with file names.
    content_key = struct(lit("").alias("scope"), col("sha256_checksum").alias("name"))
    name_key = struct(col("project_id").alias("scope"), col("file_name").alias("name"))
    links = documents.select(
        "document_id", explode(array(content_key, name_key)).alias("link")
    )
    links = links.filter(is_non_empty(col("link.name")))

    sizes = documents.select("document_id", "file_size_mb")
    members = materialize(with_component(sizes, links, "document_id", "component"))
    families = members.groupBy("component").agg(
        F.min("document_id").alias("family_id"),
        count("*").alias("family_documents"),
        total("file_size_mb").alias("family_storage_mb"),
    )
    return join_lookup(members, families, "component").drop("component", "file_size_mb")
