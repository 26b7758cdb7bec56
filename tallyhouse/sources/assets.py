"""Binary assets: deliverables and receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, sha2

from tallyhouse.functions.text import file_extension, file_name
from tallyhouse.sources.landing import build_empty_file_rows, file_lineage
from tallyhouse.storage.files import list_input_files


def read_assets(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Recursively read the files in ``folder`` whose names match the glob ``pattern``, including their ``content``."""
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=pattern, recursiveFileLookup=True)
        .load(folder)
    )
    listing = list_input_files(files).withColumn("timestamp", lit(None).cast("bigint"))
    non_empty_files = files.select(*file_lineage(), "content")
    return non_empty_files.union(
        build_empty_file_rows(non_empty_files, non_empty_files, listing)
    )


def extract_asset_metadata(assets: DataFrame) -> DataFrame:
    """Replace each file's content with its name, extension, size and SHA-256 to avoid shuffling binary data."""
    name = file_name("_source_file")
    return assets.select(
        col("_source_file").alias("file_path"),
        name.alias("file_name"),
        file_extension(name).alias("file_extension"),
        octet_length("content").cast("bigint").alias("file_size_bytes"),
        sha2("content", 256).alias("sha256_checksum"),
        "_landed_at",
    )
