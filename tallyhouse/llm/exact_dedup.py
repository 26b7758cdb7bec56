"""Exact deduplication with a two-pass Bloom filter, using only DataFrame operations.

The first pass counts text hashes into a Bloom filter and keeps the bits set at least twice. The second probes the
filter for every row. Rows that miss are guaranteed to be unique and skip the shuffle; only the remaining
candidates are shuffled and compared by SHA-256, which also eliminates false positives.

Texts are compared after collapsing each run of ASCII whitespace to a single space. The comparison is
case-sensitive, does not trim, and treats null as the empty string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, regexp_replace, sha2

from tallyhouse.llm.bloom import MAX_FILTER_BYTES, BloomFilter
from tallyhouse.llm.frames import keep_first_document, join_skewed, empty_if_null
from tallyhouse.storage.scratch import materialize

# Matches any whitespace run except a single space, which is by far the most common and needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def text_digest(text: Column | str) -> Column:
    """Return the SHA-256 of the normalised text as lowercase hex."""
    return sha2(
        regexp_replace(empty_if_null(text), _IRREGULAR_WHITESPACE_PATTERN, " "), 256
    )


def find_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Map each row to the document to keep from its duplicate group.

    Returns:
        ``doc_id``, ``keep_id`` (the smallest id with the same text), ``group_size``, ``kept`` (whether the row has
        that id) and ``text_sha256``. Identical rows are all counted and get the same result. ``keep_id`` is null
        only if every id in the group is null.
    """
    digest = col("text_sha256")
    digests = materialize(
        docs.select("doc_id", text_digest("text").alias("text_sha256"))
    )
    candidates, unique = BloomFilter.of(digests, digest, 2, max_filter_bytes).split(
        digests, digest
    )

    candidates = materialize(candidates)
    groups = candidates.groupBy(digest).agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    candidate_results = join_skewed(
        candidates, materialize(groups), "text_sha256", weight="group_size"
    )
    unique_results = unique.withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long")}
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id"))
    return unique_results.unionByName(candidate_results).select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), digest
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Deduplicate by text, keeping exactly one row with the smallest id. Null ids sort last."""
    digest = text_digest("text")
    candidates, unique = BloomFilter.of(docs, digest, 2, max_filter_bytes).split(
        docs, digest
    )
    return unique.union(keep_first_document(candidates, digest))
