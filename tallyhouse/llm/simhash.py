"""Near-duplicate detection using SimHash, with a byte-position inverted index and count filtering.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their 8 byte positions. The index maps
(position, byte) terms to posting lists of fingerprints. Fingerprints in the same list form candidate pairs, which
are filtered by this minimum number of matching bytes and then verified by exact distance.

A single term's posting list holds 1/256 of the corpus, so the index stores precomputed intersections: the first
``k`` matching bytes of a near-duplicate pair fall within the first ``d + k`` positions, and there is one list per
combination of ``k`` of those. There are no false negatives. Identical fingerprints are indexed once, long lists are
split into blocks that are compared pairwise in separate tasks, and each task returns only a spanning forest of its
edges.

Pairwise block comparison is quadratic in list length, which is too expensive for a very large cluster of near
duplicates. Oversized lists are therefore refined first, using the same pigeonhole principle as the index: for any
partition of the bits into ``d + 1`` parts, a near-duplicate pair matches exactly on at least one part.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tallyhouse.llm.batches import apply_text_udf, split_words, rebatch_by_key
from tallyhouse.llm.bloom import BloomFilter
from tallyhouse.llm.frames import (
    keep_first_document,
    join_skewed,
    empty_if_null,
    unique_column_name,
)
from tallyhouse.llm.ragged import RaggedArray
from tallyhouse.operators.components import with_component
from tallyhouse.operators.joins import union_all
from tallyhouse.storage.scratch import materialize

_HASH_SEED = 42
_POSITIONS = 8
# Each round splits a posting list on some of its differing bits. Lists still oversized afterwards are tiled as is.
_REFINEMENT_ROUNDS = 6


@dataclass(frozen=True)
class SimHashSettings:
    """Similarity and index tuning settings for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle.
        max_distance: Maximum Hamming distance between near-duplicate fingerprints.
        key_bytes: Terms intersected per posting list. Higher values give more, shorter lists and the same result.
        block_size: Approximate size of the blocks that longer lists are split into. Does not affect the result.
        max_blocks: Lists with more blocks than this are refined into shorter lists. Does not affect the result.
    """

    shingle_words: int = 3
    max_distance: int = 3
    key_bytes: int = 3
    block_size: int = 2000
    max_blocks: int = 16

    def __post_init__(self) -> None:
        if not 0 < self.key_bytes <= _POSITIONS - self.max_distance:
            raise ValueError("key_bytes must be between 1 and 8 - max_distance")


def fingerprint(
    text: Column | str, shingle_words: int = SimHashSettings.shingle_words
) -> Column:
    """Return the 64-bit SimHash as a long. A bit is set if it is set in the XXH64 of over half the text's shingles.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words is a
    single shingle, and a text with no words has a fingerprint of zero.
    """
    return apply_text_udf(
        empty_if_null(text),
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "long",
    )


def find_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Group documents into connected components of near-duplicate fingerprints.

    Returns:
        One row per input row: ``doc_id``, ``fingerprint``, ``component_id`` (the smallest id in the component, or
        null if all its ids are null) and ``component_size``. All texts with no words share one component.
    """
    return _assign_components(docs, settings)[0].select(
        "doc_id", "fingerprint", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest id. Null ids sort last.

    Only the texts of documents that have near duplicates are shuffled.
    """
    doc_components, fingerprint_components = _assign_components(docs, settings)
    doc_id = col("doc_id")
    candidate_docs, unique_docs = BloomFilter.of(
        doc_components.filter("component_size > 1"), doc_id
    ).split(docs, doc_id)

    # Use the fingerprint as the join key, since ids may not be unique.
    fingerprint_col, copies_col, component_col = (
        unique_column_name(docs, name)
        for name in ("fingerprint", "copies", "component")
    )
    component_lookup = fingerprint_components.select(
        "fingerprint", "copies", "component"
    ).toDF(fingerprint_col, copies_col, component_col)
    fingerprinted_docs = materialize(
        candidate_docs.withColumn(
            fingerprint_col, fingerprint("text", settings.shingle_words)
        )
    )
    deduplicated_docs = keep_first_document(
        join_skewed(
            fingerprinted_docs, component_lookup, fingerprint_col, weight=copies_col
        ),
        col(component_col),
    )
    return unique_docs.union(
        deduplicated_docs.drop(fingerprint_col, copies_col, component_col)
    )


def connect_fingerprints(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Add a connected-component label, ``component``, to a materialized table with one row per ``fingerprint``."""
    find_edges = partial(_find_spanning_links, max_distance=settings.max_distance)
    tiles = (
        _build_tile_index(fingerprints, settings)
        .repartition("tile")
        .sortWithinPartitions("tile", "fingerprint")
    )
    edges = materialize(tiles.mapInArrow(find_edges, "fingerprint long, link long"))
    return with_component(fingerprints, edges, "fingerprint", "component")


def _assign_components(
    docs: DataFrame, settings: SimHashSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the component assignments per input row and per distinct fingerprint."""
    doc_fingerprints = materialize(
        docs.select(
            "doc_id", fingerprint("text", settings.shingle_words).alias("fingerprint")
        )
    )
    distinct_fingerprints = doc_fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("copies")
    )
    labeled_fingerprints = materialize(
        connect_fingerprints(materialize(distinct_fingerprints), settings)
    )
    component_stats = labeled_fingerprints.groupBy("component").agg(
        F.min("first_id").alias("component_id"),
        F.sum("copies").alias("component_size"),
        count("*").alias("prints"),
    )
    fingerprint_components = materialize(
        join_skewed(labeled_fingerprints, component_stats, "component", weight="prints")
    )
    return (
        join_skewed(
            doc_fingerprints, fingerprint_components, "fingerprint", weight="copies"
        ),
        fingerprint_components,
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, vocabulary = split_words(pc.ascii_lower(texts))
    delimited_words = RaggedArray.from_arrow(
        pc.binary_join_element_wise(vocabulary.cast(pa.string()), "", " ").take(
            words.values
        )
    )
    text_indices = words.owners()
    starts = np.arange(len(words.values))
    ends = np.minimum(starts + shingle_words, words.offsets[text_indices + 1])
    is_shingle_start = (ends - starts == shingle_words) | (
        starts == words.offsets[text_indices]
    )
    text_indices = text_indices[is_shingle_start]
    starts = starts[is_shingle_start]
    ends = ends[is_shingle_start]

    text_bytes = delimited_words.values.tobytes()
    bounds = zip(
        memoryview(delimited_words.offsets[starts]),
        memoryview(delimited_words.offsets[ends] - 1),
    )
    hashes = np.fromiter(
        (xxh64_intdigest(text_bytes[start:stop], _HASH_SEED) for start, stop in bounds),
        "<u8",
        len(starts),
    )

    shingles = RaggedArray(
        hashes, np.searchsorted(text_indices, np.arange(len(texts) + 1))
    )
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(32):
        # Count two bit positions per sum, one in the lower 32 bits and one in the upper 32 bits.
        bit_counts = shingles.sums(((hashes >> bit) & 0x1_0000_0001).view(np.int64))
        for shift in (0, 32):
            fingerprints[
                2 * ((bit_counts >> shift) & 0xFFFF_FFFF) > shingles.lengths
            ] |= 1 << (bit + shift)
    return pa.array(fingerprints.view(np.int64))


def _build_tile_index(fingerprints: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Build the index of ``tile`` and ``fingerprint``. A tile is a short posting list or a block pair from a long one."""
    position_sets = combinations(
        range(settings.max_distance + settings.key_bytes), settings.key_bytes
    )
    byte_cols = [
        shiftright("fingerprint", 8 * position).bitwiseAND(0xFF)
        for position in range(_POSITIONS)
    ]
    list_keys = [
        xxhash64(*(byte_cols[position] + 256 * position for position in positions))
        for positions in position_sets
    ]
    postings = fingerprints.select(
        "fingerprint", explode(array(*list_keys)).alias("list")
    )

    is_oversized = col("blocks") > settings.max_blocks
    finalized_postings = []
    for depth in range(_REFINEMENT_ROUNDS + 1):
        block_counts = postings.groupBy("list").agg(
            ceil(count("*") / settings.block_size).alias("blocks")
        )
        long_lists = materialize(block_counts.filter("blocks > 1"))
        sized_postings = postings.join(long_lists, "list", "left").fillna({"blocks": 1})
        if depth == _REFINEMENT_ROUNDS or long_lists.filter(is_oversized).isEmpty():
            break
        finalized_postings.append(sized_postings.filter(~is_oversized))
        postings = materialize(
            _refine_postings(
                sized_postings.filter(is_oversized),
                settings.max_distance + 1,
                seed=depth,
            )
        )
    return _assign_tiles(union_all([*finalized_postings, sized_postings]))


def _refine_postings(postings: DataFrame, num_masks: int, seed: int) -> DataFrame:
    """Randomly partition the bits into masks and split each posting list into sublists that match under one mask."""
    bits = random.Random(seed).sample(range(64), 64)
    masks = np.array(
        [sum(1 << bit for bit in bits[index::num_masks]) for index in range(num_masks)],
        np.uint64,
    ).view(np.int64)
    list_keys = [
        xxhash64("list", lit(mask), col("fingerprint").bitwiseAND(mask))
        for mask in masks.tolist()
    ]
    return postings.select("fingerprint", explode(array(*list_keys)).alias("list"))


def _assign_tiles(postings: DataFrame) -> DataFrame:
    """Replicate each posting to every tile that pairs its block with one of the list's ``blocks``."""
    num_blocks = col("blocks")
    block_pairs = postings.select(
        "list",
        "fingerprint",
        pmod(xxhash64("fingerprint"), num_blocks).alias("own"),
        explode(sequence(lit(0), num_blocks - 1)).alias("other"),
    )
    tile_id = xxhash64("list", least("own", "other"), greatest("own", "other"))
    return block_pairs.select(tile_id.alias("tile"), "fingerprint")


def _find_spanning_links(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest per batch, with ``link`` set to each connected fingerprint's union-find root."""
    for batch in rebatch_by_key(batches, "tile"):
        fingerprints = batch["fingerprint"].to_numpy()
        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        for left, right in _iter_near_pairs(
            batch["tile"].to_numpy(), fingerprints.view(np.uint64), max_distance
        ):
            roots = _union_pairs(roots, node_indices[left], node_indices[right])
        is_linked = np.bincount(roots)[roots] > 1
        yield pa.record_batch(
            {"fingerprint": nodes[is_linked], "link": nodes[roots[is_linked]]}
        )


def _iter_near_pairs(
    tile_ids: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of near-duplicate pairs within each tile, one row offset at a time to limit memory use."""
    remaining_in_tile = (
        np.searchsorted(tile_ids, tile_ids, "right") - np.arange(len(tile_ids)) - 1
    )
    rows = np.arange(len(tile_ids))
    for offset in range(1, remaining_in_tile.max() + 1):
        rows = rows[remaining_in_tile[rows] >= offset]
        diff_bits = fingerprints[rows] ^ fingerprints[rows + offset]
        matching_bytes = np.bitwise_count(
            (diff_bits.view(np.uint8) == 0).view(np.uint64)
        )
        candidates = np.flatnonzero(matching_bytes >= _POSITIONS - max_distance)
        matched_rows = rows[
            candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
        ]
        yield matched_rows, matched_rows + offset


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find trees of the given pairs and return each node's root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
