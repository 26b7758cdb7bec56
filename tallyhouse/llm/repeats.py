"""Find and remove duplicate substrings with a distributed enhanced suffix array.

The suffix array is partitioned by the seeds defined in :mod:`tallyhouse.llm.suffix_array`:

1. Count the seeds, without shuffling any text. A segment with a unique seed contains no repeat.
2. Shuffle the remaining segments by seed. Each task sorts a bucket's suffixes, traverses their longest common prefix
   (LCP) intervals with a stack, and emits the left-diverse ones with all occurrences. It compares bytes, not hashes.
3. Join the occurrences back to their documents.

A skewed seed, with more than ``max_bucket`` occurrences, is never sent to a single task. Its segments are salted into
blocks of that size, which are scanned like any other bucket. Cross-block repeats are also found exactly: each block
emits the digests of its distinct windows, and a digest that appears in multiple blocks is a repeat.

Texts are processed as UTF-8 bytes. A repeat never crosses a document boundary, but may occur twice in one document
and may overlap itself. Duplicate rows count as repeats of each other.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from hashlib import blake2b
from itertools import chain, groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    lit,
    md5,
    min_by,
    pmod,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.batches import slice_by_bytes, to_struct_array, rebatch_by_key
from tallyhouse.llm.frames import join_skewed, empty_if_null
from tallyhouse.llm.ragged import RaggedArray, lengths_to_offsets
from tallyhouse.llm.suffix_array import (
    GRAM_BYTES,
    Suffix,
    split_into_segments,
    find_maximal_repeats,
)
from tallyhouse.storage.scratch import materialize

MIN_BYTES = 200
MAX_BUCKET_SIZE = 50_000

# Distinguishes rows even when ids are null or duplicated. Rows with the same key have the same text.
_ROW_KEY = ["doc_key", "variant"]
_ROW_KEY_SCHEMA = "doc_key long, variant int"
# A byte range that begins ``offset`` bytes after each position in ``starts``.
_OCCURRENCE_SCHEMA = f"{_ROW_KEY_SCHEMA}, starts array<int>, offset int, length int"
_OCCURRENCE_DIGEST_SCHEMA = f"{_OCCURRENCE_SCHEMA}, digest binary"
_ROWS_PER_BATCH = 50_000


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, max_bucket: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Remove every occurrence, including the first, of any repeated substring of at least ``min_bytes`` bytes.

    Returns:
        One row per input row: ``doc_id``, ``n_bytes``, ``spans`` (``start`` and exclusive ``end`` of each maximal
        removed range) and ``kept``. ``kept`` is binary because a range may end inside a multi-byte character.
    """
    keyed_docs = _with_row_key(docs)
    # This runs as a single query plan: texts and segments are each shuffled once and read twice.
    buckets = _bucket_segments(keyed_docs, min_bytes, max_bucket)
    covered_ranges = buckets.mapInArrow(
        partial(_find_covered_ranges, window=min_bytes), _OCCURRENCE_SCHEMA
    )
    grouped_ranges = covered_ranges.unionByName(
        _find_cross_block_windows(buckets, min_bytes)
    ).groupBy(*_ROW_KEY)
    doc_ranges = grouped_ranges.agg(
        collect_set(struct("starts", "offset", "length")).alias("ranges")
    )
    output_schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return keyed_docs.join(doc_ranges, _ROW_KEY, "left").mapInArrow(
        _remove_ranges, output_schema
    )


def find_repeat_groups(
    docs: DataFrame, min_bytes: int = MIN_BYTES, max_bucket: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """List the maximal repeats of at least ``min_bytes``, each with all its occurrences.

    A substring of a repeat that also occurs elsewhere forms its own group. If that substring is long, the enclosing
    repeat may be reported as separate ranges on either side of it.

    Returns:
        One row per occurrence: ``group_id``, ``length``, ``n_occurrences``, ``doc_id`` and ``start``.
    """
    keyed_docs = _with_row_key(docs)
    matches = _bucket_segments(keyed_docs, min_bytes, max_bucket).mapInArrow(
        partial(_find_all_occurrences, window=min_bytes), _OCCURRENCE_DIGEST_SCHEMA
    )
    starts = explode(transform("starts", lambda start: start + col("offset")))
    occurrences = materialize(
        matches.select("digest", "length", *_ROW_KEY, starts.alias("start"))
    )
    groups = join_skewed(
        occurrences.drop("length"),
        materialize(_merge_overlapping_repeats(occurrences)),
        "digest",
        weight="n_occurrences",
    )
    groups_with_doc_id = groups.join(
        keyed_docs.select("doc_id", *_ROW_KEY).distinct(), _ROW_KEY
    )
    return groups_with_doc_id.select(
        "group_id", "length", "n_occurrences", "doc_id", "start"
    )


def _with_row_key(docs: DataFrame) -> DataFrame:
    doc_id = col("doc_id").cast("long")
    text = empty_if_null("text")
    doc_key = coalesce(doc_id, xxhash64(text))
    return docs.select(
        doc_id,
        doc_key.alias("doc_key"),
        F.hash(text).alias("variant"),
        text.alias("text"),
    )


def _bucket_segments(keyed_docs: DataFrame, window: int, max_bucket: int) -> DataFrame:
    """Return candidate segments, partitioned and sorted by ``bucket``. ``crowded`` flags the blocks of salted seeds."""
    if window < GRAM_BYTES:
        raise ValueError(f"A repeat must have at least {GRAM_BYTES} bytes")
    seeds = keyed_docs.mapInArrow(
        partial(_extract_seeds, window=window),
        f"{_ROW_KEY_SCHEMA}, start int, seed long",
    )
    location_aggs = [F.max(name).alias(name) for name in (*_ROW_KEY, "start")]
    seed_counts = (
        seeds.groupBy("seed")
        .agg(count("*").alias("n"), *location_aggs)
        .filter(f"n = 1 OR n > {max_bucket}")
    )
    seed_stats = materialize(
        seed_counts.withColumn("seed", when(col("n") > 1, col("seed")))
    )
    skewed_seeds = materialize(
        seed_stats.filter("n > 1").select(
            "seed", ceil(col("n") / max_bucket).alias("blocks")
        )
    )

    # A unique seed carries its row key, so its segment can be excluded without a join on seed.
    unique_seed_starts = (
        seed_stats.filter("n = 1")
        .groupBy(*_ROW_KEY)
        .agg(collect_list("start").alias("lone"))
    )
    segments = keyed_docs.join(unique_seed_starts, _ROW_KEY, "left").mapInArrow(
        partial(_extract_shared_segments, window=window),
        f"{_ROW_KEY_SCHEMA}, starts array<int>, seed long, anchor int, content binary",
    )
    salt = pmod(xxhash64(*_ROW_KEY, col("starts")[0]), "blocks")
    salted_segments = segments.join(skewed_seeds, "seed", "left").withColumns(
        {"bucket": xxhash64("seed", salt), "crowded": col("blocks").isNotNull()}
    )
    return (
        salted_segments.drop("seed", "blocks")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )


def _find_cross_block_windows(buckets: DataFrame, window: int) -> DataFrame:
    """Find windows that appear in multiple blocks. Each block emits one occurrence per distinct window."""
    windows = buckets.mapInArrow(
        partial(_find_distinct_windows, window=window), _OCCURRENCE_DIGEST_SCHEMA
    )
    block_count = count("*").over(Window.partitionBy("digest"))
    return (
        windows.withColumn("blocks", block_count)
        .filter("blocks > 1")
        .drop("blocks", "digest")
    )


def _merge_overlapping_repeats(occurrences: DataFrame) -> DataFrame:
    """Merge repeats split at segment boundaries: overlapping fragments that occur at the same relative positions.

    Returns:
        One row per merged repeat, keyed by the ``digest`` of its first fragment.
    """
    fragments = occurrences.groupBy("digest", "length").agg(
        F.min("start").alias("first"), count("*").alias("n_occurrences")
    )
    fragment_occurrences = join_skewed(
        occurrences.drop("length"),
        fragments.filter("n_occurrences > 1"),
        "digest",
        weight="n_occurrences",
    )
    location_cols = [*_ROW_KEY, col("start") - col("first")]
    layout_hash = struct(
        *(
            F.sum(xxhash64(lit(salt), *location_cols).cast("decimal(38)"))
            for salt in range(2)
        )
    )
    fragments = fragment_occurrences.groupBy(*fragments.columns).agg(
        to_json(layout_hash).alias("layout")
    )

    # All fragments of a layout occur in one document, which bounds the window partition size.
    layout_window = Window.partitionBy("layout").orderBy("first", "length")
    end = col("first") + col("length")
    prev_max_end = F.max(end).over(
        layout_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_group_starts = fragments.withColumn(
        "opens",
        when(prev_max_end.isNull() | (prev_max_end < col("first")), col("first")),
    )
    groups = with_group_starts.withColumn(
        "origin", F.max("opens").over(layout_window)
    ).groupBy("layout", "origin", "n_occurrences")
    merged = groups.agg(
        min_by("digest", "first").alias("digest"),
        (F.max(end) - col("origin")).alias("length"),
    )
    group_id = md5(concat("layout", "origin")).alias("group_id")
    return merged.select("digest", group_id, "length", "n_occurrences")


def _iter_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, RaggedArray]]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            yield batch[row_slice], RaggedArray.from_arrow(batch["text"][row_slice])


def _take_with_columns(
    batch: pa.RecordBatch,
    columns: list[str],
    row_indices: list[int] | np.ndarray,
    **extra_columns: pa.Array,
) -> pa.RecordBatch:
    """Select ``columns`` from the given rows and append ``extra_columns``."""
    row_indices = pa.array(row_indices, pa.int64())
    return pa.record_batch(
        {name: batch[name].take(row_indices) for name in columns} | extra_columns
    )


def _to_int32_array(values: list[int] | np.ndarray) -> pa.Array:
    return pa.array(values, pa.int32())


def _explode_lists(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Return each element's row index and the flattened elements. Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), lists.flatten()


def _extract_seeds(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch, texts in _iter_text_batches(batches):
        segments = split_into_segments(texts, window)
        yield _take_with_columns(
            batch,
            _ROW_KEY,
            segments.text,
            start=_to_int32_array(segments.start),
            seed=pa.array(segments.seed),
        )


def _extract_shared_segments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per distinct segment of each text, skipping the unique-seed positions listed in ``lone``."""
    for batch, texts in _iter_text_batches(batches):
        segments = split_into_segments(texts, window)
        text_indices, unique_seed_starts = _explode_lists(batch["lone"])
        is_shared = ~np.isin(
            texts.offsets[segments.text] + segments.start,
            texts.offsets[text_indices] + unique_seed_starts.to_numpy(),
        )
        text_bytes = batch["text"].cast(pa.binary()).to_pylist()
        starts_by_segment = defaultdict(list)
        for text_index, start, end, anchor, seed in zip(
            *(memoryview(column[is_shared]) for column in segments)
        ):
            starts_by_segment[
                text_index, seed, anchor, text_bytes[text_index][start:end]
            ].append(start)
        if starts_by_segment:
            rows, seeds, anchors, contents = zip(*starts_by_segment)
            yield _take_with_columns(
                batch,
                _ROW_KEY,
                rows,
                starts=pa.array(starts_by_segment.values(), pa.list_(pa.int32())),
                seed=pa.array(seeds, pa.int64()),
                anchor=_to_int32_array(anchors),
                content=pa.array(contents, pa.binary()),
            )


class _Bucket(NamedTuple):
    """The distinct segments of a bucket, each with its batch row indices, anchor and occurrence count."""

    segments: list[bytes]
    rows: list[list[int]]
    anchors: list[int]
    copies: list[int]
    crowded: bool

    def repeats(self, window: int) -> Iterator[tuple[int, list[Suffix]]]:
        return find_maximal_repeats(self.segments, self.anchors, self.copies, window)

    def windows(self, window: int) -> Iterator[tuple[list[int], int, bytes]]:
        """Yield ``(rows, offset, digest)`` for each window of each segment."""
        for segment, rows in zip(self.segments, self.rows):
            for offset in range(len(segment) - window + 1):
                yield rows, offset, _digest(segment[offset : offset + window])


def _iter_buckets(batch: pa.RecordBatch) -> Iterator[_Bucket]:
    bucket_keys, anchors, contents, is_salted = (
        batch[name].to_numpy(zero_copy_only=False).tolist()
        for name in ("bucket", "anchor", "content", "crowded")
    )
    counts = pc.list_value_length(batch["starts"]).to_numpy().tolist()
    for _, bucket_rows in groupby(range(len(batch)), bucket_keys.__getitem__):
        rows_by_content = defaultdict(list)
        for row in bucket_rows:
            rows_by_content[contents[row]].append(row)
        segment_rows = list(rows_by_content.values())
        copies = [sum(map(counts.__getitem__, rows)) for rows in segment_rows]
        yield _Bucket(
            list(rows_by_content),
            segment_rows,
            [anchors[rows[0]] for rows in segment_rows],
            copies,
            is_salted[segment_rows[0][0]],
        )


def _scan_buckets(
    batches: Iterator[pa.RecordBatch], scan_bucket: Callable[[_Bucket], Iterable[tuple]]
) -> Iterator[pa.RecordBatch]:
    """Apply ``scan_bucket`` to each bucket and yield its ``(row, offset, length[, digest])`` results in bounded batches."""
    for batch in rebatch_by_key(batches, "bucket"):
        matches = chain.from_iterable(map(scan_bucket, _iter_buckets(batch)))
        while chunk := list(islice(matches, _ROWS_PER_BATCH)):
            rows, offsets, lengths, *digests = zip(*chunk)
            occurrences = _take_with_columns(
                batch,
                [*_ROW_KEY, "starts"],
                rows,
                offset=_to_int32_array(offsets),
                length=_to_int32_array(lengths),
            )
            yield (
                occurrences.append_column("digest", pa.array(digests[0], pa.binary()))
                if digests
                else occurrences
            )


def _find_covered_ranges(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the range of each segment covered by repeats. It is contiguous because they all contain the anchor."""

    def scan_bucket(bucket: _Bucket) -> Iterable[tuple]:
        range_by_segment: dict[int, tuple[int, int]] = {}
        for length, occurrences in bucket.repeats(window):
            for _, segment, offset in occurrences:
                start, end = range_by_segment.get(segment, (offset, offset))
                range_by_segment[segment] = min(start, offset), max(
                    end, offset + length
                )
        return [
            (row, start, end - start)
            for segment, (start, end) in range_by_segment.items()
            for row in bucket.rows[segment]
        ]

    return _scan_buckets(batches, scan_bucket)


def _find_distinct_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield one occurrence per distinct window in each salted block. The within-block scan covers the rest."""

    def scan_bucket(block: _Bucket) -> Iterable[tuple]:
        return {
            digest: (rows[0], offset, window, digest)
            for rows, offset, digest in block.windows(window)
        }.values()

    return _scan_buckets(
        (batch.filter(batch["crowded"]) for batch in batches), scan_bucket
    )


def _find_all_occurrences(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield all occurrences of each repeat. Salted blocks cannot determine maximality, so they emit every window."""

    def scan_bucket(bucket: _Bucket) -> Iterable[tuple]:
        if bucket.crowded:
            yield from (
                (row, offset, window, digest)
                for rows, offset, digest in bucket.windows(window)
                for row in rows
            )
            return
        for length, occurrences in bucket.repeats(window):
            digest = _digest(occurrences[0].content[:length])
            yield from (
                (row, offset, length, digest)
                for _, segment, offset in occurrences
                for row in bucket.rows[segment]
            )

    return _scan_buckets(batches, scan_bucket)


def _digest(content: bytes) -> bytes:
    return blake2b(content, digest_size=16).digest()


def _remove_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in _iter_text_batches(batches):
        row_indices, starts, ends = _merge_ranges(batch["ranges"])
        span_lengths = RaggedArray(
            ends - starts, np.searchsorted(row_indices, np.arange(len(texts) + 1))
        )
        boundaries = (
            np.column_stack([starts, ends]) + texts.offsets[row_indices, None]
        ).ravel()
        run_lengths = np.diff(boundaries, prepend=0, append=len(texts.values))
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        cleaned_texts = RaggedArray(
            texts.values[keep_mask],
            lengths_to_offsets(texts.lengths - span_lengths.sums(span_lengths.values)),
        )
        spans = pa.ListArray.from_arrays(
            _to_int32_array(span_lengths.offsets),
            to_struct_array(start=starts, end=ends),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": texts.lengths,
                "spans": spans,
                "kept": cleaned_texts.to_arrow(),
            }
        )


def _merge_ranges(ranges: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges within each row and return their row indices, starts and ends."""
    row_indices, ranges = _explode_lists(ranges)
    range_indices, starts = _explode_lists(ranges.field("starts"))
    # Pack the row index into the upper 32 bits so that all rows can be merged in one pass.
    starts = (
        (row_indices[range_indices] << 32)
        + starts.to_numpy()
        + ranges.field("offset").to_numpy()[range_indices]
    )
    ends = np.sort(starts + ranges.field("length").to_numpy()[range_indices])
    starts.sort()
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    starts = np.concatenate([starts[:1], starts[gaps + 1]])
    ends = np.concatenate([ends[gaps], ends[-1:]])
    return starts >> 32, starts & 0xFFFF_FFFF, ends & 0xFFFF_FFFF
