"""First-fit decreasing bin packing of tokenized documents into training sequences.

A document is split only if it exceeds the sequence length. Chunks are randomly assigned to groups of bounded
size, and each group is packed independently: longest chunk first, each into the first sequence it fits, found in
logarithmic time with a tournament tree of remaining capacities. A random group has the same length distribution as
the corpus, so it packs about as tightly as the full corpus would, and no source or set of duplicates can cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from tallyhouse.llm.batches import slice_by_bytes, configure_arrow_batch_size
from tallyhouse.llm.bpe import ID_BYTES, compile_codec
from tallyhouse.llm.frames import empty_if_null
from tallyhouse.llm.ragged import RaggedArray, lengths_to_offsets
from tallyhouse.llm.vocabulary import TOKENIZER_BATCH_BYTES
from tallyhouse.storage.scratch import materialize

SEQUENCE_TOKENS = 4096
CHUNKS_PER_GROUP = 4096


def split_into_chunks(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it into chunks of at most ``capacity`` tokens.

    Returns:
        ``doc_id``, ``start`` (the chunk's token offset in the document), ``length``, ``doc_tokens`` and ``ids`` in
        the :mod:`tallyhouse.llm.bpe` format. A null or empty text yields one chunk containing only ``eos_id``.
    """
    codec = compile_codec(tokenizer_path)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_bytes(batch["text"], TOKENIZER_BATCH_BYTES):
                yield _build_chunk_batch(
                    batch["doc_id"][rows],
                    codec.encode(batch["text"][rows]),
                    eos_id,
                    capacity,
                )

    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long"), empty_if_null("text").alias("text"))
    return texts.mapInArrow(
        tokenize_and_chunk,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    group_size: int = CHUNKS_PER_GROUP,
    seed: int = 0,
) -> DataFrame:
    """Bin-pack chunks by ``length`` into sequences of at most ``capacity`` tokens.

    Group assignment hashes a row's position rather than its values, so duplicate rows are spread out too. The hash
    is materialized before use to keep task retries deterministic. A null length is treated as 0.

    Returns:
        The input rows with ``sequence_id`` and ``offset``, replacing any existing columns with those names. Chunks
        are contiguous from offset 0; sequence ids are unique but not consecutive.
    """
    chunks = chunks.drop("sequence_id", "offset")
    output_schema = StructType(
        [
            *chunks.schema,
            StructField("sequence_id", LongType()),
            StructField("offset", LongType()),
        ]
    )
    # Until a row is packed, sequence_id holds its group id and offset holds its position hash.
    hashed = materialize(
        chunks.withColumn("offset", xxhash64(monotonically_increasing_id(), lit(seed)))
    )
    num_groups = max(1, math.ceil(hashed.count() / group_size))

    def pack_group(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("length", "descending"), ("offset", "ascending")])
        bins, offsets = first_fit(rows["length"].fill_null(0).to_pylist(), capacity)
        sequence_ids = (
            np.array(bins, np.int64) * num_groups + rows["sequence_id"].to_numpy()
        )
        rows = rows.drop_columns(["sequence_id", "offset"]).append_column(
            "sequence_id", pa.array(sequence_ids)
        )
        return rows.append_column("offset", pa.array(offsets, pa.int64()))

    grouped = hashed.withColumn("sequence_id", pmod("offset", lit(num_groups))).groupBy(
        "sequence_id"
    )
    return grouped.applyInArrow(pack_group, output_schema.toNullable())


def assemble_sequences(
    packed: DataFrame, pad_id: int = 0, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Concatenate packed chunks' ``ids`` into sequences, padded to ``capacity`` unless their length is a power of two.

    Returns:
        ``sequence_id``, ``n_tokens`` (excluding padding), ``offsets`` (the start of each chunk) and ``ids``.
    """
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    target_bytes = (
        when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(capacity) * ID_BYTES
    )
    padded = rpad(
        concatenated, target_bytes.cast("int"), lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )


def first_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each length, in input order, to the first bin it fits. Return the bin indices and in-bin offsets."""
    num_leaves = 1 << (len(lengths) - 1).bit_length()
    # Tournament tree: each leaf holds a bin's remaining capacity, each internal node the maximum of its children.
    remaining = [capacity] * (2 * num_leaves)
    bins, offsets = [], []
    for length in lengths:
        if not 0 <= length <= capacity:
            raise ValueError(
                f"A piece of {length} tokens does not fit a sequence of {capacity}"
            )
        node = 1
        while node < num_leaves:
            node = 2 * node + (remaining[2 * node] < length)
        bins.append(node - num_leaves)
        offsets.append(capacity - remaining[node])
        remaining[node] -= length
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
    return bins, offsets


def _build_chunk_batch(
    doc_ids: pa.Array, token_ids: RaggedArray, eos_id: int, capacity: int
) -> pa.RecordBatch:
    doc_tokens = token_ids.lengths + 1
    chunk_counts = (doc_tokens + capacity - 1) // capacity
    doc_indices = np.repeat(np.arange(len(token_ids)), chunk_counts)
    starts = (
        np.arange(len(doc_indices)) - lengths_to_offsets(chunk_counts)[doc_indices]
    ) * capacity
    lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
    chunks = RaggedArray(
        np.insert(token_ids.values, token_ids.offsets[1:], eos_id),
        lengths_to_offsets(lengths),
    )
    columns = [
        doc_ids.take(doc_indices),
        starts,
        lengths,
        doc_tokens[doc_indices],
        chunks.to_arrow(),
    ]
    return pa.record_batch(columns, ["doc_id", "start", "length", "doc_tokens", "ids"])
