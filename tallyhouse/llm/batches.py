"""Utilities for passing text and grouped rows to Python workers in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tallyhouse.llm.ragged import RaggedArray, lengths_to_offsets

MEGABYTE = 1 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    An executor holds several off-heap copies of each batch, and text batches reach tens of megabytes by default.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, 3 * MEGABYTE)


def slice_by_bytes(texts: pa.Array, max_bytes: int = MEGABYTE) -> Iterator[slice]:
    """Yield consecutive row slices with at most ``max_bytes`` of text. An oversized row gets its own slice."""
    offsets = RaggedArray.from_arrow(texts).offsets
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end
    # Python workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def apply_text_udf(
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = MEGABYTE,
) -> Column:
    """Apply ``func`` to size-bounded batches of a non-null column, as an Arrow UDF of SQL type ``return_type``."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_bytes(texts, max_bytes):
                yield func(texts[row_slice])

    configure_arrow_batch_size(SparkSession.active())
    return arrow_udf(process_batches, return_type)(text)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine named arrays into a single struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def factorize_strings(strings: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode the strings and return their indices and the distinct values."""
    encoded = strings.dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def split_words(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """Split on ASCII whitespace and return each text's word indices and the distinct words they refer to."""
    parts = pc.ascii_split_whitespace(texts)
    is_nonempty = pc.binary_length(parts.values).to_numpy() > 0
    word_indices, distinct_words = factorize_strings(parts.values.filter(is_nonempty))
    return (
        RaggedArray(
            word_indices, lengths_to_offsets(is_nonempty)[parts.offsets.to_numpy()]
        ),
        distinct_words,
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer ``key`` so that all rows with the same key are in the same batch."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffered and buffered[0][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)
