"""DFA-based BPE encoding and decoding that matches the output of the ``tokenizers`` library.

Merges are compiled once on the driver and the lookup tables are shipped to the executors; their size depends
only on the vocabulary. Each document's token ids are packed into one binary value of little-endian unsigned 32-bit
integers, the format that training jobs memory-map.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, length, lit

from tallyhouse.llm.automaton import TokenAutomaton
from tallyhouse.llm.batches import apply_text_udf, to_struct_array
from tallyhouse.llm.frames import empty_if_null
from tallyhouse.llm.ragged import RaggedArray
from tallyhouse.llm.vocabulary import TOKENIZER_BATCH_BYTES, Vocabulary, spelled_bytes

ID_TYPE = "<u4"
ID_BYTES = 4


@dataclass(frozen=True)
class Codec:
    """Encodes and decodes batches of text. ``labels`` holds the decoded bytes for each token id."""

    vocabulary: Vocabulary
    automaton: TokenAutomaton
    labels: pa.Array

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids for each text."""
        texts, chunks, words = self.vocabulary.split(texts)
        token_ids = texts.expand(chunks.expand(self.automaton.encode(words)))
        return RaggedArray(token_ids.values.astype(ID_TYPE), token_ids.offsets)

    def decode(self, token_ids: RaggedArray) -> pa.Array:
        """Decode each token id sequence to text, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        unknown_positions = np.flatnonzero(token_ids.values >= len(self.labels))
        offsets = token_ids.offsets - np.searchsorted(
            unknown_positions, token_ids.offsets
        )
        token_bytes = pa.LargeListArray.from_arrays(
            offsets, self.labels.take(np.delete(token_ids.values, unknown_positions))
        )
        joined = pc.binary_join(
            token_bytes, b" " if self.vocabulary.drops_space else b""
        )
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()],
                pa.string(),
            )


@lru_cache(maxsize=4)
def compile_codec(tokenizer_path: str) -> Codec:
    """Compile a codec from a tokenizer file."""
    vocabulary = Vocabulary.read(tokenizer_path)
    token_to_bytes = str.encode if vocabulary.drops_space else spelled_bytes
    labels = pa.array(map(token_to_bytes, vocabulary.tokens), pa.binary())
    return Codec(
        vocabulary, TokenAutomaton.compile(vocabulary.merges, len(labels)), labels
    )


def id_count(token_ids: Column | str) -> Column:
    """Return the number of token ids in a packed binary value."""
    return (length(token_ids) / ID_BYTES).cast("long")


def encode(text: Column | str, tokenizer_path: str) -> Column:
    """Encode text as packed token ids. Null or empty text produces no ids.

    Special tokens in the text are recognized, but none are added.
    """
    codec = compile_codec(tokenizer_path)
    return apply_text_udf(
        empty_if_null(text),
        lambda texts: codec.encode(texts).to_arrow(),
        "binary",
        TOKENIZER_BATCH_BYTES,
    )


def decode(token_ids: Column | str, tokenizer_path: str) -> Column:
    """Decode packed token ids to text. Null decodes to an empty string.

    A byte-level tokenizer restores the original text. A tokenizer that drops whitespace has no decoder, so its
    tokens are joined with spaces.
    """
    codec = compile_codec(tokenizer_path)
    return apply_text_udf(
        coalesce(token_ids, lit(b"")),
        lambda batch: codec.decode(RaggedArray.from_arrow(batch, ID_TYPE)),
        "string",
    )


def round_trip(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one pass, returning ``doc_id``, ``ids`` and ``decoded`` for each row."""
    codec = compile_codec(tokenizer_path)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        token_ids = codec.encode(texts)
        return to_struct_array(
            ids=token_ids.to_arrow(), decoded=codec.decode(token_ids)
        )

    result_struct = apply_text_udf(
        empty_if_null("text"),
        encode_and_decode,
        "ids binary, decoded string",
        TOKENIZER_BATCH_BYTES,
    )
    return docs_df.select("doc_id", result_struct.alias("both")).select(
        "doc_id", "both.*"
    )
