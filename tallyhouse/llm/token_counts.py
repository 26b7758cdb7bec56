"""BPE token counting with vectorized merges applied in rank order.

The distinct words in a batch are stored as one ragged array of symbols. Each iteration merges the lowest-ranked
pair of every word at once. A word with no mergeable pairs is removed from the array, and its remaining symbols
are its tokens.

A word needs one iteration per distinct merge, and each iteration scans the whole word. Words are therefore first
split between adjacent symbols that no merge can join. This preserves the tokens and keeps very long words cheap.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import octet_length

from tallyhouse.llm.batches import apply_text_udf
from tallyhouse.llm.frames import empty_if_null
from tallyhouse.llm.ragged import RaggedArray, lengths_to_offsets
from tallyhouse.llm.vocabulary import TOKENIZER_BATCH_BYTES, Vocabulary

# A failed lookup returns -1, which wraps to this value when cast to an unsigned rank.
_NO_MERGE = np.iinfo(np.uint32).max


def token_count(text: Column | str, tokenizer_path: str) -> Column:
    """Return the text's token count. No special tokens are added, and each one already present counts as one."""
    vocabulary = Vocabulary.read(tokenizer_path)
    count_batch = partial(
        _count_batch_tokens,
        vocabulary=vocabulary,
        joints=_merge_boundary_pairs(vocabulary.merges),
    )
    return apply_text_udf(
        empty_if_null(text), count_batch, "long", TOKENIZER_BATCH_BYTES
    )


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` per row. Both counts are 0 for null or empty text."""
    n_bytes = octet_length(empty_if_null("text")).cast("long")
    return docs.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        token_count("text", tokenizer_path).alias("n_tokens"),
    )


def _count_batch_tokens(
    texts: pa.Array, vocabulary: Vocabulary, joints: pd.Index
) -> pa.Array:
    texts, chunks, words = vocabulary.split(texts)
    segments = _split_at_unmergeable_pairs(words, joints)
    token_offsets = lengths_to_offsets(
        _count_symbols_after_merges(segments, vocabulary.merges)
    )
    tokens_per_word = np.diff(
        token_offsets[np.searchsorted(segments.offsets, words.offsets)]
    )
    tokens_per_chunk = chunks.sums(tokens_per_word[chunks.values])
    return pa.array(texts.sums(tokens_per_chunk[texts.values]))


def _merge_boundary_pairs(merges: np.ndarray) -> pd.Index:
    """Return an index of the initial symbol pairs that are adjacent across the boundary of any merge."""
    first_symbol = {}
    last_symbol = {}
    boundary_pairs = set()
    for left, right, merged in merges.tolist():
        first_symbol[merged], last_symbol[merged] = first_symbol.get(
            left, left
        ), last_symbol.get(right, right)
        boundary_pairs.add(
            (last_symbol.get(left, left), first_symbol.get(right, right))
        )
    return pd.Index(
        _pair_keys(*np.array(list(boundary_pairs), np.int64).reshape(-1, 2).T)
    )


def _split_at_unmergeable_pairs(words: RaggedArray, joints: pd.Index) -> RaggedArray:
    """Split words between adjacent symbols that are not among the merge boundary pairs in ``joints``."""
    is_boundary = np.zeros(len(words.values) + 1, bool)
    is_boundary[1:-1] = (
        joints.get_indexer(_pair_keys(words.values[:-1], words.values[1:])) < 0
    )
    is_boundary[words.offsets] = True
    return RaggedArray(words.values, np.flatnonzero(is_boundary))


def _count_symbols_after_merges(words: RaggedArray, merges: np.ndarray) -> np.ndarray:
    """Return the number of symbols in each word after applying all possible merges."""
    merge_index = pd.Index(_pair_keys(merges[:, 0], merges[:, 1]))

    def get_ranks(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return merge_index.get_indexer(_pair_keys(left, right)).astype(np.uint32)

    # Terminate each word with a sentinel that never merges. ranks[i] is the merge rank of symbols i and i + 1.
    symbols = np.insert(words.values, words.offsets[1:], -1)
    ranks = get_ranks(symbols, np.roll(symbols, -1))
    counts = words.lengths
    active = np.arange(len(words))
    while len(active):
        sizes = counts[active] + 1
        starts = lengths_to_offsets(sizes)[:-1]
        min_ranks = np.minimum.reduceat(ranks, starts)
        target_ranks = np.repeat(min_ranks, sizes)
        keep_mask = target_ranks != _NO_MERGE
        merge_positions = _drop_overlapping_positions(
            np.flatnonzero((ranks == target_ranks) & keep_mask)
        )

        symbols[merge_positions] = symbols[merge_positions + 1] = merges[
            ranks[merge_positions], 2
        ]
        ranks[merge_positions - 1] = get_ranks(
            symbols[merge_positions - 1], symbols[merge_positions]
        )
        ranks[merge_positions] = get_ranks(
            symbols[merge_positions], symbols[merge_positions + 2]
        )
        keep_mask[merge_positions + 1] = False
        counts[active] -= np.bincount(
            np.repeat(np.arange(len(active)), sizes)[merge_positions],
            minlength=len(active),
        )
        keep_indices = np.flatnonzero(keep_mask)
        symbols = symbols[keep_indices]
        ranks = ranks[keep_indices]
        active = active[min_ranks != _NO_MERGE]
    return counts


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) * 0x7FFF_FFFF + right


def _drop_overlapping_positions(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run (e.g. a repeated letter), starting from the left."""
    is_run_start = np.diff(positions, prepend=-2) > 1
    run_starts = np.maximum.accumulate(np.where(is_run_start, positions, 0))
    return positions[(positions - run_starts) & 1 == 0]
