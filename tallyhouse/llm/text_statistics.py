"""Per-text word, character and line counts used by the quality rules."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tallyhouse.llm.batches import (
    factorize_strings,
    apply_text_udf,
    split_words,
    to_struct_array,
)
from tallyhouse.llm.frames import empty_if_null
from tallyhouse.llm.ragged import RaggedArray

COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_upper_words",
    "n_letter_words",
)
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_REPEAT_WINDOW = 5


def text_statistics(text: Column | str) -> Column:
    """Return a struct of :data:`COUNT_FIELDS`, all 0 for null or empty text. Words are split on ASCII whitespace.

    - ``n_words``, ``n_distinct_words``: total and distinct words. ``word_chars``: code points in words.
    - ``n_upper_words``: uppercase words. ``n_letter_words``: words containing only letters.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_lines``: non-blank lines. ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a repeated word 5-gram, including its first occurrence.
    """
    return apply_text_udf(
        empty_if_null(text),
        _compute_statistics,
        ", ".join(f"{name} long" for name in COUNT_FIELDS),
    )


def factorize_per_text(items: RaggedArray) -> np.ndarray:
    """Assign each distinct (text, item) pair an integer code, starting from 0 in order of first appearance."""
    return _factorize_pairs(items.owners(), items.values)


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words, distinct_words = split_words(texts)
    word_bytes = RaggedArray.from_arrow(distinct_words)
    word_codes = factorize_per_text(words)
    lines = _non_empty_lines(texts)

    def sum_over_words(word_metric: pa.Array | np.ndarray) -> np.ndarray:
        return words.sums(np.asarray(word_metric)[words.values])

    return to_struct_array(
        n_words=words.lengths,
        word_chars=sum_over_words(pc.utf8_length(distinct_words)),
        n_symbols=sum_over_words(word_bytes.sums(_IS_SYMBOL[word_bytes.values])),
        n_dup_lines=lines.sums(~_is_first_occurrence(factorize_per_text(lines))),
        n_repeat_words=words.sums(_in_repeated_window(word_codes)),
        n_lines=lines.lengths,
        n_distinct_words=words.sums(_is_first_occurrence(word_codes)),
        n_upper_words=sum_over_words(pc.utf8_is_upper(distinct_words)),
        n_letter_words=sum_over_words(pc.utf8_is_alpha(distinct_words)),
    )


def _non_empty_lines(texts: pa.Array) -> RaggedArray:
    lines = pc.split_pattern(texts, "\n")
    non_empty = np.flatnonzero(pc.binary_length(pc.ascii_trim_whitespace(lines.values)))
    return RaggedArray(
        factorize_strings(lines.values)[0][non_empty],
        np.searchsorted(non_empty, lines.offsets.to_numpy()),
    )


def _in_repeated_window(word_codes: np.ndarray) -> np.ndarray:
    """Flag words in a repeated n-gram. N-grams spanning two texts never repeat because texts share no codes."""
    ngram_codes, width = word_codes, 1
    while width < _REPEAT_WINDOW:
        offset = min(width, _REPEAT_WINDOW - width)
        ngram_codes = _factorize_pairs(ngram_codes[:-offset], ngram_codes[offset:])
        width = width + offset
    repeat_starts = np.flatnonzero(np.bincount(ngram_codes)[ngram_codes] > 1)
    is_covered = np.zeros(len(word_codes), bool)
    for offset in range(_REPEAT_WINDOW):
        is_covered[repeat_starts + offset] = True
    return is_covered


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return pd.factorize(
        left * (int(right.max(initial=0)) + 1) + right, size_hint=len(left)
    )[0]


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
