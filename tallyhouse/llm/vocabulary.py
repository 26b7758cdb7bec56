"""Load byte-level BPE tokenizer files and pre-tokenize text into the words that merges apply to."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from tallyhouse.llm.batches import MEGABYTE, factorize_strings
from tallyhouse.llm.ragged import RaggedArray, lengths_to_offsets

# Each distinct word is processed once per batch, so larger batches run faster but use more memory.
TOKENIZER_BATCH_BYTES = 6 * MEGABYTE

# The implicit split pattern of a byte-level pre-tokenizer.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# The split pattern and normalizers for tokenizers that drop whitespace and use an end-of-word suffix.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# Tokenizer files encode printable bytes as themselves and all other bytes as code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
_CODEPOINT_TO_BYTE = dict(zip(_PRINTABLE_BYTES, _PRINTABLE_BYTES)) | dict(
    enumerate(_NON_PRINTABLE_BYTES, 0x100)
)

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_MAY_END_SPACE = np.isin(
    np.arange(256),
    [char.encode()[-1] for char in map(chr, range(0x3001)) if char.isspace()],
)
# Up to U+017F, character classes, casing and normalization are the same in every Unicode version.
_NON_LATIN_PATTERN = r"[^\x00-\x{17F}]"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to the ``TOKENIZER_DIR`` env variable."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


def spelled_bytes(token: str) -> bytes:
    """Decode a byte-level vocabulary token to its raw bytes."""
    return token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")


class PreTokenizedTexts(NamedTuple):
    """A dictionary-encoded batch: texts as chunk codes, chunks as word codes, and words as one token ID per byte."""

    texts: RaggedArray
    chunks: RaggedArray
    words: RaggedArray


@dataclass(frozen=True)
class Vocabulary:
    """The tokens, merges and pre-tokenization rules of a tokenizer.

    Attributes:
        tokens: Token strings as written in the file, indexed by ID.
        merges: The left, right and merged ID of each merge, in rank order.
        byte_ids: The token ID of each byte inside a word (row 0) and at the end of a word (row 1).
        special_ids: IDs of special tokens, which are encoded as a single token wherever they appear.
        drops_space: Whether the tokenizer lowercases text, drops whitespace and marks the end of each word.
    """

    tokens: list[str]
    merges: np.ndarray
    byte_ids: np.ndarray
    special_ids: dict[str, int]
    drops_space: bool
    normalizer: normalizers.Normalizer | None
    pre_tokenizer: pre_tokenizers.PreTokenizer

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Load a JSON file in the ``tokenizers`` library format. The file is only needed on the driver.

        Raises:
            ValueError: The file uses an unsupported feature that would produce incorrect tokens.
        """
        json_text = Path(path).read_text("utf-8")
        spec = json.loads(json_text)
        tokenizer = Tokenizer.from_str(json_text)
        drops_space = _drops_whitespace(spec)
        model = spec["model"]
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        token_ids = model["vocab"] | special_ids
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = np.array(
            [
                (token_ids[left], token_ids[right], token_ids[left + right])
                for left, right in pairs
            ],
            np.int32,
        )
        _validate_vocabulary(merges.reshape(-1, 3), token_ids)

        alphabet = [
            chr(codepoint)
            for codepoint in sorted(_CODEPOINT_TO_BYTE, key=_CODEPOINT_TO_BYTE.get)
        ]
        suffixes = ("", model["end_of_word_suffix"] or "")
        byte_ids = np.array(
            [[token_ids[char + suffix] for char in alphabet] for suffix in suffixes],
            np.int32,
        )
        split_config = (drops_space, tokenizer.normalizer, tokenizer.pre_tokenizer)
        return cls(
            sorted(token_ids, key=token_ids.get),
            merges.reshape(-1, 3),
            byte_ids,
            special_ids,
            *split_config,
        )

    def split(self, texts: pa.Array) -> PreTokenizedTexts:
        """Pre-tokenize texts into words, applying the tokenizer's rules only once per distinct chunk.

        A chunk ends where whitespace begins, and no word crosses a chunk boundary.
        """
        text_bytes = RaggedArray.from_arrow(texts)
        is_boundary = np.zeros(len(text_bytes.values) + 1, bool)
        spaces = np.flatnonzero(text_bytes.values <= ord(" "))
        is_boundary[spaces] = (
            _IS_SPACE[text_bytes.values[spaces]]
            & ~_MAY_END_SPACE[text_bytes.values[spaces - 1]]
        )
        is_boundary[text_bytes.offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunk_codes, chunks = factorize_strings(
            RaggedArray(text_bytes.values, chunk_offsets).to_arrow()
        )

        chunk_words = self._chunk_words(chunks.cast(pa.string()))
        word_codes, words = factorize_strings(
            pa.array(list(chain.from_iterable(chunk_words)), pa.string())
        )
        return PreTokenizedTexts(
            RaggedArray(
                chunk_codes, np.searchsorted(chunk_offsets, text_bytes.offsets)
            ),
            RaggedArray(word_codes, lengths_to_offsets(list(map(len, chunk_words)))),
            self._symbols(words),
        )

    def _chunk_words(self, chunks: pa.Array) -> list[list[str]]:
        """Split plain Latin chunks by regex. Other chunks fall back to the pre-tokenizer, to use its Unicode tables."""
        needs_fallback = pc.match_substring_regex(chunks, _NON_LATIN_PATTERN)
        for special_token in self.special_ids:
            needs_fallback = pc.or_(
                needs_fallback, pc.match_substring(chunks, special_token)
            )
        strings = chunks.to_numpy(zero_copy_only=False)
        if self.drops_space:
            words = list(
                map(regex.compile(_WORD_PATTERN).findall, map(str.lower, strings))
            )
        else:
            words = list(map(regex.compile(_BYTE_LEVEL_PATTERN).findall, strings))
        sorted_special_tokens = sorted(self.special_ids, key=len, reverse=True)
        special_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, sorted_special_tokens)) or '(?!)'})"
        )
        for row in np.flatnonzero(needs_fallback.to_numpy(zero_copy_only=False)):
            words[row] = [
                word
                for part in special_pattern.split(strings[row])
                for word in self._unusual_words(part)
            ]
        return words

    def _unusual_words(self, text: str) -> list[str]:
        if text in self.special_ids:
            return [text]
        normalized = self.normalizer.normalize_str(text) if self.drops_space else text
        return [
            spelled_bytes(word).decode()
            for word, _ in self.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    def _symbols(self, words: pa.Array) -> RaggedArray:
        """Return the initial token IDs before merging: one per byte, or a single ID for a special token."""
        special_indices = pc.index_in(words, pa.array(self.special_ids, pa.string()))
        word_bytes = RaggedArray.from_arrow(
            pc.if_else(special_indices.is_valid(), " ", words)
        )
        symbols = self.byte_ids[0][word_bytes.values]
        last_positions = word_bytes.offsets[1:] - 1
        symbols[last_positions] = self.byte_ids[1][word_bytes.values[last_positions]]
        special_ids = pa.array(self.special_ids.values(), pa.int32()).take(
            special_indices.drop_null()
        )
        symbols[
            last_positions[special_indices.is_valid().to_numpy(zero_copy_only=False)]
        ] = special_ids.to_numpy()
        return RaggedArray(symbols, word_bytes.offsets)


def _drops_whitespace(spec: dict) -> bool:
    """Return whether the tokenizer drops whitespace. Raise ``ValueError`` unless it is one of two supported types."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_flags = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in spec["added_tokens"]:
        unsupported_flags += [
            token[name] for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
        unsupported_flags.append(
            not regex.fullmatch(
                r"\p{P}*[\p{P}\p{S}]+\w+[\p{P}\p{S}]+", token["content"]
            )
        )
    *split_steps, byte_level = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    unsupported_flags.append(byte_level.get("add_prefix_space"))

    if (
        model["type"] == "BPE"
        and byte_level.get("type") == "ByteLevel"
        and not any(unsupported_flags)
    ):
        normalizer_steps = spec["normalizer"] and spec["normalizer"].get(
            "normalizers", "other"
        )
        config = (
            normalizer_steps,
            split_steps,
            byte_level["use_regex"],
            spec["decoder"] and spec["decoder"]["type"],
        )
        word_split = {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        }
        if config == (None, [], True, "ByteLevel"):
            return False
        if config == (_WORD_NORMALIZERS, [word_split], False, None):
            return True
    raise ValueError(
        "Only plain byte-level BPE, and lower-casing byte-level BPE with word ends, are supported"
    )


def _validate_vocabulary(merges: np.ndarray, token_ids: dict[str, int]) -> None:
    ranks = np.arange(len(merges))
    rank_by_id = np.full(max(token_ids.values()) + 1, -1)
    rank_by_id[merges[:, 2]] = ranks
    if (
        len(rank_by_id) != len(token_ids)
        or (rank_by_id[merges[:, 2]] != ranks).any()
        or (rank_by_id[merges[:, :2].T] >= ranks).any()
    ):
        raise ValueError(
            "Ids must have no gaps, and each merge must make a new token out of earlier ones"
        )
