"""Task-local repeat detection: split texts into segments and scan the suffix array of each bucket.

A *window* is a substring of the minimum repeat length. Its *anchor* is the position of its minimizer, the 8-byte
n-gram with the lowest hash, and depends only on its content. Its *seed* is the bytes starting at the anchor. Adjacent
windows usually share an anchor, and together they form a *segment*. Every window belongs to exactly one segment, and
equal windows have equal seeds, so the segments of one seed form an independent partition of the suffix array.

The scan is the bottom-up traversal of Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced
suffix arrays", 2004.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.ragged import RaggedArray

GRAM_BYTES = 8
# An odd number near 2**64 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WINDOWS_PER_BATCH = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)
# Sentinel used when suffixes have different preceding bytes, or when one of them starts its segment.
_LEFT_DIVERSE = -1


class Segments(NamedTuple):
    """Byte ranges within texts. ``start`` and ``end`` are relative to the text, and ``anchor`` to ``start``."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    seed: np.ndarray


class Suffix(NamedTuple):
    """The suffix of a segment starting at ``offset``."""

    content: bytes
    segment: int
    offset: int


def split_into_segments(texts: RaggedArray, window: int) -> Segments:
    """Return the segments of all texts, in order. Texts shorter than ``window`` produce no segments."""
    if len(texts.values) < window:
        return Segments(*np.zeros((len(Segments._fields), 0), np.int64))
    seed_bytes = max(GRAM_BYTES, window // 4)
    ngrams = np.ndarray(
        len(texts.values) - GRAM_BYTES + 1, "<u8", texts.values, strides=(1,)
    )
    change_positions, anchors = _find_anchor_changes(
        ngrams, len(texts.values) - window + 1, window - seed_bytes + 1
    )

    window_start_limits = np.maximum(texts.offsets[1:] - window + 1, texts.offsets[:-1])
    boundaries = np.sort(
        np.concatenate([change_positions, texts.offsets, window_start_limits])
    )
    text_indices = np.searchsorted(texts.offsets[:-1], boundaries[:-1], "right") - 1
    is_valid = (boundaries[:-1] < boundaries[1:]) & (
        boundaries[:-1] < window_start_limits[text_indices]
    )
    text_indices = text_indices[is_valid]
    starts = boundaries[:-1][is_valid]
    ends = boundaries[1:][is_valid] + window - 1
    anchors = anchors[np.searchsorted(change_positions, starts, "right") - 1]

    seeds = np.zeros(len(anchors), np.uint64)
    for offset in (
        *range(0, seed_bytes - GRAM_BYTES, GRAM_BYTES),
        seed_bytes - GRAM_BYTES,
    ):
        seeds = (seeds ^ ngrams[anchors + offset]) * _HASH_MULTIPLIER
        seeds ^= seeds >> 32
    text_starts = texts.offsets[text_indices]
    return Segments(
        text_indices,
        starts - text_starts,
        ends - text_starts,
        anchors - starts,
        seeds.view(np.int64),
    )


def _find_anchor_changes(
    ngrams: np.ndarray, num_windows: int, num_candidates: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and anchors of windows whose anchor differs from the previous window's."""
    change_positions = []
    anchors = []
    prev_anchor = -1
    positions = np.arange(_WINDOWS_PER_BATCH + num_candidates, dtype=np.uint64)
    for batch_start in range(0, num_windows, _WINDOWS_PER_BATCH):
        min_hashes = (
            ngrams[
                batch_start : min(batch_start + _WINDOWS_PER_BATCH, num_windows)
                + num_candidates
                - 1
            ]
            * _HASH_MULTIPLIER
        )
        # Pack the position into the low bits so the minimum also gives the argmin, with ties going to the leftmost.
        min_hashes &= ~_POSITION_MASK
        min_hashes |= positions[: len(min_hashes)]
        width = 1
        while width < num_candidates:
            step = min(width, num_candidates - width)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width += step
        batch_anchors = (min_hashes & _POSITION_MASK).view(np.int64) + batch_start
        change_indices = np.flatnonzero(
            np.diff(batch_anchors, prepend=prev_anchor) != 0
        )
        change_positions.append(change_indices + batch_start)
        anchors.append(batch_anchors[change_indices])
        prev_anchor = batch_anchors[-1]
    return np.concatenate(change_positions), np.concatenate(anchors)


def find_maximal_repeats(
    segments: Sequence[bytes],
    anchors: Sequence[int],
    copies: Sequence[int],
    window: int,
) -> Iterator[tuple[int, list[Suffix]]]:
    """Yield the length and all occurrences of each repeat in a bucket that cannot be extended within its segments.

    Args:
        segments: The distinct segments of one seed.
        anchors: The anchor offset of each segment.
        copies: The number of occurrences of each segment in the corpus.
    """
    suffixes = sorted(_candidate_suffixes(segments, anchors, copies, window))
    left_bytes = [
        segments[segment][offset - 1] if offset else _LEFT_DIVERSE
        for _, segment, offset in suffixes
    ]
    for length, start, end, left_byte in _iter_lcp_intervals(
        [suffix.content for suffix in suffixes], left_bytes
    ):
        if length >= window and left_byte == _LEFT_DIVERSE:
            yield length, list(dict.fromkeys(suffixes[start:end]))


def _candidate_suffixes(
    segments: Sequence[bytes],
    anchors: Sequence[int],
    copies: Sequence[int],
    window: int,
) -> Iterator[Suffix]:
    """Yield the suffixes that can start a maximal repeat: those where segments diverge, scanning left from the anchor.

    A duplicated segment is included twice, which is enough to detect it as a repeat.
    """
    segment_indices = [
        segment for segment, count in enumerate(copies) for _ in range(min(count, 2))
    ]
    reversed_prefixes, sorted_indices = zip(
        *sorted(
            (segments[segment][: anchors[segment]][::-1], segment)
            for segment in segment_indices
        )
    )
    for lcp, start, end, _ in _iter_lcp_intervals(
        reversed_prefixes, [_LEFT_DIVERSE] * len(reversed_prefixes)
    ):
        for segment in sorted_indices[start:end]:
            offset = anchors[segment] - lcp
            if len(segments[segment]) - offset >= window:
                yield Suffix(segments[segment][offset:], segment, offset)


def _iter_lcp_intervals(
    strings: Sequence[bytes], left_bytes: Sequence[int]
) -> Iterator[tuple[int, int, int, int]]:
    """Traverse the longest common prefix (LCP) interval tree of sorted strings in post-order, using a stack.

    Yields:
        The prefix length, the start and exclusive end of the range of strings that share the prefix, and their
        common preceding byte, or ``_LEFT_DIVERSE`` if there is none.
    """
    stack: list[list[int]] = []
    for end, lcp in enumerate(
        [*map(_common_prefix_length, strings, strings[1:]), -1][: len(strings)], 1
    ):
        start, left_byte = end - 1, left_bytes[end - 1]
        while stack and stack[-1][0] > lcp:
            length, start, sibling_left_byte = stack.pop()
            left_byte = left_byte if left_byte == sibling_left_byte else _LEFT_DIVERSE
            yield length, start, end, left_byte
        if not stack or stack[-1][0] < lcp:
            stack.append([lcp, start, left_byte])
        elif stack[-1][2] != left_byte:
            stack[-1][2] = _LEFT_DIVERSE


def _common_prefix_length(one: bytes, other: bytes) -> int:
    if other.startswith(one):
        return len(one)
    length = min(len(one), len(other))
    diff_bits = int.from_bytes(one[:length], "big") ^ int.from_bytes(
        other[:length], "big"
    )
    return length - (diff_bits.bit_length() + 7) // 8
