"""Brute-force reference implementations that follow the operators' definitions and ignore performance."""

from __future__ import annotations

import hashlib
import math
import re
import struct
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import combinations, groupby

from xxhash import xxh64_intdigest

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
# Secret kind -> (regex, capture group to check, minimum length of that group).
SECRET_KINDS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def packed_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def normalised(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def simhash(text: str | None, width: int = 3) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + width]
        for start in range(max(len(words) - width + 1, bool(words)))
    ]
    bits = [f"{xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def connected_components(
    fingerprints: Sequence[int], max_distance: int = 3
) -> list[int]:
    """Label each fingerprint with the lowest index in its connected component."""
    labels = list(range(len(fingerprints)))
    for i, j in combinations(range(len(fingerprints)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= max_distance and labels[
            i
        ] != labels[j]:
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def without_repeats(
    texts: Sequence[str | None], window: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Remove repeated byte windows and return the removed spans and remaining bytes of each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + window]
        for data in encoded_texts
        for start in range(len(data) - window + 1)
    )
    results = []
    for data in encoded_texts:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if counts[data[start : start + window]] > 1:
                removal_mask[start : start + window] = b"\1" * window
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def maximal_repeats(
    texts: Sequence[str], min_length: int
) -> set[tuple[int, frozenset[tuple[int, int]]]]:
    """Return the length and positions of each repeat that cannot be extended across all its occurrences."""
    occurrences = defaultdict(set)
    for text_index, text in enumerate(texts):
        for start, end in combinations(range(len(text) + 1), 2):
            if end - start >= min_length:
                occurrences[text[start:end]].add((text_index, start))

    def differs_at(positions: set[tuple[int, int]], offset: int) -> bool:
        adjacent_chars = {
            texts[i][pos + offset] if 0 <= pos + offset < len(texts[i]) else (i, pos)
            for i, pos in positions
        }
        return len(adjacent_chars) > 1

    return {
        (len(substring), frozenset(positions))
        for substring, positions in occurrences.items()
        if differs_at(positions, -1) and differs_at(positions, len(substring))
    }


def base_statistics(text: str | None) -> tuple[int, int, int, int, int, bool]:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * n_repeated_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def find_pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in SECRET_KINDS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def peak_entropy(text: str, window: int) -> float:
    def entropy(substring: str) -> float:
        probabilities = [
            len(list(group)) / window for _, group in groupby(sorted(substring))
        ]
        return -sum(p * math.log2(p) for p in probabilities)

    return max(
        entropy(text[start : start + window]) for start in range(len(text) - window + 1)
    )


def first_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    bin_loads = [0] * len(lengths)
    bins = []
    offsets = []
    for length in lengths:
        bins.append(
            next(
                bin_index
                for bin_index, load in enumerate(bin_loads)
                if load + length <= capacity
            )
        )
        offsets.append(bin_loads[bins[-1]])
        bin_loads[bins[-1]] += length
    return bins, offsets
