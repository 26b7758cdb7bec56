"""Detect and mask secrets by regex patterns and sliding-window entropy, using only column expressions.

Patterns match common credential formats. To find other secrets, each character class yields candidates: maximal
runs of its alphabet that are at least one window long. A window slides over each candidate, and its character counts
and Shannon entropy are updated incrementally from the incoming and outgoing characters. A candidate is a secret if
any window reaches its class's threshold, unless it is on the allow list. No shuffle is required.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    get,
    greatest,
    least,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tallyhouse.llm.frames import empty_if_null

MASK = "[SECRET]"
_PREFIX_SCAN_BLOCK_SIZE = 256


class SecretPattern(NamedTuple):
    """A rule that flags a match of ``regex`` if capture group ``group`` has at least ``min_length`` characters."""

    kind: str
    regex: str
    min_length: int
    group: int = 0


class CharacterClass(NamedTuple):
    """A rule that flags a run of ``alphabet`` if any ``window`` consecutive characters reach ``min_bits`` of entropy."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        2,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]+", 18),
    SecretPattern("hex", r"[0-9a-f]{16,}", 16),
)
# About 99% of random windows drawn from each alphabet reach its threshold.
CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 2.85),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 20, 3.65
    ),
)
# High-entropy false positives: numbers, words, word-based identifiers and paths, UUIDs, placeholders, alphabets.
ALLOW_LIST = (
    r"^[0-9_/+-]+$",
    r"^[A-Z_/-]+$",
    r"^(?:[A-Z]?[a-z]{2,}+|[_/-]++(?:[a-z]?[0-9]++|[a-z](?![a-z]))?+)++[0-9]{0,4}$",
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"(?i)example|placeholder|changeme",
    r"(?i)abcdefghij|0123456789",
)


@dataclass(frozen=True)
class SecretScanner:
    """A configurable set of pattern and entropy rules for detecting secrets.

    Attributes:
        allow_list: Regular expressions that exclude an entropy candidate if they match anywhere in it. They never
            suppress a match from ``patterns``.
    """

    patterns: tuple[SecretPattern, ...] = PATTERNS
    classes: tuple[CharacterClass, ...] = CLASSES
    allow_list: tuple[str, ...] = ALLOW_LIST

    def spans(
        self, text: Column, length_fn: Callable[[Column], Column] = length
    ) -> Column:
        """Return the secrets in ``text`` as an array of structs with ``kind``, ``start`` and exclusive ``end``.

        Spans of the same kind are leftmost and non-overlapping; a pattern's span covers its full match. Spans are
        sorted by start, then by the order of the scanner's rules.

        Args:
            length_fn: Sets the unit of the offsets: ``length`` for code points, ``octet_length`` for bytes.
        """
        matchers = [
            *map(_build_pattern_matcher, self.patterns),
            *map(self._entropy_search, self.classes),
        ]
        all_spans = concat(
            *(
                matcher.spans(text, rank, length_fn)
                for rank, matcher in enumerate(matchers)
            )
        )
        fields = ("kind", "start", "end")
        return transform(
            sort_array(all_spans),
            lambda span: struct(*(span[name].alias(name) for name in fields)),
        )

    def _entropy_search(self, char_class: CharacterClass) -> _Matcher:
        char_regex = f"[{re.escape(char_class.alphabet)}]"
        allow_regex = "|".join(f"(?:{entry})" for entry in self.allow_list) or "(?!)"

        def is_secret(candidate: Column) -> Column:
            return ~candidate.rlike(allow_regex) & (
                max_window_entropy(candidate, char_class) >= char_class.min_bits
            )

        return _Matcher(
            char_class.kind,
            f"(?<!{char_regex}){char_regex}{{{char_class.window},}}",
            is_secret,
        )


def find_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (see :meth:`SecretScanner.spans`) for each row. Null text has no spans."""
    return docs.select("doc_id", scanner.spans(empty_if_null("text")).alias("spans"))


def mask_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner(), mask: str = MASK
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``. Overlapping secrets share one mask, and null text stays null."""

    def apply_mask(spans: Column, text_bytes: Column) -> Column:
        def concat_parts(max_ends: Column) -> Column:
            def mask_span(span: Column, index: Column) -> Column:
                prev_end = get(max_ends, index)
                preceding_text = substring(
                    text_bytes, prev_end + 1, span["start"] - prev_end
                ).cast("string")
                return when(
                    span["start"] >= prev_end, concat(preceding_text, lit(mask))
                )

            trailing_text = substring(
                text_bytes, element_at(max_ends, -1) + 1, length(text_bytes)
            ).cast("string")
            return concat_ws("", transform(spans, mask_span), trailing_text)

        return _let(concat_parts, _prefix_scan(spans["end"], greatest))

    # Seeking to a byte offset takes constant time, while a character offset requires a scan from the start.
    text = col("text")
    masked_text = _let(
        apply_mask, scanner.spans(text, octet_length), text.cast("binary")
    )
    return docs.withColumn("text", when(text.isNotNull(), masked_text))


def max_window_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Return the maximum entropy, in bits per character, over all windows of ``candidate``.

    The candidate must use only the class's alphabet and be at least one window long.

    For a window of size ``w`` with character counts ``c``, the entropy is ``log2(w) - sum(c * log2(c)) / w``. The
    sum is tracked in the ``mass`` field. Each step changes two counts, so only two terms need updating.
    """
    window_size = char_class.window
    entropy_terms = lit(
        [count * math.log2(count or 1) for count in range(window_size + 1)]
    )

    def make_state(counts: Column, term_sum: Column, min_term_sum: Column) -> Column:
        return struct(
            counts.alias("counts"), term_sum.alias("mass"), min_term_sum.alias("least")
        )

    def find_min_term_sum(codes: Column) -> Column:
        def advance_window(state: Column, position: Column) -> Column:
            incoming = get(codes, position)
            outgoing = coalesce(get(codes, position - window_size), lit(-1))

            def term_delta(code: Column, count_delta: int) -> Column:
                count = get(state["counts"], code)
                return coalesce(
                    get(entropy_terms, count + count_delta) - get(entropy_terms, count),
                    lit(0.0),
                )

            def update_counts(added: Column, removed: Column) -> Column:
                return transform(
                    state["counts"],
                    lambda n, code: when(code == added, n + 1)
                    .when(code == removed, n - 1)
                    .otherwise(n),
                )

            term_sum = (
                state["mass"] + term_delta(incoming, 1) + term_delta(outgoing, -1)
            )
            min_term_sum = when(
                position >= window_size - 1, least(state["least"], term_sum)
            )
            return when(incoming == outgoing, state).otherwise(
                make_state(
                    _let(update_counts, incoming, outgoing), term_sum, min_term_sum
                )
            )

        initial_state = make_state(
            array_repeat(lit(0), len(char_class.alphabet)),
            lit(0.0),
            lit(None).cast("double"),
        )
        return aggregate(
            sequence(lit(0), size(codes) - 1), initial_state, advance_window
        )["least"]

    codes = transform(
        split(candidate, ""),
        lambda char: F.position(char, lit(char_class.alphabet)) - 1,
    )
    return math.log2(window_size) - _let(find_min_term_sum, codes) / window_size


class _Matcher(NamedTuple):
    """Finds the matches of ``regex`` that satisfy the ``is_secret`` predicate."""

    kind: str
    regex: str
    is_secret: Callable[[Column], Column]

    def spans(
        self, text: Column, rank: int, length_fn: Callable[[Column], Column]
    ) -> Column:
        """Return the secret spans. Spark does not expose match offsets, so they are summed from match and gap lengths."""

        def to_span(match: Column, end: Column) -> Column:
            fields = {
                "start": end - length_fn(match),
                "rank": lit(rank),
                "kind": lit(self.kind),
                "end": end,
            }
            return when(
                self.is_secret(match),
                struct(*(value.alias(name) for name, value in fields.items())),
            )

        def locate_matches(matches: Column) -> Column:
            gaps = F.slice(split(text, self.regex), 1, size(matches))
            offset_deltas = zip_with(
                gaps, matches, lambda gap, match: length_fn(gap) + length_fn(match)
            )
            ends = F.slice(
                _prefix_scan(offset_deltas, lambda acc, delta: acc + delta),
                2,
                size(matches),
            )
            return when(
                size(matches) > 0, array_compact(zip_with(matches, ends, to_span))
            ).otherwise(array())

        return _let(locate_matches, regexp_extract_all(text, lit(self.regex), 0))


def _build_pattern_matcher(pattern: SecretPattern) -> _Matcher:
    def is_secret(match: Column) -> Column:
        value = (
            regexp_extract(match, pattern.regex, pattern.group)
            if pattern.group
            else match
        )
        return length(value) >= pattern.min_length

    return _Matcher(pattern.kind, pattern.regex, is_secret)


def _let(body: Callable[..., Column], *values: Column) -> Column:
    """Evaluate ``values`` once and pass them to ``body``. Spark has no subexpression elimination in array functions."""
    bindings = array(
        struct(*(value.alias(f"v{index}") for index, value in enumerate(values)))
    )
    return get(
        transform(
            bindings,
            lambda row: body(*(row[f"v{index}"] for index in range(len(values)))),
        ),
        0,
    )


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Return zero followed by the running totals of ``numbers`` under the associative operation ``combine``.

    Appending to an array copies it, so long arrays are scanned in blocks.
    """

    def scan(values: Column) -> Column:
        def append_block(totals: Column, block_start: Column) -> Column:
            def append_total(acc: Column, value: Column) -> Column:
                return array_append(acc, combine(element_at(acc, -1), value))

            block_totals = aggregate(
                F.slice(values, block_start, _PREFIX_SCAN_BLOCK_SIZE),
                array(element_at(totals, -1)),
                append_total,
            )
            return concat(totals, F.slice(block_totals, 2, _PREFIX_SCAN_BLOCK_SIZE))

        block_starts = sequence(lit(1), size(values) + 1, lit(_PREFIX_SCAN_BLOCK_SIZE))
        return aggregate(block_starts, array(lit(0)), append_block)

    return _let(scan, numbers)
