"""Column expressions for names, paths and free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    left,
    length,
    lit,
    lower,
    overlay,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    transform,
    trim,
    upper,
    url_decode,
    when,
)

SIDECAR_SUFFIX = ".json"
# Some uploaders insert "_yyyyMMdd_HHmmss" between the asset name and the sidecar suffix.
_UPLOAD_TIMESTAMP_PATTERN = r"_\d{8}_\d{6}\z"


def is_non_empty(text: Column) -> Column:
    """Return true if the string is neither null nor empty. The result is never null."""
    return text.isNotNull() & (text != "")


def title_case(text: Column) -> Column:
    """Lowercase the text and capitalize each space-separated word, including initials such as the German sharp s."""
    words = split(lower(text), " ")
    return array_join(
        transform(words, lambda word: overlay(word, upper(left(word, lit(1))), 1, 1)),
        " ",
    )


def quote_identifier(name: str) -> str:
    """Quote a name for use as an identifier, allowing it to contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def uri_to_path(uri: Column | str) -> Column:
    """Decode percent escapes such as ``%20`` in a file URI reported by Spark, preserving literal plus signs."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def file_name(path: Column | str) -> Column:
    """Return the part of the path after the last slash."""
    return substring_index(path, "/", -1)


def file_extension(name: Column) -> Column:
    """Return the extension after the last dot, or null if the name has no dot."""
    return when(name.contains("."), substring_index(name, ".", -1))


def raw_uri(sidecar_path: Column | str) -> Column:
    """Derive the asset URI by stripping the suffix from the sidecar path."""
    return left(sidecar_path, length(sidecar_path) - len(SIDECAR_SUFFIX))


def asset_path(uri: Column | str) -> Column:
    """Resolve a :func:`raw_uri` to the asset's file path by stripping any upload timestamp."""
    return regexp_replace(uri, _UPLOAD_TIMESTAMP_PATTERN, "")


def normalize_hex_digest(checksum: Column | str) -> Column:
    """Trim and lowercase a declared checksum to match Spark's hex digest format."""
    return lower(trim(checksum))


def extract_distinct_words(text: Column | str) -> Column:
    """Extract all distinct lowercase words. Tokens containing digits are treated as ids and skipped."""
    words = regexp_extract_all(lower(text), lit(r"(?U)\b[\p{L}\p{M}]{2,}+\b"), 0)
    return array_distinct(coalesce(words, array()))
