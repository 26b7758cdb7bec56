"""Strict parsing of JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    lit,
    regexp_replace,
    size,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Two Unicode noncharacters, which are reserved for internal application use.
_NUMBER_MARKER = chr(0xFDD0) + chr(0xFDEF)
_BEFORE_NUMBER_PATTERN = r"""(?s)\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)"""
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"


def parse_json(text: Column | str, schema: str) -> Column:
    """Parse standard JSON. A field with a type mismatch becomes null without affecting the other fields."""
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def parse_json_strict(text: Column | str, schema: str) -> Column:
    """Like :func:`parse_json`, but return null unless the entire input is a single well-formed JSON value.

    ``from_json`` ignores trailing text and accepts an object as a single-element array. Wrapping the input in an
    envelope and checking that the envelope parses intact detects both cases, as well as truncation, in one pass.
    """
    wrapped_json = concat(lit('{"value":['), text, lit(f'],"{_NUMBER_MARKER}":[]}}'))

    def unwrap_value(parsed: Column) -> Column:
        is_valid = (
            (size(parsed) == 2)
            & parsed[_NUMBER_MARKER].isNotNull()
            & (size(parsed["value"]) == 1)
        )
        return when(is_valid, parsed["value"][0])

    return transform(
        array(parse_json(wrapped_json, f"map<string,array<{schema}>>")), unwrap_value
    )[0]


def escape_numbers(text: Column | str) -> Column:
    """Encode JSON numbers as marker-prefixed strings so that ``1.50`` does not become ``1.5`` when read as a string."""
    return regexp_replace(
        text,
        rf"{_BEFORE_NUMBER_PATTERN}({_NUMBER_PATTERN})(?!\s*+:)",
        f'$1"{_NUMBER_MARKER}$2"',
    )


def unescape_numbers(text: Column) -> Column:
    """Reverse :func:`escape_numbers` in a JSON string or in a value extracted from one."""
    return regexp_replace(text, f'"?{_NUMBER_MARKER}({_NUMBER_PATTERN})"?', "$1")
