"""Parsing of time tracking exports into raw time entries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.operators.nested import flatten_json_array, parse_json_array
from tallyhouse.sources import schemas

_ALL_ENTRY_FIELDS = tuple(schemas.TIME_ENTRY)


def with_parsed_logs(
    exports: DataFrame, members: Sequence[str] = _ALL_ENTRY_FIELDS
) -> DataFrame:
    """Parse ``logs`` into an array of entries, or null if it is missing, truncated or not a JSON array.

    Spark cannot prune unused fields of array elements, so pass ``members`` to parse only the fields needed.
    """
    return parse_json_array(exports, "logs", _entry_type(members))


def raw_entries(
    exports: DataFrame,
    keep: Sequence[str] = (),
    members: Sequence[str] = _ALL_ENTRY_FIELDS,
) -> DataFrame:
    """Return one raw row per entry, identified by ``_source_file`` and ``log_position``, plus the ``keep`` columns."""
    logs = exports.select("_source_file", *keep, "logs")
    return flatten_json_array(logs, "logs", _entry_type(members), "log_position")


def _entry_type(members: Sequence[str]) -> str:
    return f"struct<{schemas.to_ddl({name: schemas.TIME_ENTRY[name] for name in members})}>"
