"""Parsing and flattening of JSON string columns."""

from __future__ import annotations

import operator
from collections.abc import Collection
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    exists,
    explode_outer,
    get,
    lit,
    lower,
    posexplode,
    reverse,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType

from tallyhouse.functions.json import (
    parse_json,
    parse_json_strict,
    escape_numbers,
    unescape_numbers,
)

# Matches string field values that the parser may have reserialized from an unquoted number, array or object.
_RESERIALIZED_VALUE_PATTERN = (
    r'\A(?:[\[{]|(?:0|-?\d+\.\d+(?:E-?\d+)?|"?-?Infinity"?)\z)'
)


def parse_json_array(df: DataFrame, column: str, element: str) -> DataFrame:
    """Parse a JSON string column into an array of ``element`` structs, or null if it is not a valid JSON array.

    Non-object elements become structs with all-null fields, and unquoted values in string fields keep their
    JSON text. A column that is already an array is left unchanged.
    """
    if isinstance(df.schema[column].dataType, ArrayType):
        return df
    fast_parse, parse_with_fallback = _array_parsers(column, element)
    return (
        df.withColumn("_quick", fast_parse)
        .withColumn(column, parse_with_fallback)
        .drop("_quick")
    )


@cache
def _array_parsers(column: str, element: str) -> tuple[Column, Column]:
    """Build a fast typed parse for the common case, and an expression that falls back to per-element parsing."""
    fields = DataType.fromDDL(element).fields
    string_fields = [field.name for field in fields if field.dataType == StringType()]

    def parse_variants(escaped_json: Column) -> Column:
        return array(
            parse_json(unescape_numbers(escaped_json), element),
            parse_json(escaped_json, element),
        )

    def merge_variants(variants: Column) -> Column:
        field_values = {field.name: variants[0][field.name] for field in fields}
        field_values |= {
            name: unescape_numbers(variants[1][name]) for name in string_fields
        }
        return struct(*(value.alias(name) for name, value in field_values.items()))

    def needs_fallback(parsed: Column) -> Column:
        return reduce(
            operator.or_,
            (parsed[name].rlike(_RESERIALIZED_VALUE_PATTERN) for name in string_fields),
            lit(False),
        ).eqNullSafe(True)

    fallback_parse = transform(
        transform(
            parse_json_strict(escape_numbers(column), "array<string>"), parse_variants
        ),
        merge_variants,
    )
    parse_with_fallback = when(
        ~exists("_quick", needs_fallback), col("_quick")
    ).otherwise(fallback_parse)
    return parse_json_strict(column, f"array<{element}>"), parse_with_fallback


def flatten_json_array(
    df: DataFrame, column: str, element: str, position_col: str
) -> DataFrame:
    """Explode a JSON array into rows with the other columns, a 0-based ``position_col`` and the element's fields."""
    other_cols = [name for name in df.columns if name != column]
    # Without the coalesce, Spark would infer a non-empty filter and repeat the entire parse inside it.
    elements = posexplode(coalesce(column, array())).alias(position_col, "_element")
    return (
        parse_json_array(df, column, element)
        .select(*other_cols, elements)
        .select(*other_cols, position_col, "_element.*")
    )


def flatten_json_object(
    df: DataFrame, column: str, reserved: Collection[str] = ()
) -> DataFrame:
    """Flatten a JSON object column into one string column per distinct field name.

    Names are lowercased, and duplicates keep the last value. Fields that collide with existing or ``reserved``
    columns are skipped, as is input that is not a valid JSON object. Strings are unquoted, and other values
    keep their JSON text. Discovering the field names requires one scan of the data.
    """
    other_cols = [name for name in df.columns if name != column]
    map_entries = reverse(
        F.map_entries(parse_json_strict(escape_numbers(column), "map<string,string>"))
    )
    parsed = df.select(*other_cols, map_entries.alias("_members")).select(
        *other_cols,
        transform("_members.key", lower).alias("_names"),
        col("_members.value").alias("_texts"),
    )
    field_names = {
        name for (name,) in parsed.select(explode_outer("_names")).distinct().collect()
    }
    new_cols = sorted(
        field_names - {None, *(name.lower() for name in (*other_cols, *reserved))}
    )

    def get_field_value(name: Column) -> Column:
        return unescape_numbers(
            get("_texts", array_position("_names", name).cast("int") - 1)
        )

    aligned = parsed.withColumn(
        "_added", transform(lit(new_cols).cast("array<string>"), get_field_value)
    )
    return aligned.select(
        *other_cols, *(col("_added")[i].alias(name) for i, name in enumerate(new_cols))
    )
