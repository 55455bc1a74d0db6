"""Strict parsing of strings that must contain exactly one JSON object.

`from_json` stops after the first value, so it accepts `{"a": 1} junk` and `[{"a": 1}]` as
objects. This module parses the input as the first element of an array that ends with a sentinel.
The sentinel is the second element only if the input was one complete object. The array key and
sentinel field name are randomized per process, so a producer cannot spoof either.
"""

from functools import reduce
from operator import or_
from secrets import token_hex

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    col,
    concat,
    exists,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    map_values,
    posexplode,
    regexp_replace,
    replace,
    size,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tillwater.functions.evaluation import evaluate_once

_ITEMS_KEY = f"items_{token_hex(8)}"
_SENTINEL_FIELD = StructField(f"end_{token_hex(8)}", StringType())
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "complaint",
}
_DIGITS_MARKER = f"digits_{token_hex(8)}"
# In valid JSON, captures the text before the next number outside a string, then that number.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)([0-9-][0-9.eE+-]*+)'
# Matches the start of `from_json`'s string output for a double, or a value that may contain one.
_PRECISION_LOSS_PATTERN = r'^(?:[\[{]|-?[0-9]++\.|"-?Infinity)'


def is_json_object(text: Column) -> Column:
    """Return whether `text` is exactly one JSON object. The result is never null."""
    items = _parse_with_sentinel(text, StructType([_SENTINEL_FIELD]))[_ITEMS_KEY]
    return exists(
        array(items), lambda parsed: _extract_single_object(parsed).isNotNull()
    )


def with_json_fields(df: DataFrame, json_col: str, schema: StructType) -> DataFrame:
    """Parse `json_col` and add the fields of `schema` as columns.

    All fields are null unless the input is exactly one JSON object. A type mismatch does not
    affect other fields: a string field gets the value's JSON text, with numeric literals
    preserved, and any other field becomes null.
    """
    item_schema = StructType([*schema.fields, _SENTINEL_FIELD])
    parsed = _parse_with_sentinel(col(json_col), item_schema)
    items = col("_parsed")[_ITEMS_KEY]
    # The corrupt record column is set for both type mismatches and syntax errors. Only those rows
    # need a second parse to distinguish the two.
    well_formed = col("_parsed.complaint").isNull() | is_json_object(col(json_col))
    is_object = well_formed & _extract_single_object(items).isNotNull()
    record = get(items, 0)
    parsed_df = evaluate_once(df, "_parsed", parsed)
    # A separate column lets this check use codegen; inside the generator it would be interpreted.
    parsed_df = parsed_df.withColumn(
        "_rounded", _may_have_lost_precision(record, schema)
    )
    restored = when(
        col("_rounded"), _restore_numeric_precision(record, item_schema, col(json_col))
    ).otherwise(record)
    parsed_df = evaluate_once(parsed_df, "_record", when(is_object, restored))
    fields = {field.name: _field_value(col("_record"), field) for field in schema}
    return parsed_df.withColumns(fields).drop("_parsed", "_rounded", "_record")


def json_members(text: Column) -> Column:
    """Parse a JSON object's top-level members into a map for `with_member` and `explode_members`.

    Returns null for any other input. Parsed as strings, "5" and 5 are indistinguishable. Padding
    every quote with a trailing space keeps the JSON valid and makes a value start with a space
    if and only if it is a string.
    """
    items = _parse_with_sentinel(
        _pad_quotes(text), MapType(StringType(), StringType())
    )[_ITEMS_KEY]
    return transform(array(items), _extract_single_object)[0]


def with_member(df: DataFrame, members_col: str, key_col: str) -> DataFrame:
    """Look up the member named by `key_col` and add its `json_type` and `value`, if present.

    The type is string, number, boolean, null, array or object. The value is JSON text unless it
    is a string.
    """
    padded_key = concat(lit(" "), _pad_quotes(col(key_col)))
    position = array_position(map_keys(members_col), padded_key).cast("int")
    member_df = df.withColumn("_at", position - 1)
    member_df = member_df.withColumn("_value", get(map_values(members_col), "_at"))
    return member_df.withColumns(_member_columns(col("_at") >= 0, col("_value"))).drop(
        "_at", "_value"
    )


def explode_members(df: DataFrame, members_col: str) -> DataFrame:
    """Explode each object into one row per key, with `field`, `json_type` and `value` columns.

    Duplicate keys keep their first value. An extra row, with all three columns null, represents
    the object itself.
    """
    keys = map_keys(members_col)
    entries = array_append(map_entries(members_col), lit(None))
    exploded = df.select("*", posexplode(entries).alias("_at", "_entry"))
    key = col("_entry.key")
    value = col("_entry.value")
    is_first_occurrence = array_position(keys, key) == col("_at") + 1
    return (
        exploded.where(key.isNull() | is_first_occurrence)
        .withColumns(
            {"field": _unpad_quotes(key), **_member_columns(key.isNotNull(), value)}
        )
        .drop(members_col, "_at", "_entry")
    )


def _parse_with_sentinel(text: Column, item_type: DataType) -> Column:
    wrapped = concat(
        lit(f'{{"{_ITEMS_KEY}":['), text, lit(f',{{"{_SENTINEL_FIELD.name}":true}}]}}')
    )
    schema = (
        StructType()
        .add(_ITEMS_KEY, ArrayType(item_type))
        .add("complaint", StringType())
    )
    return from_json(wrapped, schema, _STRICT_JSON_OPTIONS)


def _extract_single_object(items: Column) -> Column:
    is_sentinel_second = (size(items) == 2) & get(items, 1)[
        _SENTINEL_FIELD.name
    ].isNotNull()
    return when(is_sentinel_second, get(items, 0))


def _field_value(record: Column, field: StructField) -> Column:
    value = record[field.name]
    if isinstance(field.dataType, DoubleType):
        return when(F.abs(value) < float("inf"), value)
    return value


def _restore_numeric_precision(
    record: Column, schema: StructType, text: Column
) -> Column:
    """Restore the original numeric literals from `text` in the record's string fields.

    `from_json` parses a number with a fraction or exponent as a double, even for string fields.
    The rare record that may contain one is reparsed with each number wrapped in a marked string.
    """
    string_schema = StructType(
        [field for field in schema if isinstance(field.dataType, StringType)]
    )
    marked = from_json(
        regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{_DIGITS_MARKER}$2"'),
        string_schema,
    )
    marker_pattern = f'^{_DIGITS_MARKER}|"{_DIGITS_MARKER}([^"]*+)"'

    def strip_markers(fields: Column) -> Column:
        restored = {
            name: regexp_replace(fields[name], marker_pattern, "$1")
            for name in string_schema.names
        }
        return struct(
            [restored.get(name, record[name]).alias(name) for name in schema.names]
        )

    return transform(array(marked), strip_markers)[0]


def _may_have_lost_precision(record: Column, schema: StructType) -> Column:
    string_cols = [
        record[field.name] for field in schema if isinstance(field.dataType, StringType)
    ]
    conditions = [
        (x.contains(".") | x.contains("Infinity")) & x.rlike(_PRECISION_LOSS_PATTERN)
        for x in string_cols
    ]
    return reduce(or_, conditions, lit(False))


def _member_columns(is_present: Column, padded: Column) -> dict[str, Column]:
    return {
        "json_type": when(is_present, _infer_json_type(padded)),
        "value": _unpad_quotes(padded),
    }


def _pad_quotes(text: Column) -> Column:
    return replace(text, lit('"'), lit('" '))


def _unpad_quotes(text: Column) -> Column:
    start = when(text.startswith(" "), 2).otherwise(1)
    return replace(substr(text, start), lit('" '), lit('"'))


def _infer_json_type(value: Column) -> Column:
    return (
        when(value.isNull(), "null")
        .when(value.startswith(" "), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
