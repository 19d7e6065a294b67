"""Strict, typed JSON parsing using Spark's variant type.

Variants handle exchange payloads better than ``from_json``: keys are case-sensitive, missing
keys are distinct from nulls, and numbers are distinct from numeric strings.
Malformed input returns null instead of raising an error.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    is_variant_null,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tapewatch.functions.columns import ColumnOrName, as_column, prevent_inlining
from tapewatch.functions.numeric import INTEGER_PATTERN, NUMBER_PATTERN, finite_or_null
from tapewatch.session import DUPLICATE_JSON_KEYS_CONF


def with_json_object(df: DataFrame, text: ColumnOrName, output_col: str) -> DataFrame:
    """Add a variant column that is null unless ``text`` contains exactly one JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped
    in an array with its checksum, which must be parsed as the second element. For duplicate keys the
    last value wins, which Spark only supports through a session config. ``build_session`` sets it.
    If it is unset, it is enabled here and left enabled, because the plan reads it at execution time.
    """
    if df.sparkSession.conf.get(DUPLICATE_JSON_KEYS_CONF, None) is None:
        df.sparkSession.conf.set(DUPLICATE_JSON_KEYS_CONF, "true")
    checksum = xxhash64(text)
    json_array = try_parse_json(
        concat(lit("["), text, lit(","), checksum.cast("string"), lit("]"))
    )
    parsed_df = df.withColumn(
        output_col,
        prevent_inlining(when(as_column(text).rlike(r"\A\s*\{"), json_array)),
    )
    checksum_matches = try_variant_get(output_col, "$[1]", "bigint") == checksum
    return parsed_df.withColumn(
        output_col,
        when(checksum_matches, try_variant_get(output_col, "$[0]", "variant")),
    )


def get_json_field(value: ColumnOrName, path: str) -> Column:
    """Extract a field as a variant. Return SQL null only if the key is missing or the input is not an object."""
    return try_variant_get(value, f"$.{path}", "variant")


def is_missing(value: Column) -> Column:
    """Check whether a field is absent or JSON null."""
    return value.isNull() | is_variant_null(value)


def is_json_string(value: Column) -> Column:
    """Check whether a variant is a JSON string."""
    return schema_of_variant(value) == "STRING"


def variant_to_string(value: Column) -> Column:
    """Cast a variant to a string. JSON strings are unquoted and JSON null becomes SQL null."""
    return try_variant_get(value, "$", "string")


def get_json_string(value: Column) -> Column:
    """Extract a JSON string. Return null for other types."""
    return when(is_json_string(value), variant_to_string(value))


def get_json_integer(value: Column) -> Column:
    """Extract a JSON integer. Return null for other types, including fractional numbers and numeric strings."""
    return when(
        schema_of_variant(value) == "BIGINT", try_variant_get(value, "$", "bigint")
    )


def coerce_to_finite_double(value: Column) -> Column:
    """Cast a JSON number or numeric string to a double. Return null if it is invalid or not finite."""
    return when(
        _matches_pattern(value, NUMBER_PATTERN),
        finite_or_null(variant_to_string(value).try_cast("double")),
    )


def coerce_to_integer(value: Column) -> Column:
    """Cast a JSON number or integer string to a bigint, truncating fractional JSON numbers."""
    is_castable = _matches_pattern(value, INTEGER_PATTERN) | (
        ~is_json_string(value) & _matches_pattern(value, NUMBER_PATTERN)
    )
    return when(is_castable, try_variant_get(value, "$", "bigint"))


def _matches_pattern(value: Column, pattern: str) -> Column:
    return variant_to_string(value).rlike(rf"\A\s*{pattern}\s*\z")
