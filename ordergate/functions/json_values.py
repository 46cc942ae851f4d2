"""Strict JSON parsing built on Spark's VARIANT type, which preserves each value's JSON type."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordergate.functions.numbers import number


def with_parsed_json(
    df: DataFrame, input_col: str, output_col: str, keys: Iterable[str]
) -> DataFrame:
    """Parse `input_col` into the struct `output_col` (see `members`) and add an `is_json` flag.

    Spark ignores trailing content after the first JSON value. To detect it, the input is wrapped
    as `[text, checksum]`: the parser only reaches the checksum if nothing follows the value.

    For duplicate keys, the last value is kept. Spark only exposes this as a session config, not
    a parser option, so this function enables it as a side effect.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    checksum = F.hash(input_col)
    wrapped_json = F.concat(
        F.lit("["), input_col, F.lit(","), checksum.cast("string"), F.lit("]")
    )
    is_valid = F.try_variant_get("sealed", "$[1]", "int").eqNullSafe(checksum)
    value = F.try_variant_get("sealed", "$[0]", _variant_struct_type(keys))
    return (
        df.withColumn("sealed", F.try_parse_json(wrapped_json))
        .withColumns({"is_json": is_valid, output_col: F.when(is_valid, value)})
        .drop("sealed")
    )


def members(value: Column, keys: Iterable[str]) -> Column:
    """Extract `keys` (matched exactly) into a struct, or return null if `value` is not an object.

    A field is null only if its key is absent; a JSON `null` is kept as a VARIANT value.
    """
    return value.try_cast(_variant_struct_type(keys))


def _variant_struct_type(keys: Iterable[str]) -> str:
    return f"struct<{', '.join(f'`{key}`: variant' for key in keys)}>"


def as_number(value: Column) -> Column:
    """Cast a JSON number or numeric string to double. Any other value becomes null."""
    json_text = F.to_json(value)
    parsed_from_string = number(value.try_cast("string"))
    return F.when(json_text.startswith('"'), parsed_from_string).otherwise(
        json_text.try_cast("double")
    )


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def is_true(value: Column) -> Column:
    """Check for the JSON boolean `true`, without coercing `"true"` or `1`."""
    return (F.schema_of_variant(value) == "BOOLEAN") & value.try_cast("boolean")
