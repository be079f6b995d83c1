"""Strict JSON parsing on top of Spark's VARIANT type.

``from_json`` accepts single quotes and trailing text, coerces any value to a string and cannot
tell a missing key from a null. These expressions make all of those distinctions in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from skyloom.functions.expressions import ColumnOrName, as_column, bind_once

INTEGER_LITERAL = r"\A-?(0|[1-9][0-9]*)\z"
ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
# JSON path of the root object in the wrapper array returned by parse_json_object.
_ROOT_OBJECT_PATH = "$[0]"


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value, unless the session already sets this option.

    Spark reads the setting at execution time, so it cannot be restored until the result is computed.
    """
    if spark.conf.get(ALLOW_DUPLICATE_KEYS_CONF, None) is None:
        spark.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "true")


def parse_json_object(text: ColumnOrName) -> Column:
    """Parse exactly one strict JSON object for use with the accessors below; return null for any other input."""
    text = as_column(text)
    # The parser stops after the first value. In "[<text>,<its hash>]" the hash is the second
    # element only if the text is one complete value with no trailing content.
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    validated = bind_once(
        wrapped,
        lambda pair: F.when(
            F.try_variant_get(pair, "$[1]", "bigint") == sentinel, pair
        ),
    )
    return F.when(text.startswith("{") | text.rlike(r"\A\s+\{"), validated)


def _json_path(key: str) -> str:
    return f'{_ROOT_OBJECT_PATH}["{key}"]'


def json_keys(document: Column) -> Column:
    """Return the top-level keys of a parsed object."""
    # Casting to array<binary> skips non-array values instead of copying them.
    return F.map_keys(
        F.try_variant_get(document, _ROOT_OBJECT_PATH, "map<string, array<binary>>")
    )


def json_field(document: Column, key: str) -> Column:
    """Return a key's value as VARIANT: SQL null if the key is missing, JSON null if its value is null."""
    return F.try_variant_get(document, _json_path(key), "variant")


def has_value(document: Column, key: str) -> Column:
    """Return whether a key is present with a non-null value."""
    value = json_field(document, key)
    return F.isnotnull(value) & ~F.is_variant_null(value)


def _to_binary_type(data_type: DataType) -> DataType | None:
    """Recursively replace string types with binary; return None if any leaf type is not a string."""
    if isinstance(data_type, ArrayType):
        element_type = _to_binary_type(data_type.elementType)
        return element_type and ArrayType(element_type)
    if isinstance(data_type, StructType):
        field_types = [_to_binary_type(field.dataType) for field in data_type]
        return (
            StructType(list(map(StructField, data_type.names, field_types)))
            if all(field_types)
            else None
        )
    return BinaryType() if isinstance(data_type, StringType) else None


def _extract_typed(value: Column, path: str, data_type: DataType) -> Column:
    if binary_type := _to_binary_type(data_type):
        # Every JSON value casts to string, but only a JSON string casts to binary.
        return F.try_variant_get(value, path, binary_type.simpleString()).cast(
            data_type
        )
    if data_type in (VariantType(), ArrayType(VariantType())):
        return F.try_variant_get(value, path, data_type.simpleString())
    if isinstance(data_type, ArrayType):
        elements = F.try_variant_get(value, path, "array<variant>")
        return F.transform(
            elements,
            lambda element: _extract_typed(element, "$", data_type.elementType),
        )
    variant_schema = F.schema_of_variant(F.try_variant_get(value, path, "variant"))
    if isinstance(data_type, StructType):
        fields = [
            _extract_typed(value, f'{path}["{field.name}"]', field.dataType).alias(
                field.name
            )
            for field in data_type
        ]
        return F.when(variant_schema.startswith("OBJECT"), F.struct(*fields))
    if isinstance(data_type, IntegralType):
        return F.when(
            variant_schema == "BIGINT",
            F.try_variant_get(value, path, data_type.simpleString()),
        )
    raise TypeError(
        f"JSON values can be read as strings, integers, arrays and structs, not as {data_type}"
    )


def json_typed_field(document: Column, key: str, data_type: DataType) -> Column:
    """Return a key's value as ``data_type`` without coercion. Mismatched values become null, at any nesting level."""
    return _extract_typed(document, _json_path(key), data_type)


def json_elements(document: Column, key: str) -> Column:
    """Return the elements of a key's array as JSON strings, or null if the value is not an array."""
    return F.transform(
        F.try_variant_get(document, _json_path(key), "array<variant>"),
        lambda value: F.to_json(value),
    )


def json_quoted_integer(document: Column, key: str, data_type: IntegralType) -> Column:
    """Return a key's value as ``data_type`` if it is a quoted integer literal in range, otherwise null."""
    text = json_typed_field(document, key, StringType())
    return F.when(text.rlike(INTEGER_LITERAL), text.try_cast(data_type))


def parse_json_payload(
    text: ColumnOrName, schema: StructType, required: Sequence[str] = ()
) -> Column:
    """Parse a JSON body against a schema and return a struct of ``payload`` and ``problem``.

    ``problem`` is ``malformed``, ``missing_key`` (a ``required`` key is absent) or null. A null
    or wrongly typed value is not an error; it becomes null in the payload.
    """

    def is_key_missing(document: Column, payload: Column, key: str) -> Column:
        is_missing = F.isnull(json_field(document, key))
        return (
            F.isnull(payload[key]) & is_missing if key in schema.names else is_missing
        )

    def validate_payload(document: Column, payload: Column) -> Column:
        missing_checks = (is_key_missing(document, payload, key) for key in required)
        error_code = F.when(F.isnull(document), "malformed").when(
            reduce(or_, missing_checks, F.lit(False)), "missing_key"
        )
        return F.struct(payload.alias("payload"), error_code.alias("problem"))

    def extract_payload(document: Column) -> Column:
        values = F.struct(
            *(
                json_typed_field(document, field.name, field.dataType).alias(field.name)
                for field in schema
            )
        )
        return bind_once(values, lambda payload: validate_payload(document, payload))

    return bind_once(parse_json_object(text), extract_payload)
