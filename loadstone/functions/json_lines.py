"""Strict JSON Lines parsing.

Spark's JSON reader ignores trailing content after the first value on a line, explodes a top-level
array into multiple rows, and drops an entire array if one element is invalid. Parsing each line as a
variant and casting each value separately avoids these problems.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    get,
    lit,
    schema_of_variant,
    struct,
    substring_index,
    transform,
    transform_values,
    try_parse_json,
    try_to_binary,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from loadstone.functions.parsing import TimeFormats, parse_value

_END_MARKER = "_end_mark"

# JSON cannot represent non-finite numbers, so Spark writes and reads them as these strings.
_NOT_FINITE = ("NaN", "Infinity", "+Infinity", "-Infinity", "+INF", "-INF")


def parse_object(line: Column, schema: StructType) -> Column:
    """Parse a line into the fields of ``schema``, or return null unless it is exactly one JSON object.

    String fields need no further conversion. Cast the other fields with ``typed_value``.
    """
    # The parser stops after the first value. To detect trailing content, wrap the line in an array
    # with a sentinel: the line is valid only if the second element is that sentinel.
    sentinel = xxhash64(line)
    wrapped = concat(
        lit("["), line, lit(f',{{"{_END_MARKER}":'), sentinel.cast("string"), lit("}]")
    )
    elements = try_parse_json(wrapped).try_cast(
        ArrayType(_to_lenient_type(schema).add(_END_MARKER, "long"))
    )
    # Bind the array to a lambda variable so that it is parsed once rather than once per reference.
    return transform(
        array(elements),
        lambda pair: when(get(pair, 1)[_END_MARKER] == sentinel, pair[0]),
    )[0]


def typed_value(value: Column, data_type: DataType, formats: TimeFormats) -> Column:
    """Cast a field from ``parse_object`` to ``data_type``. In nested values, only the invalid parts become null."""
    if _to_lenient_type(data_type) == data_type:
        return value
    if isinstance(data_type, StructType):
        fields = [
            typed_value(value[field.name], field.dataType, formats).alias(field.name)
            for field in data_type
        ]
        return when(value.isNotNull(), struct(*fields))
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: typed_value(element, data_type.elementType, formats)
        )
    if isinstance(data_type, MapType):
        return transform_values(
            value, lambda _, entry: typed_value(entry, data_type.valueType, formats)
        )
    if isinstance(data_type, (NumericType, BooleanType)):
        return when(_matches_json_type(value, data_type), value.try_cast(data_type))
    if isinstance(data_type, BinaryType):
        return try_to_binary(value, lit("base64"))
    return parse_value(value, data_type, formats)


def _to_lenient_type(data_type: DataType) -> DataType:
    """Replace leaf types so that casts cannot fail: variant for numbers, booleans and variants, otherwise string."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _to_lenient_type(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_lenient_type(data_type.elementType))
    if isinstance(data_type, MapType):
        return MapType(StringType(), _to_lenient_type(data_type.valueType))
    return (
        VariantType()
        if isinstance(data_type, (NumericType, BooleanType, VariantType))
        else StringType()
    )


def _matches_json_type(value: Column, data_type: DataType) -> Column:
    """Check that the value's JSON type matches ``data_type``, so ``"7"`` and ``true`` are rejected as numbers."""
    json_type = substring_index(schema_of_variant(value), "(", 1)
    if isinstance(data_type, BooleanType):
        return json_type == "BOOLEAN"
    if isinstance(data_type, IntegralType):
        return json_type == "BIGINT"
    is_number = json_type.isin("BIGINT", "DECIMAL", "DOUBLE")
    if isinstance(data_type, (FloatType, DoubleType)):
        return is_number | value.try_cast("string").isin(*_NOT_FINITE)
    return is_number
