"""Strict parsing of strings into declared types.

Spark's CSV reader is lenient: it accepts ``1.2E+07`` or ``1,250`` as a decimal and rounds digits
beyond the scale. In an extract these indicate corrupt data, so values that do not exactly match the
declared format become null here.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    substring,
    timestamp_add,
    try_to_timestamp,
    unix_micros,
    when,
    year,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_ISO_DATE = ["yyyy", "-", "MM", "-", "dd"]
_ISO_TIME = [*_ISO_DATE, " ", "HH", ":", "mm", ":", "ss"]


@dataclass(frozen=True)
class TimeFormats:
    """Spark datetime patterns. Unset patterns default to ISO 8601."""

    date: str | None = None
    timestamp: str | None = None

    def spark_options(self) -> dict[str, str]:
        options = {
            "dateFormat": self.date,
            "timestampFormat": self.timestamp,
            "timestampNTZFormat": self.timestamp,
        }
        return {name: pattern for name, pattern in options.items() if pattern}


def text_schema(schema: StructType) -> StructType:
    """Return a schema with the same field names, all typed as strings."""
    return StructType([StructField(name, StringType()) for name in schema.names])


def parse_value(text: Column, data_type: DataType, formats: TimeFormats) -> Column:
    """Parse ``text`` as ``data_type``. Malformed or out-of-range values become null instead of raising."""
    if isinstance(data_type, (IntegralType, DecimalType)):
        scale = getattr(data_type, "scale", 0)
        fraction_regex = rf"(?:\.[0-9]{{1,{scale}}})?" if scale else ""
        return when(
            text.rlike(rf"\A[+-]?[0-9]+{fraction_regex}\z"), text.try_cast(data_type)
        )
    if isinstance(data_type, DateType) and formats.date:
        return _parse_local_time(text, formats.date, data_type)
    if isinstance(data_type, TimestampNTZType) and formats.timestamp:
        return _parse_local_time(text, formats.timestamp, data_type)
    if isinstance(data_type, TimestampType) and formats.timestamp:
        return try_to_timestamp(text, lit(formats.timestamp))
    return text.try_cast(data_type)


def _parse_local_time(text: Column, pattern: str, data_type: DataType) -> Column:
    tokens = [match[0] for match in re.finditer(r"(\w)\1*|.", pattern)]
    for iso_layout in (_ISO_DATE, _ISO_TIME):
        if sorted(token for token in tokens if token not in "-/.: ") == sorted(
            filter(str.isalpha, iso_layout)
        ):
            return _reorder_to_iso(text, tokens, iso_layout).try_cast(data_type)
    # Parse as UTC, which has no DST gaps, so the result is independent of the session time zone.
    instant = try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X"))
    local_time = timestamp_add(
        "MICROSECOND", unix_micros(instant), lit("1970-01-01").cast("timestamp_ntz")
    )
    return when(year(local_time).between(1, 9999), local_time.cast(data_type))


def _reorder_to_iso(text: Column, tokens: list[str], iso_layout: list[str]) -> Column:
    """Reorder fixed-width datetime fields into ISO format. Casting the result is much faster than parsing."""
    field_regexes = {
        field: f"[0-9]{{{len(field)}}}" for field in filter(str.isalpha, iso_layout)
    } | {"yyyy": "(?!0000)[0-9]{4}"}
    input_regex = "".join(
        field_regexes.get(token) or re.escape(token) for token in tokens
    )
    pattern = "".join(tokens)
    fields = {
        field: substring(text, pattern.index(field) + 1, len(field))
        for field in field_regexes
    }
    parts = [fields[part] if part in fields else lit(part) for part in iso_layout]
    return when(text.rlike(rf"\A{input_regex}\z"), concat(*parts))
