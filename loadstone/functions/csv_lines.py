"""Parsing of individual CSV lines in Spark's default dialect: commas, double quotes and backslash escapes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import from_csv, lit, octet_length, regexp_replace, replace
from pyspark.sql.types import StructType

from loadstone.functions.columns import quote

_QUOTED_FIELD = r'"(?:[^"\\]++|\\.)*+"'


def split_fields(
    line: Column, schema: StructType, options: Mapping[str, str] | None = None
) -> Column:
    """Parse a line into string fields, matched to ``schema`` by position. Empty or missing fields are null."""
    return from_csv(
        line, ", ".join(f"{quote(name)} STRING" for name in schema.names), options
    )


def count_fields(line: Column) -> Column:
    """Count the fields in a line. A trailing comma adds an empty field."""
    unquoted = regexp_replace(line, _QUOTED_FIELD, "")
    return octet_length(unquoted) - octet_length(replace(unquoted, lit(","))) + 1
