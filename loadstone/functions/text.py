"""String predicates and normalization helpers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, substring_index, trim, upper, when
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType

_GLOB_TOKEN = re.compile(r"\\.|\[[^\]]+\]|\{[^{}]*\}|.", re.DOTALL)


def is_blank(text: Column) -> Column:
    """Check whether a string is empty or contains only whitespace."""
    return ~text.rlike(r"\S")


def extract_ascii_digits(text: Column) -> Column:
    """Remove all characters except the digits 0 to 9."""
    return when(text.rlike("[^0-9]"), regexp_replace(text, "[^0-9]+", "")).otherwise(
        text
    )


def normalize_code(text: Column) -> Column:
    """Trim and uppercase a code so that ' a' and 'A' compare equal."""
    return upper(trim(text))


def format_as_text(value: Column, data_type: DataType) -> Column:
    """Format a value for reports: dates as yyyy-MM-dd, timestamps to the second, decimals at full precision."""
    text = value.cast("string")
    return (
        substring_index(text, ".", 1)
        if isinstance(data_type, (TimestampType, TimestampNTZType))
        else text
    )


def matches_glob(file_name: Column, glob: str) -> Column:
    """Match an entire file name against a case-sensitive glob, as Spark's file readers do."""
    return file_name.rlike(rf"(?s)\A{_glob_to_regex(glob)}\z")


def _glob_to_regex(glob: str) -> str:
    return "".join(_token_to_regex(token) for token in _GLOB_TOKEN.findall(glob))


def _token_to_regex(token: str) -> str:
    if len(token) == 1:
        return {"*": ".*", "?": "."}.get(token) or re.escape(token)
    if token[0] == "[":
        return token.replace("[!", "[^", 1)
    if token[0] == "{":
        return "(?:" + "|".join(map(_glob_to_regex, token[1:-1].split(","))) + ")"
    return re.escape(token[1])
