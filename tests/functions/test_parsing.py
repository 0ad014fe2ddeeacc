"""Tests for strict parsing of text into typed values. The malformed inputs are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import DataType, StructType

from loadstone.functions.csv_lines import count_fields, split_fields
from loadstone.functions.json_lines import parse_object, typed_value
from loadstone.functions.parsing import TimeFormats, parse_value
from loadstone.session import session_settings
from tests.support import evaluate_column_function

US_FORMATS = TimeFormats("MM/dd/yyyy", "MM/dd/yyyy HH:mm:ss")


@pytest.mark.parametrize(
    ("data_type", "formats", "valid", "malformed"),
    [
        (
            "bigint",
            US_FORMATS,
            {"+7": 7, "-0": 0, "007": 7},
            ["12A4", " 1", "1\n", "1.0", "٣", "9223372036854775808", "-"],
        ),
        ("int", US_FORMATS, {"-2147483648": -(2**31)}, ["2147483648"]),
        (
            "decimal(5,2)",
            US_FORMATS,
            {"1.5": Decimal("1.50"), "-12": -12},
            ["1.", ".5", "1.234", "1E2", "1,250", "1000"],
        ),
        (
            "date",
            US_FORMATS,
            {"02/29/2020": date(2020, 2, 29)},
            ["02/30/2022", "3/4/2022", "2022-03-04", "01/01/+12345", "01/01/0000"],
        ),
        ("date", TimeFormats(), {"2022-03-04": date(2022, 3, 4)}, ["03/04/2022"]),
        (
            "date",
            TimeFormats("d MMM yy"),
            {"4 Mar 22": date(2022, 3, 4)},
            ["30 Feb 22"],
        ),
        (
            "date",
            TimeFormats("yyyyMMdd"),
            {"20220304": date(2022, 3, 4)},
            ["2022034", "20221301"],
        ),
        (
            "timestamp_ntz",
            US_FORMATS,
            {"03/14/2021 02:30:00": datetime(2021, 3, 14, 2, 30)},
            [
                "03/04/2022 25:00:00",
                "03/04/2022 24:00:00",
                "03/04/2022 10:00:60",
                "03/04/2022",
                "03/04/2022 1:00:00",
            ],
        ),
        (
            "timestamp_ntz",
            TimeFormats(timestamp="d.M.yyyy H:mm:ss.SSS"),
            {"14.3.2021 2:30:00.250": datetime(2021, 3, 14, 2, 30, 0, 250_000)},
            ["14.3.2021"],
        ),
        ("string", US_FORMATS, {" as is ": " as is "}, []),
    ],
)
def test_parses_valid_values_and_returns_null_for_malformed(
    spark, data_type, formats, valid, malformed
):
    expected = {**valid, **dict.fromkeys([*malformed, None])}
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        parsed = evaluate_column_function(
            spark,
            expected,
            lambda text: parse_value(text, DataType.fromDDL(data_type), formats),
        )
    assert parsed == expected


def test_count_fields_ignores_quoted_delimiters(spark):
    long_field = '"' + 'x,\\"' * 20_000 + '"'
    expected = {
        "a": 1,
        "a,": 2,
        ",,": 3,
        '"a,b",c': 2,
        '"\\",\\"",c': 2,
        f"{long_field},1": 2,
    }
    assert evaluate_column_function(spark, expected, count_fields) == expected


def test_split_fields_maps_to_schema_by_position(spark):
    schema = StructType.fromDDL("a INT, `b c` STRING")
    expected = {
        '1,"say \\"hi\\""': ("1", 'say "hi"'),
        ' 1 ,""': (" 1 ", None),
        "1": ("1", None),
        "1,2,3": ("1", "2"),
    }
    assert (
        evaluate_column_function(
            spark, expected, lambda line: split_fields(line, schema)
        )
        == expected
    )


def test_json_line_must_be_single_complete_object(spark):
    valid = ['{"a": 1}', " {} "]
    malformed = [
        '{"a": 1',
        '{"a": 1}}',
        '{"a": 1} x',
        "{}{}",
        "{},0",
        "{},0]",
        "{}]",
        "[{}]",
        "7",
        "null",
        "{'a': 1}",
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(malformed, False)
    assert (
        evaluate_column_function(
            spark, expected, lambda line: parse_object(line, StructType()).isNotNull()
        )
        == expected
    )


def test_invalid_json_value_does_not_affect_sibling_values(spark):
    schema = StructType.fromDDL(
        "items ARRAY<STRUCT<n: INT>>, flag BOOLEAN, ratio DOUBLE, seen MAP<STRING, DATE>, id BIGINT"
    )
    expected = {
        '{"items": [5, {"n": "1"}, {"n": 2}], "flag": 1, "ratio": 2, "seen": {"x": "03/04/2022", "y": 3}, "id": 9}': (
            [None, (None,), (2,)],
            None,
            2.0,
            {"x": date(2022, 3, 4), "y": None},
            9,
        ),
        '{"items": {}, "flag": true, "ratio": "x", "seen": [], "ID": 9, "id": 1.5}': (
            None,
            True,
            None,
            None,
            None,
        ),
    }
    assert (
        evaluate_column_function(
            spark,
            expected,
            lambda line: typed_value(parse_object(line, schema), schema, US_FORMATS),
        )
        == expected
    )
