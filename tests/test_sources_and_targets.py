"""Tests for reading and writing files and catalog tables. The malformed records are synthetic test data."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from loadstone.errors import JobDefinitionError, MissingInputError, TargetExistsError
from loadstone.sources import CatalogSource, FileSource
from loadstone.targets import (
    LOSSLESS_CSV,
    CatalogTarget,
    DeltaTarget,
    FileTarget,
    MutableTarget,
)
from tests.support import sort_rows, collect_sorted, write_schema


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv", "xml"])
def test_rows_round_trip_in_every_format(spark, tmp_path, file_format):
    schema = "id BIGINT, name STRING, fee DECIMAL(8,2), day DATE, at TIMESTAMP_NTZ, ratio DOUBLE, open BOOLEAN"
    rows = [
        (
            1,
            "Zoë",
            Decimal("1.50"),
            date(2022, 3, 4),
            datetime(2022, 3, 4, 5, 6, 7),
            0.25,
            True,
        ),
        (2, *[None] * 6),
    ]
    folder = str(tmp_path / "data")
    options = {"rowTag": "row"}
    FileTarget(folder, file_format, options=options).write(
        spark.createDataFrame(rows, schema)
    )
    source = FileSource(
        folder, "part-*", file_format, write_schema(tmp_path, schema), options=options
    )
    assert collect_sorted(source.read(spark)) == rows


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv", "xml"])
def test_partition_columns_and_non_finite_floats_round_trip(
    spark, tmp_path, file_format
):
    schema = "wide DOUBLE, narrow FLOAT, value STRING, day DATE"
    rows = [
        (float(text), float(text), f"v{text}", date(2022, 3, 4))
        for text in ("nan", "inf", "-inf")
    ]
    folder = str(tmp_path / "data")
    options = {"rowTag": "row"}
    target = FileTarget(
        folder,
        file_format,
        partition_by="value, day",
        options={**options, "header": "true"},
    )
    target.write(spark.createDataFrame([*rows, (0.5, None, None, None)], schema))
    source = FileSource(
        folder,
        None,
        file_format,
        write_schema(tmp_path, schema),
        header=True,
        options=options,
    )
    assert sorted(map(repr, map(tuple, source.read(spark).collect()))) == sorted(
        map(repr, [*rows, (0.5, *[None] * 3)])
    )


def test_json_partition_columns_use_declared_type_or_are_appended(spark, tmp_path):
    (tmp_path / "data/code=007/part=1").mkdir(parents=True)
    (tmp_path / "data/code=007/part=1/a.json").write_text('{"n": "NaN"}')
    source = FileSource(
        str(tmp_path / "data"),
        None,
        "json",
        write_schema(tmp_path, "code STRING, n DECIMAL(5, 2)"),
    )
    assert collect_sorted(source.read(spark)) == [("007", None, 1)]


@given(st.lists(st.text(alphabet='a,"\\\r\n \t#é😀'), min_size=30, max_size=60))
@example(["x" * 100_000, "\r\n", '\\"', " "])
def test_lossless_csv_preserves_edge_case_strings(spark, tmp_path_factory, texts):
    folder = tmp_path_factory.mktemp("export")
    schema = "id INT, first STRING, last STRING"
    rows = [(index, text or None, text or None) for index, text in enumerate(texts)]
    FileTarget(str(folder / "data"), "csv", options=LOSSLESS_CSV).write(
        spark.createDataFrame(rows, schema)
    )
    source = FileSource(
        str(folder / "data"),
        None,
        "csv",
        write_schema(folder, schema),
        options=LOSSLESS_CSV,
    )
    assert collect_sorted(source.read(spark)) == sort_rows(rows)


def test_malformed_csv_records_are_kept_with_nulls(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "wrong,names\r\n1,1E2,03/04/2022\r\n\r\nx,2.5\r\n3,1,3/4/2022,extra\r\n"
    )
    schema_file = write_schema(tmp_path, "id INT, fee DECIMAL(8,2), day DATE")
    source = FileSource(
        str(tmp_path),
        "*.csv",
        "csv",
        schema_file,
        header=True,
        date_format="MM/dd/yyyy",
    )
    assert collect_sorted(source.read(spark)) == [
        (1, None, date(2022, 3, 4)),
        (3, 1, None),
        (None, Decimal("2.5"), None),
    ]
    assert collect_sorted(replace(source, strict=False).read(spark))[0] == (
        1,
        100,
        date(2022, 3, 4),
    )


def test_json_source_can_include_file_path_and_raw_line(spark, tmp_path):
    (tmp_path / "a.jsonl").write_text('{"value": 1}\n \n{"value": 2\n')
    schema_file = write_schema(tmp_path, "value INT")
    source = FileSource(
        str(tmp_path),
        "*.jsonl",
        "json",
        schema_file,
        path_column="file",
        line_column="line",
    )
    actual = [
        (value, file.rpartition("/")[2], line)
        for value, file, line in collect_sorted(source.read(spark))
    ]
    assert actual == [(1, "a.jsonl", '{"value": 1}'), (None, "a.jsonl", '{"value": 2')]


def test_parquet_ignores_schema_file(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "data"))
    assert FileSource(str(tmp_path), "d*", schema_file="/no/such/file").read(
        spark
    ).columns == ["id"]


def test_read_fails_when_glob_matches_no_files(spark, tmp_path):
    with pytest.raises(MissingInputError, match="nothing_"):
        FileSource(str(tmp_path), "nothing_*").read(spark)


def test_table_name_takes_precedence_over_query(spark, database):
    CatalogTarget(database, "numbers").write(spark.range(3))
    source = CatalogSource(
        database, None, f"SELECT * FROM {database}.numbers WHERE id = :ID", {"ID": 1}
    )
    assert collect_sorted(source.read(spark)) == [(1,)]
    assert replace(source, table="numbers").read(spark).count() == 3


def test_default_write_mode_fails_if_target_exists(spark, tmp_path, database):
    for target in (
        FileTarget(str(tmp_path / "data")),
        CatalogTarget(database, "numbers"),
    ):
        target.write(spark.range(1))
        with pytest.raises(TargetExistsError):
            target.write(spark.range(1))


def test_empty_overwrite_clears_only_target_partition(spark, database):
    for partition_value, row_count in (("a", 2), ("it's", 1), ("a", 0)):
        df = spark.range(row_count).selectExpr("id", "'' AS part")
        CatalogTarget(
            database, "parts", "overwrite", partition={"part": partition_value}
        ).write(df)
    assert collect_sorted(spark.table(f"{database}.parts")) == [(0, "it's")]


def test_delta_upsert_generates_single_merge_statement():
    statement = DeltaTarget(
        "/lake", "t", "upsert", "t.k = s.k", "t", "s"
    ).merge_statement("/lake/t", "batch")
    assert " ".join(statement.split()) == (
        "MERGE INTO delta.`/lake/t` AS `t` USING `batch` AS `s` ON t.k = s.k "
        "WHEN MATCHED THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT *"
    )


@pytest.mark.parametrize(
    "declare",
    [
        lambda: FileSource("/data", format="orc"),
        lambda: FileSource("/data", line_column="line"),
        lambda: FileSource(
            "/data", format="json", schema_file="/s", options={"multiLine": "true"}
        ),
        lambda: CatalogSource("db"),
        lambda: FileTarget("/data", mode="merge"),
        lambda: CatalogTarget("db", "t", "upsert"),
        lambda: CatalogTarget("db", "t", "append", partition={"day": 1}),
        lambda: MutableTarget("/data", "t", "ignore"),
        lambda: MutableTarget("/data", "t", "upsert"),
        lambda: MutableTarget("/data", "t", "append", keys="k"),
        lambda: MutableTarget("/data", "t", "delete", keys="k", condition="true"),
        lambda: MutableTarget("/data", "t", "delete", in_range={"value": "k"}),
        lambda: MutableTarget("/data", "t", "upsert", overlap={"low": "k"}),
        lambda: DeltaTarget("/data", "t", "delete"),
        lambda: DeltaTarget("/data", "t", "delete", "true", keys="k"),
    ],
)
def test_invalid_settings_are_rejected_at_construction(declare):
    with pytest.raises(JobDefinitionError):
        declare()
