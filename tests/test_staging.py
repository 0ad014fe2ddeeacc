"""Tests for manifest-driven staging. The malformed lines are synthetic test data."""

from datetime import date
from functools import partial

import pytest
from pyspark.sql.types import StructType

from loadstone.cli import main
from loadstone.errors import (
    JobDefinitionError,
    MissingInputError,
    SchemaMismatchError,
    StagingError,
)
from loadstone.session import session_settings
from loadstone.sources import MutableSource
from loadstone.staging import (
    ExtractLayout,
    ManifestEntry,
    parse_manifest,
    read_lines,
    repeated_records,
    restore_files,
    stage_history,
    stage_load_date,
    stage_with_quarantine,
    staged_table_summary,
)
from loadstone.streaming import stage_arriving_files
from tests.support import sort_rows, collect_sorted, write_schema

DAY = date(2022, 3, 4)
SCHEMA = "id INT, day DATE"


@pytest.fixture
def arguments(tmp_path, database):
    """Write input files for three single-record tables and return the arguments to stage them."""
    (tmp_path / str(DAY)).mkdir()
    for record_id, name in enumerate("ABC"):
        (tmp_path / str(DAY) / f"{name}_1.csv").write_text(
            f"id,day\n{record_id},03/04/2022\n"
        )
    write_schema(tmp_path, SCHEMA)
    (tmp_path / "manifest").write_text(
        "9|a|A_*|schema.json\r\n1| b |B_*|schema.json \n5|c|C_*|schema.json\n"
    )
    return [
        "nightly",
        str(tmp_path / "manifest"),
        str(DAY),
        database,
        str(tmp_path),
        str(tmp_path),
    ]


def list_tables(spark, database):
    return sorted(
        table.name
        for table in spark.catalog.listTables(database)
        if not table.isTemporary
    )


def make_archive(spark, **files):
    rows = [
        (DAY, name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return spark.createDataFrame(
        rows[::-1], "load_date DATE, file_name STRING, line_no BIGINT, line_text STRING"
    )


@pytest.mark.parametrize(
    ("first", "last", "tables"),
    [(1, None, "abc"), (2, 3, "bc"), (1, 1, "a"), (3, 2, ""), (7, 9, "")],
)
def test_stages_only_manifest_lines_in_range(
    spark, arguments, database, first, last, tables
):
    stage_load_date(spark, *arguments, first_line=first, last_line=last)
    assert list_tables(spark, database) == list(tables)


def test_batch_resumes_from_failed_manifest_line(spark, tmp_path, arguments, database):
    (tmp_path / "manifest").write_text(
        "1|a|A_*|schema.json\n2|late|LATE_*|schema.json\n3|c|C_*|schema.json"
    )
    stage = partial(stage_load_date, spark, *arguments)
    with pytest.raises(StagingError) as exc_info:
        stage(run_id="first")
    assert isinstance(exc_info.value.__cause__, MissingInputError)
    assert list_tables(spark, database) == ["a"]

    (tmp_path / str(DAY) / "LATE_1.csv").write_text("id,day\nx,\n")
    resumed = stage(run_id="second", first_line=exc_info.value.line_no)
    assert collect_sorted(spark.table(f"{database}.a")) == [(0, DAY, "first")]
    summary_df = staged_table_summary(spark, resumed, database)
    assert collect_sorted(summary_df) == [
        (2, "late", 1, 2, "second"),
        (3, "c", 1, 0, "second"),
    ]


def test_cli_stages_with_custom_manifest_delimiter(
    spark, tmp_path, arguments, database
):
    (tmp_path / "manifest").write_text("1;both;[AB]_*;schema.json\n")
    assert main(["stage", *arguments, "--delimiter", ";", "--run-id", "7"], spark) == 0
    assert collect_sorted(spark.table(f"{database}.both")) == [
        (0, DAY, "7"),
        (1, DAY, "7"),
    ]


def test_parse_manifest_skips_blank_lines_and_rejects_missing_fields():
    assert parse_manifest([(1, " "), (2, "7|t|T*|t.json")]) == [
        ManifestEntry(2, "7", "t", "T*", "t.json")
    ]
    with pytest.raises(JobDefinitionError, match="line 3"):
        parse_manifest([(3, "7|t|T*")])


def test_every_record_is_staged_or_quarantined(spark, database):
    lines = ["id,day", "1,03/04/2022", ",", "", "2", "3,,", "x,y", "4,3/4/2022"]
    archive_df = make_archive(spark, A=lines, stray=["id,day", "x"])
    entry = ManifestEntry(1, "1", "a", "A*", "schema")
    stage_with_quarantine(
        archive_df,
        [entry],
        {"schema": StructType.fromDDL(SCHEMA)},
        database,
        run_id="7",
    )
    assert collect_sorted(spark.table(f"{database}.a")) == [
        (1, DAY, "7"),
        (None, None, "7"),
    ]
    assert collect_sorted(
        spark.table(f"{database}.quarantine").select("line_no", "reason", "bad_column")
    ) == [
        (5, "short", None),
        (6, "long", None),
        (7, "malformed", "id"),
        (8, "malformed", "day"),
    ]


def test_restore_files_writes_lines_verbatim_to_part_files(spark, tmp_path):
    short = ["", ' "é" ', "", "1,"]
    long = ["id,day", *(f"{i}," for i in range(20))]
    restore_files(
        make_archive(spark, short=short, long=long),
        str(tmp_path),
        header=True,
        lines_per_part=6,
    )

    def read_parts(name):
        return [
            part.read_text("utf-8").splitlines()
            for part in sorted(tmp_path.glob(f"{DAY}/{name}/part-*"))
        ]

    assert read_parts("short") == [short]
    assert read_parts("long") == [
        [long[0], *long[start : start + 6]] for start in (1, 7, 13, 19)
    ]
    source = ExtractLayout().source(
        str(tmp_path / str(DAY)), "lo*", write_schema(tmp_path, SCHEMA)
    )
    assert collect_sorted(source.read(spark)) == sort_rows((i, None) for i in range(20))


@pytest.mark.parametrize("block_bytes", [7, 1 << 20])
def test_blank_first_line_does_not_drop_records(
    spark, tmp_path, arguments, database, block_bytes
):
    for name, text in {
        "A_2": "\n1,\n2,\n",
        "A_3": " \r\n\r\n3,\r\n3,\r\n4,",
        "A_4": "\n",
        "A_5": "5,\n5,\n",
    }.items():
        (tmp_path / str(DAY) / name).write_text(text)
    expected = [(0,), (1,), (2,), (3,), (3,), (4,), (5,)]
    sink = MutableSource(str(tmp_path), "streamed")
    settings = {
        "spark.sql.files.maxPartitionBytes": block_bytes,
        "spark.sql.files.openCostInBytes": 1,
    }
    with session_settings(
        spark, settings | {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}
    ):
        stage_load_date(spark, *arguments, last_line=1)
        stream_args = (
            str(tmp_path),
            "A_*",
            str(tmp_path / "schema.json"),
            sink,
            str(tmp_path / "progress"),
        )
        stage_arriving_files(spark, *stream_args).awaitTermination()
    assert collect_sorted(spark.table(f"{database}.a").select("id")) == expected
    assert collect_sorted(sink.read(spark).select("id")) == expected


def test_detects_duplicate_records_per_table(spark):
    lines = ["id", "1", "2", "2"]
    files = {
        "A.bak": lines,
        "A.csv": lines,
        "A.csv.resent": lines,
        "A.csv2": ["id"],
        "B.csv": ["id", "1", ""],
    }
    entries = [
        ManifestEntry(1, "1", "a", "A.csv*", "schema"),
        ManifestEntry(2, "2", "b", "B*", "schema"),
    ]
    assert collect_sorted(
        repeated_records(make_archive(spark, **files), entries).drop("load_date")
    ) == [
        ("A.bak", None, 2, 1, 0),
        ("A.csv", "a", 2, 1, 0),
        ("A.csv.resent", "a", 0, 0, 3),
        ("A.csv2", "a", 0, 0, 0),
        ("B.csv", "b", 1, 0, 0),
    ]


def test_schema_evolution_is_opt_in_and_does_not_rewrite_files(
    spark, tmp_path, arguments, database
):
    stage = partial(
        stage_history,
        spark,
        str(tmp_path),
        "A_*",
        str(tmp_path / "schema.json"),
        database,
        "history",
    )
    stage(run_id="first")
    original_files = set(spark.table(f"{database}.history").inputFiles())
    next_day = date(2022, 3, 5)
    (tmp_path / str(next_day)).mkdir()
    (tmp_path / str(next_day) / "A_1.csv").write_text("id,note,day\n1,new,03/04/2022\n")
    write_schema(tmp_path, "id INT, note STRING, day DATE")
    with pytest.raises(SchemaMismatchError, match="note"):
        stage(load_dates=[next_day])
    stage(load_dates=[next_day], add_columns=True)
    history_df = spark.table(f"{database}.history")
    assert collect_sorted(history_df.select("id", "day", "note")) == [
        (0, DAY, None),
        (1, DAY, "new"),
    ]
    assert original_files < set(history_df.inputFiles())


@pytest.mark.parametrize("header", [True, False])
def test_preserves_line_numbers_across_input_splits_and_part_files(
    spark, tmp_path, header
):
    lines = ["id,day", *(f"{number},é" * (number % 4) for number in range(60))]
    archive_df = make_archive(
        spark, long=lines, short=lines[:20], only_header=lines[:1]
    )
    restore_files(archive_df, str(tmp_path), header=header, lines_per_part=25)
    with session_settings(
        spark,
        {"spark.sql.files.maxPartitionBytes": 40, "spark.sql.files.openCostInBytes": 1},
    ):
        assert collect_sorted(
            read_lines(spark, str(tmp_path), header=header)
        ) == collect_sorted(archive_df)
