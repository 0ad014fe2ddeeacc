"""A file source that selects files by glob pattern and applies a declared schema."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from loadstone.errors import JobDefinitionError, MissingInputError
from loadstone.functions.columns import column, exclude_columns, quote
from loadstone.functions.csv_lines import split_fields
from loadstone.functions.json_lines import parse_object, typed_value
from loadstone.functions.parsing import TimeFormats, parse_value, text_schema
from loadstone.functions.text import is_blank
from loadstone.sources.base import Source
from loadstone.sources.lines import drop_header_lines
from loadstone.storage.filesystem import FileSystem, escape_glob, join

_LINE = "_line"
_PARSED = "_parsed"
# With these options, a CSV record or header cannot be treated as a single line of UTF-8.
_NON_LINE_BASED_OPTIONS = {"multiline", "encoding", "charset", "comment"}


def parse_schema(text: str) -> StructType:
    """Parse a Spark ``StructType`` from its JSON representation."""
    return StructType.fromJson(json.loads(text))


def read_schema(spark: SparkSession, schema_file: str) -> StructType:
    return parse_schema(FileSystem(spark).read_text(schema_file))


@dataclass(frozen=True)
class FileSource(Source):
    """Reads the files, or folders of part files, in ``folder`` whose names match ``pattern``.

    Parquet is self-describing, so its ``schema_file`` is ignored. Every other format requires one;
    schemas are never inferred from data. CSV fields are matched by position, other formats by name.

    CSV and JSON Lines are parsed strictly: a malformed value becomes null and the record is kept. Set
    ``strict`` to false for Spark's more lenient conversions. ``options`` are passed to Spark's reader.
    In strict mode, the ``header`` is line 1 of each file, even if it is blank. Hive-style folders
    such as ``day=2022-03-04`` supply partition columns, as they do for Spark's built-in readers.
    ``path_column`` adds the URI of each row's file, and ``line_column`` the raw text of each JSON line.
    """

    folder: str
    pattern: str | None = None
    format: str = "parquet"
    schema_file: str | None = None
    header: bool = False
    date_format: str | None = None
    timestamp_format: str | None = None
    strict: bool = True
    options: Mapping[str, str] = field(default_factory=dict)
    path_column: str | None = None
    line_column: str | None = None

    def __post_init__(self):
        if self.format != "parquet" and not self.schema_file:
            raise JobDefinitionError(
                f"{self.format} files in {self.folder} need a schema file"
            )
        reads_json_lines = self.strict and self.format == "json"
        if self.line_column and not reads_json_lines:
            raise JobDefinitionError(
                "only strictly read JSON files offer a line column"
            )
        if reads_json_lines and {"multiline", "encoding"} & self._option_names:
            raise JobDefinitionError(
                "strict reading takes one UTF-8 JSON object per line; set strict to false"
            )

    def read(self, spark: SparkSession) -> DataFrame:
        try:
            return self._rows(spark, spark.read)
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                raise MissingInputError(f"no file matches {self._path}") from error
            raise

    def is_repeatable(self, spark: SparkSession) -> bool:
        return True

    def read_stream(
        self, spark: SparkSession, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the files as a streaming DataFrame. For Parquet, the schema is taken from existing files."""
        reader = spark.readStream
        if self.format == "parquet":
            reader = reader.schema(replace(self, path_column=None).read(spark).schema)
        return self._rows(
            spark,
            (
                reader.option("maxFilesPerTrigger", files_per_batch)
                if files_per_batch
                else reader
            ),
        )

    @property
    def _path(self) -> str:
        return (
            join(escape_glob(self.folder), self.pattern)
            if self.pattern
            else escape_glob(self.folder)
        )

    @property
    def _option_names(self) -> set[str]:
        return {name.lower() for name in self.options}

    @property
    def _formats(self) -> TimeFormats:
        return TimeFormats(self.date_format, self.timestamp_format)

    def _rows(
        self, spark: SparkSession, reader: DataFrameReader | DataStreamReader
    ) -> DataFrame:
        reader = reader.format(self.format).options(
            header=self.header, **self._formats.spark_options()
        )
        if self.format == "parquet":
            return self._load(reader)
        schema = read_schema(spark, self.schema_file)
        if not self.strict or self.format not in ("csv", "json"):
            return self._load(reader.schema(schema))
        if self.format == "json" or (
            self.header and not self._option_names & _NON_LINE_BASED_OPTIONS
        ):
            return self._typed_lines(self._lines(reader.format("text"), schema), schema)
        typed_columns = {
            field.name: parse_value(column(field.name), field.dataType, self._formats)
            for field in schema
        }
        return self._load(reader.schema(text_schema(schema))).withColumns(typed_columns)

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        df = reader.options(**self.options).load(self._path)
        return (
            df.withColumn(self.path_column, col("_metadata.file_path"))
            if self.path_column
            else df
        )

    def _lines(
        self, reader: DataFrameReader | DataStreamReader, schema: StructType
    ) -> DataFrame:
        """Read raw lines and partition columns. Declared partition columns keep their type, so "007" stays "007"."""
        line_field = StructField(_LINE, StringType())
        lines_df = self._load(reader.schema(StructType([line_field])))
        partition_fields = [
            field
            for field in schema
            if not exclude_columns([field.name], lines_df.columns)
        ]
        return (
            self._load(reader.schema(StructType([line_field, *partition_fields])))
            if partition_fields
            else lines_df
        )

    def _typed_lines(self, lines_df: DataFrame, schema: StructType) -> DataFrame:
        data_schema = StructType(
            [schema[name] for name in exclude_columns(schema.names, lines_df.columns)]
        )
        line = col(_LINE)
        extra_columns = exclude_columns(lines_df.columns, [_LINE, *schema.names])
        if self.format == "json":
            parsed, convert = parse_object(line, data_schema), typed_value
        else:
            lines_df, parsed, convert = (
                drop_header_lines(lines_df),
                split_fields(line, data_schema, self.options),
                parse_value,
            )
        typed_columns = {
            field.name: convert(col(_PARSED)[field.name], field.dataType, self._formats)
            for field in data_schema
        }
        records_df = (
            lines_df.filter(~is_blank(line))
            .withColumn(_PARSED, parsed)
            .withColumns(typed_columns)
        )
        raw_line_columns = [line.alias(self.line_column)] if self.line_column else []
        return records_df.select(
            *map(quote, [*schema.names, *extra_columns]), *raw_line_columns
        )
