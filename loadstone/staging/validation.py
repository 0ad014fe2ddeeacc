"""Data quality checks for landed CSV files before, during and after staging.

Pre-staging checks run on a line archive (see ``staging.archive``) so that each issue can be traced to
its file and line.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    row_number,
    sha2,
    struct,
    translate,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from loadstone.functions.columns import column
from loadstone.functions.csv_lines import count_fields, split_fields
from loadstone.functions.parsing import TimeFormats, parse_value
from loadstone.functions.run_ids import new_run_id
from loadstone.functions.text import is_blank, matches_glob
from loadstone.operators.transforms import union_with_labels, add_run_id
from loadstone.session import run_concurrently
from loadstone.sources import CatalogSource
from loadstone.staging.archive import FILE_KEY_COLUMNS, LINE_COLUMNS
from loadstone.staging.loader import EXTRACT_FORMATS, RUN_ID_COLUMN
from loadstone.staging.manifest import ManifestEntry
from loadstone.storage.scratch import materialize, scratch_scope
from loadstone.targets import CatalogTarget

Schemas = Mapping[str, StructType]
"""Declared schemas, keyed by schema file name."""


def audit_files(
    lines_df: DataFrame, entries: Sequence[ManifestEntry], schemas: Schemas
) -> DataFrame:
    """Report each file's ``table_name``, ``n_records`` and whether its header matches the declared schema.

    A file is assigned to the first entry whose pattern matches. For unmatched files, ``table_name`` and
    ``header_ok`` are null.
    """
    entry_matches = [
        when(
            matches_glob(col("file_name"), entry.pattern),
            struct(
                lit(entry.table).alias("table_name"),
                lit(",".join(schemas[entry.schema_file].names)).alias("header"),
            ),
        )
        for entry in entries
    ]
    first_match = coalesce(
        *entry_matches, lit(None).cast("struct<table_name: string, header: string>")
    )
    # Group by header first so the full scan uses a hash aggregate; max() on a string would force a sort aggregate.
    return (
        lines_df.groupBy(
            *FILE_KEY_COLUMNS,
            when(col("line_no") == 1, col("line_text")).alias("header"),
        )
        .agg(count_if(_is_record()).alias("n_records"))
        .groupBy(*FILE_KEY_COLUMNS)
        .agg(F.max("header").alias("header"), F.sum("n_records").alias("n_records"))
        .withColumn("owner", first_match)
        .withColumn(
            "header_ok",
            _ascii_lower(col("header")) == _ascii_lower(col("owner.header")),
        )
        .select(*FILE_KEY_COLUMNS, "owner.table_name", "n_records", "header_ok")
    )


def repeated_records(
    lines_df: DataFrame, entries: Sequence[ManifestEntry]
) -> DataFrame:
    """Report each file's ``table_name`` and its ``n_new``, ``n_repeated`` and ``n_resent`` record counts.

    A record is resent if it appears in an earlier file for the same table, ordered by load date and name.
    Otherwise it is repeated if it duplicates an earlier line of its own file. Staging reloads a delivery
    that arrives under a new name; this report shows it as a file with no new records. Unmatched files are
    never staged, so they are not compared with other files. Records are compared by the SHA-256 of their
    full text.
    """
    table_matches = [
        when(matches_glob(col("file_name"), entry.pattern), entry.table)
        for entry in entries
    ]
    digest = when(_is_record(), unhex(sha2("line_text", 256))).alias("digest")
    is_first_file = (
        row_number().over(
            Window.partitionBy("table_name", "digest").orderBy(*FILE_KEY_COLUMNS)
        )
        == 1
    )
    # Pre-aggregate to limit skew: a heavily duplicated record contributes only one row per file to the window.
    return (
        lines_df.select(*FILE_KEY_COLUMNS, digest)
        .groupBy(*FILE_KEY_COLUMNS, "digest")
        .agg(count("digest").alias("n"))
        .withColumn("table_name", coalesce(*table_matches, lit(None).cast("string")))
        .withColumn("is_new", (col("n") > 0) & (is_first_file | isnull("table_name")))
        .groupBy(*FILE_KEY_COLUMNS, "table_name")
        .agg(
            count_if("is_new").alias("n_new"),
            expr("sum(IF(is_new, n - 1, 0))").alias("n_repeated"),
            expr("sum(IF(is_new, 0, n))").alias("n_resent"),
        )
    )


def validate_records(
    lines_df: DataFrame, schema: StructType, formats: TimeFormats = EXTRACT_FORMATS
) -> DataFrame:
    """Validate data lines against ``schema``, adding a typed ``record``, a ``reason`` and a ``bad_column``.

    ``reason`` is 'short' or 'long' for a wrong field count, 'malformed' if a field cannot be parsed as
    its type, and null for a valid record. ``bad_column`` names the first malformed field.
    """
    fields, record = col("fields"), col("record")
    typed_fields = [
        parse_value(fields[field.name], field.dataType, formats).alias(field.name)
        for field in schema
    ]
    malformed_fields = [
        when(fields[name].isNotNull() & record[name].isNull(), name)
        for name in schema.names
    ]
    count_diff = col("surplus")
    bad_column = when(col("surplus") == 0, coalesce(*malformed_fields))
    reason = (
        when(count_diff < 0, "short")
        .when(count_diff > 0, "long")
        .when(bad_column.isNotNull(), "malformed")
    )
    return (
        lines_df.filter(_is_record())
        .withColumn("fields", split_fields(col("line_text"), schema))
        .withColumns(
            {
                "record": struct(*typed_fields),
                "surplus": count_fields(col("line_text")) - len(schema),
            }
        )
        .select(
            *LINE_COLUMNS,
            "record",
            reason.alias("reason"),
            bad_column.alias("bad_column"),
        )
    )


def stage_with_quarantine(
    lines_df: DataFrame,
    entries: Sequence[ManifestEntry],
    schemas: Schemas,
    database: str,
    *,
    quarantine_table: str = "quarantine",
    run_id: str | None = None,
    formats: TimeFormats = EXTRACT_FORMATS,
) -> None:
    """Overwrite each entry's table with its valid records, and the quarantine table with all rejected ones.

    Tables are loaded concurrently. If several entries target the same table, only the last is used.
    """
    spark, run_id = lines_df.sparkSession, run_id or new_run_id()
    entries = list({entry.table.lower(): entry for entry in entries}.values())
    is_rejected = col("reason").isNotNull()

    def stage_entry(
        entry: ManifestEntry, entry_lines_df: DataFrame
    ) -> tuple[str, DataFrame]:
        validated_df = validate_records(
            entry_lines_df, schemas[entry.schema_file], formats
        )
        # Materialize the validation results to avoid parsing twice. Only rejected records need their raw text.
        validated_df = materialize(
            validated_df.withColumn("line_text", when(is_rejected, col("line_text")))
        )
        accepted_df = (
            validated_df.filter(~is_rejected)
            .select("record.*")
            .transform(add_run_id(RUN_ID_COLUMN, run_id))
        )
        CatalogTarget(database, entry.table, "overwrite").write(accepted_df)
        return entry.table, validated_df.filter(is_rejected).drop("record")

    with scratch_scope(spark):
        partitioned_df = _partition_by_entry(lines_df, entries)
        entry_inputs = [
            (entry, partitioned_df.filter(col("entry") == index))
            for index, entry in enumerate(entries)
        ]
        rejected_by_table = dict(run_concurrently(spark, stage_entry, entry_inputs))
        if rejected_by_table:
            CatalogTarget(database, quarantine_table, "overwrite").write(
                union_with_labels("table_name", rejected_by_table)
            )


def staged_table_summary(
    spark: SparkSession, entries: Sequence[ManifestEntry], database: str
) -> DataFrame:
    """Return the row count, null count and run ID of each entry's staged table."""

    def summarize_table(entry: ManifestEntry) -> DataFrame:
        df = CatalogSource(database, entry.table).read(spark)
        return df.agg(
            lit(entry.line_no).cast("bigint").alias("line_no"),
            lit(entry.table).alias("table_name"),
            count("*").alias("n_rows"),
            sum(
                count_if(column(name).isNull())
                for name in df.drop(RUN_ID_COLUMN).columns
            ).alias("n_nulls"),
            F.max(RUN_ID_COLUMN).alias(RUN_ID_COLUMN),
        )

    return reduce(DataFrame.union, map(summarize_table, entries))


def _partition_by_entry(
    lines_df: DataFrame, entries: Sequence[ManifestEntry]
) -> DataFrame:
    """Materialize each line into the partition of every matching entry, so the archive is scanned only once."""
    matches = [
        when(matches_glob(col("file_name"), entry.pattern), index)
        for index, entry in enumerate(entries)
    ]
    entry_index = explode(array_compact(array(*matches).cast("array<int>")))
    return materialize(
        lines_df.select(*LINE_COLUMNS, entry_index.alias("entry")), partition_by="entry"
    )


def _is_record() -> Column:
    return (col("line_no") > 1) & ~is_blank(col("line_text"))


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
