"""Manifest parsing. Each line maps a staging table to its file pattern and schema file."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from loadstone.errors import JobDefinitionError
from loadstone.storage.filesystem import FileSystem


@dataclass(frozen=True)
class ManifestEntry:
    """A parsed manifest line. ``line_no`` is 1-based, and ``entry_id`` is only a label."""

    line_no: int
    entry_id: str
    table: str
    pattern: str
    schema_file: str


def parse_manifest(
    numbered_lines: Iterable[tuple[int, str]], delimiter: str = "|"
) -> list[ManifestEntry]:
    """Parse each line into an ID, table, file pattern and schema file. Blank lines are skipped."""
    entries = []
    for line_no, line in numbered_lines:
        if not line.strip():
            continue
        fields = [field.strip() for field in line.split(delimiter)]
        if len(fields) < 4 or not all(fields[1:4]):
            raise JobDefinitionError(
                f"manifest line {line_no} needs an id, a table, a pattern and a schema file"
            )
        entries.append(ManifestEntry(line_no, *fields[:4]))
    return entries


def read_manifest(
    spark: SparkSession,
    path: str,
    delimiter: str = "|",
    first_line: int = 1,
    last_line: int | None = None,
) -> list[ManifestEntry]:
    """Read the entries from ``first_line`` to ``last_line`` inclusive. Defaults to the whole manifest."""
    lines = enumerate(FileSystem(spark).read_text(path).splitlines(), start=1)
    last_line = math.inf if last_line is None else last_line
    selected_lines = [
        (line_no, line) for line_no, line in lines if first_line <= line_no <= last_line
    ]
    return parse_manifest(selected_lines, delimiter)
