"""Staging: load landed extract files into typed catalog tables, tagged with a run ID."""

from loadstone.staging.archive import read_lines, restore_files
from loadstone.staging.loader import ExtractLayout, stage_history, stage_load_date
from loadstone.staging.manifest import ManifestEntry, parse_manifest, read_manifest
from loadstone.staging.validation import (
    audit_files,
    repeated_records,
    stage_with_quarantine,
    staged_table_summary,
)

__all__ = [
    "ExtractLayout",
    "ManifestEntry",
    "audit_files",
    "parse_manifest",
    "read_lines",
    "read_manifest",
    "repeated_records",
    "restore_files",
    "stage_history",
    "stage_load_date",
    "stage_with_quarantine",
    "staged_table_summary",
]
