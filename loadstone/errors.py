"""Exceptions that callers can catch and handle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


class LoadstoneError(Exception):
    """Base class for all library-specific errors."""


class JobDefinitionError(LoadstoneError, ValueError):
    """A job, a manifest or one of their settings is invalid. Nothing has been written."""


class MissingInputError(LoadstoneError, FileNotFoundError):
    """A required file, database or mutable table is missing, or a file pattern has no matches."""


class TargetExistsError(LoadstoneError):
    """The target already exists and the write mode does not allow writing to it."""


class SchemaMismatchError(LoadstoneError):
    """The rows do not match the table schema. The table is unchanged."""


class ConcurrentWriteError(LoadstoneError):
    """A concurrent writer modified the table first. This write had no effect."""


class AmbiguousMergeError(LoadstoneError):
    """Multiple source rows match the same target row. The table is unchanged.

    Call ``conflicts`` to list the conflicting values; see ``operators.merge.conflicts``.
    """

    def __init__(self, message: str, conflicts: Callable[..., DataFrame]):
        super().__init__(message)
        self.conflicts = conflicts


class StagingError(LoadstoneError):
    """Staging failed at manifest line ``line_no``. Restart from that line."""

    def __init__(self, message: str, line_no: int):
        super().__init__(message)
        self.line_no = line_no
