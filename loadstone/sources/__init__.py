"""Data sources for job inputs."""

from loadstone.sources.base import FrameSource, Source
from loadstone.sources.files import FileSource, parse_schema, read_schema
from loadstone.sources.tables import CatalogSource, DeltaSource, MutableSource

__all__ = [
    "CatalogSource",
    "DeltaSource",
    "FileSource",
    "FrameSource",
    "MutableSource",
    "Source",
    "parse_schema",
    "read_schema",
]
