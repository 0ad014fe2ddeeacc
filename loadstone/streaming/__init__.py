"""Streaming equivalents of the batch loads, built on Structured Streaming and mutable tables."""

from loadstone.streaming.loads import (
    append_unseen,
    maintain_summary,
    stage_arriving_files,
    upsert_latest,
)
from loadstone.streaming.sink import write_stream

__all__ = [
    "append_unseen",
    "maintain_summary",
    "stage_arriving_files",
    "upsert_latest",
    "write_stream",
]
