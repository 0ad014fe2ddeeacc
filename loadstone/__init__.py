"""Loadstone: declarative batch loads, staging and change data capture (CDC) mirrors on Spark."""

from loadstone.plans import (
    Extensions,
    Input,
    Job,
    OperatorStep,
    Output,
    PythonStep,
    SqlStep,
    compute_tables,
    run_job,
    run_job_file,
)
from loadstone.session import build_session
from loadstone.sources import (
    CatalogSource,
    DeltaSource,
    FileSource,
    FrameSource,
    MutableSource,
    Source,
)
from loadstone.storage.mutable_table import MutableTable
from loadstone.targets import (
    CatalogTarget,
    DeltaTarget,
    FileTarget,
    MutableTarget,
    Target,
)

__all__ = [
    "CatalogSource",
    "CatalogTarget",
    "DeltaSource",
    "DeltaTarget",
    "Extensions",
    "FileSource",
    "FileTarget",
    "FrameSource",
    "Input",
    "Job",
    "MutableSource",
    "MutableTable",
    "MutableTarget",
    "OperatorStep",
    "Output",
    "PythonStep",
    "Source",
    "SqlStep",
    "Target",
    "build_session",
    "compute_tables",
    "run_job",
    "run_job_file",
]
