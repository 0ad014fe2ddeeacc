"""Jobs: named inputs, ordered steps and ordered outputs, declared in code or in a file."""

from loadstone.plans.job import (
    CACHE_LEVELS,
    Input,
    Job,
    OperatorStep,
    Output,
    PythonStep,
    SqlStep,
    Step,
)
from loadstone.plans.job_file import (
    Extensions,
    packaged_job,
    parse_assignments,
    parse_job,
    run_job_file,
)
from loadstone.plans.runner import compute_tables, run_job

__all__ = [
    "CACHE_LEVELS",
    "Extensions",
    "Input",
    "Job",
    "OperatorStep",
    "Output",
    "PythonStep",
    "SqlStep",
    "Step",
    "compute_tables",
    "packaged_job",
    "parse_assignments",
    "parse_job",
    "run_job",
    "run_job_file",
]
