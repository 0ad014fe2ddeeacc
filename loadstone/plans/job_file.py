"""Jobs declared in JSON files. The README describes the format.

A job file can only reference the kinds and operators registered here or supplied by the caller, so
parsing one never imports or executes arbitrary code.
"""

from __future__ import annotations

import inspect
import json
import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from importlib import resources
from importlib.resources.abc import Traversable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from loadstone.errors import JobDefinitionError
from loadstone.operators import (
    compare,
    dimensions,
    hierarchy,
    latest,
    linking,
    mirroring,
    quality,
    ranges,
    sequence,
    skew,
    timelines,
)
from loadstone.plans.job import Input, Job, OperatorStep, Output, SqlStep, Step
from loadstone.plans.runner import run_job
from loadstone.sources import (
    CatalogSource,
    DeltaSource,
    FileSource,
    MutableSource,
    Source,
)
from loadstone.storage.filesystem import FileSystem
from loadstone.storage.scratch import materialize
from loadstone.targets import (
    CatalogTarget,
    DeltaTarget,
    FileTarget,
    MutableTarget,
    Target,
)

SOURCE_KINDS = {
    "files": FileSource,
    "catalog": CatalogSource,
    "mutable": MutableSource,
    "delta": DeltaSource,
}
TARGET_KINDS = {
    "files": FileTarget,
    "catalog": CatalogTarget,
    "mutable": MutableTarget,
    "delta": DeltaTarget,
}
OPERATORS = {
    "as_of_join": timelines.as_of_join,
    "best_per_key": latest.best_per_key,
    "change_flags": compare.change_flags,
    "continue_sequence": sequence.continue_sequence,
    "cut_hot_keys": skew.cut_hot_keys,
    "dimension_changes": dimensions.dimension_changes,
    "find_roots": hierarchy.find_roots,
    "late_arrivals": quality.late_arrivals,
    "latest_per_key": latest.latest_per_key,
    "linked_groups": linking.linked_groups,
    "materialize": materialize,
    "mirror_batch": mirroring.mirror_batch,
    "new_surrogate_keys": sequence.new_surrogate_keys,
    "number_rows": sequence.number_rows,
    "profile_columns": quality.profile_columns,
    "range_cells": ranges.range_cells,
    "reconcile": compare.reconcile,
    "subtree_totals": hierarchy.subtree_totals,
    "value_cells": ranges.value_cells,
    "value_periods": timelines.value_periods,
}

_PLACEHOLDER = re.compile(r"\$\{(\w+)\}")


@dataclass(frozen=True)
class Extensions:
    """Custom source kinds, target kinds and operators that a job file may reference."""

    sources: Mapping[str, Callable[..., Source]] = field(default_factory=dict)
    targets: Mapping[str, Callable[..., Target]] = field(default_factory=dict)
    operators: Mapping[str, Callable[..., DataFrame]] = field(default_factory=dict)


def parse_assignments(assignments: Iterable[str]) -> dict[str, str]:
    """Parse ``NAME=VALUE`` strings into parameters. Values may contain any character, including ``=``."""
    parameters = {}
    for assignment in assignments:
        name, separator, value = assignment.partition("=")
        if not name or not separator:
            raise JobDefinitionError(f"{assignment!r} is not of the form NAME=VALUE")
        parameters[name] = value
    return parameters


def run_job_file(
    spark: SparkSession,
    job_file: str | Traversable,
    *assignments: str,
    parameter_files: Iterable[str] = (),
    extensions: Extensions | None = None,
    run_id: str | None = None,
    restart_folder: str | None = None,
) -> str:
    """Run a job file with ``NAME=VALUE`` parameters, and return the run id.

    Assignments override ``parameter_files`` (JSON objects; later files take precedence), which override
    the job file's defaults. String paths may point to any file system that the session can access.
    """
    fs, parameters = FileSystem(spark), {}
    for path in parameter_files:
        parameters |= _parse_json_object(fs.read_text(path), f"parameter file {path}")
    text = (
        fs.read_text(job_file)
        if isinstance(job_file, str)
        else job_file.read_text("utf-8")
    )
    job = parse_job(text, parameters | parse_assignments(assignments), extensions)
    return run_job(spark, job, run_id, restart_folder)


def packaged_job(
    package: str,
    file_name: str,
    parameters: Mapping[str, object] | None = None,
    extensions: Extensions | None = None,
) -> Job:
    """Read a job file that ships inside a Python package, zipped or not."""
    return parse_job(
        resources.files(package).joinpath(file_name).read_text("utf-8"),
        parameters,
        extensions,
    )


def parse_job(
    text: str,
    parameters: Mapping[str, object] | None = None,
    extensions: Extensions | None = None,
) -> Job:
    """Parse and validate a JSON job definition. ``parameters`` override the file's defaults."""
    extensions = extensions or Extensions()
    config = _parse_json_object(text, "a job file")
    merged_parameters = {**config.pop("parameters", {}), **(parameters or {})}
    if missing := [name for name, value in merged_parameters.items() if value is None]:
        raise JobDefinitionError(f"missing parameter {', '.join(missing)}")
    config.pop("description", None)
    config = _substitute_placeholders(config, merged_parameters)
    sections = {
        "inputs": [
            _parse_input(_settings(entry), extensions, merged_parameters)
            for entry in config.get("inputs") or []
        ],
        "steps": [
            _step(_settings(entry), extensions) for entry in config.get("steps") or []
        ],
        "outputs": [
            _parse_output(_settings(entry), extensions)
            for entry in config.get("outputs") or []
        ],
    }
    return _build_from_settings(
        Job, "the job", {**config, **sections, "parameters": merged_parameters}
    )


def _parse_json_object(text: str, label: str) -> dict[str, Any]:
    """Parse a JSON object in non-strict mode, so that SQL strings can span lines."""
    try:
        return dict(json.loads(text, strict=False))
    except (TypeError, ValueError) as error:
        raise JobDefinitionError(
            f"{label} must hold one JSON object: {error}"
        ) from error


def _substitute_placeholders(config: Any, parameters: Mapping[str, object]) -> Any:
    """Substitute ``${NAME}`` placeholders after parsing, so that values cannot alter the job's structure."""

    def resolve_placeholder(placeholder: re.Match) -> str:
        if placeholder[1] not in parameters:
            raise JobDefinitionError(f"missing parameter {placeholder[1]}")
        return str(parameters[placeholder[1]])

    if isinstance(config, dict):
        return {
            key: _substitute_placeholders(value, parameters)
            for key, value in config.items()
        }
    if isinstance(config, list):
        return [_substitute_placeholders(value, parameters) for value in config]
    return (
        _PLACEHOLDER.sub(resolve_placeholder, config)
        if isinstance(config, str)
        else config
    )


def _settings(entry: Any) -> dict[str, Any]:
    if not isinstance(entry, dict) or "name" not in entry:
        raise JobDefinitionError(
            f"every input, step and output must be an object with a name, unlike {entry!r}"
        )
    multiline_sql = {
        key: "\n".join(entry[key])
        for key in ("sql", "query")
        if isinstance(entry.get(key), list)
    }
    return {
        key: value
        for key, value in (entry | multiline_sql).items()
        if key != "description"
    }


def _parse_input(
    settings: dict[str, Any], extensions: Extensions, parameters: Mapping[str, object]
) -> Input:
    name = settings.pop("name")
    cache = settings.pop("cache", None)
    source_factory = _lookup_by_name(
        {**SOURCE_KINDS, **extensions.sources},
        settings.pop("kind", None),
        "source kind",
    )
    if source_factory is CatalogSource:
        settings.setdefault("arguments", parameters)
    return Input(
        name,
        _build_from_settings(source_factory, f"input {name}", settings),
        cache=cache,
    )


def _step(settings: dict[str, Any], extensions: Extensions) -> Step:
    context = f"step {settings['name']}"
    if "operator" not in settings:
        return _build_from_settings(SqlStep, context, settings)
    operator = _lookup_by_name(
        {**OPERATORS, **extensions.operators}, settings["operator"], "operator"
    )
    operator_settings = _validate_settings(
        operator, context, settings.get("settings", {}), settings.get("inputs", ())
    )
    return _build_from_settings(
        OperatorStep,
        context,
        {**settings, "operator": operator, "settings": operator_settings},
    )


def _parse_output(settings: dict[str, Any], extensions: Extensions) -> Output:
    name = settings.pop("name")
    run_id_column = settings.pop("run_id_column", None)
    target_factory = _lookup_by_name(
        {**TARGET_KINDS, **extensions.targets},
        settings.pop("kind", None),
        "target kind",
    )
    return Output(
        name,
        _build_from_settings(target_factory, f"output {name}", settings),
        run_id_column,
    )


def _lookup_by_name(
    registry: Mapping[str, Callable], name: str | None, label: str
) -> Callable:
    if name not in registry:
        raise JobDefinitionError(
            f"unknown {label} {name!r}; use one of {', '.join(registry)}"
        )
    return registry[name]


def _build_from_settings(
    factory: Callable, context: str, settings: Mapping[str, Any]
) -> Any:
    return factory(**_validate_settings(factory, context, settings))


def _validate_settings(
    function: Callable,
    context: str,
    settings: Mapping[str, Any],
    inputs: Iterable[str] = (),
) -> dict[str, Any]:
    """Reject unknown or missing settings, fall back to defaults for nulls, and parse boolean strings."""
    signature = inspect.signature(function)
    try:
        signature.bind(*inputs, **settings)
    except TypeError as error:
        raise JobDefinitionError(f"{context}: {error}") from error
    defaults = {
        name: param.default
        for name, param in signature.parameters.items()
        if param.default is not param.empty
    }
    return {
        name: (
            _parse_bool(value, context)
            if isinstance(defaults.get(name), bool)
            else value
        )
        for name, value in settings.items()
        if value is not None or name not in defaults
    }


def _parse_bool(value: object, context: str) -> bool:
    if str(value).lower() not in ("true", "false"):
        raise JobDefinitionError(f"{context}: {value!r} is neither true nor false")
    return str(value).lower() == "true"
