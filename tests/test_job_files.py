"""Tests for job files, job parameters and the CLI."""

import json

import pytest
from pyspark.errors import AnalysisException

from loadstone.billing.transfers.fixed_width import FIXED_WIDTH
from loadstone.cli import main
from loadstone.errors import JobDefinitionError
from loadstone.plans import (
    Extensions,
    compute_tables,
    parse_assignments,
    parse_job,
    run_job,
)
from tests.support import collect_sorted

SINGLE_ROW_QUERY = {"name": "t", "sql": "SELECT 1 AS n"}


def make_job_json(**sections):
    return json.dumps({"name": "job", **sections})


# The malicious values are synthetic test data.
@pytest.mark.parametrize(
    "value",
    [
        "it's a=b",
        "$.path #x#",
        'a "quote" \\ ${OTHER} :OTHER {x}',
        "'; DROP TABLE t; --",
        "",
    ],
)
def test_sql_step_binds_parameters_verbatim(spark, value):
    job = parse_job(
        make_job_json(steps=[{"name": "t", "sql": ["SELECT", ":LABEL"]}]),
        parse_assignments([f"LABEL={value}"]),
    )
    assert collect_sorted(compute_tables(spark, job)["t"]) == [(value,)]


def test_source_query_binds_parameters(spark):
    job = parse_job(
        make_job_json(
            inputs=[{"name": "t", "kind": "catalog", "query": "SELECT :LABEL"}]
        ),
        {"LABEL": "it's"},
    )
    assert collect_sorted(compute_tables(spark, job)["t"]) == [("it's",)]


def test_parameters_override_defaults_and_are_substituted_once():
    source_config = {
        "name": "t",
        "kind": "files",
        "folder": "${ROOT}/${DAY}",
        "header": "${HEADER}",
        "strict": None,
    }
    job_json = make_job_json(
        parameters={"ROOT": "/data", "DAY": "today", "HEADER": "false"},
        inputs=[source_config],
    )
    source = parse_job(job_json, {"DAY": '"${ROOT}\\1'}).inputs[0].source
    assert (source.folder, source.header, source.strict) == (
        '/data/"${ROOT}\\1',
        False,
        True,
    )


def test_accepts_multiline_sql():
    assert (
        parse_job('{"name": "job", "steps": [{"name": "t", "sql": "SELECT\n\t1"}]}')
        .steps[0]
        .sql
        == "SELECT\n\t1"
    )


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("{", "JSON"),
        ("[1]", "JSON"),
        (make_job_json(parameters={"DB": None}), "missing parameter DB"),
        (
            make_job_json(inputs=[{"name": "t", "kind": "files", "folder": "${ROOT}"}]),
            "missing parameter ROOT",
        ),
        (
            make_job_json(inputs=[{"name": "t", "kind": "os.system"}]),
            "unknown source kind",
        ),
        (make_job_json(inputs=[{"kind": "files"}]), "with a name"),
        (make_job_json(inputs=[{"name": "t", "kind": "files"}]), "folder"),
        (
            make_job_json(
                inputs=[{"name": "t", "kind": "files", "folder": "/x", "hedaer": True}]
            ),
            "hedaer",
        ),
        (
            make_job_json(
                inputs=[{"name": "t", "kind": "files", "folder": "/x", "header": "yes"}]
            ),
            "neither true nor false",
        ),
        (
            make_job_json(steps=[{**SINGLE_ROW_QUERY, "cache": "RAM"}]),
            "unknown cache level",
        ),
        (
            make_job_json(steps=[{"name": "t", "operator": "eval", "inputs": []}]),
            "unknown operator",
        ),
        (
            make_job_json(
                steps=[
                    SINGLE_ROW_QUERY,
                    {"name": "u", "operator": "best_per_key", "inputs": ["t"]},
                ]
            ),
            "keys",
        ),
        (
            make_job_json(
                steps=[{"name": "t", "operator": "profile_columns", "inputs": ["t"]}]
            ),
            "without defining",
        ),
        (
            make_job_json(
                steps=[SINGLE_ROW_QUERY], outputs=[{"name": "t", "kind": "printer"}]
            ),
            "unknown target kind",
        ),
        (
            make_job_json(
                outputs=[{"name": "t", "kind": "files", "folder": "/x", "mode": "add"}]
            ),
            "write mode",
        ),
        (make_job_json(targets=[]), "targets"),
    ],
)
def test_invalid_job_file_is_rejected_at_parse_time(text, complaint):
    with pytest.raises(JobDefinitionError, match=complaint):
        parse_job(text)


def test_assignment_requires_name_and_value():
    with pytest.raises(JobDefinitionError):
        parse_assignments(["JUST_A_NAME"])


def test_unbound_sql_parameter_fails_before_any_write(spark, tmp_path):
    output = {"name": "t", "kind": "files", "folder": str(tmp_path / "out")}
    with pytest.raises(AnalysisException, match="UNBOUND"):
        run_job(
            spark,
            parse_job(
                make_job_json(
                    steps=[SINGLE_ROW_QUERY, {"name": "u", "sql": "SELECT :UNSET"}],
                    outputs=[output],
                )
            ),
        )
    assert not (tmp_path / "out").exists()


def test_job_file_supports_custom_sources_targets_and_operators(spark, tmp_path):
    file_config = {
        "name": "t",
        "kind": "fixed_width",
        "folder": str(tmp_path / "out"),
        "layout": [["n", "int", 4]],
    }
    run_job(
        spark,
        parse_job(
            make_job_json(steps=[SINGLE_ROW_QUERY], outputs=[file_config]),
            extensions=FIXED_WIDTH,
        ),
    )
    extensions = Extensions(
        FIXED_WIDTH.sources, operators={"twice": lambda df: df.union(df)}
    )
    job_json = make_job_json(
        inputs=[file_config],
        steps=[{"name": "u", "operator": "twice", "inputs": ["t"]}],
    )
    job = parse_job(job_json, extensions=extensions)
    assert collect_sorted(compute_tables(spark, job)["u"]) == [(1,), (1,)]


def test_cli_applies_parameters_in_precedence_order(spark, tmp_path, capsys):
    output = {"name": "t", "kind": "files", "folder": "${OUT}", "run_id_column": "run"}
    step = {"name": "t", "sql": "SELECT :A a, :B b, :C c"}
    (tmp_path / "job.json").write_text(make_job_json(steps=[step], outputs=[output]))
    (tmp_path / "site.json").write_text('{"A": "site", "B": "site", "C": "site"}')
    (tmp_path / "flow.json").write_text('{"B": "flow", "C": "flow"}')
    command = [
        "run",
        str(tmp_path / "job.json"),
        "C=line",
        "--run-id",
        "42",
        f"OUT={tmp_path / 'out'}",
    ]
    command += [
        "--parameter-file",
        str(tmp_path / "site.json"),
        "--parameter-file",
        str(tmp_path / "flow.json"),
    ]
    assert [main(command, spark), main(command, spark)] == [0, 1]
    captured = capsys.readouterr()
    assert captured.out == "42\n" and "already exists" in captured.err
    assert collect_sorted(spark.read.parquet(str(tmp_path / "out"))) == [
        ("site", "flow", "line", "42")
    ]
