"""Command-line interface for schedulers and ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from loadstone.errors import LoadstoneError
from loadstone.functions.run_ids import new_run_id
from loadstone.plans import run_job_file
from loadstone.session import build_session
from loadstone.staging import stage_load_date


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command, print its run ID and return the exit code."""
    arguments = _parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("loadstone").setLevel(logging.INFO)
    spark = spark or build_session(arguments.job, hive=not arguments.no_hive)
    run_id = arguments.run_id or new_run_id()
    try:
        arguments.command(spark, arguments, run_id)
    except LoadstoneError as error:
        print(f"run {run_id} failed: {error}", file=sys.stderr)
        return 1
    print(run_id)
    return 0


def _run(spark: SparkSession, arguments: argparse.Namespace, run_id: str) -> None:
    run_job_file(
        spark,
        arguments.job,
        *arguments.parameters,
        parameter_files=arguments.parameter_file,
        run_id=run_id,
        restart_folder=arguments.restart_folder,
    )


def _stage(spark: SparkSession, arguments: argparse.Namespace, run_id: str) -> None:
    stage_load_date(
        spark,
        arguments.job,
        arguments.manifest,
        arguments.load_date,
        arguments.database,
        arguments.data_folder,
        arguments.schema_folder,
        delimiter=arguments.delimiter,
        first_line=arguments.first_line,
        last_line=arguments.last_line,
        run_id=run_id,
    )


def _parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    parser_builders = {"run": _build_run_parser, "stage": _build_stage_parser}
    parser = argparse.ArgumentParser(
        prog="loadstone", description="Batch loads on Spark."
    )
    parser.add_argument(
        "command", choices=parser_builders, help="run a job file, or stage a load date"
    )
    parser.add_argument("arguments", nargs=argparse.REMAINDER)
    top_level_args = parser.parse_args(argv)
    # Unlike a subparser, this accepts positional arguments and options in any order.
    return parser_builders[top_level_args.command]().parse_intermixed_args(
        top_level_args.arguments
    )


def _build_command_parser(name: str, description: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=f"loadstone {name}", description=description)
    parser.add_argument("--run-id", help="id to stamp on the rows (default: a new one)")
    parser.add_argument(
        "--no-hive", action="store_true", help="do not connect to a Hive metastore"
    )
    return parser


def _build_run_parser() -> argparse.ArgumentParser:
    parser = _build_command_parser("run", "Run a job file.")
    parser.set_defaults(command=_run)
    parser.add_argument("job", metavar="job_file")
    parser.add_argument("parameters", nargs="*", metavar="NAME=VALUE")
    parser.add_argument(
        "--parameter-file",
        action="append",
        default=[],
        help="JSON object of parameters; later files override earlier ones, and NAME=VALUE overrides all",
    )
    parser.add_argument(
        "--restart-folder",
        help="keep the run's progress here, so that it can be completed later",
    )
    return parser


def _build_stage_parser() -> argparse.ArgumentParser:
    parser = _build_command_parser("stage", "Stage one load date from a manifest.")
    parser.set_defaults(command=_stage)
    parser.add_argument("job", metavar="job_name")
    parser.add_argument(
        "manifest", help="file with lines of id, table, file pattern and schema file"
    )
    parser.add_argument(
        "load_date", help="name of the folder in data_folder, as yyyy-MM-dd"
    )
    parser.add_argument("database")
    parser.add_argument("data_folder")
    parser.add_argument("schema_folder")
    parser.add_argument(
        "--delimiter", default="|", help="separator of the manifest's fields"
    )
    parser.add_argument("--first-line", type=int, default=1)
    parser.add_argument("--last-line", type=int)
    return parser
