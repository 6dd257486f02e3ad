"""Intrusion detection on network flows. Settings come from FLOWWARDEN_* environment variables; see the README."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.sql import DataFrame

from flowwarden import __version__, commands
from flowwarden.model.training import NoTrainingRowsError
from flowwarden.operators.normalize import MissingColumnError
from flowwarden.plans.catalog import JOBS
from flowwarden.session import build_session
from flowwarden.settings import ConfigurationError, Settings

COMMANDS = (
    commands.retain,
    commands.pending,
    commands.convert_all,
    commands.convert_latest,
    commands.convert_new,
    commands.audit,
    commands.infer_schema,
    commands.write_schema,
    commands.train,
    commands.detect,
    commands.alerts,
)
_USER_ERRORS = (
    ConfigurationError,
    FileExistsError,
    FileNotFoundError,
    MissingColumnError,
    NoTrainingRowsError,
)
_INTERRUPTED = 130


def _add_subcommand(subparsers, name: str, function: Callable[..., DataFrame]) -> None:
    """Register a function as a subcommand, deriving help text from its docstring and arguments from its signature."""
    description = inspect.getdoc(function)
    parser = subparsers.add_parser(
        name, help=description.partition("\n")[0], description=description
    )
    parser.set_defaults(function=function)
    for parameter in inspect.signature(function).parameters.values():
        if parameter.name in ("spark", "settings"):
            continue
        option = "--" + parameter.name.replace("_", "-")
        arg_type, *_ = get_args(parameter.annotation) or (parameter.annotation,)
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, type=arg_type)
        elif arg_type is bool:
            parser.add_argument(option, action="store_true")
        else:
            parser.add_argument(
                option,
                type=arg_type,
                default=parameter.default,
                help="default: %(default)s",
            )
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the whole result as a new Parquet table"
    )
    parser.add_argument(
        "--rows", type=int, default=100, help="rows to print (default: %(default)s)"
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands and jobs."""
    parser = argparse.ArgumentParser(prog="flowwarden", description=__doc__)
    parser.add_argument("--version", action="version", version=__version__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        _add_subcommand(subparsers, command.__name__.replace("_", "-"), command)
    run_parser = subparsers.add_parser(
        "run",
        help="Run a job over a folder of Parquet tables; run --help lists the jobs.",
    )
    job_subparsers = run_parser.add_subparsers(required=True, metavar="JOB")
    for name, job in JOBS.items():
        _add_subcommand(job_subparsers, name, job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print or save its result, and return the exit status."""
    arguments = vars(build_parser().parse_args(argv))
    function, output_dir, num_rows = (
        arguments.pop(name) for name in ("function", "save", "rows")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("flowwarden").setLevel(logging.INFO)
    try:
        settings = Settings.from_env()
        if "settings" in inspect.signature(function).parameters:
            arguments["settings"] = settings
        result = function(
            build_session(f"flowwarden {function.__name__}", settings.log_level),
            **arguments,
        )
        if output_dir:
            result.write.parquet(output_dir)
        else:
            result.show(num_rows, truncate=60)
    except _USER_ERRORS as error:
        print(f"flowwarden: {error}", file=sys.stderr)
        return 1
    except KeyboardInterrupt:
        return _INTERRUPTED
    return 0
