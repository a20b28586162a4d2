"""Run any job from the command line. CLI arguments are generated from the job's function signature."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from tunekin.plans import (
    audits,
    evaluation,
    feed,
    graphs,
    learning,
    lists,
    loading,
    similarity,
    statistics,
    streams,
)
from tunekin.session import build_session
from tunekin.sources.stored import publish

_JOB_MODULES = (
    loading,
    lists,
    similarity,
    evaluation,
    audits,
    statistics,
    feed,
    streams,
    graphs,
    learning,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tunekin", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="PATH", help="store the whole result as a table"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=50,
            metavar="ROWS",
            help="rows to print (default: 50)",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    args = vars(build_parser(modules).parse_args(argv))
    job, save_path, num_rows = (args.pop(name) for name in ("job", "save", "show"))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tunekin").setLevel(logging.INFO)
    result = job(build_session(), **args)
    (publish(result, save_path) if save_path else result).show(num_rows, truncate=80)


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    if default is parameter.empty:
        parser.add_argument(parameter.name)
    elif default is None:
        parser.add_argument(flag)
    elif isinstance(default, tuple):
        parser.add_argument(
            flag,
            type=type(default[0]),
            nargs="+",
            default=default,
            help="default: %(default)s",
        )
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help="default: %(default)s"
        )
