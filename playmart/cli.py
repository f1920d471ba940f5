"""Command-line interface: run ``python -m playmart COMMAND ...`` or use ``spark-submit``.

Each command's arguments are derived from its function signature, and its help from its docstring.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import get_type_hints

from pyspark.sql import DataFrame

from playmart.commands import COMMANDS, STREAMS
from playmart.quality.star_checks import ValidationResult
from playmart.registry import all_queries
from playmart.session import build_session

MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    return run_command(_build_parser(), argv)


def run_command(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> int:
    """Run a command and return its exit code: 1 if it reports a failed validation, otherwise 0."""
    args = vars(parser.parse_args(argv))
    run = args.pop("run")
    output_path = args.pop("output", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("playmart").setLevel(logging.INFO)

    result = run(build_session(), **args)
    if output_path:
        result.write.parquet(output_path)
    elif isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=60)
    return 1 if isinstance(result, ValidationResult) and not result.passed else 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="playmart",
        description="Load, check and query a song-play warehouse.",
        epilog="A warehouse is a folder, or db:<database> for a database of Spark's catalog.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        add_command(subparsers, name, command, inspect.getdoc(command))

    stream_parser = subparsers.add_parser(
        "stream", help="Work off an inbox, or watch it with --interval."
    )
    stream_subparsers = stream_parser.add_subparsers(required=True, metavar="JOB")
    for name, stream in STREAMS.items():
        add_command(stream_subparsers, name, stream.run, inspect.getdoc(stream.start))

    query_parser = subparsers.add_parser(
        "query", help="Show the result of a query, or write it."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, query in sorted(all_queries().items()):
        add_command(query_subparsers, name, query, inspect.getdoc(query))
    return parser


def add_command(subparsers, name: str, run: Callable, description: str) -> None:
    """Register a subcommand from the signature of ``run``; parameters with defaults are options."""
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(run=run)
    type_hints = get_type_hints(run)
    _session, *parameters = inspect.signature(run).parameters.values()
    for parameter in parameters:
        arg_type = (
            type_hints[parameter.name]
            if type_hints[parameter.name] in (int, float)
            else str
        )
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, type=arg_type)
        else:
            option = "--" + parameter.name.replace("_", "-")
            parser.add_argument(
                option,
                type=arg_type,
                default=parameter.default,
                help="default: %(default)s",
            )
    if type_hints["return"] is DataFrame:
        parser.add_argument(
            "--output", help="new folder for the whole result, as Parquet"
        )
