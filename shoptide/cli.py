"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from shoptide.jobs import (
    ads,
    feeds,
    logins,
    marketing,
    orders,
    payments,
    rankings,
    reports,
    traffic,
)
from shoptide.queries.catalog import QUERIES, collect_public_functions
from shoptide.session import build_session
from shoptide.sources.feeds import TEXT_FEEDS
from shoptide.sources.outputs import Outputs
from shoptide.streaming.job import Run

OPTION_CHOICES = {"feed": list(TEXT_FEEDS), "name": list(QUERIES)}


def query(
    spark: SparkSession,
    name: str,
    folder: str,
    output: str | None = None,
    rows: int = 20,
) -> None:
    """Run a named query on a folder of stored feeds and print the result or write it as a table."""
    result = QUERIES[name](spark, folder)
    if output:
        Outputs(spark, output).table(name).replace(result)
    else:
        result.show(rows, truncate=False)


def show(spark: SparkSession, output: str, table: str, rows: int = 20) -> None:
    """Print the first rows of a table in a job's output folder."""
    Outputs(spark, output).read(table).show(rows, truncate=False)


COMMANDS = {
    **collect_public_functions(
        feeds, rankings, traffic, marketing, ads, logins, orders, payments, reports
    ),
    "query": query,
    "show": show,
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser whose subcommands and options mirror the functions in ``COMMANDS``."""
    parser = argparse.ArgumentParser(prog="shoptide", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, function in COMMANDS.items():
        description = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(
            name.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
            epilog=_format_query_list() if function is query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(function=function)
        _add_options(subparser, function)
        if "run" in inspect.signature(function).parameters:
            _add_options(
                subparser.add_argument_group("streaming", inspect.getdoc(Run)), Run
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    function = options.pop("function")
    if "run" in inspect.signature(function).parameters:
        options["run"] = Run(
            **{f.name: options.pop(f.name) for f in dataclasses.fields(Run)}
        )
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        function(build_session(), **options)
    except feeds.MalformedFeedError as error:
        raise SystemExit(f"Malformed input. {error}") from error


def _format_query_list() -> str:
    entries = (
        f"  {name}\n      {inspect.getdoc(function)}"
        for name, function in QUERIES.items()
    )
    return "\n".join(["queries:", *entries]).replace("``", "")


def _add_options(parser, function: Callable) -> None:
    for name, parameter in inspect.signature(function).parameters.items():
        if name in ("spark", "run"):
            continue
        flag = "--" + name.replace("_", "-")
        option_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[
            0
        ]
        if option_type is bool:
            parser.add_argument(flag, action="store_true")
            continue
        required = parameter.default is parameter.empty
        parser.add_argument(
            flag,
            type=date.fromisoformat if option_type is date else option_type,
            nargs="+" if typing.get_origin(parameter.annotation) is Sequence else None,
            choices=OPTION_CHOICES.get(name),
            metavar="QUERY" if name == "name" else None,
            required=required,
            default=None if required else parameter.default,
            help=None if required or not parameter.default else "default: %(default)s",
        )
