"""Command-line interface. Each job is a subcommand that exposes its simple keyword-only parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from wharfline.plans.registry import all_jobs
from wharfline.session import build_session
from wharfline.sources.files import FORMATS, LOSSLESS_OPTIONS, write_files
from wharfline.sources.tables import SOURCE_FORMATS, Source
from wharfline.sql import TableState, run_sql
from wharfline.versioned.commands import COMMANDS
from wharfline.versioned.table import VersionedTable
from wharfline.workspace import Workspace


def instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def name_and_value(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def name_and_point(text: str) -> tuple[str, int | datetime]:
    name, as_of = name_and_value(text)
    return name, int(as_of) if as_of.isdigit() else instant(as_of)


_OPTION_PARSERS: dict[type, Callable[[str], Any]] = {
    str: str,
    int: int,
    date: date.fromisoformat,
    datetime: instant,
}
_KEY_VALUE_ARG_OPTIONS = {"type": name_and_value, "action": "append", "default": []}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "wharfline", description="Run a data job, SQL text or a table command on Spark."
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )

    sql_parser = _add_command(subparsers, "sql", run_sql, _run_sql)
    _add_source_arguments(sql_parser)
    sql_parser.add_argument("statements", nargs="+", metavar="STATEMENT")
    sql_parser.add_argument(
        "--versioned",
        metavar="NAME=PATH",
        help="a versioned table to query",
        **_KEY_VALUE_ARG_OPTIONS,
    )
    sql_parser.add_argument(
        "--parameter",
        metavar="NAME=VALUE",
        help="the text for the marker :NAME",
        **_KEY_VALUE_ARG_OPTIONS,
    )

    table_parser = subparsers.add_parser(
        "table", help="Inspect, change or look after a versioned table."
    )
    actions = table_parser.add_subparsers(
        title="actions", metavar="ACTION", required=True
    )
    for action in COMMANDS:
        _add_command(actions, action.__name__, action, _run_on_table).add_argument(
            "path", help="the table's folder"
        )

    for name, job in all_jobs().items():
        job_parser = _add_command(subparsers, name, job, _run_job)
        _add_source_arguments(job_parser)
        if "workspace" in inspect.signature(job).parameters:
            job_parser.add_argument(
                "--root",
                help="folder for what the job stores (default: a new scratch folder)",
            )
            job_parser.add_argument(
                "--namespace",
                default="wharfline",
                help="database for the tables under --root",
            )
    return parser


def run(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run the command selected by the parsed arguments, then write or show its result."""
    result_df = arguments.runner(spark, arguments)
    if arguments.output:
        file_format = arguments.output_format
        write_files(
            result_df,
            arguments.output,
            file_format,
            "error",
            **LOSSLESS_OPTIONS.get(file_format, {}),
        )
    else:
        result_df.show(truncate=False)
    return result_df


def main(argv: Sequence[str] | None = None) -> None:
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wharfline").setLevel(logging.INFO)
    with build_session(arguments.function.__name__) as spark:
        run(spark, arguments)


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    options = _extract_options(arguments)
    if getattr(arguments, "root", None):
        options["workspace"] = Workspace(spark, arguments.root, arguments.namespace)
    return arguments.function(
        spark, _build_source(arguments, dict(arguments.table_at)), **options
    )


def _run_sql(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    as_of_by_table = dict(arguments.table_at)
    snapshots = {
        name: TableState(path, as_of_by_table.pop(name, None))
        for name, path in arguments.versioned
    }
    source = _build_source(arguments, as_of_by_table)
    return run_sql(
        spark,
        source,
        *arguments.statements,
        versioned=snapshots,
        parameters=dict(arguments.parameter),
    )


def _run_on_table(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return arguments.function(
        VersionedTable(spark, arguments.path), **_extract_options(arguments)
    )


def _build_source(
    arguments: argparse.Namespace, as_of_by_table: dict[str, int | datetime]
) -> Source:
    return Source(
        arguments.source,
        arguments.source_format,
        dict(arguments.table_format),
        as_of_by_table,
    )


def _extract_options(arguments: argparse.Namespace) -> dict[str, Any]:
    names = (
        parameter.name for parameter in _get_keyword_parameters(arguments.function)
    )
    return {name: getattr(arguments, name) for name in names if name in arguments}


def _get_keyword_parameters(
    function: Callable[..., DataFrame],
) -> list[inspect.Parameter]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_command(
    subparsers: Any,
    name: str,
    function: Callable[..., DataFrame],
    runner: Callable[..., DataFrame],
) -> argparse.ArgumentParser:
    description = inspect.getdoc(function)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(function=function, runner=runner)
    parser.add_argument(
        "--output",
        help="new folder for the result; without it the first rows are shown",
    )
    parser.add_argument("--output-format", default="parquet", choices=FORMATS)
    for parameter in _get_keyword_parameters(function):
        _add_option(parser, parameter)
    return parser


def _add_source_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--source",
        required=True,
        help="folder or database that holds the source tables",
    )
    parser.add_argument("--source-format", default="parquet", choices=SOURCE_FORMATS)
    parser.add_argument(
        "--table-format",
        metavar="TABLE=FORMAT",
        help="a table in another format",
        **_KEY_VALUE_ARG_OPTIONS,
    )
    as_of_options = _KEY_VALUE_ARG_OPTIONS | {
        "type": name_and_point,
        "help": "read a versioned table at a version or a moment",
    }
    parser.add_argument("--table-at", metavar="TABLE=WHEN", **as_of_options)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option based on the parameter's type annotation. Complex types can only be set from Python."""
    flag, arg_type = f"--{parameter.name.replace('_', '-')}", parameter.annotation
    if isinstance(arg_type, UnionType):
        arg_type = [member for member in get_args(arg_type) if member is not NoneType][
            -1
        ]
    nargs, arg_type = (
        ("+", get_args(arg_type)[0])
        if get_origin(arg_type) is Sequence
        else (None, arg_type)
    )
    is_required = parameter.default is parameter.empty
    arg_options = (
        {"required": True}
        if is_required
        else {"default": parameter.default, "help": "default: %(default)s"}
    )
    if arg_type is bool:
        parser.add_argument(flag, action=argparse.BooleanOptionalAction, **arg_options)
    elif arg_type in _OPTION_PARSERS:
        parser.add_argument(
            flag, type=_OPTION_PARSERS[arg_type], nargs=nargs, **arg_options
        )
