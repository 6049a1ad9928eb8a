"""Command-line interface with one subcommand per query or job, and its parameters as options."""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from types import NoneType, UnionType
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession

from tallyweir import catalog
from tallyweir.functions import clock
from tallyweir.plans.numbers.groups import REDUCERS
from tallyweir.session import build_session
from tallyweir.sources.feeds import Feed, close_feed, send_heartbeat
from tallyweir.sources.layouts import LAYOUTS
from tallyweir.streaming.console import start_printing
from tallyweir.streaming.runs import run_with_retries

_DURATION_UNITS = {
    "ms": clock.MILLISECOND,
    "s": clock.SECOND,
    "m": clock.MINUTE,
    "h": clock.HOUR,
}


def duration(text: str) -> timedelta:
    """Parse a duration such as `500ms`, `2s`, `5m` or `1h`."""
    match = re.fullmatch(rf"([0-9]+)({'|'.join(_DURATION_UNITS)})", text)
    if not match:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a duration like 500ms, 2s, 5m or 1h"
        )
    return int(match[1]) * _DURATION_UNITS[match[2]]


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a setting like spark.master=local[4]"
        )
    return key, value


def _lookup_choice(choices: dict[str, Any], name: str) -> Any:
    if name not in choices:
        raise argparse.ArgumentTypeError(f"{name!r} is not one of {', '.join(choices)}")
    return choices[name]


# Option parsers, looked up by parameter name and then by type. A DataFrame is passed as the path
# of a Parquet table, and a feed with multiple locations as a comma-separated list.
_ARG_PARSERS: dict[Any, Callable[[str], Any]] = {
    "layout": lambda text: _lookup_choice(LAYOUTS, text),
    "reducers": lambda text: {
        name: _lookup_choice(REDUCERS, name) for name in text.split(",")
    },
    str: str,
    bool: lambda text: _lookup_choice({"yes": True, "no": False}, text),
    int: int,
    float: float,
    timedelta: duration,
    datetime: datetime.fromisoformat,
    DataFrame: str,
    Feed: lambda text: text.split(","),
}


def _unwrap_optional_type(parameter: inspect.Parameter) -> Any:
    """Return the parameter's type without `| None`."""
    members = (
        get_args(parameter.annotation)
        if isinstance(parameter.annotation, UnionType)
        else ()
    )
    if NoneType in members:
        return next(member for member in members if member is not NoneType)
    return parameter.annotation


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(function).parameters.values())[1:]


def _add_options(command: argparse.ArgumentParser, function: Callable) -> None:
    for param in _get_cli_parameters(function):
        converter = _ARG_PARSERS.get(param.name) or _ARG_PARSERS.get(
            _unwrap_optional_type(param)
        )
        required = param.default is param.empty
        if converter is not None:
            command.add_argument(
                f"--{param.name.replace('_', '-')}",
                type=converter,
                required=required,
                default=argparse.SUPPRESS,
                help=None if required else f"default: {param.default}",
            )


def _run_query(
    spark: SparkSession, query: Callable, data_dir: str, output: str | None
) -> None:
    result = query(spark, data_dir)
    if output is None:
        result.show(truncate=60)
    else:
        result.write.parquet(output)


def _run_job(spark: SparkSession, job: Callable, **options: Any) -> None:
    for parameter in _get_cli_parameters(job):
        if parameter.name in options and _unwrap_optional_type(parameter) is DataFrame:
            options[parameter.name] = spark.read.parquet(options[parameter.name])
    if job.__name__.startswith("start_"):
        run_with_retries(lambda: job(spark, **options))
    else:
        job(spark, **options)


def build_parser() -> argparse.ArgumentParser:
    """Return the parser for all commands."""
    parser = argparse.ArgumentParser(prog="tallyweir", description=__doc__)
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, as key=value",
    )
    subparsers = parser.add_subparsers(metavar="command", required=True)
    jobs = [
        *catalog.discover_jobs().values(),
        send_heartbeat,
        close_feed,
        start_printing,
    ]
    for run, functions in {
        _run_query: catalog.discover_queries().values(),
        _run_job: jobs,
    }.items():
        for function in functions:
            docstring = inspect.getdoc(function)
            summary = docstring.splitlines()[0].replace("%", "%%")
            command = subparsers.add_parser(
                function.__name__, help=summary, description=docstring
            )
            command.set_defaults(command=(run, function))
            _add_options(command, function)
            if run is _run_query:
                command.add_argument(
                    "--output", help="new Parquet folder; default: show some rows"
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    run, function = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyweir").setLevel(logging.INFO)
    name = f"tallyweir {function.__name__}"
    spark_conf = dict(options.pop("conf"))
    run(
        SparkSession.getActiveSession() or build_session(name, spark_conf),
        function,
        **options,
    )
