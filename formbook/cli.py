"""Command-line interface: ``python -m formbook <command> ...`` runs any job, stream or named query.

A command is a library function whose first parameter is the Spark session. Its CLI arguments are
generated from the remaining parameters, so the two stay in sync.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from formbook.jobs import daily, ingest, models, updates, workflow
from formbook.jobs import features as feature_jobs
from formbook.periods import YearRange
from formbook.plans import betting, extracts, features, ratings, reports, steps
from formbook.session import build_session
from formbook.streaming import corrections, ledger, odds, predictions, results

_JOBS = (workflow, ingest, feature_jobs, updates, daily, models)
_STREAMS = (results, corrections, odds, predictions, ledger)
_QUERIES = (extracts, features, reports, betting, ratings, steps)

# Maps a parameter's type annotation to the function that parses its CLI value.
_ARGUMENT_PARSERS = {
    str: str,
    str | None: str,
    ingest.Origin: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    YearRange: YearRange.parse,
}


def get_commands() -> dict[str, Callable[..., DataFrame]]:
    """Return all command functions, keyed by command name."""
    return {
        name.replace("_", "-"): function
        for module in (*_JOBS, *_STREAMS, *_QUERIES)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    def parse_value(text: str) -> object:
        try:
            return _ARGUMENT_PARSERS[parameter.annotation](text)
        except ValueError as error:
            raise argparse.ArgumentTypeError(str(error)) from error

    option = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    if parameter.annotation is bool:
        parser.add_argument(option, action="store_true")
    elif default is parameter.empty:
        parser.add_argument(parameter.name, type=parse_value)
    elif parameter.annotation in _ARGUMENT_PARSERS:
        help_text = None if default is None else f"default: {default}"
        parser.add_argument(option, type=parse_value, default=default, help=help_text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="formbook", description="Horse-racing analysis on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, function in get_commands().items():
        description = inspect.getdoc(function)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--save-to", help="write the result to this new folder as Parquet"
        )
        subparser.set_defaults(function=function)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and save its result or show the first rows."""
    arguments = vars(_build_parser().parse_args(argv))
    function = arguments.pop("function")
    save_to = arguments.pop("save_to")
    result = function(build_session(), **arguments)
    if save_to:
        result.write.parquet(save_to)
    else:
        result.show(truncate=40)
