"""Command-line interface: ``python -m ledgerloom QUERY --source FOLDER``, plus query-specific options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from ledgerloom.catalog import queries
from ledgerloom.period import HISTORY_START_DATE, Period
from ledgerloom.plans.commands import (
    change_feed_load,
    check_stored_models,
    expired_folders,
)
from ledgerloom.session import create_session_builder
from ledgerloom.storage.tables import TableNotFound
from ledgerloom.storage.warehouse import MODELS

_DATE_ARG_KWARGS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

# Keyword arguments for ``add_argument``, keyed by query parameter name.
OPTIONS = {
    "source": {"required": True, "help": "folder of the raw tables"},
    "output": {
        "help": "folder to store tables in (default: a new one under spark.checkpoint.dir)"
    },
    "warehouse": {
        "required": True,
        "help": "folder that a load has stored its tables in",
    },
    "pieces": {"help": "folder of CSV pieces (default: the source's table of lines)"},
    "run_id": {"help": "name of this run; give a stopped run's name to resume it"},
    "model": {"choices": MODELS, "help": "the model to work on"},
    "discover_statuses": {
        "action": "store_true",
        "help": "give every status found in the invoices its columns",
    },
    "dag_id": {"help": "name of the workflow, for the alert"},
    "log_url": {"help": "address of the run's log, for the alert"},
    "by_month": {
        "action": "store_true",
        "help": "store the fact in one subfolder per month",
    },
    "as_of": {**_DATE_ARG_KWARGS, "help": "report date (default: today)"},
    "since": {**_DATE_ARG_KWARGS, "help": "first day to report on"},
    "organization_id": {
        "type": int,
        "help": "the organization (default: the one with most invoices)",
    },
    "days_to_reload": {"type": int, "help": "how many recent days to recompute"},
    "keep_days": {
        "type": int,
        "help": "how many days a replaced folder stays off the list",
    },
    "max_bytes": {"type": int, "help": "size limit of a piece, besides its header"},
    "columns": {"nargs": "+", "help": "the columns whose combination should be unique"},
    "size": {"type": int, "help": "rows to draw per status"},
    "draws": {"type": int, "help": "how many fresh draws of the dates to try"},
    "seed": {"type": int, "help": "seed of the random draw"},
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    query = options.pop("query")
    save_path = options.pop("save", None)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ledgerloom").setLevel(logging.INFO)
    try:
        if period_kwargs := {
            name: options.pop(name)
            for name in ("first_day", "last_day")
            if name in options
        }:
            options["period"] = Period(**period_kwargs)
        result = query(create_session_builder().getOrCreate(), **options)
        if save_path:
            result.write.parquet(save_path)
        else:
            result.show(truncate=60)
    except (ValueError, TableNotFound, AnalysisException) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgerloom", description="Daily financial positions from raw invoices."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in (
        *queries().values(),
        check_stored_models,
        change_feed_load,
        expired_folders,
    ):
        name = query.__name__
        docstring = inspect.getdoc(query)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=docstring,
            argument_default=argparse.SUPPRESS,
        )
        _add_options(subparser, query)
    return parser


def _add_options(
    subparser: argparse.ArgumentParser, query: Callable[..., DataFrame]
) -> None:
    subparser.set_defaults(query=query)
    _, *parameters = inspect.signature(query).parameters
    for parameter in parameters:
        if parameter == "period":
            subparser.add_argument(
                "--first-day",
                **_DATE_ARG_KWARGS,
                help=f"first day (default: {HISTORY_START_DATE})",
            )
            subparser.add_argument(
                "--last-day", **_DATE_ARG_KWARGS, help="last day (default: today)"
            )
        else:
            subparser.add_argument(
                f"--{parameter.replace('_', '-')}", **OPTIONS[parameter]
            )
    subparser.add_argument(
        "--save",
        help="new folder to write the result to (default: show its first rows)",
    )
