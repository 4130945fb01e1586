"""Run a payment-terms job or report over a folder of extracts and a warehouse.

Each command maps to a library function. Input parameters, such as ``ledger`` or ``lines``, are
loaded from those two locations. All other parameters are exposed as command-line options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from duebook.commands import JOBS, LEDGER_SPANS, REPORTS
from duebook.periods import Period
from duebook.plans.inputs import StoredInputs
from duebook.plans.rebuild import report_table_name
from duebook.session import build_session
from duebook.sources.extracts import FORMAT_OPTIONS, Extracts
from duebook.sources.warehouse import Warehouse

_INPUT_NAMES = {*dir(StoredInputs), *(field.name for field in fields(StoredInputs))}
_ARGUMENT_OPTIONS_BY_TYPE = {
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime: {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DDTHH:MM:SS"},
    Period: {"type": Period.parse, "metavar": "BEGIN..END"},
    bool: {"action": "store_true"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("duebook").setLevel(logging.INFO)
    run(SparkSession.getActiveSession() or build_session(), args)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand for each job and report."""
    parser = argparse.ArgumentParser(
        prog="duebook", description=__doc__.splitlines()[0]
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for func in (*JOBS, *REPORTS):
        description = inspect.getdoc(func).replace("``", "")
        subparser = subparsers.add_parser(
            _to_kebab_case(func.__name__),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(function=func)
        _add_common_options(subparser)
        _add_command_options(subparser, func)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command, then publish, export or display its result."""
    func = args.function
    warehouse = Warehouse(spark, args.warehouse)
    extracts = Extracts(spark, args.source, args.source_format)
    ledger_period = (
        LEDGER_SPANS[func](args.period) if func in LEDGER_SPANS else Period()
    )
    inputs = StoredInputs(extracts, warehouse, ledger_period)
    param_names = inspect.signature(func).parameters
    result = func(
        **{n: getattr(inputs if n in _INPUT_NAMES else args, n) for n in param_names}
    )

    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and args.export:
        options = FORMAT_OPTIONS[args.export_format]
        result.write.format(args.export_format).options(**options).save(args.export)
    elif func in REPORTS:
        warehouse.publish(report_table_name(func.__name__), result)
        warehouse.read_in_order(report_table_name(func.__name__)).show(truncate=False)
    elif isinstance(result, DataFrame):
        result.show(truncate=False)
    elif result:
        print(*result, sep="\n")


def _add_common_options(parser: argparse.ArgumentParser) -> None:
    format_kwargs = {"choices": list(FORMAT_OPTIONS), "default": "parquet"}
    parser.add_argument("--source", required=True, help="folder of the extracts")
    parser.add_argument("--source-format", **format_kwargs)
    parser.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    parser.add_argument(
        "--export", help="write the result to this new folder as plain files"
    )
    parser.add_argument("--export-format", **format_kwargs)


def _add_command_options(parser: argparse.ArgumentParser, func: Callable) -> None:
    hints = get_type_hints(func)
    for name, parameter in inspect.signature(func).parameters.items():
        if name in _INPUT_NAMES:
            continue
        value_type = next(iter(get_args(hints[name])), hints[name])
        option_kwargs = dict(
            _ARGUMENT_OPTIONS_BY_TYPE.get(value_type, {"type": value_type})
        )
        if get_origin(hints[name]) is Sequence:
            option_kwargs["nargs"] = "+"
        if parameter.default is parameter.empty:
            option_kwargs["required"] = True
        else:
            option_kwargs |= {
                "default": parameter.default,
                "help": "default: %(default)s",
            }
        parser.add_argument(f"--{_to_kebab_case(name)}", **option_kwargs)


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
