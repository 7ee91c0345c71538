"""Command-line interface: one subcommand per job, with the job's keyword-only parameters as options."""

import argparse
import inspect
import logging
import os
import re
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal, InvalidOperation
from typing import Any, get_args

from closebook.catalog import Job, jobs, get_job_options
from closebook.functions.pricing import PromoWindow
from closebook.reports.export import ReportChoice
from closebook.session import build_session
from closebook.sources import FrameSource, JdbcSettings, JdbcSource, ParquetSource
from closebook.sources.jdbc import ENVIRONMENT
from closebook.sources.schemas import BUSINESS_UNITS, DIVISION_RULES

RULE_TABLES = (DIVISION_RULES, BUSINESS_UNITS)
DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def day(text: str) -> date:
    return date.fromisoformat(text)


def moment(text: str) -> datetime:
    return datetime.fromisoformat(text)


def duration(text: str) -> timedelta:
    match = re.fullmatch(r"([0-9]+)([smhd])", text)
    if not match:
        raise ValueError(text)
    return timedelta(**{DURATION_UNITS[match[2]]: int(match[1])})


def amount(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation as error:
        raise ValueError(text) from error


def window(text: str) -> PromoWindow:
    start, _, end = text.partition("..")
    return PromoWindow.between(start, end)


# Parameter type -> keyword arguments for argparse's add_argument.
OPTION_FORMATS: dict[type, dict[str, Any]] = {
    bool: {"action": "store_true"},
    int: {"type": int, "metavar": "N"},
    float: {"type": float, "metavar": "SHARE"},
    str: {"metavar": "FOLDER"},
    date: {"type": day, "metavar": "YYYY-MM-DD"},
    datetime: {"type": moment, "metavar": "YYYY-MM-DDTHH:MM"},
    timedelta: {"type": duration, "metavar": "N{s,m,h,d}"},
    Decimal: {"type": amount, "metavar": "AMOUNT"},
    PromoWindow: {"type": window, "metavar": "START..END"},
    ReportChoice: {"type": ReportChoice, "choices": list(ReportChoice)},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="closebook", description="Month-end finance jobs on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        _add_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(job=job)
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--source", metavar="FOLDER", help="read <table>.parquet from this folder"
    )
    source_group.add_argument(
        "--database",
        action="store_true",
        help=f"connect by {', '.join(ENVIRONMENT.values())}",
    )
    parser.add_argument(
        "--connections",
        type=int,
        default=8,
        metavar="N",
        help="database connections; default: 8",
    )
    parser.add_argument(
        "--rules",
        metavar="FOLDER",
        help=f"read {' and '.join(RULE_TABLES)} from this folder instead",
    )
    parser.add_argument(
        "--result",
        metavar="FOLDER",
        help="a new folder for the result; default: print a preview",
    )
    for option in get_job_options(job):
        option_type = (get_args(option.annotation) or [option.annotation])[0]
        parser.add_argument(
            f"--{option.name.replace('_', '-')}",
            **OPTION_FORMATS[option_type],
            **_get_default_kwargs(option),
        )


def _get_default_kwargs(option: inspect.Parameter) -> dict[str, Any]:
    """Return the argparse keyword arguments that set an option's default or make it required.

    Scheduled runs report on the previous month and need a persistent output location, so ``as_of`` defaults to today
    and ``output`` is required.
    """
    if option.name == "as_of":
        return {"default": date.today(), "help": "default: today"}
    if option.name == "output":
        return {
            "required": True,
            "help": "where the job keeps what it writes, from run to run",
        }
    return {"default": option.default, "help": "default: %(default)s"}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Options and database settings are validated before Spark starts."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        jdbc_settings = (
            JdbcSettings.from_environment(os.environ, args.connections)
            if args.database
            else None
        )
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("closebook").setLevel(logging.INFO)

    spark = build_session()
    source = (
        JdbcSource(spark, jdbc_settings)
        if jdbc_settings
        else ParquetSource(spark, args.source)
    )
    if args.rules:
        rules_source = ParquetSource(spark, args.rules)
        source = FrameSource(
            spark,
            {name: rules_source.table(name) for name in RULE_TABLES},
            fallback=source,
        )
    options = {
        option.name: getattr(args, option.name) for option in get_job_options(args.job)
    }
    result_df = args.job(spark, source, **options)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(truncate=60)
