"""Run warehouse jobs from the command line. A job's keyword arguments are exposed as options."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path
from types import NoneType, UnionType
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession

from martkit.errors import LoadError
from martkit.jobs import Job, get_all_jobs
from martkit.jobs.incremental.daily import ENVIRONMENTS, daily_postings, load_days
from martkit.jobs.modelling.facts import register_bandings
from martkit.session import build_session
from martkit.sources.tables import TableStore
from martkit.sources.warehouse import register_tables

logger = logging.getLogger(__name__)


def _read_secret_file(path: str) -> bytes:
    """Read a secret from a file so that it does not appear in the process list."""
    try:
        return Path(path).read_bytes()
    except OSError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


_OPTION_TYPES: dict[Any, dict[str, Any]] = {
    bool: {"action": "store_true"},
    bytes: {"type": _read_secret_file, "metavar": "FILE"},
    date: {"type": date.fromisoformat, "metavar": "DATE"},
    datetime: {"type": datetime.fromisoformat, "metavar": "TIME"},
    Sequence[datetime]: {
        "type": datetime.fromisoformat,
        "metavar": "TIME",
        "nargs": "+",
    },
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[str]: {"nargs": "+"},
}


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    option_type = parameter.annotation
    if isinstance(option_type, UnionType):
        (option_type,) = set(get_args(option_type)) - {NoneType}
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        default=parameter.default,
        help="default: %(default)s",
        **_OPTION_TYPES.get(option_type, {"type": option_type}),
    )


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument("data_dir", help="folder that holds the input tables")
    for parameter in inspect.signature(job).parameters.values():
        if parameter.name == "out_dir":
            parser.add_argument(
                "--out-dir", help="folder for the job's tables (default: scratch)"
            )
        elif parameter.kind is parameter.KEYWORD_ONLY:
            _add_option(parser, parameter)
    parser.set_defaults(run=job)


def _load_days(
    spark: SparkSession,
    source: str,
    out_dir: str,
    *,
    day: date,
    until: date | None,
    env: str,
    name: str | None,
) -> DataFrame:
    """Load postings for one logical date or a date range."""
    target = daily_postings(TableStore(spark, out_dir), env, name)
    return load_days(spark, source, target, day, until or day)


def _add_load_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("source", help="Parquet path of the feed")
    parser.add_argument(
        "--out-dir", required=True, help="folder of the environments' tables"
    )
    parser.add_argument("--date", dest="day", required=True, **_OPTION_TYPES[date])
    parser.add_argument(
        "--until", help="last day of a range to catch up", **_OPTION_TYPES[date]
    )
    parser.add_argument("--env", required=True, choices=ENVIRONMENTS)
    parser.add_argument("--name", help="name of the table in Spark's catalog")
    parser.set_defaults(run=_load_days)


def _run_sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run a Spark SQL query over the input tables, with the salary band functions registered."""
    register_tables(spark, data_dir)
    register_bandings(spark)
    return spark.sql(statement)


def _add_sql_options(parser: argparse.ArgumentParser) -> None:
    _add_job_options(parser, _run_sql)
    parser.add_argument("statement")


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, plus ``sql`` and ``load_days``."""
    parser = argparse.ArgumentParser(prog="martkit", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_command(name: str, handler: Job) -> argparse.ArgumentParser:
        docstring = inspect.getdoc(handler)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="new folder for the result, as Parquet"
        )
        return subparser

    _add_sql_options(add_command("sql", _run_sql))
    _add_load_options(add_command("load_days", _load_days))
    for name, job in get_all_jobs().items():
        _add_job_options(add_command(name, job), job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, print the first rows of its result and return the exit code."""
    options = vars(build_parser().parse_args(argv))
    handler = options.pop("run")
    num_rows = options.pop("show")
    save_path = options.pop("save")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("martkit").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        result_df = handler(spark, **options)
    except (LoadError, FileNotFoundError, ValueError) as error:
        logger.error("%s: %s", type(error).__name__, error)
        return 1
    if save_path:
        result_df.write.parquet(save_path)
        result_df = spark.read.parquet(save_path)
    result_df.show(num_rows, truncate=60)
    return 0
