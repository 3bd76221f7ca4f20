"""The command line: one subcommand per job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from movescore import commands
from movescore.config import Config
from movescore.errors import JobError
from movescore.queries.catalog import QUERIES
from movescore.runtime import log
from movescore.sources.tables import replace_table

MAX_DISPLAY_ROWS = 100


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one job and show its report. Returns the exit status."""
    options = vars(_build_parser().parse_args(arguments))
    job = options.pop("job")
    save_to = options.pop("save_to", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        if "config" in options:
            options["config"] = Config.read(options["config"])
        report = job(SparkSession.builder.appName("movescore").getOrCreate(), **options)
        if report is not None:
            (replace_table(report, save_to) if save_to else report).show(
                MAX_DISPLAY_ROWS, truncate=40
            )
    except JobError as error:
        log.error("%s", error, exc_info=error.__cause__)
        return 1
    return 0


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a ready-made report or study on a folder of tables."""
    return QUERIES[name](spark, data_dir)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "movescore", description="Predict which stock moves will be executed."
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(job: Callable, configured: bool = True) -> argparse.ArgumentParser:
        command = subcommands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        if configured:
            command.add_argument(
                "--config", default="movescore.toml", help="default: %(default)s"
            )
        return command

    add(commands.check)
    add(commands.run).add_argument(
        "--with-history", action="store_true", help="publish the history rows as well"
    )
    add(commands.train)
    score = add(commands.score)
    publish = add(commands.publish)
    for command in (score, publish):
        command.add_argument(
            "--day",
            type=date.fromisoformat,
            help="read only this day's subfolder of each network",
        )
    way = publish.add_mutually_exclusive_group()
    way.add_argument(
        "--run-id",
        help="record finished networks under this name, and skip them on a restart",
    )
    way.add_argument(
        "--match-features",
        action="store_true",
        help="match predictions to rows by feature values",
    )
    add(commands.retrain).add_argument(
        "test_from", type=date.fromisoformat, help="first run day of the test period"
    )
    promote = add(commands.promote)
    promote.add_argument("version")
    promote.add_argument(
        "--networks", nargs="+", help="default: all that the version has a forest for"
    )
    for job in (commands.replay, commands.reconcile, commands.migrate, commands.merge):
        add(job)
    backfill = add(commands.backfill)
    for month in ("first_month", "last_month"):
        backfill.add_argument(
            month, type=lambda text: date.fromisoformat(f"{text}-01"), help="year-month"
        )
    stream = add(commands.stream)
    stream.add_argument("name", choices=commands.STREAMS)
    stream.add_argument(
        "--every",
        help="such as '5 minutes'; without it, work off what has arrived and end",
    )
    report = add(query, configured=False)
    report.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s"
    )
    report.add_argument("data_dir")
    report.add_argument("--save-to", help="store the whole result as a Parquet table")
    return parser
