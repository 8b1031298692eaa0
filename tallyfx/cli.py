"""Command-line interface. Each command's options are derived from its function signature in ``commands``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from tallyfx import __version__, commands
from tallyfx.queries.registry import QUERIES
from tallyfx.session import build_session
from tallyfx.sinks.folders import run_scope
from tallyfx.sinks.lake import QUARANTINE_LAYOUTS, Lake

COMMANDS = (
    commands.land_rates,
    commands.import_csv,
    commands.validate,
    commands.load_bronze,
    commands.daily,
    commands.normalize,
    commands.backfill,
    commands.incremental,
    commands.layers,
    commands.reconcile,
    commands.restate,
    commands.merge_changes,
    commands.release_rejected,
    commands.load_warehouse,
    commands.index_words,
    commands.search,
    commands.crawl,
    commands.compact,
    commands.repair_bronze,
    commands.erase_expired,
    commands.stream_ledger,
    commands.follow_rates,
    commands.stream_rates,
    commands.stream_opening_rates,
    commands.topic_to_processed,
    commands.query,
)

_DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
OPTIONS = {
    "lake": {"help": "root folder of the stored tables and the saved progress"},
    "quarantine_by": {
        "choices": QUARANTINE_LAYOUTS,
        "default": Lake.quarantine_by,
        "help": "the quarantine's folders, the same for the life of a lake (default: day; month suits bulk loads)",
    },
    "ledger": {"help": "Parquet file or folder of raw ledger rows"},
    "deliveries": {"help": "folder of delivered ledger CSV files"},
    "changes": {"help": "Parquet file or folder of ledger changes"},
    "landings": {"help": "Parquet file or folder of the rate provider's answers"},
    "rates": {"help": "folder of daily rate files (default: the lake's own)"},
    "topic": {
        "help": f"folder in which rate messages arrive, or {commands.KAFKA_SCHEME}HOST:PORT/TOPIC"
    },
    "folder": {"help": "folder of a Parquet table"},
    "table": {"help": "catalog name of the table, or the prefix of several"},
    "jdbc_url": {"help": "database to load (default: folders in the lake)"},
    "run_date": {**_DATE_OPTION, "help": "transaction date to process"},
    "start": {**_DATE_OPTION, "help": "first date"},
    "end": {**_DATE_OPTION, "help": "last date"},
    "cutoff": {
        **_DATE_OPTION,
        "help": "first date on which a posting keeps its account",
    },
    "target": {"help": "currency to convert to (default: each day's base)"},
    "words": {"help": "words to look for, in any order and case"},
    "every": {
        "help": "keep running at an interval such as '1 hour' (default: once over what has arrived)"
    },
    "ledger_job": {"choices": commands.LEDGER_JOBS, "help": "what to keep up to date"},
    "rate_job": {"choices": commands.RATE_JOBS, "help": "what to keep up to date"},
    "name": {
        "choices": QUERIES,
        "metavar": "NAME",
        "help": "one of the names that 'tallyfx queries' lists",
    },
    "data": {"help": "folder of the input tables"},
    "output": {"help": "new Parquet folder for the result"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, plus one that lists the available queries."""
    parser = argparse.ArgumentParser(
        prog="tallyfx", description="Spark jobs for a multi-currency bank ledger."
    )
    parser.add_argument("--version", action="version", version=__version__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for name, parameter in inspect.signature(command).parameters.items():
            if name != "spark":
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    f"--{name.replace('_', '-')}", required=required, **OPTIONS[name]
                )
            if name == "lake":
                subparser.add_argument("--quarantine-by", **OPTIONS["quarantine_by"])
    subparsers.add_parser("queries", help="List the ready-made queries.").set_defaults(
        command=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate, so a failed job exits with a non-zero status."""
    args = vars(build_parser().parse_args(argv))
    command = args.pop("command")
    if command is None:
        print(
            "\n".join(
                f"{name:34}{inspect.getdoc(query)}" for name, query in QUERIES.items()
            )
        )
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyfx").setLevel(logging.INFO)
    spark = build_session()
    lake_or_spark = (
        Lake(spark, args.pop("lake"), args.pop("quarantine_by"))
        if "lake" in args
        else spark
    )
    with run_scope():
        command(lake_or_spark, **args)
