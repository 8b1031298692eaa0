"""Run a predefined corpus report: ``python -m tallyfx.llm NAME --data FOLDER [--output FOLDER]``."""

import argparse
import inspect
from collections.abc import Sequence

from tallyfx.llm import queries
from tallyfx.session import build_session
from tallyfx.sinks.folders import run_scope


def main(argv: Sequence[str] | None = None) -> None:
    """Run a report and write its result or show its first rows."""
    parser = argparse.ArgumentParser(
        prog="tallyfx.llm", description="Reports over a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, report in inspect.getmembers(queries, inspect.isfunction):
        if report.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(name, help=inspect.getdoc(report))
            subparser.set_defaults(report=report)
            subparser.add_argument(
                "--data", required=True, help="folder that holds documents.parquet"
            )
            subparser.add_argument("--output", help="new Parquet folder for the result")
    args = parser.parse_args(argv)
    with run_scope():
        result = args.report(build_session(), args.data)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show()


if __name__ == "__main__":
    main()
