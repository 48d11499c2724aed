"""Command-line interface with one subcommand per job, for manual and scheduled runs.

If a check fails or a file is rejected, the command still completes but exits with status 1.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from triplake.cli import building, loading, querying, streams
from triplake.cli.command import Call
from triplake.session import get_session

COMMANDS = (
    *loading.COMMANDS,
    *building.COMMANDS,
    *streams.COMMANDS,
    *querying.COMMANDS,
)


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(
        prog="triplake", description="Taxi trip records on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        command.add_to(subparsers)
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("triplake").setLevel(logging.INFO)
    spark = get_session(f"triplake {options.command.name}")
    return 1 if options.command.run(Call(spark, options)) is False else 0
