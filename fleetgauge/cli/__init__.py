"""Command-line interface: ``python -m fleetgauge <command>``."""

import argparse
import logging
from collections.abc import Sequence

import fleetgauge
from fleetgauge.cli.commands import COMMANDS
from fleetgauge.cli.options import Options
from fleetgauge.session import build_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fleetgauge", description=fleetgauge.__doc__)
    parser.add_argument("--master", help="Spark master, if not given to spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, option_groups in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for add_options in option_groups:
            add_options(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv, Options())
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fleetgauge").setLevel(logging.INFO)
    options.spark = build_session(options.master)
    options.command(options)
