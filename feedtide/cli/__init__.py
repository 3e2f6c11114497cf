"""Command-line interface, with a subcommand for each streaming job and batch task."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

import feedtide
from feedtide.cli import batch, jobs


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand stores its handler in ``run``."""
    parser = ArgumentParser(prog="feedtide", description=feedtide.__doc__)
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    jobs.add_commands(subparsers)
    batch.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(feedtide.__name__).setLevel(logging.INFO)
    args.run(args)
