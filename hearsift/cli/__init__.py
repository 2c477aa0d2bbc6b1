"""Command-line interface: `hearsift <command> <warehouse> ...`."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from hearsift.cli import labelling, loading, reporting, streams, upkeep
from hearsift.session import build_session

log = logging.getLogger(__name__)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="hearsift", description="Customer feedback analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for module in (loading, labelling, reporting, streams, upkeep):
        module.commands.add_to(subparsers)
    return parser
