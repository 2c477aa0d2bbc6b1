"""Register functions as CLI subcommands, using their docstrings as help text."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import date
from typing import Any

from hearsift.warehouse import Warehouse

Handler = Callable[[Warehouse, Namespace], None]
Argument = Callable[[ArgumentParser], Any]


def argument(*names: str, **kwargs: Any) -> Argument:
    return lambda parser: parser.add_argument(*names, **kwargs)


TODAY = argument("--today", type=date.fromisoformat, help="default: the UTC date")
DATABASE = argument(
    "--database", help="the catalog's database for the views; default: the current"
)
TRIGGERED_BY = argument(
    "--triggered-by", default="manual", help="who to name in the run log"
)


class CommandGroup:
    """A subcommand registry. Call it with arguments to get a decorator that registers a handler."""

    def __init__(self) -> None:
        self._declared: dict[Handler, tuple[Argument, ...]] = {}

    def __call__(self, *arguments: Argument) -> Callable[[Handler], Handler]:
        def register(handler: Handler) -> Handler:
            self._declared[handler] = arguments
            return handler

        return register

    def add_to(self, subparsers: Any) -> None:
        for handler, arguments in self._declared.items():
            name = handler.__name__.replace("_", "-")
            help_text = handler.__doc__
            parser = subparsers.add_parser(name, help=help_text, description=help_text)
            parser.add_argument("warehouse", help="the warehouse's folder")
            for add_argument in arguments:
                add_argument(parser)
            parser.set_defaults(run=handler)
