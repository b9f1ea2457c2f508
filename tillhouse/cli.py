"""Command-line interface. Arguments and help text are generated from each command's signature and docstring."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import Literal, get_args, get_origin

from tillhouse import catalog
from tillhouse.commands import COMMANDS
from tillhouse.session import build_session
from tillhouse.sources.scratch import scratch_scope

_ARGUMENT_PARSERS = {str: str, int: int, date: date.fromisoformat}


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0].replace("``", "")


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a required parameter as a positional argument, or an optional one as an option if its type is supported."""
    annotation = parameter.annotation
    option = f"--{parameter.name.replace('_', '-')}"
    type_kwargs = (
        {"choices": get_args(annotation)}
        if get_origin(annotation) is Literal
        else {"type": _ARGUMENT_PARSERS.get(annotation)}
    )
    if parameter.kind is parameter.VAR_POSITIONAL:
        parser.add_argument(parameter.name, nargs="*")
    elif parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **type_kwargs)
    elif annotation is bool:
        parser.add_argument(option, action="store_true")
    elif any(type_kwargs.values()):
        parser.add_argument(
            option,
            default=parameter.default,
            help="default: %(default)r",
            **type_kwargs,
        )
    else:
        parser.set_defaults(**{parameter.name: parameter.default})


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A shop's customer warehouse on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    subparsers.add_parser("list", help="Name the queries and say what each is for.")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(function),
            description=function.__doc__.replace("``", ""),
        )
        _, *parameters = inspect.signature(function).parameters.values()
        for parameter in parameters:
            _add_argument(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exits with a non-zero status on error so that a scheduler can retry it."""
    parsed_args = vars(_build_parser().parse_args(argv))
    command = parsed_args.pop("command")
    if command == "list":
        for name, query in catalog.queries().items():
            print(f"{name:40}{_get_docstring_summary(query)}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    bound_args = inspect.BoundArguments(
        inspect.signature(COMMANDS[command]), {"spark": build_session(), **parsed_args}
    )
    with scratch_scope():
        COMMANDS[command](*bound_args.args, **bound_args.kwargs)
