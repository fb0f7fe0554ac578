"""Command-line interface: `python -m vocalog <command> [options]`, or `<command> --settings job.json`.

Each function in `commands.COMMANDS` becomes a subcommand, and its parameters become options. A dataclass
parameter expands to one option per field, so that several commands can share an option group.
"""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass
from pathlib import Path
from types import NoneType, UnionType
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import SparkSession

from vocalog.commands import COMMANDS
from vocalog.session import get_or_create_session


def _get_options(command: Callable) -> list[inspect.Parameter]:
    direct_options = [
        option
        for option in inspect.signature(command).parameters.values()
        if option.name != "spark"
    ]
    group_options = [
        option
        for group in _get_option_groups(command).values()
        for option in _get_options(group)
    ]
    return [
        option for option in direct_options if not is_dataclass(option.annotation)
    ] + group_options


def _get_option_groups(command: Callable) -> dict[str, type]:
    options = inspect.signature(command).parameters.values()
    return {
        option.name: option.annotation
        for option in options
        if is_dataclass(option.annotation)
    }


def _to_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _get_argparse_kwargs(annotation: Any) -> dict:
    """Return the `add_argument` keyword arguments for a type annotation."""
    if get_origin(annotation) is UnionType:
        annotation = next(
            member_type
            for member_type in get_args(annotation)
            if member_type is not NoneType
        )
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_origin(annotation) is Literal:
        return {"choices": get_args(annotation)}
    if get_origin(annotation) is Sequence:
        return {"type": get_args(annotation)[0], "nargs": "*"}
    if get_origin(annotation) is dict:
        return {"type": json.loads, "metavar": "JSON"}
    return {"type": annotation}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="vocalog", description="Annotate, tag and describe speech corpora."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        help_text = "\n\n".join(
            map(inspect.getdoc, [command, *_get_option_groups(command).values()])
        )
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=help_text.splitlines()[0],
            description=help_text,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--settings",
            help="a JSON file of options; the command line takes precedence",
        )
        for option in _get_options(command):
            option_help = (
                "required"
                if option.default is option.empty
                else f"default: {option.default}"
            )
            subparser.add_argument(
                _to_flag(option.name),
                help=option_help,
                **_get_argparse_kwargs(option.annotation),
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = build_parser()
    kwargs = vars(parser.parse_args(argv))
    command = kwargs.pop("command")
    if "settings" in kwargs:
        kwargs = (
            json.loads(Path(kwargs.pop("settings")).read_text(encoding="utf-8"))
            | kwargs
        )
    options = _get_options(command)
    if unknown := sorted(set(kwargs) - {option.name for option in options}):
        parser.error(f"unknown settings: {', '.join(unknown)}")
    if missing := [
        _to_flag(opt.name)
        for opt in options
        if opt.default is opt.empty and opt.name not in kwargs
    ]:
        parser.error(f"required options are missing: {', '.join(missing)}")
    for name, group in _get_option_groups(command).items():
        kwargs[name] = group(
            **{
                field.name: kwargs.pop(field.name)
                for field in fields(group)
                if field.name in kwargs
            }
        )
    command(spark or get_or_create_session(), **kwargs)
