"""Shared option types and helpers that build CLI options from a command's annotated parameters."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable
from dataclasses import is_dataclass
from datetime import date, datetime
from decimal import Decimal, InvalidOperation
from typing import Annotated, Any, Literal, get_args, get_origin

Feed = Annotated[str, "location of raw feed rows, or of a processed zone"]
Transactions = Annotated[str, "location of typed transactions, such as the warehouse"]
Warehouse = Annotated[str, "location of the warehouse table"]
Store = Annotated[str, "location of the analytics store"]
Landing = Annotated[str, "folder of uploaded CSV files"]
MerchantCategories = Annotated[str, "location of the lookup from merchant to category"]
Rejected = Annotated[str, "location of the table for rows that are kept out"]
Output = Annotated[str, "folder for what the job writes"]
Models = Annotated[str, "folder of the model store"]
ModelName = Annotated[str, "name of the model in the store"]
Runs = Annotated[str, "location of the log of experiment runs"]
Horizon = Annotated[int, "days to forecast"]
Contamination = Annotated[float, "share of the training rows to flag"]
RunTime = Annotated[
    datetime, "UTC date or time that identifies the run; a retry must repeat it"
]
Interval = Annotated[
    str | None, "keep running, with a batch every interval such as '1 minute'"
]


def amount(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation as error:
        raise ValueError(text) from error


_TYPE_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Decimal: amount,
}


def add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    """Add an option for each parameter of ``command``. Dataclass parameters expand to one option per field."""
    for parameter in _get_parameters(command):
        annotation, description = parameter.annotation, ""
        if is_dataclass(annotation):
            add_options(
                parser.add_argument_group(parameter.name, inspect.getdoc(annotation)),
                annotation,
            )
            continue
        if get_origin(annotation) is Annotated:
            annotation, description = get_args(annotation)
        is_required = parameter.default is parameter.empty
        parser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            required=is_required,
            default=None if is_required else parameter.default,
            help=(
                description
                if is_required or not parameter.default
                else f"{description} (%(default)s)"
            ),
            **_get_argument_kwargs(annotation),
        )


def read_options(args: argparse.Namespace, command: Callable) -> dict[str, Any]:
    """Build the keyword arguments for ``command`` from the options registered by :func:`add_options`."""

    def get_value(name: str, annotation: Any) -> Any:
        return (
            annotation(**read_options(args, annotation))
            if is_dataclass(annotation)
            else getattr(args, name)
        )

    return {
        parameter.name: get_value(parameter.name, parameter.annotation)
        for parameter in _get_parameters(command)
    }


def _get_parameters(command: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(command, eval_str=True).parameters.values()
    return [parameter for parameter in parameters if parameter.name != "spark"]


def _get_argument_kwargs(annotation: Any) -> dict[str, Any]:
    if annotation is bool:
        return {"action": "store_true"}
    if get_origin(annotation) is Literal:
        return {"choices": get_args(annotation), "type": type(get_args(annotation)[0])}
    base_type, *_ = get_args(annotation) or [annotation]
    return {"type": _TYPE_PARSERS.get(base_type, base_type)}
