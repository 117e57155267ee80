"""Query discovery and parameter parsing."""

import inspect
import json
import typing
from collections.abc import Callable, Iterable
from datetime import date, datetime, timedelta
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame

from chargeyard.queries import (
    dashboards,
    forecasts,
    live,
    loads,
    network,
    quality,
    tables,
)

Query = Callable[..., DataFrame]


def duration(text: str) -> timedelta:
    """Parse a duration string such as ``90s``, ``2h`` or ``1 day``."""
    return pd.Timedelta(text).to_pytimedelta()


# Parameters of any other type are parsed as JSON.
_PARAMETER_PARSERS = {
    str: str,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    timedelta: duration,
    loads.Cutoffs: lambda text: [
        datetime.fromisoformat(part) for part in text.split(",")
    ],
}


def discover_queries() -> dict[str, Query]:
    """Return the query modules' public functions that take ``spark`` and ``data_dir``, by name."""
    return {
        name: function
        for module in (tables, loads, live, quality, dashboards, network, forecasts)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def parse_parameters(query: Query, assignments: Iterable[str]) -> dict[str, Any]:
    """Parse ``name=value`` strings into keyword arguments using the query's type hints."""
    type_hints = typing.get_type_hints(query)
    kwargs = {}
    for assignment in assignments:
        name, _, text = assignment.partition("=")
        if name not in type_hints:
            raise ValueError(f"{query.__name__} has no parameter {name!r}")
        parsers = (
            parser
            for type_, parser in _PARAMETER_PARSERS.items()
            if type_hints[name] in (type_, type_ | None)
        )
        kwargs[name] = next(parsers, json.loads)(text)
    return kwargs
