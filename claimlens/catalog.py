"""Registry of the folder-level queries exposed by the CLI."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "plans.analytics",
    "plans.views",
    "plans.dashboard",
    "plans.fraud",
    "plans.quality",
    "plans.history",
    "plans.patterns",
    "plans.network",
    "plans.estimates",
    "models",
    "jobs",
    "streaming",
)


def get_package_queries(package: str) -> dict[str, Query]:
    """Return the functions defined in a package's `queries` module, keyed by name."""
    module = importlib.import_module(f"claimlens.{package}.queries")
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: function
        for name, function in functions
        if function.__module__ == module.__name__
    }


def get_all_queries() -> dict[str, Query]:
    return {
        name: query
        for package in QUERY_PACKAGES
        for name, query in get_package_queries(package).items()
    }


def _boolean(text: str) -> bool:
    if text.lower() not in ("true", "false"):
        raise ValueError(f"Expected true or false, not {text}")
    return text.lower() == "true"


_PARSERS = {
    bool: _boolean,
    int: int,
    float: float,
    str: str,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def _get_parameter_parsers(query: Query) -> dict[str, Callable[[str], object]]:
    hints, (_, _, *optional_params) = (
        get_type_hints(query),
        inspect.signature(query).parameters,
    )
    param_types = {
        name: (get_args(hints[name]) or [hints[name]])[0] for name in optional_params
    }
    return {
        name: _PARSERS[param_type]
        for name, param_type in param_types.items()
        if param_type in _PARSERS
    }


def parameters(query: Query) -> dict[str, object]:
    """Return the query's optional parameters that can be parsed from strings, with their defaults."""
    return {
        name: inspect.signature(query).parameters[name].default
        for name in _get_parameter_parsers(query)
    }


def parse_arguments(query: Query, assignments: Sequence[str]) -> dict[str, object]:
    """Parse `parameter=value` strings into keyword arguments for the query."""
    parsers = _get_parameter_parsers(query)
    kwargs = {}
    for name, _, raw_value in (assignment.partition("=") for assignment in assignments):
        if name not in parsers:
            raise ValueError(f"{query.__name__} has no parameter {name}")
        kwargs[name] = parsers[name](raw_value)
    return kwargs
