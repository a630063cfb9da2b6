"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shoreledger.queries import (
    dashboard,
    events,
    exports,
    facilities,
    limits,
    models,
    publishing,
    readings,
    reports,
    stations,
    streams,
    syncs,
)

_QUERY_MODULES = (
    exports,
    readings,
    stations,
    publishing,
    dashboard,
    limits,
    facilities,
    events,
    reports,
    syncs,
    streams,
    models,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
