"""Discover the named queries: every public function defined in this package's modules."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from visadocket.plans import (
    cleaning,
    dashboard,
    employers,
    history,
    market,
    models,
    quality,
    saved_selections,
    storage,
    streams,
)

MODULES = (
    cleaning,
    quality,
    storage,
    dashboard,
    saved_selections,
    history,
    employers,
    market,
    models,
    streams,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return a mapping from query name to query function."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
