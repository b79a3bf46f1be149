"""Discovery of the named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from doorstep.plans import (
    cleaning,
    draws,
    files,
    models,
    performance,
    quality,
    routing,
    statistics,
    updates,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    files,
    quality,
    cleaning,
    statistics,
    performance,
    routing,
    draws,
    models,
    updates,
)


def get_named_queries() -> dict[str, Query]:
    """Return the public functions defined in ``QUERY_MODULES``, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
