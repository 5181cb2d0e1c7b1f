"""Registry of all ready-to-run queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries import (
    analyses,
    cleaning,
    loading,
    modelling,
    monitoring,
    reporting,
    slices,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    reporting,
    analyses,
    modelling,
    slices,
    cleaning,
    loading,
    monitoring,
    streams,
)


def discover_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a query module, in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = {
    name: query
    for module in MODULES
    for name, query in discover_queries(module).items()
}
