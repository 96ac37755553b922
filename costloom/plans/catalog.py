"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from costloom.plans import (
    api,
    chargeback,
    fleet,
    loads,
    quality,
    spend,
    statements,
    workload,
)


def discover_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in `modules`, keyed by name."""
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }


QUERIES = discover_queries(
    spend, chargeback, workload, fleet, quality, api, statements, loads
)
