"""Registry of predefined queries by name, used by the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from aidmatch.plans import (
    alerts,
    estimates,
    intake,
    live,
    matching,
    models,
    needs,
    people,
    searches,
    service,
    topics,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    live,
    matching,
    intake,
    topics,
    service,
    alerts,
    searches,
    needs,
    people,
    estimates,
    models,
    upkeep,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
