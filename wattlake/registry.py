"""Registry of all queries that run on a folder of tables, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

import wattlake.customers.queries
import wattlake.market.queries
import wattlake.models.queries
import wattlake.plans.queries
import wattlake.plans.steps
import wattlake.quality.queries
import wattlake.streaming.queries

MODULES = (
    wattlake.plans.queries,
    wattlake.plans.steps,
    wattlake.quality.queries,
    wattlake.customers.queries,
    wattlake.market.queries,
    wattlake.streaming.queries,
    wattlake.models.queries,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
