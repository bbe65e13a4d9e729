"""Predefined queries: functions that take (spark, data_dir) and return a DataFrame.

Where a query can be expressed in SQL, the matching `_sql` module defines the DuckDB equivalent in a
constant named after the query. The tests compare the two results.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from branchvoice.queries import (
    collection,
    enrichment,
    loads,
    modelling,
    reporting,
    streams,
    subjects,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (collection, loads, enrichment, subjects, modelling, reporting, streams)


def all_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in module order."""
    return {
        name: value
        for module in MODULES
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }
