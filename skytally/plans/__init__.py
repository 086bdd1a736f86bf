"""Named queries over a data directory, each a function of ``(spark, data_dir)``.

A query passes the input tables to an operator or job and writes any output to a new directory
under ``spark.checkpoint.dir``. Where the result can be expressed in SQL, a ``<QUERY>_SQL`` constant
next to the query holds the equivalent DuckDB SQL, and the tests compare the two results.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skytally.plans import (
    catalogue,
    deployed,
    incidents,
    requests,
    saved_counts,
    streams,
    training,
    words,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    words,
    saved_counts,
    incidents,
    catalogue,
    training,
    deployed,
    requests,
    streams,
)


def named_queries() -> dict[str, Query]:
    """Return all queries (the public functions defined in this package's modules), keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
