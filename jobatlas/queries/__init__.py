"""Entry points for running each job and report against a data directory.

Each function takes a SparkSession and the directory of input tables, and returns a DataFrame.
Inputs are never modified. Output tables are written under `store_dir` or, if it is omitted, to
temporary storage that lasts for the lifetime of the application. To use other inputs or
parameters, call the query's underlying function directly.

The `sql` directory contains reference SQL for most queries; see `definitions`.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from jobatlas.queries import feed, market, places, predictions, runs, streams, warehouse


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions keyed by name, ordered by subject module."""
    return {
        name: function
        for module in (warehouse, feed, places, market, predictions, runs, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
