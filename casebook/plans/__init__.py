"""Registry of named queries. Each query takes `(spark, data_dir)` and returns a DataFrame.

`data_dir` contains the tables listed in `casebook.sources.tables`. Queries that run a job create a
new working directory under `spark.checkpoint.dir`. Most modules have a companion `_sql` module with
the equivalent DuckDB SQL; the tests compare the results of the two.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_MODULES = (
    "transactions",
    "profiling",
    "embedding",
    "indexing",
    "search",
    "velocity",
    "training",
    "scoring",
    "streams",
)


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name, in `_MODULES` order."""
    modules = (importlib.import_module(f"{__name__}.{name}") for name in _MODULES)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
