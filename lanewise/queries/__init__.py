"""Ready-to-run queries. Each takes a session and a folder of ``<table>.parquet`` tables and returns a DataFrame.

A query only binds tables and parameters to the library's jobs. Queries that write output use a new directory under
the cluster's shared folder and return the data read back from it.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def find_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return this package's query functions, keyed by name."""
    modules = [
        importlib.import_module(info.name)
        for info in pkgutil.iter_modules(__path__, f"{__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:1] == ["spark"]
    }
