"""Discovery of the built-in jobs."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from assaylake.plans import (
    answering,
    catalog,
    chemistry,
    clinical,
    conversations,
    learning,
    memory,
    search,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public `assaylake.plans` functions that take `(spark, data_dir)`, keyed by name in module order."""
    return {
        name: function
        for module in (
            chemistry,
            catalog,
            search,
            conversations,
            memory,
            clinical,
            learning,
            answering,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
